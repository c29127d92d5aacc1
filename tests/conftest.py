"""Shared fixtures: one local Spark session and DuckDB views over a data folder.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets (and ``odd``)
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from terrasift.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="terrasift-tests",
                            extra={"spark.terrasift.output.dir": tempfile.mkdtemp(prefix="terrasift-out-")})
    yield session
    session.stop()
