"""Lookup tables of any size as sorted hash arrays in a shared folder.

Spark tasks write the arrays, one set of files per range of keys, and workers map them into
memory to look keys up. Mapped pages belong to the operating system's cache, so a table
costs a worker no memory of its own and needs no broadcast.

The folder lies beside the session's checkpoints and must be a mounted file system, since
only files can be mapped. Like checkpoints, tables stay until that folder is cleaned.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark.sql import SparkSession

from terrasift.session import require_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one table, on the file system that all executors share."""
    url = urlparse(require_checkpoint_dir(spark))
    if url.scheme not in ("", "file"):
        raise ValueError(f"mapped tables need spark.checkpoint.dir on a mounted file system, not {url.scheme}://")
    return os.path.join(unquote(url.path), f"{name}-{uuid.uuid4().hex}")


def save(folder: str, part: int, **arrays: np.ndarray) -> None:
    """Store the arrays of one part. A repeated task writes the same files again."""
    os.makedirs(folder, exist_ok=True)
    for name, values in arrays.items():
        own = os.path.join(folder, f".{name}-{part}-{uuid.uuid4().hex}.npy")
        np.save(own, values)
        os.replace(own, os.path.join(folder, f"{name}-{part}.npy"))


@lru_cache(maxsize=4096)
def array(folder: str, name: str, part: int) -> np.ndarray:
    """One stored array, mapped; empty when the part has no rows."""
    path = os.path.join(folder, f"{name}-{part}.npy")
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.int64)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Parts hold ranges of keys, so sorted keys meet each part once."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def by_part(sorted_keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    part = part_of(sorted_keys, parts)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield int(part[a]), slice(a, b)


def find(stored: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted array, and whether it is there."""
    if not len(stored):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
    return at, stored[at] == keys


def take_lists(flat: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start[i]:start[i] + count[i]]`` over all i."""
    skip = np.cumsum(count) - count
    return flat[np.arange(int(count.sum())) + np.repeat(start - skip, count)]
