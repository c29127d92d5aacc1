"""Streaming reads of the engine's tables.

A data folder holds each table as ``<name>.parquet``, a single file or a folder of part
files. A stream watches the folder of parts, so parts added later are read as they arrive;
of a single file it reads just that file. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrasift.session import is_folder
from terrasift.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
