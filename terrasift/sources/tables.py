"""Declared schemas of the engine's tables and readers that never infer types.

Each table lives as Parquet under a data folder as ``<name>.parquet``. Reading with a
declared schema keeps column types stable across files and lets the scan prune columns
and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOX_FIELDS = [
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
]

AOIS = T.StructType([
    T.StructField("aoi_id", T.LongType()),
    *BOX_FIELDS,
    T.StructField("metric_epsg", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SHOTS = T.StructType([
    T.StructField("aoi_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("rh95", T.DoubleType()),
    T.StructField("quality_flag", T.IntegerType()),
])

GRANULES = T.StructType([
    T.StructField("granule_id", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    *BOX_FIELDS,
    T.StructField("acquired_at", T.TimestampType()),
])

BEAMS = T.StructType([
    T.StructField("granule_id", T.StringType()),
    T.StructField("beam", T.StringType()),
    T.StructField("geolocation", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    T.StructField("flags", T.MapType(T.StringType(), T.ArrayType(T.IntegerType()))),
    T.StructField("rh", T.ArrayType(T.ArrayType(T.FloatType()))),
])

SCENES = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cloud_cover", T.DoubleType()),
    T.StructField("assets", T.MapType(T.StringType(), T.StringType())),
    *BOX_FIELDS,
    T.StructField("epsg", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

BAND_TILES = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("band", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("pixel_size", T.DoubleType()),
    T.StructField("r0", T.IntegerType()),
    T.StructField("c0", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.ShortType())),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("aoi_id", T.LongType()),
    T.StructField("git_sha", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("shots_path", T.StringType()),
    T.StructField("index_path", T.StringType()),
    T.StructField("anomaly_path", T.StringType()),
    T.StructField("ranking_path", T.StringType()),
])

SAVED_MANIFESTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RANKING_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("aoi_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "aois": AOIS,
    "shots": SHOTS,
    "granules": GRANULES,
    "beams": BEAMS,
    "scenes": SCENES,
    "band_tiles": BAND_TILES,
    "runs": RUNS,
    "saved_manifests": SAVED_MANIFESTS,
    "ranking_replies": RANKING_REPLIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
