"""Running counts of stored shots per AOI, kept by a Structured Streaming query.

The shot stream is joined to the static AOI table, aggregated per AOI in the stream's
state store, and each micro-batch overwrites a counts table with the full current
counts (complete output). Offsets and state live in a checkpoint folder, so a restarted
query resumes where it stopped and never counts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.config import LOW_CANOPY_M
from terrasift.operators.aoi import BOX_COLS, inside_box, valid_aois
from terrasift.session import output_root
from terrasift.sources.tables import Tables
from terrasift.streaming.sources import stream_table


def running_counts(shots: DataFrame, aois: DataFrame, threshold: float = LOW_CANOPY_M) -> DataFrame:
    """Per valid AOI: shot rows, good shots and good low-canopy shots (a streaming
    aggregate when ``shots`` is a stream)."""
    # The static AOI side is joined by the planner's size rule (broadcast when small).
    s = shots.join(valid_aois(aois).select(*BOX_COLS), "aoi_id")
    good = (F.col("quality_flag") >= 1) & inside_box()
    rh = F.col("rh95")
    low = good & rh.isNotNull() & ~F.isnan(rh) & (rh < F.lit(float(threshold)))
    return s.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(low, 1)).alias("low"))


def shot_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting stream over everything available, then report per valid AOI
    (AOIs without shots get zeros)."""
    t = Tables(spark, data_dir)
    root = output_root(spark, "shot_counts_stream", data_dir)
    table = root + "/counts"
    counts = running_counts(stream_table(spark, data_dir, "shots"), t.aois)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", root + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        current = spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        current = spark.createDataFrame([], "aoi_id long, shots long, good long, low long")
    return (valid_aois(t.aois).select("aoi_id").join(current, "aoi_id", "left")
            .select("aoi_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("shots", "good", "low")]))


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the
# final result of the counting stream.
SHOT_COUNTS_SQL = """
SELECT a.aoi_id, count(s.aoi_id) AS shots,
  count(*) FILTER (WHERE s.quality_flag >= 1 AND s.longitude BETWEEN a.lon_min AND a.lon_max
                   AND s.latitude BETWEEN a.lat_min AND a.lat_max) AS good,
  count(*) FILTER (WHERE s.quality_flag >= 1 AND s.longitude BETWEEN a.lon_min AND a.lon_max
                   AND s.latitude BETWEEN a.lat_min AND a.lat_max AND s.rh95 < 30.0::DOUBLE
                   AND NOT isnan(s.rh95)) AS low
FROM aois a LEFT JOIN shots s USING (aoi_id)
WHERE a.lon_min < a.lon_max AND a.lat_min < a.lat_max
GROUP BY a.aoi_id
"""
