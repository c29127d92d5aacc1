"""Equal-width histograms per group, empty bins kept.

Bins span ``[min, max]`` of the group; a constant group uses ``[v - 0.5, v + 0.5]``.
Bin ``i`` is ``[lo + i*w, lo + (i+1)*w)`` and the last bin also holds the maximum.
Values are counted per (group, bin) with partial aggregation, so only bin counts are
shuffled; the bin frame is generated from the per-group bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.config import HISTOGRAM_BINS


def equal_width_histogram(df: DataFrame, group_col: str, value_col: str,
                          bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``group, bin, lower, upper, count`` for the non-NULL values of each group."""
    vals = df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).select(
        group_col, F.col(value_col).alias("_v"))
    bounds = vals.groupBy(group_col).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    nb = F.lit(bins)
    bounds = (bounds
              .withColumn("_lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
                          .otherwise(F.col("_min")))
              .withColumn("_hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
                          .otherwise(F.col("_max")))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / nb)
              .select(group_col, "_lo", "_w"))
    guess = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int")
    # Settle values that floating-point division puts one bin off its defined edges.
    lower_edge = F.col("_lo") + F.col("_g") * F.col("_w")
    upper_edge = F.col("_lo") + (F.col("_g") + 1) * F.col("_w")
    settled = (F.when(F.col("_v") < lower_edge, F.col("_g") - 1)
               .when(F.col("_v") >= upper_edge, F.col("_g") + 1)
               .otherwise(F.col("_g")))
    counts = (vals.join(bounds, group_col)
              .withColumn("_g", guess)
              .withColumn("bin", F.least(F.greatest(settled, F.lit(0)), F.lit(bins - 1)))
              .groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("count")))
    frame = bounds.select(group_col, "_lo", "_w",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (frame.join(counts, [group_col, "bin"], "left")
            .select(group_col, "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))
