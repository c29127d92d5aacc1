"""Ranking within groups without putting a whole group in one task.

``top_n_per_group`` keeps the first N rows of each group in two window stages: first
within ``(group, salt)`` sub-groups, then within the group over the survivors. The
planner pushes each ``row_number() <= N`` limit below its shuffle, so a hot group
sends at most N rows per sub-group and task.

``above_cut`` comes before either where few of many rows are wanted: it counts rows per bucket
of values and drops those that can't be among the first, so only the others are sorted.
``around_middle`` does the same for a median.

``rank_within_groups`` gives every row its exact 1-based rank in its group. Rows are
range-partitioned on ``(group, order)``, which splits a large group across tasks;
each task ranks its slice, and per-slice counts give the offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasift.operators.aoi import broadcast_if_small
from terrasift.session import require_checkpoint_dir

DEFAULT_SALTS = 16
#: Ids per bucket when equal values are told apart by id.
IDS_PER_BUCKET = 4096
#: Around the middle, ``2 ** MIDDLE_LEVEL`` buckets of values are one.
MIDDLE_LEVEL = 6


def _value_bucket(value: Column) -> Column:
    """A number that never falls as ``value`` rises: a thousandth of its size apart, on any scale."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value) * 1e9) * 1000)


def _cut(counts: DataFrame, group: str, wanted: Column) -> DataFrame:
    """Per group the lowest bucket that the ``wanted`` highest rows reach into, and what lies above."""
    order = Window.partitionBy(group).orderBy(F.desc("bucket"))
    counts = counts.withColumns({"wanted": wanted, "above": F.sum("n").over(order) - F.col("n")})
    return counts.where("above < wanted").groupBy(group).agg(
        F.min("bucket").alias("cut"), F.max("wanted").alias("wanted"), F.max("above").alias("above"),
        F.min_by("equal", "bucket").alias("equal"))


def above_cut(df: DataFrame, wanted: Callable[[Column], Column], value: str = "value", id_col: str = "cell_id",
              group: str = "aoi_id") -> DataFrame:
    """Rows that may be among the first of their group, by falling value and then falling id.

    ``wanted`` gives the number of first rows from a group's number of rows. All of them are
    kept, with few others: those in the last value's bucket, or where all values in it are equal
    those with neighbouring ids. ``wanted`` is added as a column. Ids are whole numbers and values not null.
    """
    placed = df.withColumns({"_bucket": _value_bucket(F.col(value)), "_ids": F.floor(F.col(id_col) / IDS_PER_BUCKET)})
    counts = placed.groupBy(group, F.col("_bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), (F.min(value) == F.max(value)).alias("equal"))
    total = F.sum("n").over(Window.partitionBy(group))
    cut = _cut(counts, group, wanted(total)).withColumnsRenamed({"cut": "_cut", "above": "_above", "equal": "_equal"})
    tied = placed.join(cut, group).where("_equal and _bucket = _cut")
    ids = tied.groupBy(group, F.col("_ids").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("wanted") - F.col("_above")).alias("left"), F.lit(True).alias("equal"))
    last = _cut(ids, group, F.col("left")).select(group, F.col("cut").alias("_last"))
    limits = cut.join(last, group, "left").select(group, "wanted", "_cut", "_last")
    return (placed.join(limits, group)
            .where("_bucket > _cut or (_bucket = _cut and (_last is null or _ids >= _last))")
            .drop("_bucket", "_ids", "_cut", "_last"))


def around_middle(df: DataFrame, value: str, group: str = "aoi_id") -> DataFrame:
    """Rows that may be the middle one or two of their group by value, with few others.

    ``rows`` is the number of rows in the group and ``below`` that of the lower ones left out.
    Values are not null.
    """
    level = F.shiftright(_value_bucket(F.nanvl(F.col(value), F.lit(float("inf")))), MIDDLE_LEVEL)
    order = Window.partitionBy(group).orderBy("level")
    counts = df.groupBy(group, level.alias("level")).agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"rows": F.sum("n").over(Window.partitionBy(group)), "below": F.sum("n").over(order) - F.col("n")})
    middle = (counts.where("below < floor(rows / 2) + 1 and below + n >= ceil(rows / 2)").groupBy(group)
              .agg(F.max("rows").alias("rows"), F.min("below").alias("below"), F.min("level").alias("_low"), F.max("level").alias("_high"))
              .checkpoint())
    return (df.join(broadcast_if_small(middle, middle.count()), group)
            .where(level.between(F.col("_low"), F.col("_high"))).drop("_low", "_high"))


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
                    rank_col: str = "score_rank", salt_col: str | None = None,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, ranked 1..n.

    ``order_cols`` must be a total order within a group for the result to be unique.
    ``salt_col`` names a column spread evenly over the group's rows (a cell id); its
    hash picks the sub-group.
    """
    staged = df
    if salt_col is not None and salts > 1:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
        w1 = Window.partitionBy(*group_cols, salt).orderBy(*order_cols)
        staged = (df.withColumn("_rn1", F.row_number().over(w1))
                  .where(F.col("_rn1") <= n).drop("_rn1"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (staged.withColumn(rank_col, F.row_number().over(w2).cast("long"))
            .where(F.col(rank_col) <= n))


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                       rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Exact 1-based rank of every row within its group.

    The range-partitioned, partition-tagged rows are checkpointed so that slice counts
    and slice ranks come from the same split of the data.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols]
    tagged = (df.repartitionByRange(parts, *keys, *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)))
    counts = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_cols,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *group_cols])
            .withColumn(rank_col, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))
