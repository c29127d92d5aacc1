"""Mixing sources to target weights, budgeted down a tree of sources.

The tree's levels are columns, such as domain, language and source. A token budget flows from
the root to the leaves in proportion to the weights. A node can't use more than its documents
hold in ``max_epochs`` readings; what it leaves over goes to its siblings, and only when a
whole subtree is exhausted does the rest return to the level above. Each leaf then reads its
documents in a seeded order, a new one per epoch, and stops at its budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its
    ``capacity``; the shortage of exhausted children goes to the others.

    Children are exhausted in order of capacity per weight. Going along that order, a child is
    exhausted if its share of what those before it leave reaches its capacity; from the first
    that is not, all get the same amount per weight.
    """
    child = nodes.columns[: len(parents) + 1]
    by = Window.partitionBy(*parents).orderBy(F.expr("try_divide(capacity, weight)").asc_nulls_last(), *child)
    before, after = by.rowsBetween(Window.unboundedPreceding, -1), by.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    return (nodes.withColumn("_share", F.coalesce(F.try_divide(left * F.col("weight"), F.sum("weight").over(after)), F.lit(0.0)))
            .withColumn("_full", F.col("_share") >= F.col("capacity"))
            .withColumn("_level", F.max(F.when(~F.col("_full"), F.expr("try_divide(_share, weight)")))
                        .over(Window.partitionBy(*parents)))
            .withColumn("budget", F.when(F.col("_full"), F.col("capacity"))
                        .otherwise(F.coalesce(F.col("weight") * F.col("_level"), F.lit(0.0))))
            .drop("_share", "_full", "_level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]],
                 total: float) -> DataFrame:
    """``budget`` tokens per leaf. ``leaves`` has the level columns and ``capacity``;
    ``weights`` gives, per level, weights by value (1 where none is given)."""
    def weight(level: str) -> Column:
        given = weights.get(level, {})
        return F.coalesce(*(F.when(F.col(level) == v, F.lit(float(w))) for v, w in given.items()), F.lit(1.0))

    budgets = None
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(level))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total)))
        else:
            nodes = nodes.join(budgets, path[:-1])
        budgets = share_budget(nodes, path[:-1]).select(*path, "budget")
    return budgets


def mix_sources(docs: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]],
                total_share: float = 1.0, max_epochs: int = 1, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Choose documents so that the tokens of each leaf meet its budget.

    The mixture gets ``total_share`` times the tokens (words) that the documents have. Returns
    the input's columns with ``mix_epoch`` (0 for the first reading) and ``mix_budget`` (the
    leaf's tokens), one row per reading. A document is read when its leaf's budget isn't used
    up before it, so a leaf exceeds its budget by less than one document; rows that share an id
    are read together. Texts without tokens are never chosen. Null levels form a leaf of their
    own. Input columns named like the new ones are replaced.
    """
    docs = docs.drop("mix_epoch", "mix_budget")
    names = docs.columns
    paths = [f"mix_level{i}" for i in range(len(levels))]
    given = dict(zip(paths, (weights.get(c, {}) for c in levels)))
    docs = docs.withColumns({p: F.coalesce(F.col(c).cast("string"), F.lit("(null)")) for p, c in zip(paths, levels)})
    docs = (docs.withColumn("_tokens", F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")).cast("double"))
            .where("_tokens > 0"))
    leaves = (docs.groupBy(*paths).agg(F.sum("_tokens").alias("_all"), F.count(F.lit(1)).alias("_docs"))
              .withColumn("capacity", F.col("_all") * max_epochs).checkpoint())
    total = total_share * leaves.agg(F.coalesce(F.sum("_all"), F.lit(0.0))).first()[0]
    plan = (leaves.join(leaf_budgets(leaves, paths, given, total), paths)
            .withColumn("_whole", F.floor(F.col("budget") / F.col("_all") + 1e-9).cast("int"))
            .withColumn("_rest", F.col("budget") - F.col("_whole") * F.col("_all")))

    # In the last epoch a leaf reads its documents up to a cut in their seeded order. Slices of
    # the order and their totals show where the cut lies, and only the documents of its slice
    # are gone through one by one: both steps handle about the square root of a leaf's rows.
    order = F.xxhash64(F.lit(seed), F.col("_whole"), F.col(id_col).cast("string"))
    in_order = (docs.select(F.col(id_col), *paths, "_tokens").join(plan, paths).where("_rest > 1e-6 * _all")
                .select(*paths, "_tokens", "_rest", order.alias("_order"),
                        F.floor((order / F.lit(2.0**64) + 0.5) * F.ceil(F.sqrt("_docs"))).alias("_slice")))
    so_far = Window.partitionBy(*paths).orderBy("_slice")
    last = (in_order.groupBy(*paths, "_slice", "_rest").agg(F.sum("_tokens").alias("_held"))
            .withColumn("_before", F.sum("_held").over(so_far) - F.col("_held"))
            .where("_before < _rest and _before + _held >= _rest * (1 - 1e-12)").select(*paths, "_slice", "_before"))
    within = Window.partitionBy(*paths, "_slice").orderBy("_order")
    cuts = (in_order.join(last, [*paths, "_slice"])
            .withColumn("_before", F.col("_before") + F.sum("_tokens").over(within) - F.col("_tokens"))
            .where("_before < _rest").groupBy(*paths).agg(F.max("_order").alias("_cut")))
    plan = plan.join(cuts, paths, "left").select(*paths, "_whole", "_cut", F.col("budget").alias("mix_budget")).checkpoint()
    readings = F.col("_whole") + F.coalesce((order <= F.col("_cut")).cast("int"), F.lit(0))
    return (docs.join(plan, paths).withColumn("_readings", readings).where("_readings > 0")
            .select(*names, "mix_budget", F.explode(F.sequence(F.lit(0), F.col("_readings") - 1)).alias("mix_epoch")))
