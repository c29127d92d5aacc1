"""Connected components of a graph stored as an edge table.

Uses the alternating large-star / small-star rounds of Kiveris et al. (SoCC 2014),
which converge in a logarithmic number of rounds. Node ids may be any orderable type
(numbers or structs); each component is labelled by its smallest node id. Every round
is checkpointed to the session's shared checkpoint folder, and the driver reads one
count per round to test convergence.

The rounds stop as soon as every component is a star around its smallest node: no node
has two smaller neighbours, and no smaller neighbour has a smaller neighbour itself.
(Then smaller neighbours are local minima, leaves hang on exactly one of them and no two
minima are adjacent, so each component has a single centre, its minimum.)

Graphs between squares of a plane need fewer rounds: ``connected_squares`` first joins up what
lies within one tile, then within one larger tile, and leaves the rounds to what still crosses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.session import require_checkpoint_dir


#: Edges that one task handles. A round has several shuffles, and each writes a file per task.
EDGES_PER_TASK = 250_000


def _undirected(edges: DataFrame, group: str, tasks: int | None = None) -> DataFrame:
    both = edges.unionByName(edges.select(group, F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst"))
    return both.distinct() if tasks is None else both.coalesce(tasks).distinct().coalesce(tasks)


def _large_star(e: DataFrame, group: str, tasks: int) -> DataFrame:
    # m(u) = min of u and its neighbours; connect every larger neighbour of u to m(u).
    mins = e.groupBy(group, "src").agg(F.min("dst").alias("_m"))
    out = (e.join(mins, [group, "src"]).where(F.col("dst") > F.col("src"))
           .select(group, F.col("dst").alias("src"), F.least("_m", "src").alias("dst")))
    return _undirected(out, group, tasks)


def _small_star(e: DataFrame, group: str, tasks: int) -> DataFrame:
    # m = min of u and its smaller neighbours; connect u and those neighbours to m.
    smaller = e.where(F.col("dst") < F.col("src"))
    mins = smaller.groupBy(group, "src").agg(F.min("dst").alias("_m"))
    spokes = smaller.join(mins, [group, "src"]).select(group, F.col("dst").alias("src"),
                                                      F.col("_m").alias("dst"))
    centres = mins.select(group, "src", F.col("_m").alias("dst"))
    return _undirected(spokes.unionByName(centres), group, tasks)


def _is_star_forest(e: DataFrame, group: str, tasks: int) -> bool:
    """True when each component is a star centred on its smallest node (one count)."""
    down = e.where(F.col("dst") < F.col("src"))
    per_node = down.groupBy(group, "src").agg(F.count(F.lit(1)).alias("_k"), F.min("dst").alias("_m")).coalesce(tasks)
    has_smaller = per_node.select(group, F.col("src").alias("_m"))
    bad = (per_node.where(F.col("_k") > 1).select(group).limit(1)
           .unionByName(per_node.join(has_smaller, [group, "_m"], "left_semi").select(group).limit(1)))
    return bad.limit(1).count() == 0


def _stored(edges: DataFrame) -> tuple[DataFrame, int]:
    """The edges, checkpointed, in as many tasks as they need; at least two, so that none holds all."""
    edges = edges.checkpoint(eager=True)
    tasks = max(2, edges.count() // EDGES_PER_TASK + 1)
    return edges.coalesce(tasks), tasks


def connected_components(nodes: DataFrame, edges: DataFrame, group: str = "aoi_id",
                         max_rounds: int = 100) -> DataFrame:
    """Label every node ``(group, id)`` with the smallest id of its component.

    ``nodes``: ``group, id``. ``edges``: ``group, src, dst`` between node ids of the same
    group, in either direction. Returns ``group, id, component``.
    """
    require_checkpoint_dir(nodes.sparkSession)
    e, tasks = _stored(_undirected(edges.select(group, "src", "dst"), group))
    for _ in range(max_rounds):
        if _is_star_forest(e, group, tasks):
            break
        e, tasks = _stored(_small_star(_large_star(e, group, tasks), group, tasks))
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every component is a star around its smallest node.
    centre = e.groupBy(group, F.col("src").alias("id")).agg(F.min("dst").alias("_m"))
    return (nodes.select(group, "id").join(centre, [group, "id"], "left")
            .select(group, "id", F.least(F.coalesce("_m", "id"), "id").alias("component")))


#: Squares along the side of the tiles that are joined up one after the other. A task holds the
#: squares of a small tile, then the links along the borders of the small tiles in a large one.
TILES = (256, 4096)


def _join_up(links: pa.Table) -> pa.Table:
    """The smallest square of each linked one's component, within a task."""
    ends = np.vstack([np.column_stack([links[f"{s}{c}"].to_numpy() for c in "xy"]) for s in "ab"])
    squares, at = np.unique(ends, axis=0, return_inverse=True)
    a, b = at.reshape(2, -1)
    root, before = np.arange(len(squares)), None
    while before is None or not np.array_equal(root, before):
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    group = links[0].combine_chunks().take(pa.array(np.zeros(len(squares), int)))
    return pa.table([group, *(pa.array(c) for c in (*squares.T, *squares[root].T))], [links.column_names[0], "x", "y", "rx", "ry"])


def _moved(squares: DataFrame, roots: DataFrame, x: str, y: str, group: str) -> DataFrame:
    """Replace squares by their roots; a square without links is its own."""
    named = roots.select(group, F.col("x").alias(x), F.col("y").alias(y), "rx", "ry")
    return squares.join(named, [group, x, y], "left").withColumns(
        {x: F.coalesce("rx", x), y: F.coalesce("ry", y)}).drop("rx", "ry")


def connected_squares(squares: DataFrame, links: DataFrame, group: str = "aoi_id") -> DataFrame:
    """Add ``rx, ry``, one square of each component, to ``squares`` (``group, x, y``).

    ``links`` (``group, ax, ay, bx, by``) lead from square to square in either direction; both ends
    are among ``squares``.
    """
    def within(tile: int) -> Column:
        return (F.floor(F.col("ax") / tile) == F.floor(F.col("bx") / tile)) & (F.floor(F.col("ay") / tile) == F.floor(F.col("by") / tile))

    kind = squares.schema[group].dataType.simpleString()
    steps, links = [], links.select(group, "ax", "ay", "bx", "by").distinct().checkpoint()
    for tile in TILES:
        if links.isEmpty():
            break
        here = F.struct(F.floor(F.col("ax") / tile), F.floor(F.col("ay") / tile)).alias("tile")
        roots = (links.where(within(tile)).groupBy(group, here)
                 .applyInArrow(_join_up, f"{group} {kind}, x long, y long, rx long, ry long").checkpoint())
        steps.append(roots)
        crossing = _moved(_moved(links.where(~within(tile)), roots, "ax", "ay", group), roots, "bx", "by", group)
        links = crossing.select(group, "ax", "ay", "bx", "by").distinct().checkpoint()
    if not links.isEmpty():
        ends = [links.select(group, F.struct(F.col(f"{s}x").alias("x"), F.col(f"{s}y").alias("y")).alias("id")) for s in "ab"]
        edges = links.select(group, F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")).alias("src"),
                             F.struct(F.col("bx").alias("x"), F.col("by").alias("y")).alias("dst"))
        last = connected_components(ends[0].union(ends[1]).distinct(), edges, group)
        steps.append(last.select(group, "id.x", "id.y", F.col("component.x").alias("rx"), F.col("component.y").alias("ry")))
    found = squares.select(group, "x", "y", F.col("x").alias("_x"), F.col("y").alias("_y"))
    for roots in steps:
        found = _moved(found, roots, "_x", "_y", group)
    return found.withColumnsRenamed({"_x": "rx", "_y": "ry"})
