"""Whitening embeddings: their leading components, each scaled to a deviation of one.

Golub-Kahan-Lanczos bidiagonalisation finds the components without forming a covariance matrix.
Each step reads the centred rows C once, multiplies them by a short vector and the results by C
transposed, and makes the new left vector orthogonal to all earlier ones. A left vector has an
entry per row, so it is never stored: it lies in the range of C and is kept as the short vector
w with u = C w. All that the steps pass on is as long as an embedding, and the singular vectors
of the small bidiagonal matrix give the components.

Entries are taken as fixed-point numbers, so that copies are found and sums are exact.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.session import require_checkpoint_dir

#: A step whose new vector is this much shorter than the longest has found all that it can reach.
NOTHING_LEFT = 1e-12
LARGEST_LONG = 2.0 ** 63


@dataclass
class Whitening:
    """What whitening needs to know: short arrays, whatever the number of rows."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = math.nan


def fixed_point(vector: Column, scale: int) -> Column:
    """Entries as whole numbers of ``1 / scale``, rounded down; null if any is null, NaN or infinite."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * F.lit(float(scale)))))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(rows: DataFrame, width: int, parts: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum ``parts`` of all rows: each task adds up its own, Spark adds up the tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = parts(_matrix(batch, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    summed = rows.mapInArrow(add, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part"))
    return np.array([r.part for r in sorted(summed.collect())])


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - others.T @ (others @ vector)
    return vector


def bidiagonalise(rows: DataFrame, mean: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Right vectors V (one per row) and the diagonals of the bidiagonal matrix U' C V."""
    width = len(mean)
    rng = np.random.default_rng(1)
    right, short, back = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    diagonal, above = [], []
    vector = rng.standard_normal(width)
    while True:
        vector = _orthogonal(vector, right)
        right = np.vstack((right, vector / np.linalg.norm(vector)))
        # The part of C v that earlier left vectors cover is known from C'u; what remains is C w.
        w = right[-1] - short.T @ (back @ right[-1])

        def products(x: np.ndarray, w: np.ndarray = w, short: np.ndarray = short) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.concatenate((centred.T @ u, (centred @ short.T).T @ u, [u @ u]))

        sums = _summed(rows, width, products)
        z, overlap, square = sums[:width], sums[width:-1], sums[-1]
        # Rounding leaves traces of earlier left vectors; take them out as measured.
        size = math.sqrt(max(square - overlap @ overlap, 0.0))
        if size > NOTHING_LEFT * max([size, *diagonal]):
            w, z = (w - short.T @ overlap) / size, (z - back.T @ overlap) / size
        else:
            size, w, z = 0.0, np.zeros(width), np.zeros(width)
        short, back = np.vstack((short, w)), np.vstack((back, z))
        diagonal.append(size)
        if len(diagonal) == steps:
            return right, np.array(diagonal), np.array(above)
        vector = _orthogonal(z, right)
        length = np.linalg.norm(vector)
        if length <= NOTHING_LEFT * max(diagonal):
            # The vectors so far span all that this start can reach; go on from a new one.
            length, vector = 0.0, rng.standard_normal(width)
        above.append(length)


def fit(rows: DataFrame, components: int = 4, steps: int | None = None) -> Whitening | None:
    """Fit to the distinct fixed-point vectors ``x`` of ``rows``; None if there are none.

    By default there are as many steps as entries in a vector, which finds every component, also
    those of equal variance. Wide vectors need fewer: some ten times the components. Directions in
    which the rows don't vary give no component.
    """
    folder = f"{require_checkpoint_dir(rows.sparkSession)}/vectors-{uuid.uuid4().hex}"
    rows.select("x").distinct().write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    first = rows.first()
    if first is None:
        return None
    width = len(first.x)
    *sums, n = _summed(rows, width, lambda x: np.append(x.sum(0), len(x)), "long").tolist()
    mean = np.array(sums, float) / n
    total = float(_summed(rows, width, lambda x: np.array([np.square(x - mean).sum()]))[0]) / n
    right, diagonal, above = bidiagonalise(rows, mean, min(steps or width, width))
    small = np.diag(diagonal) + np.diag(above, 1)
    _, sizes, turned = np.linalg.svd(small)
    varied = int((sizes > NOTHING_LEFT * max(sizes[0], 1.0) * n).sum())
    found = turned[:min(components, varied)] @ right
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(1)])[:, None]
    model = Whitening(int(n), np.array(sums, np.int64), found, np.square(sizes[:len(found)]) / n, total)
    if len(found):
        def products(x: np.ndarray) -> np.ndarray:
            white = whiten_rows(x, model)
            return (white.T @ white).ravel()
        covariance = _summed(rows, width, products).reshape(len(found), -1) / n
        model.identity_error = float(np.abs(covariance - np.eye(len(found))).max())
    return model


def whiten_rows(x: np.ndarray, model: Whitening) -> np.ndarray:
    return (x - model.sums / model.n) @ model.components.T / np.sqrt(model.variances)


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Squared distance of n times each row from the sums, exact; null where it exceeds a long."""
    with np.errstate(over="ignore"):
        exact = np.square(x * np.int64(model.n) - model.sums).sum(1)
    rough = np.square(x.astype(float) * model.n - model.sums).sum(1)
    return pa.array(exact, pa.int64(), mask=rough >= LARGEST_LONG)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 4, scale: int = 256,
           steps: int | None = None) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened``, up to ``components`` numbers per vector, and ``deviation``; also return the model.

    The model is fitted to each distinct vector once, so copies don't weigh more. Rows are dropped
    if their vector is null or empty, holds null, NaN or infinite entries, or has another length
    than most (the longer on ties). Repeated rows are all kept. ``deviation`` is the squared distance from the
    mean, times the squared number of distinct vectors and in fixed-point units, exact. Input columns of
    these names, or named ``x``, are replaced. Without usable rows the result is empty.
    """
    rows = vectors.drop("x", "whitened", "deviation").withColumn("x", fixed_point(F.col(vector_col), scale))
    rows = rows.where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (lengths.length if lengths else 0))
    model = fit(rows, components, steps)
    names = [c for c in rows.columns if c != "x"]
    schema = T.StructType([*rows.drop("x").schema, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, len(model.sums))
                white = pa.array(list(whiten_rows(x, model)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), white, _deviations(x, model)],
                                                 [*names, "whitened", "deviation"])

    return rows.mapInArrow(project, schema), model
