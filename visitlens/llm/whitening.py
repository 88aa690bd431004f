"""Whitening embeddings: their leading components, uncorrelated and of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tables import stored
from visitlens.llm.vectors import exact, matrix, whole_numbers


class Whitening(NamedTuple):
    """A fitted transform. Vectors are centred by ``middle``, the whole numbers next to their means."""

    n: int
    middle: np.ndarray
    #: What the centred vectors still sum to, per dimension.
    rest: np.ndarray
    #: Unit eigenvectors over the square roots of their eigenvalues, one per row.
    axes: np.ndarray
    explained: list[float]
    identity_error: float


def _totals(fit: DataFrame, measure: Callable[[np.ndarray], list], width: int) -> list[int]:
    """``measure`` of the vectors, summed exactly over all batches; its length depends on the dimensions alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + np.array(measure(matrix(batch.column(0), width)), object)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist(), pa.decimal128(38, 0))], ["at", "total"])

    parts = fit.mapInArrow(run, "at long, total decimal(38, 0)")
    return [int(r.total) for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def _squares(centred: np.ndarray) -> list[int]:
    """Sums of squares of every dimension, then of every sum of two dimensions."""
    by_dimension = centred.T
    top = int(np.abs(centred).max(initial=0))
    by_dimension = np.ascontiguousarray(exact(by_dimension, len(centred) * (2 * top) ** 2))
    sums = [(by_dimension * by_dimension).sum(axis=1)]
    for i in range(len(by_dimension) - 1):
        pair = by_dimension[i] + by_dimension[i + 1 :]
        sums.append((pair * pair).sum(axis=1))
    return np.concatenate(sums).tolist()


def covariance(fit: DataFrame, n: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The covariance of the ``n`` vectors of ``fit``, with the whole-number centre and the rest of each dimension.

    cov(a, b) is half of var(a + b) - var(a) - var(b). All variances come from whole-number
    sums of centred squares, so that nothing is rounded before the last division.
    """
    sums = _totals(fit, lambda x: exact(x, len(x) * int(np.abs(x).max(initial=0))).sum(axis=0).tolist(), width)
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * m for s, m in zip(sums, middle.tolist())]
    squares = _totals(fit, lambda x: _squares(x - middle), width)
    pairs = list(combinations(range(width), 2))
    own = [n * q - r * r for q, r in zip(squares, rest)]
    both = [n * q - (rest[i] + rest[j]) ** 2 for q, (i, j) in zip(squares[width:], pairs)]
    found = np.diag([v / n**2 for v in own]).astype(float)
    for v, (i, j) in zip(both, pairs):
        found[i, j] = found[j, i] = (v - own[i] - own[j]) / (2 * n**2)
    return found, middle, np.array(rest, object)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The whitening of the distinct vectors in the one column of whole numbers; None without any.

    Only as many values as there are pairs of dimensions reach the driver. Components without
    variance are left out.
    """
    fit = stored(vectors.distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("*"), F.max(F.size(fit.columns[0]))).first()
    if not n:
        return None
    found, middle, rest = covariance(fit, n, width)
    values, axes = np.linalg.eigh(found)
    values, axes = values[::-1][:components], axes.T[::-1][:components]
    varied = values > np.trace(found) * width * np.finfo(float).eps
    values, axes = values[varied], axes[varied]
    axes = axes / np.sqrt(values)[:, None]
    error = np.abs(axes @ found @ axes.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, middle, rest, axes, (values / max(np.trace(found), 1e-300)).tolist(), float(error))


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Project every vector on the leading components of all distinct ones.

    Entries first become ``floor(scale * c)``. Returns the input row as ``row`` with
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (the exact
    sum over dimensions of (n * entry - total)^2), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    Rows whose vector is NULL, or has a NULL or non-finite entry, are dropped. Repeated vectors are
    fitted once and returned each time. A shorter vector, also an empty one, has zeros for what
    it lacks. Without variance, as in an empty table or with one vector, no component and no row is left.
    """
    valid = rows.select(F.struct("*").alias("row"), whole_numbers(F.col(f"`{vector}`"), scale).alias("x")).where("x IS NOT NULL")
    fitted = fit_whitening(valid.select("x"), components)
    n, middle, rest, axes, explained, error = fitted or Whitening(0, np.zeros(0, np.int64), np.zeros(0, object), np.zeros((0, 0)), [], 0.0)
    width, top = len(middle), max(map(abs, rest.tolist()), default=0)

    @F.arrow_udf("deviation decimal(38, 0), scores array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        centred = matrix(vectors, width) - middle
        bound = width * (n * int(np.abs(centred).max(initial=0)) + top) ** 2
        off = n * exact(centred, bound) - exact(rest.astype(np.int64), bound)
        deviation = pa.array((off * off).sum(axis=1).tolist(), pa.decimal128(38, 0))
        scores = (centred - rest.astype(float) / max(n, 1)) @ axes.T
        return pa.StructArray.from_arrays([deviation, pa.array(scores.tolist(), pa.list_(pa.float64()))], ["deviation", "scores"])

    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    projected = valid.select("row", project.asNondeterministic()("x").alias("p"))
    found = projected.select("row", "p.deviation", F.posexplode("p.scores").alias("at", "whitened"))
    return found.select(
        "row", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
