"""Hard negatives: rows of other labels that score just below an anchor's nearest rows of its own."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.llm.tables import stored
from visitlens.llm.vectors import matrix, whole_numbers

#: Rows of a block, anchors of a block, and anchors that are scored at once.
ROWS, ANCHORS, SLICE = 1 << 14, 1 << 12, 1 << 8
NONE = np.iinfo(np.int64).min


def _best(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``k`` largest keys of each row, without those that are NONE."""
    k = min(k, keys.shape[1])
    columns = np.argpartition(keys, keys.shape[1] - k, axis=1)[:, keys.shape[1] - k :]
    rows = np.repeat(np.arange(len(keys)), k)
    columns = columns.ravel()
    real = keys[rows, columns] != NONE
    return rows[real], columns[real]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles hold them where entries are small, and multiply faster."""
    top = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if top < 1 << 53 else a @ b.T


Choice = Callable[[np.ndarray, np.ndarray, np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray]]


def _score_blocks(anchors: DataFrame, rows: DataFrame, width: int, choose: Choice) -> DataFrame:
    """Score all rows against all anchors, block by block, and return what ``choose`` takes of each.

    ``choose`` gets scores, keys that order a row of them by falling score and rising id, whether
    labels agree, and the anchors. It returns places. Every pair of blocks is a task's group, so a
    task's memory depends on the block sizes alone.
    """
    n_rows, n_anchors = (max(1, -(-df.count() // size)) for df, size in ((rows, ROWS), (anchors, ANCHORS)))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    part = lambda n: F.pmod("key", F.lit(n))
    left = anchors.withColumn("a", part(n_anchors)).withColumn("r", all_of(n_rows))
    right = rows.withColumn("r", part(n_rows)).withColumn("a", all_of(n_anchors))

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 3]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["x"].combine_chunks(), width)
            for at in range(0, len(anchors), SLICE):
                some = anchors.slice(at, SLICE).combine_chunks()
                scores = _products(matrix(some["x"].combine_chunks(), width), x)
                keys = scores * len(ids) + np.arange(len(ids))[::-1]
                keys[some["vec_id"].to_numpy()[:, None] == ids] = NONE
                i, j = choose(scores, keys, some["label"].to_numpy()[:, None] == labels, some)
                found.append([some["key"].to_numpy()[i], scores[i, j], ids[j]])
        return pa.table([np.concatenate(c) for c in zip(*found)], ["anchor", "score", "id"])

    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(run, "anchor long, score long, id long")


def _emit(low: int, high: int, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk through each anchor's rows by falling score; each positive opens a window for the negatives below it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, one in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([one, score, 0])
                    continue
                for window in windows:
                    if window[2] < count and low * window[1] <= high * score:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], one, window[1], score))
            columns = list(zip(*out)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["anchor", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return run


def hard_negatives(rows: DataFrame, anchors: Column, vector: str = "embedding", positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows, the best rows of other labels that score a little less.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``anchors`` is a condition on them. Entries become
    ``floor(scale * c)``, and a row's score is its inner product with the anchor. Higher scores
    come first, then smaller ids. An anchor's positives are its first ``positives`` rows of the
    same label. For each, the first ``negatives`` rows of another label follow whose score is at
    most the positive's, and at least ``low`` / ``high`` of it; a negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows without an id or label, and vectors that are NULL or have NULL or non-finite entries,
    take no part. Rows equal in all three count once. Different rows that share an id are told
    apart, but never serve as each other's partner. Missing entries of a shorter vector count as 0.
    Other columns are ignored.

    All rows are scored against all anchors twice. The first pass finds the positives. In the
    second each task keeps what may come first below one of them, so that only these rows are
    shuffled to their anchor, in the order in which they are read there.
    """
    used = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers(F.col(f"`{vector}`"), scale).alias("x"),
                       F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    used = stored(used.dropna().distinct().withColumn("key", F.xxhash64("vec_id", "label", "x")), "vectors")
    some = stored(used.where("is_anchor").drop("is_anchor"), "anchors")
    width = used.agg(F.max(F.size("x"))).first()[0] or 0

    def nearest(scores, keys, same, anchors):
        return _best(np.where(same, keys, NONE), positives)

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    first = _score_blocks(some, used, width, nearest).withColumn("at", F.row_number().over(order)).where(F.col("at") <= positives)
    first = stored(first.drop("at"), "positives")

    def below(scores, keys, same, anchors):
        taken = np.zeros(scores.shape, bool)
        tops = anchors["tops"].to_pylist()
        for w in range(max(map(len, tops))):
            top = np.array([t[w] if w < len(t) else -1 for t in tops])[:, None]
            inside = ~same & (scores <= top) & (high * scores >= low * top)
            taken[_best(np.where(inside, keys, NONE), negatives)] = True
        return np.nonzero(taken)

    tops = first.groupBy(F.col("anchor").alias("key")).agg(F.array_distinct(F.collect_list("score")).alias("tops"))
    searched = some.join(tops, "key")
    ranked = first.withColumn("negative", F.lit(False)).unionByName(
        _score_blocks(searched, used, width, below).withColumn("negative", F.lit(True)))
    sorted_rows = ranked.select("anchor", "score", "negative", "id").repartition("anchor").sortWithinPartitions(
        "anchor", F.desc("score"), "negative", "id")
    found = sorted_rows.mapInArrow(
        _emit(low, high, negatives),
        "anchor long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    names = some.select(F.col("key").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return found.join(names, "anchor").select("anchor_id", *found.columns[1:])
