"""Windows of text that start in more than one place, found without comparing all places.

Windows are grouped into runs that share an anchor (see ``anchors``), so equal windows always
meet at equal anchors. Runs whose anchor occurs once are done, and so are runs that occur
again as a whole. Only the different runs around a repeated anchor are compared, by the
method of the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.anchors import Hashes, anchor_runs, mix
from visitlens.llm.tables import deal_in_blocks, stored, whole_groups

#: Symbols that are worked on at once; a longer text is cut into overlapping parts.
PART = 4_000_000
#: Bytes of regions that are compared at once, if their anchors allow.
REGIONS = 1 << 20
RUN = "k1 long, k2 long, first int, last int, anchor long, content long"

#: Texts to the symbols of all of them, as numbers of 64 bits, and the end of each.
Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
#: Symbols, the start of each run in them, its count of windows and its anchor, to a mark for
#: each window of each run, that tells whether it occurs in another run.
Resolve = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _parts(texts: pa.Array, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about ``size`` bytes together, with the place of the first."""
    at, some, length = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or b""
        if some and length + len(text) > size:
            yield at, some
            at, some, length = i, [], 0
        some.append(text)
        length += len(text)
    if some:
        yield at, some


def _find_runs(symbols: Symbols, window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            for at, texts in _parts(batch.column(2), PART):
                every, ends = symbols(texts)
                for low in range(0, max(1, len(every) - window + 1), PART):
                    some = every[low : low + PART + window - 1]
                    hashes = Hashes(some)
                    found = anchor_runs(hashes, np.clip(ends - low, 0, len(some)), window, gram)
                    text = np.searchsorted(ends, found.first + low, side="right")
                    start = np.append(0, ends)[text]
                    content = hashes.of(found.first, found.last + window) ^ mix((found.place - found.first).astype(np.uint64))
                    columns = [
                        keys[0][at + text], keys[1][at + text], (found.first + low - start).astype(np.int32),
                        (found.last + low - start).astype(np.int32), found.anchor.view(np.int64), content.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in RUN.split(", ")])

    return run


def _cut_regions(symbols: Symbols, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column(0), batch.column(1)):
                every, runs = symbols([text.as_py() or b""])[0], runs.values.flatten()
                first, last = runs[2].to_numpy(), runs[3].to_numpy()
                regions = [every[a : b + window].tobytes() for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays([*runs, pa.array(regions, pa.binary())], ["k1", "k2", "first", "last", "anchor", "content", "region"])

    return run


def _compare_regions(resolve: Resolve, window: int, dtype: str):
    names = ["anchor", "low", "high"]

    def spans(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table.column(name).to_numpy()
        first, last = column("first"), column("last")
        every = np.frombuffer(b"".join(table.column("region").to_pylist()), dtype)
        counts = (last - first + 1).astype(np.int64)
        starts = np.cumsum(np.append(0, counts + window - 1))[:-1]
        _, group = np.unique(np.stack([column(n) for n in names]), axis=1, return_inverse=True)
        marks = resolve(every, starts, counts, group.ravel())
        begin = np.cumsum(np.append(0, counts))
        edge = np.append(marks, False) & ~np.append(False, marks)
        edge[begin[:-1]] |= marks[begin[:-1]]
        a = np.flatnonzero(edge[:-1])
        stop = marks & np.append(~marks[1:], True)
        stop[begin[1:] - 1] |= marks[begin[1:] - 1]
        b = np.flatnonzero(stop)
        of = np.searchsorted(begin, a, side="right") - 1
        place = lambda x: (x - begin[of] + first[of]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(column("k1")[of]), pa.array(column("k2")[of]), pa.array(place(a)), pa.array(place(b))], ["k1", "k2", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(spans, whole_groups(batches, names, REGIONS, "region"))

    return run


def repeated_windows(rows: DataFrame, symbols: Symbols, resolve: Resolve, window: int, gram: int, dtype: str, block: int) -> DataFrame:
    """All windows that start elsewhere too: ``k1``, ``k2`` and ``starts``, ranges of first symbols.

    ``rows`` has the document keys ``k1``, ``k2`` and ``doc.text``. Anchors are counted with a partial
    count in each task, and adaptive execution can split the join of a frequent one. Of runs
    that are equal as a whole, one is compared with the others.
    """
    texts = rows.select("k1", "k2", F.coalesce("doc.text", F.lit("")).cast("binary").alias("text"))
    runs = stored(texts.mapInArrow(_find_runs(symbols, window, gram), RUN), "window-runs")
    again = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1").select("anchor", "differ")
    again = stored(runs.join(stored(again, "repeated-anchors"), "anchor"), "repeated-runs")
    kinds = again.where("differ").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("k1", "k2", "first", "last")).alias("one"))
    kinds = stored(kinds, "different-runs")
    whole = again.where("NOT differ").select("k1", "k2", "first", "last").union(
        again.where("differ").join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
        .select("k1", "k2", "first", "last"))
    wanted = kinds.groupBy("one.k1", "one.k2").agg(
        F.collect_list(F.struct("one.k1", "one.k2", "one.first", "one.last", "anchor", "content")).alias("runs"))
    regions = (
        texts.dropDuplicates(["k1", "k2"]).join(wanted, ["k1", "k2"]).select("text", "runs")
        .mapInArrow(_cut_regions(symbols, window), RUN + ", region binary"))
    regions = deal_in_blocks(stored(regions, "run-regions"), ["anchor"], F.col("content"), block)
    found = regions.mapInArrow(_compare_regions(resolve, window, dtype), "k1 long, k2 long, first int, last int")
    return whole.union(found).groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "last")).alias("starts"))


def union_of(starts: pa.Scalar, window: int) -> list[tuple[int, int]]:
    """The maximal stretches of symbols that lie in any of these windows."""
    if not starts.is_valid:
        return []
    first, last = (x.to_numpy() for x in starts.values.flatten())
    order = np.argsort(first, kind="stable")
    first, end = first[order].astype(np.int64), np.maximum.accumulate(last[order].astype(np.int64) + window)
    new = np.append(True, first[1:] > end[:-1])
    return list(zip(first[new].tolist(), end[np.append(new[1:], True)].tolist()))
