"""Documents whose sets of word runs overlap almost wholly, by a join that treats small and large sets apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.llm.anchors import Hashes, mix
from visitlens.llm.components import connected_components
from visitlens.llm.tables import deal_in_blocks, stored, whole_groups

#: Word runs hashed at once, which bounds the memory of a very long text.
SLICE = 1 << 16
#: Sets up to this size may count as small.
SMALL = 24
#: Sets that are scanned against each other in one piece, and bytes of text read at once.
BLOCK, BYTES = 2_000, 1 << 24


def word_runs(text: bytes | None, size: int = 4) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's runs of ``size`` words.

    ASCII white space separates words, and A-Z count as lower case. A shorter text is one run;
    one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    symbols = np.frombuffer(line, np.uint8)
    gaps = np.flatnonzero(symbols == 32)
    n = max(1, len(words) - size + 1)
    starts, ends = np.concatenate(([0], gaps + 1))[:n], np.concatenate((gaps, [len(line)]))[-n:]
    found = []
    for at in range(0, n, SLICE):
        a, b = starts[at : at + SLICE], ends[at : at + SLICE]
        found.append(np.unique(Hashes(symbols[a[0] : b[-1]]).of(a - a[0], b - a[0])))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def least_overlap(n: int, m: int, percent: int) -> int:
    """Elements that sets of ``n`` and ``m`` must share so that ``percent`` of their union is common."""
    return -(-percent * (n + m) // (100 + percent))


def _partners(n: int, percent: int, largest: int) -> range:
    return range(-(-percent * n // 100), min(100 * n // percent, largest) + 1)


def _prefix(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's first elements, in one order for all sets, hold one that a partner's first ones have too."""
    return n + percent * n // -100 + 1


def read_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's ``n`` word runs, a hash ``set`` of them all, and those ``runs`` that the join needs.

    Small sets are kept whole. Of others, a quarter of all possible runs is enough if it holds as
    many as must be compared. Of equal sets in a batch only the first keeps its runs. ``early`` counts
    the runs of that quarter; without runs ``set`` is NULL.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, sizes, sets, kept, early = set(), [], [], [], []
            for text in batch.column(2):
                runs = word_runs(text.as_py(), size)
                key = xxhash.xxh64_intdigest(runs.tobytes()) if len(runs) else None
                first = int(np.searchsorted(runs, np.uint64(1 << 62)))
                enough = len(runs) > SMALL and first >= _prefix(len(runs), percent)
                sizes.append(len(runs))
                sets.append(key)
                early.append(first)
                kept.append(None if key is None or key in seen else (runs[:first] if enough else runs).view(np.int64))
                seen.add(key)
            keys = pa.array(np.array([k or 0 for k in sets], np.uint64).view(np.int64), mask=np.array([k is None for k in sets], bool))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), keys, pa.array(early, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
                ["doc_id", "content", "n", "set", "early", "runs"])

    return rows.mapInArrow(run, "doc_id long, content long, n long, set long, early long, runs array<long>")


def subset_count(n: int, percent: int, largest: int) -> int:
    """Subsets by which a set of ``n`` meets all its partners of at most ``largest``."""
    return sum(comb(n, least_overlap(n, m, percent)) for m in _partners(n, percent, largest))


def cheapest_boundary(sizes: dict[int, int], percent: int) -> int:
    """The size up to which enumerating subsets takes fewer rows than listing elements.

    ``sizes`` counts the sets of each size up to SMALL. A listed element takes two rows, one to count
    it and one to find its sets. Sets just below the boundary are also listed, as they may have
    larger partners.
    """
    def rows(largest: int) -> int:
        subsets = sum(c * subset_count(n, percent, largest) for n, c in sizes.items() if n <= largest)
        return subsets + sum(2 * c * n for n, c in sizes.items() if 100 * n >= percent * (largest + 1))

    return min(range(SMALL + 1), key=rows)


def small_links(sets: DataFrame, percent: int, largest: int) -> DataFrame:
    """Links between sets of at most ``largest``, which share a subset as large as the overlap they need.

    A subset is found by what it lacks. Each is kept apart by the sizes of the two partners, so
    one that is shared proves the link. All its sets are linked with the smallest on the other side.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for key, runs in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = runs.values.to_numpy().view(np.uint64)
                n, total = len(runs), runs.sum()
                for m in _partners(n, percent, largest):
                    lacking = np.array(list(combinations(range(n), n - least_overlap(n, m, percent))), np.int64)
                    subsets = mix(total - runs[lacking].sum(axis=1, dtype=np.uint64)) + np.uint64(min(n, m) * 1000 + max(n, m))
                    found.append((mix(subsets), np.full(len(subsets), key), np.full(len(subsets), np.sign(n - m))))
            subsets, keys, sides = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(subsets.view(np.int64)), pa.array(keys), pa.array(sides)], ["subset", "a", "side"])

    small = sets.where(F.col("n").between(1, largest) & F.col("runs").isNotNull()).select("set", "runs").dropDuplicates(["set"])
    rows = stored(small.mapInArrow(run, "subset long, a long, side long"), "subsets")
    ends = rows.groupBy("subset").agg(
        F.min(F.when(F.col("side") <= 0, F.col("a"))).alias("less"), F.min(F.when(F.col("side") >= 0, F.col("a"))).alias("more"),
        F.count("*").alias("rows"))
    met = rows.join(ends.where("rows > 1 AND less IS NOT NULL AND more IS NOT NULL"), "subset")
    return met.select("a", F.when(F.col("side") < 0, F.col("more")).otherwise(F.col("less")).alias("b")).where("a != b").distinct()


def neighbourhoods(sets: DataFrame, percent: int, smallest: int) -> DataFrame:
    """Sets of at least ``smallest`` with ``near``, equal for all that could be partners.

    Runs are put in one order: those of the quarter that ``read_sets`` prefers, then the others, the
    rarest first in each. Partners have one in common among their first ``_prefix`` ones. So runs that
    stand in one row alone need no further look, and common passages come last. Both sides of the
    join that tells them apart grow with the texts, so neither is broadcast.
    """
    n, late = F.col("n"), (F.col("run") < 0) | (F.col("run") >= 1 << 62)
    first = (n - F.ceil(n * percent / 100) + 1).cast("long")
    rows = sets.where(F.col("runs").isNotNull() & (n >= smallest)).select("set", "n", "early", F.explode("runs").alias("run"))
    rows = rows.select("run", "set", (first - F.when(late, n).otherwise(F.col("early"))).cast("int").alias("room"))
    counts = rows.groupBy("run").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = rows.join(counts.hint("merge"), "run").distinct().withColumn("late", late)
    part = Window.partitionBy("set", "late")
    place = F.row_number().over(part.orderBy("rows", "run")) - F.count("*").over(part)
    firsts = stored(shared.withColumn("place", place).where("place <= room").select("run", "set"), "first-runs")
    least = firsts.groupBy("run").agg(F.min("set").alias("b"), F.max("set").alias("last")).where("b != last")
    links = firsts.join(least, "run").select(F.col("set").alias("a"), "b")
    found = stored(connected_components(links), "neighbourhoods")
    return found.select(F.col("node").alias("set"), F.col("component").alias("near")).union(
        found.select("component", "component").distinct())


def scan_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of a group as all links between partners would.

    A set's elements are looked up in lists of the sets that have them, which counts its overlap
    with every other set at once. Only sets not reached yet take further part.
    """
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(element, kind="stable")
    owners, begin = owner[order], np.append(0, np.cumsum(np.bincount(element)))
    own = np.append(0, np.cumsum(n))
    left, links = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue and left.any():
            at = queue.pop()
            mine = element[own[at] : own[at + 1]]
            length = begin[mine + 1] - begin[mine]
            lists = np.repeat(begin[mine] - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
            common = np.bincount(owners[lists], minlength=len(sets))
            near = np.flatnonzero(left & (100 * common >= percent * (n[at] + n - common)))
            left[near] = False
            links += [(at, x) for x in near.tolist()]
            queue += near.tolist()
    return links


def large_links(docs: DataFrame, sets: DataFrame, size: int, percent: int, smallest: int, block: int) -> DataFrame:
    """Links that connect all partners of at least ``smallest``, by scans within each neighbourhood.

    Only these texts are read again, one for each set. A neighbourhood of over ``block`` sets is
    dealt out as pairs of blocks.
    """
    near = neighbourhoods(sets, percent, smallest)
    one = stored(sets.join(near, "set").groupBy("set", "near").agg(F.min("content").alias("content")), "near-sets")
    texts = docs.select(F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text")).join(one.hint("merge"), "content")
    texts = stored(texts.groupBy("near", "set").agg(F.min("text").alias("text")), "near-texts")
    keys = ["near", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, BYTES, weight="text"):
            ids, column = table["set"].to_numpy(), [table[k].to_numpy() for k in keys]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in column], axis=0)) + 1
            found = [np.zeros((0, 2), np.int64)]
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                if b - a > 1 and (links := scan_links([word_runs(t.as_py(), size) for t in table["text"][a:b]], percent)):
                    found.append(ids[np.array(links) + a])
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return deal_in_blocks(texts, ["near"], F.col("set"), block).mapInArrow(run, "a long, b long")


def similar_sets(docs: DataFrame, size: int = 4, percent: int = 85, block: int = BLOCK) -> DataFrame:
    """Group documents whose sets of ``size``-word runs have ``percent`` of their union in common.

    Returns ``doc_id``, ``n`` (distinct runs) and ``component_id``, the smallest id that links lead to. A
    text of fewer words is one run. NULL, empty and blank texts have none and stay alone. Equal sets
    are one node, however many documents have them. Repeated ids give repeated rows; a document without
    an id joins a group but names none, unless the whole group has none. Other columns are ignored.
    """
    sets = stored(read_sets(docs, size, percent), "word-sets")
    sizes = {r.n: r["count"] for r in sets.where(F.col("n").between(1, SMALL)).groupBy("n").count().collect()}
    boundary = cheapest_boundary(sizes, percent)
    smallest = -(-percent * (boundary + 1) // 100)
    links = small_links(sets, percent, boundary).union(large_links(docs, sets, size, percent, smallest, block))
    parts = connected_components(links).select(F.col("node").alias("set"), "component")
    ids = stored(sets.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first")), "distinct-sets")
    grouped = ids.join(parts, "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names, "component").select("set", "component_id"), "set-groups")
    found = sets.select("doc_id", "n", "set").join(named, "set", "left")
    return found.select("doc_id", "n", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
