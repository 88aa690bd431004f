"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from visitlens.llm.components import connected_components
from visitlens.llm.tables import deal_in_blocks, stored, whole_groups

SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory of a very long text.
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number.

    Words are separated by ASCII white space, and A-Z count as lower case. A bit is set if
    it is set in over half of the XXH64 hashes of all runs of ``shingle`` words. A shorter
    text is one run; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(line)]))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n], ends[-n:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, n, SLICE):
        spans = zip(starts[at : at + SLICE].tolist(), ends[at : at + SLICE].tolist())
        hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, *more: Column) -> DataFrame:
    """``doc_id``, the columns ``more`` and ``fingerprint`` (a long with the 64 bits) of every document."""
    rows = docs.select(F.col("doc_id").cast("long"), *more, F.col("text").cast("binary").alias("text"))
    names = [*rows.columns[:-1], "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, texts = batch.columns
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([*keys, pa.array(found.view(np.int64))], names)

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def chain_masks(max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` bits agree under at least one.

    The 64 bits form a ring of ``max_bits`` + 1 segments. By the pigeonring principle some
    segment starts a chain in which the first l segments differ in at most l - 1 bits, for
    every l. So the first segment is equal, and the next two either have an equal second
    one, or one difference in each at most; then a half of each is equal.
    """
    count = max_bits + 1
    edges = [64 * i // count for i in range(count + 1)]
    part = lambda a, b: (1 << b) - (1 << a)
    whole = [part(a, b) for a, b in zip(edges, edges[1:])]
    halves = [(part(a, (a + b) // 2), part((a + b) // 2, b)) for a, b in zip(edges, edges[1:])]
    if count < 3:
        return whole
    masks = []
    for i in range(count):
        second, third = (i + 1) % count, (i + 2) % count
        masks.append(whole[i] | whole[second])
        masks += [whole[i] | x | y for x in halves[second] for y in halves[third]]
    return masks


def _spanning(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of a bucket as all close pairs would.

    Each fingerprint is compared only with those not reached yet, so a dense bucket takes
    few comparisons and gives fewer links than it has members.
    """
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            reached = left[near].tolist()
            links += [(at, x) for x in reached]
            queue += reached
            left = left[~near]
    return links


def _bucket_links(max_bits: int):
    def links_of(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table.column(name).to_numpy()
        prints, ids = column("fingerprint").view(np.uint64), column("id")
        keys = [column(k) for k in ("mask", "bits", "low", "high")]
        new = np.zeros(len(ids), bool)
        new[:1] = True
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(ids)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        a, b = [ids[two]], [ids[two + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if found := _spanning(prints[start : start + size], max_bits):
                pairs = np.array(found) + start
                a.append(ids[pairs[:, 0]])
                b.append(ids[pairs[:, 1]])
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(links_of, whole_groups(batches, ["mask", "bits", "low", "high"], 100_000))

    return run


def near_links(prints: DataFrame, max_bits: int = 4, block: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values, each with an ``id``. Close pairs meet under
    one of ``chain_masks``. A bucket of over ``block`` members is dealt out as pairs of blocks,
    so that no task holds more than two blocks of it and every pair still meets.
    """
    as_long = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(as_long(m))).alias("bits"))
        for i, m in enumerate(chain_masks(max_bits))])
    rows = prints.select("fingerprint", "id", F.explode(keys).alias("key")).select("fingerprint", "id", "key.*")
    dealt = deal_in_blocks(rows, ["mask", "bits"], F.col("fingerprint"), block)
    return dealt.mapInArrow(_bucket_links(max_bits), "a long, b long")


def _with_component(prints: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints with ``component``, the smallest one that links lead to."""
    links = near_links(prints.select("fingerprint", F.col("fingerprint").alias("id")), max_bits)
    parts = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    return prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Fingerprints link at ``max_bits`` or fewer differing bits. Returns ``doc_id``,
    ``fingerprint`` and ``component_id``, the smallest id in the document's group; a document
    alone is its own group. NULL and empty texts have fingerprint 0 and link like others.
    Repeated ids give repeated rows; a document without an id joins a group but never
    names one, unless the whole group has none. Other columns are ignored.

    Equal fingerprints are one node, however many documents have them.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    grouped = _with_component(prints, max_bits)
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of ``near_duplicates``, with all its columns.

    The smallest ``doc_id`` stays, a row without one only if the whole group has none. Rows are
    told apart by id and content, so an id that different texts share removes neither.
    """
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    prints = fingerprints(docs, shingle, row).groupBy("fingerprint").agg(first.alias("first"))
    groups = _with_component(stored(prints, "distinct-fingerprints"), max_bits).groupBy("component").agg(F.min("first").alias("first"))
    kept = groups.select(F.coalesce("first.doc_id", F.lit(-1)).alias("id"), "first.row")
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), row)
    return rows.join(kept, ["id", "row"], "left_semi").select("doc.*").distinct()
