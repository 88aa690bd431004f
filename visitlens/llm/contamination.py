"""Finding passages of benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tables import LOWER, UPPER, stored, with_row_key

#: Words of a shingle by which passages are looked up; shorter items are looked up whole.
SHINGLE = 5
#: Benchmark shingles sent to every executor at most (16 bytes each); beyond, Spark joins by shuffle.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _with_words(df: DataFrame, *keep: str) -> DataFrame:
    """Adds ``words``; the generator keeps Spark from repeating the split inside lambdas."""
    return df.select(*keep, F.explode(F.array(words(F.col("text")))).alias("words"))


def _shingles(array: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words in their order; an empty array if there are fewer."""
    run = lambda i: F.xxhash64(F.lit(length), *[F.get(array, i + k) for k in range(length)])
    enough = F.size(array) >= length
    return F.when(enough, F.transform(F.sequence(F.lit(0), F.greatest(F.size(array) - length, F.lit(0))), run)).otherwise(
        F.array().cast("array<long>"))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """The distinct runs of ``window`` words in the items, each with the ``items`` that have it.

    An item of fewer words is one shorter window; an item without words has none.
    """
    rows = _with_words(items.select(F.col("item_id").cast("string").alias("item"), "text"), "item").where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        rows.select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start"), F.lit(window)).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
    )


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    ``items`` has ``item_id`` and ``text``. Returns one row per document: ``doc`` (all input
    columns as a record), ``n_words``, ``n_hit`` (words inside a passage), ``items`` (sorted
    ids as text) and ``contaminated`` (some word is hit, and at least ``min_share`` of all).
    NULL texts have no words; items without an id mark words but are not listed. Empty
    tables give no rows, or documents without hits.

    Shingles of five words that also occur in an item are found first and counted. A passage
    contains all shingles of its window, so it is enough to look up the rarest; a window with
    a shingle that no document has is dropped. What remains must fit into the document and
    is compared word by word.
    """
    windows = stored(item_windows(items, window).withColumn("id", F.monotonically_increasing_id()), "item-windows")
    length = F.least(F.size("window"), F.lit(SHINGLE))
    lengths = [r[0] for r in windows.select(length).distinct().collect()]  # five values at most
    every = lambda array: [F.struct(F.lit(n).alias("n"), _shingles(array, n).alias("hashes")) for n in lengths or [SHINGLE]]
    parts = stored(
        windows.select("id", length.alias("n"), F.explode(F.array(*every("window"))).alias("s")).where("s.n = n")
        .select("id", F.posexplode("s.hashes").alias("offset", "hash")), "item-shingles")
    known = parts.select("hash").distinct()
    known = F.broadcast(known) if parts.count() <= BROADCAST_SHINGLES else known

    rows = with_row_key(docs)
    found = (
        _with_words(rows.select("k1", "k2", "doc.text"), "k1", "k2")
        .select("k1", "k2", F.explode(F.array(*every("words"))).alias("s"))
        .select("k1", "k2", F.posexplode("s.hashes").alias("pos", "hash"))
        .join(known, "hash", "left_semi")
    )
    found = stored(found, "shared-shingles")
    counts = found.groupBy("hash").count()
    rarest = (
        parts.join(counts, "hash", "left").groupBy("id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "hash")).alias("r"))
        .where("r.count > 0").select("id", "r.offset", "r.hash").join(windows, "id")
    )
    candidates = (
        found.join(rarest, "hash").withColumn("start", F.col("pos") - F.col("offset")).where("start >= 0")
        .groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "window", "items")).alias("candidates"))
    )
    candidates = stored(candidates, "passage-candidates")

    joined = rows.join(candidates, ["k1", "k2"], "left").select("doc", F.col("doc.text").alias("text"), "candidates")
    joined = _with_words(joined, "doc", "candidates")
    fits = lambda c: (c.start + F.size(c.window) <= F.size("words")) & (
        F.slice("words", c.start + 1, F.size(c.window)) == c.window)
    hits = F.explode(F.array(F.coalesce(F.filter("candidates", fits), F.filter("candidates", lambda c: F.lit(False)))))
    checked = joined.select("doc", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
    inside = F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + F.size(h.window) - 1)))
    n_hit = F.when(F.col("hits").isNull(), 0).otherwise(F.size(F.array_distinct(inside))).cast("long")
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return checked.select(
        "doc", "n_words", n_hit.alias("n_hit"), F.coalesce(ids, F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(min_share)))
