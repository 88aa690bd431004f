"""Finding credentials in texts, whole ones and those spread over several parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import stored, with_row_key

#: Kinds that are reported wherever they stand: pattern, group to measure, least length.
CERTAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # the same runs as [0-9a-f]+ of 24 or more characters
}
#: Kinds that are reported only beside their complements: a named account, a long random
#: string and an address mean little alone.
WEAK = {
    "identifier": (r"""\b(?i:client_?id|access_?key_?id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3),
    "key": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+", 0, 32),
    "endpoint": (r"""(?i:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+""", 0, 10),
}
#: Pieces of words, names, dates and paths. A random string has few of them, file names and addresses little else.
WORD_LIKE = r"[A-Z]?[a-z]{3,}|[A-Z]{4,}|[0-9]{4,}|[+/_-]"
LEAST_RANDOM = 0.4
KINDS = [*CERTAIN, *WEAK]
#: What each kind is a part of.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "key": "secret", "endpoint": "endpoint"}


def _matches(text: Column, pattern: str, group: int) -> Column:
    """The text before each match, the match and one of its groups; the last has no match."""
    p = F.lit(pattern)
    return F.when(text.rlike(pattern), F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, p, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, p, F.lit(group)).alias("value")))


def _by_kind(values: dict[str, object]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("kind"))


def looks_random(key: Column) -> Column:
    """Whether at least ``LEAST_RANDOM`` of a string lies outside word-like pieces.

    Of random strings over the 64 characters of Base64, 1 in 70 fails at 32 characters, fewer beyond.
    """
    return F.char_length(F.regexp_replace(key, WORD_LIKE, "")) >= LEAST_RANDOM * F.char_length(key)


def candidate_spans(rows: DataFrame) -> DataFrame:
    """``k1``, ``k2``, ``kind``, ``start`` and ``end`` in code points of all matches long enough.

    Matches of a kind are found from left to right and don't overlap. A match starts where
    the text before it and all earlier matches end.
    """
    text = F.coalesce("doc.text", F.lit(""))
    every = {**CERTAIN, **WEAK}
    found = F.array(*[F.struct(F.lit(k).alias("kind"), _matches(text, p, g).alias("m")) for k, (p, g, _) in every.items()])
    parts = (
        rows.select("k1", "k2", F.explode(found).alias("f")).where("f.m IS NOT NULL")
        .select("k1", "k2", "f.kind", F.posexplode("f.m").alias("n", "m"))
        .select("k1", "k2", "kind", "n", F.char_length("m.before").alias("gap"), F.char_length("m.match").alias("size"),
                F.when((F.col("kind") != "key") | looks_random(F.col("m.match")), F.char_length("m.value")).otherwise(0).alias("measured"))
        .where("size IS NOT NULL").distinct()  # rows that repeat a document count once
    )
    so_far = Window.partitionBy("k1", "k2", "kind").orderBy("n")
    return (
        parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where(F.col("measured") >= _by_kind({k: least for k, (_, _, least) in every.items()}))
        .select("k1", "k2", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def linked_spans(spans: DataFrame, scope: int) -> DataFrame:
    """The weak spans that complementary parts confirm.

    An interval join: a span meets those of the same text at most ``scope`` characters away. To
    find them, each span lies in one stretch of ``scope`` characters by its start, and looks
    into the stretches that its neighbours may start in. A stretch holds few spans, as spans
    have a least length. An identifier needs a secret near it, a key an identifier, and an
    endpoint both. A weak span that touches a certain one adds nothing and is left out.
    """
    role = _by_kind(ROLES)
    stretch = lambda c: F.floor(c / scope)
    # a span can be long: it is entered once in each stretch that it covers
    other = spans.select(
        "k1", "k2", role.alias("role"), F.col("kind").isin(*CERTAIN).alias("certain"), F.col("start").alias("a"), F.col("end").alias("b"),
        F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end")))).alias("stretch"))
    weak = spans.where(F.col("kind").isin(*WEAK)).withColumn(
        "stretch", F.explode(F.sequence(stretch(F.col("start") - scope), stretch(F.col("end") + scope))))
    near = weak.join(other, ["k1", "k2", "stretch"]).where(
        (F.col("a") <= F.col("end") + scope) & (F.col("b") >= F.col("start") - scope))
    touches = (F.col("a") < F.col("end")) & (F.col("b") > F.col("start"))
    beside = lambda name: F.bool_or((F.col("role") == name) & ~touches)
    flags = near.groupBy("k1", "k2", "kind", "start", "end").agg(
        F.bool_or(touches & F.col("certain")).alias("known"), beside("secret").alias("secret"), beside("identifier").alias("identifier"))
    needed = (
        F.when(F.col("kind") == "identifier", F.col("secret")).when(F.col("kind") == "key", F.col("identifier"))
        .otherwise(F.col("secret") & F.col("identifier")))
    return flags.where(~F.col("known") & needed).select("k1", "k2", "kind", "start", "end")


def find_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """All credential spans of each document.

    Returns one row per input row: ``doc`` (all input columns as a record) and ``spans``, an
    array of ``start``, ``rank``, ``end`` and ``kind`` in this order of sorting, where ``rank``
    numbers the kinds. Rows that repeat a document each get its spans. Offsets count code points. A NULL or empty text has no spans; an empty
    table gives no rows. Weak parts are reported only within ``scope`` characters of what
    completes them.
    """
    rows = with_row_key(docs)
    spans = stored(candidate_spans(rows), "credential-spans")
    every = spans.where(F.col("kind").isin(*CERTAIN)).union(linked_spans(spans, scope))
    rank = _by_kind({k: i for i, k in enumerate(KINDS)})
    found = every.groupBy("k1", "k2").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    found = stored(found, "credentials")
    empty = F.from_json(F.lit("[]"), found.schema["spans"].dataType)
    return rows.join(found, ["k1", "k2"], "left").select("doc", F.coalesce("spans", empty).alias("spans"))
