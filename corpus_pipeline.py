"""From raw documents to training tokens, one stage after the other.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result to
the shared folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import byte_bpe, common_lines, contamination, repetition, simhash
from visitlens.llm.tables import stored
from visitlens.sources.sessions import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves, NULL and empty texts included."""
    measured = docs.select(F.struct("*").alias("doc"), repetition.quality(F.col("text")).alias("quality"))
    return measured.where("quality.kept").select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines found in ten or more documents; ``n_chars`` follows the text.

    A document stays when all its lines go, with an empty text.
    """
    found = common_lines.drop_common_lines(docs, min_docs=10, min_chars=1)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the smallest id, or one without an id if none has any."""
    return simhash.one_of_each_group(docs, shingle=4, max_bits=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more lies in passages of benchmark items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = contamination.find_benchmark_passages(docs, items, window=13, min_share=0.05)
    return found.where("NOT contaminated").select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Adds packed ``token_ids`` and ``n_tokens``; ``text`` is what the ids decode to.

    ``ranks`` defaults to the multilingual ranks in the folder ``TOKENIZER_DIR`` names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = docs.select(F.struct("*").alias("doc"), byte_bpe.round_trip(F.col("text"), ranks).alias("r"))
    return both.select(
        *[(F.col("r.decoded").cast("string") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns],
        F.col("r.ids").alias("token_ids"), (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("byte_bpe_tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
