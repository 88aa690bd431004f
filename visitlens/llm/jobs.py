"""Ready-made jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

Each applies one operator with its production parameters to the whole table and returns ids,
counts and digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (
    byte_bpe, byte_repeats, chats, common_lines, contamination, credentials, passages, piece_counts, repetition, set_joins,
    simhash, whitening,
)
from visitlens.sources.sessions import table_path


def read_texts(spark: SparkSession, data_dir: str, name: str = "documents", key: str = "doc_id") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(key, "text")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left per document after those found in ten or more documents are dropped."""
    found = common_lines.drop_common_lines(read_texts(spark, data_dir), min_docs=10, min_chars=1)
    return found.select("doc.doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with SimHash fingerprints at most four bits apart."""
    found = simhash.near_duplicates(read_texts(spark, data_dir), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document that lie in runs of 13 words of a benchmark item, and the verdict."""
    items = read_texts(spark, data_dir, "benchmark", "item_id")
    found = contamination.find_benchmark_passages(read_texts(spark, data_dir), items, window=13, min_share=0.05)
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size(F.array_compact("items")).cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count, and digests of the token ids and of the text decoded from them.

    ``ranks`` defaults to the multilingual ranks in the folder ``TOKENIZER_DIR`` names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = read_texts(spark, data_dir).select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("r"))
    return both.select("doc_id", "r.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha256(F.col("ids")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and repetition measures of each document, and whether it passes the rules."""
    return read_texts(spark, data_dir).select("doc_id", repetition.quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts by kind, and the spans as kind:start:end."""
    found = credentials.find_credentials(read_texts(spark, data_dir), scope=200)
    certain = F.filter("spans", lambda s: s.kind.isin(*credentials.CERTAIN))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc.doc_id", *[count(k) for k in credentials.CERTAIN], sha256(line(certain)).alias("base_sha256"), line("spans").alias("spans"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that no longer one continues, each as one training text."""
    return chats.format_conversations(spark.read.parquet(table_path(data_dir, "conversations")))


def piece_token_counts(spark: SparkSession, data_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens per document, and whether it is longer than a context of ``limit`` tokens.

    ``model`` defaults to the BPE piece model in the folder ``TOKENIZER_DIR`` names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = read_texts(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        piece_counts.count_pieces(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left per document without passages of 35 or more words that stand elsewhere."""
    found = passages.remove_repeated_passages(read_texts(spark, data_dir), window=35)
    return found.select("doc.doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left per document without strings of 400 or more bytes that stand elsewhere."""
    found = byte_repeats.remove_repeated_bytes(read_texts(spark, data_dir), window=400)
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every embedding, uncorrelated and of unit variance."""
    found = whitening.whiten(spark.read.parquet(table_path(data_dir, "embeddings")), components=4)
    return found.select(
        "row.vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have 85 % of their runs of four words in common."""
    found = set_joins.similar_sets(read_texts(spark, data_dir), size=4, percent=85)
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id")
