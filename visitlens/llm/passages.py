"""Removing passages that stand elsewhere, by relative Lempel-Ziv factors over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.anchors import Hashes, mix
from visitlens.llm.repeats import repeated_windows, union_of
from visitlens.llm.tables import with_row_key

#: Words of an anchor, and different runs around one that are compared in one piece.
GRAM, BLOCK = 5, 5_000


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text ends; ASCII white space separates words."""
    words = [t.split() for t in texts]
    hashes = b"".join(xxhash.xxh64_digest(w) for ws in words for w in ws)
    return np.frombuffer(hashes, np.uint64), np.cumsum([len(ws) for ws in words])


def factors(symbols: np.ndarray, starts: np.ndarray, counts: np.ndarray, group: np.ndarray, window: int) -> np.ndarray:
    """Parse each run relative to the others of its block, and mark the windows inside factors.

    The block's windows are indexed by hash. A factor begins at a window that another run
    has too, and is extended greedily as long as both go on alike. At its end the next window
    is looked up anew, though it overlaps the factor: it may continue in a third run.
    """
    own = np.repeat(np.arange(len(starts)), counts)
    begin = np.cumsum(np.append(0, counts))
    at = np.arange(begin[-1]) - begin[own] + starts[own]
    key = Hashes(symbols).of(at, at + window) ^ mix(group.astype(np.uint64))[own]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    reference = np.full(len(key), -1)
    reference[order[:-1][same]] = order[1:][same]
    reference[order[1:][same]] = order[:-1][same]
    marks = np.zeros(len(key), bool)
    keys, references, end_of = key.tolist(), reference.tolist(), begin[own + 1].tolist()
    at = 0
    candidates = np.flatnonzero(reference >= 0).tolist()
    for i in candidates:
        if i < at:
            continue
        j, end = references[i], end_of[i]
        length = min(end - i, end_of[j] - j)
        n = 1
        while n < length and keys[i + n] == keys[j + n]:
            n += 1
        marks[i : i + n] = True
        at = i + n
    return marks


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start anywhere else.

    Windows are judged on the input, within and across documents, so every copy of a passage
    goes. Returns one row per input row: ``doc`` (all input columns as a record), ``text`` (the
    remaining words with one space between them), ``n_words`` and ``n_removed``. A NULL text
    has no words; a repeated row counts as another document; an empty table gives no rows.
    """
    rows = with_row_key(docs)

    def resolve(*block: np.ndarray) -> np.ndarray:
        return factors(*block, window)

    found = repeated_windows(rows, word_symbols, resolve, window, min(GRAM, window), "u8", BLOCK)

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        def results() -> Iterator[tuple[bytes, int, int]]:
            for text, some in zip(texts, starts):
                words, left, at = (text.as_py() or b"").split(), [], 0
                for a, b in union_of(some, window):
                    left += words[at:a]
                    at = b
                left += words[at:]
                yield b" ".join(left), len(words), len(words) - len(left)

        kept, n, removed = zip(*results()) if len(texts) else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    joined = rows.join(found, ["k1", "k2"], "left")
    return joined.select("doc", cut.asNondeterministic()(F.col("doc.text").cast("binary"), "starts").alias("r")).select("doc", "r.*")
