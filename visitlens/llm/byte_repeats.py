"""Removing byte strings that stand elsewhere, by difference-cover suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.anchors import Hashes
from visitlens.llm.repeats import repeated_windows, union_of
from visitlens.llm.tables import with_row_key

#: Bytes of an anchor, and different runs around one that are compared in one piece.
GRAM, BLOCK = 100, 900


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text ends."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def suffix_ranks(s: np.ndarray) -> np.ndarray:
    """The place of each suffix of positive numbers in sorted order, by a difference cover of 3.

    Suffixes at places 1 and 2 modulo 3 are sorted by their first three numbers. If some tie,
    their names form a shorter string whose suffixes are ranked the same way. A suffix at
    place 0 is its first number and a ranked suffix. For any two kinds of places, one or two
    numbers lead to ranked suffixes on both sides, which merges the three sorted lists.
    """
    n = len(s)
    if n < 2:
        return np.zeros(n, np.int64)
    s = np.append(s.astype(np.int64), [0, 0, 0])
    size = int(s.max()) + 1
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # with an empty suffix between the two parts
    places = np.append(ones, twos)
    _, names = np.unique((s[places] * size + s[places + 1]) * size + s[places + 2], return_inverse=True)
    if names.max() + 1 < len(places):
        names = suffix_ranks(names + 1)
    rank, above = np.zeros(n + 3, np.int64), len(places) + 1
    rank[places] = names + 1
    ones = ones[ones < n]
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(s[zeros] * above + rank[zeros + 1])]
    ones, twos = ones[np.argsort(rank[ones])], twos[np.argsort(rank[twos])]
    by_one = lambda p: s[p] * above + rank[p + 1]
    by_two = lambda p: (s[p] * size + s[p + 1]) * above + rank[p + 2]
    out = np.empty(n, np.int64)
    out[zeros] = np.arange(len(zeros)) + np.searchsorted(by_one(ones), by_one(zeros)) + np.searchsorted(by_two(twos), by_two(zeros))
    out[ones] = np.arange(len(ones)) + np.searchsorted(by_one(zeros), by_one(ones)) + np.searchsorted(rank[twos], rank[ones])
    out[twos] = np.arange(len(twos)) + np.searchsorted(by_two(zeros), by_two(twos)) + np.searchsorted(rank[ones], rank[twos])
    return out


def adjacent_repeats(symbols: np.ndarray, starts: np.ndarray, counts: np.ndarray, group: np.ndarray, window: int) -> np.ndarray:
    """Sort the suffixes of each group's runs and mark windows equal to a neighbour's first bytes.

    A run may stand in several groups. Only neighbours within a group are compared, so that it
    never counts as a copy of itself.
    """
    own = np.repeat(np.arange(len(starts)), counts)
    begin = np.cumsum(np.append(0, counts))
    at = np.arange(begin[-1]) - begin[own] + starts[own]
    group = group[own]
    order = np.argsort(group * len(symbols) + suffix_ranks(symbols.astype(np.int64) + 1)[at])
    prefix, group = Hashes(symbols).of(at[order], at[order] + window), group[order]
    same = (prefix[1:] == prefix[:-1]) & (group[1:] == group[:-1])
    marks = np.zeros(len(at), bool)
    marks[order] = np.append(same, False) | np.append(False, same)
    return marks


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts anywhere else.

    Strings are judged on the input, within and across documents but never over the end of
    one, so every copy goes. Returns one row per input row: ``doc`` (all input columns as a
    record), ``kept`` (the remaining bytes; a removed stretch may end inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``. A NULL text is empty; a repeated row counts as
    another document; an empty table gives no rows.
    """
    rows = with_row_key(docs)

    def resolve(*block: np.ndarray) -> np.ndarray:
        return adjacent_repeats(*block, window)

    found = repeated_windows(rows, byte_symbols, resolve, window, min(GRAM, window), "u1", BLOCK)

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        def results() -> Iterator[tuple[bytes, int, int, int]]:
            for text, some in zip(texts, starts):
                text, left, at, spans = text.as_py() or b"", [], 0, union_of(some, window)
                for a, b in spans:
                    left.append(text[at:a])
                    at = b
                kept = b"".join([*left, text[at:]])
                yield kept, len(text), len(text) - len(kept), len(spans)

        kept, *numbers = zip(*results()) if len(texts) else ([], [], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in numbers]], ["kept", "n_bytes", "n_removed", "n_spans"])

    joined = rows.join(found, ["k1", "k2"], "left")
    return joined.select("doc", cut.asNondeterministic()(F.col("doc.text").cast("binary"), "starts").alias("r")).select("doc", "r.*")
