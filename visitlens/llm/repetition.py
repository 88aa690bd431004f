"""Quality rules for texts: length, and repetition found by a suffix array over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words whose suffixes are sorted together; a longer text is sorted alone.
CHUNK = 200_000
FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


def suffix_ranks(words: np.ndarray, text: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The place of each word's suffix among all, by text first. A suffix stops at the ``end`` of its text.

    Suffixes are sorted by their first 1, 2, 4, ... words, each time only those still tied.
    """
    n = len(words)
    _, first = np.unique(text * (int(words.max()) + 1) + words, return_inverse=True)
    sizes = np.bincount(first)
    rank = np.append((np.cumsum(sizes) - sizes)[first] + 1, 0).astype(np.int32)  # 0: past the end
    tied, step = np.flatnonzero(sizes[first] > 1).astype(np.int32), 1
    del first, sizes
    while len(tied):
        then = tied + step
        then = np.where(then < end[tied], rank[np.minimum(then, n)], 0)
        key = rank[tied].astype(np.int64) * (n + 1) + then
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        del order, then
        old, index = rank[tied], np.arange(len(tied), dtype=np.int32)
        new_key = np.append(True, key[1:] != key[:-1])
        del key
        start_key = np.maximum.accumulate(np.where(new_key, index, 0))
        start_old = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), index, 0))
        rank[tied] = old + start_key - start_old
        tied = tied[~(new_key & np.append(new_key[1:], True))]
        step *= 2
    return rank[:n] - 1


def _common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal, at most ``most``; long ones are compared in growing slices."""
    common, left = np.zeros(len(a), np.int32), np.arange(len(a))
    for k in range(32):
        left = left[most[left] > k]
        left = left[words[a[left] + k] == words[b[left] + k]]
        common[left] = k + 1
    for i in left:
        x, y, k, size = int(a[i]), int(b[i]), 32, 64
        while k < most[i]:
            size = min(size, int(most[i]) - k)
            differ = words[x + k : x + k + size] != words[y + k : y + k + size]
            if differ.any():
                k += int(differ.argmax())
                break
            k, size = k + size, size * 4
        common[i] = k
    return common


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it that occurs again in its text.

    ``words`` are word numbers and ``text`` the ascending numbers of their texts. The larger of
    a suffix's common prefixes with its neighbours in the suffix array is the height of its LCP
    interval: the length of the longest repeat that starts there. Where the same word stands
    before a suffix and its neighbour, the prefix is one shorter than that of the word before,
    so only the others are compared (Kärkkäinen, Manzini and Puglisi 2009). Memory is a few
    numbers for each word, however much a text repeats itself.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    end = np.repeat(last + 1, np.diff(np.append(-1, last))).astype(np.int32)
    rank = suffix_ranks(words, text, end)
    suffixes = np.empty(n, np.int32)
    suffixes[rank] = np.arange(n, dtype=np.int32)
    before = np.where(rank > 0, suffixes[rank - 1], -1)
    before[end[before] != end] = -1  # the first suffix of its text
    index = np.arange(n, dtype=np.int32)
    left, left_before = index - 1, np.maximum(before, 1) - 1
    follows = (before > 0) & (index > 0) & (words[left] == words[left_before]) & (end[left] == end) & (end[left_before] == end)
    start = np.flatnonzero(~follows)
    common = np.zeros(n, np.int32)
    found = start[before[start] >= 0]
    common[found] = _common_prefixes(words, found, before[found], end[found] - np.maximum(found, before[found]))
    origin = np.maximum.accumulate(np.where(follows, 0, index))
    common = common[origin] - (index - origin)
    longest = common.astype(np.int64)
    paired = np.flatnonzero(before >= 0)
    np.maximum.at(longest, before[paired], common[paired])
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in the union of all repeats of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:-1]) > 0


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if some and size + len(text) > 6 * CHUNK:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def _measure(texts: list[str], min_repeat: int) -> list[np.ndarray]:
    pieces = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    words, text = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
    full = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty piece
    numbers, text = words.filter(full).dictionary_encode().indices.to_numpy(), text.filter(full).to_numpy()
    del pieces, words
    n_words = np.bincount(text, minlength=len(texts))
    longest = repeat_lengths(numbers, text)
    in_text = lambda mark: np.bincount(text, mark, len(texts)).astype(np.int64)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, text, longest)
    chars, symbols, copies = [], [], []
    for t in texts:
        chars.append(len(t) - sum(map(t.count, " \t\n\x0b\f\r")))
        symbols.append(sum(map(t.count, "#*$%&|<>")))
        lines = [x for x in t.encode().split(b"\n") if x and not x.isspace()]
        copies.append(len(lines) - len(set(lines)))
    return [n_words, np.array(chars), np.array(symbols), np.array(copies),
            in_text(covered(longest, 3)), in_text(covered(longest, min_repeat)), top]


def quality(text: Column, min_words: int = 50, max_repeat_words: float = 0.5, min_repeat: int = 10,
            max_covered: float = 0.3, max_longest: float = 0.2) -> Column:
    """A record of measures of a text and whether it passes the rules.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_words`` of them in
    runs of three words found twice or more. ``kept``: not so, repeats of at least
    ``min_repeat`` words cover at most ``max_covered`` of the words, and the longest repeat is
    at most ``max_longest`` of them. Words are separated by ASCII white space. A NULL or empty
    text has no words and fails.
    """
    names = [f.split()[0] for f in FIELDS.split(", ")]

    @F.arrow_udf(FIELDS)
    def run(texts: pa.Array) -> pa.Array:
        parts = [_measure(chunk, min_repeat) for chunk in _chunks(texts)]
        m = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 7
        n_words, in_threes, in_long, top = m[0], m[4], m[5], m[6]
        failed = (n_words < min_words) | (in_threes > max_repeat_words * n_words)
        kept = ~failed & (in_long <= max_covered * n_words) & (top <= max_longest * n_words)
        return pa.StructArray.from_arrays([*map(pa.array, m), pa.array(failed), pa.array(kept)], names)

    return run.asNondeterministic()(text)
