"""Byte-level BPE: texts to token ids and back, by a file of merge ranks."""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers and other runs, each with one space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut at the next white space, which never splits a match.
CUT = 1 << 20
GAP = regex.compile(r"(?<=\S)\s")
#: Encoded pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Positions of one rank that are worth array operations.
TOGETHER = 60


class RankQueue:
    """Positions by merge rank, lowest rank first.

    A bit per rank tells whether its bucket holds positions, a bit of the next level whether
    a word of 64 bits has any set, and so on up to one word; finding the first set bit of one
    word per level leads to the lowest rank.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.levels: list[list[int]] = []
        while n_ranks > 1 or not self.levels:
            n_ranks = (n_ranks + 63) // 64
            self.levels.append([0] * n_ranks)

    def add(self, rank: int, positions: list[int]) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket += positions
            return
        self.buckets[rank] = positions
        for level in self.levels:
            word = rank >> 6
            before = level[word]
            level[word] = before | 1 << (rank & 63)
            if before:
                break
            rank = word

    def first(self) -> int:
        """The lowest rank that has positions, or -1."""
        at = 0
        for level in reversed(self.levels):
            bits = level[at]
            if not bits:
                return -1
            at = at << 6 | (bits & -bits).bit_length() - 1
        return at

    def take(self, rank: int) -> list[int]:
        """Removes the bucket of a rank and returns its positions in order."""
        positions = sorted(self.buckets.pop(rank))
        for level in self.levels:
            word = rank >> 6
            level[word] &= ~(1 << (rank & 63))
            if level[word]:
                break
            rank = word
        return positions


class ByteBPE:
    """Encoder and decoder for the ranks of one file; ids are the ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT)
        self.size = n = max(self.tokens) + 1
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        #: The rank at which a pair of tokens merges, by first * size + second.
        self.pairs = {
            self.ranks[token[:i]] * n + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items() for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        self.keys = np.array(sorted(self.pairs), np.int64)
        self.merged = np.array([self.pairs[k] for k in self.keys.tolist()], np.int32)
        #: Tokens that must merge one by one: their next merge may come earlier, or they overlap themselves.
        self.single = {x for k, rank in self.pairs.items() for x in divmod(k, n) if rank < x}
        self.single |= {rank for k, rank in self.pairs.items() if k // n == k % n}
        self.encoded: dict[str, bytes] = {}

    def _lookup(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge ranks of pairs of tokens, or -1."""
        keys = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each pre-token.

        All pre-tokens lie in one linked list without links between them. The queue gives the
        lowest rank; entries whose pair has changed since are skipped. The rest of a large
        bucket merges in one step of array operations, others from left to right.
        """
        queue, size, pairs = RankQueue(self.size), self.size, self.pairs.get
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.cumsum([0, *map(len, pieces)])
        lists = [array("i", x.astype(np.int32).tobytes()) for x in (
            self.bytes[raw], np.arange(1, len(raw) + 1), np.arange(-1, len(raw) - 1), np.zeros(len(raw)))]
        token, after, before, next_rank = lists
        tokens, afters, befores, next_ranks = [np.frombuffer(x, np.int32) for x in lists]
        befores[starts[:-1]], afters[starts[1:] - 1] = -1, -1

        def enqueue(at: np.ndarray) -> None:
            """Looks up the pairs that start at these positions and queues them by rank."""
            then = afters[at]
            found = np.where(then >= 0, self._lookup(tokens[at], tokens[then]), -1)
            next_ranks[at] = found
            at, found = at[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else found
            positions = at.tolist()
            for rank, a, b in zip(found[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                queue.add(rank, positions[a:b])

        enqueue(np.arange(len(raw)))
        while (rank := queue.first()) >= 0:
            bucket = queue.take(rank)
            if len(bucket) >= TOGETHER and rank not in self.single:
                at = np.unique(np.array(bucket))
                at = at[next_ranks[at] == rank]
                gone = afters[at]
                then = afters[gone]
                tokens[at], tokens[gone], next_ranks[gone], afters[at] = rank, -1, -1, then
                befores[then[then >= 0]] = at[then >= 0]
                left = befores[at]
                enqueue(np.unique(np.concatenate((at, left[left >= 0]))))
                continue
            for n, i in enumerate(bucket, 1):
                if next_rank[i] != rank:
                    continue
                j = after[i]
                k, h = after[j], before[i]
                token[i], token[j], next_rank[j], after[i] = rank, -1, -1, k
                lowest, new = rank, -1
                if k >= 0:
                    before[k] = i
                    if (new := pairs(rank * size + token[k], -1)) >= 0:
                        queue.add(new, [i])
                        lowest = min(lowest, new)
                next_rank[i] = new
                if h >= 0:
                    next_rank[h] = new = pairs(token[h] * size + rank, -1)
                    if new >= 0:
                        queue.add(new, [h])
                        lowest = min(lowest, new)
                if lowest < rank and n < len(bucket):
                    queue.add(rank, bucket[n:])
                    break
        left = np.flatnonzero(tokens >= 0)
        ids, cuts = tokens[left].astype("<u4").tobytes(), (4 * np.searchsorted(left, starts)).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, pieces: set[str]) -> None:
        """Remembers the ids of these pre-tokens."""
        new = pieces.difference(self.encoded)
        if len(self.encoded) + len(new) > REMEMBERED:
            self.encoded, new = {}, pieces
        raw = {p: p.encode() for p in new}
        self.encoded |= {p: self.ranks[r].to_bytes(4, "little") for p, r in raw.items() if r in self.ranks}
        if rest := [p for p in new if p not in self.encoded]:
            self.encoded |= zip(rest, self.merge([raw[p] for p in rest]))

    def _slices(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > CUT and (cut := GAP.search(text, at + CUT)):
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        New pre-tokens of several texts are merged at once.
        """
        waiting: list[tuple[int, list[str]]] = []
        size, ids = 0, {}

        def flush() -> None:
            self._learn({p for _, pieces in waiting for p in pieces})
            for n, pieces in waiting:
                ids.setdefault(n, []).append(b"".join(map(self.encoded.__getitem__, pieces)))
            waiting.clear()

        n = done = 0
        for n, text in enumerate(texts, 1):
            for part in self._slices(text):
                waiting.append((n, self.split.findall(part)))
                size += len(part)
                if size >= 2 * CUT:
                    flush()
                    size = 0
            if not waiting:
                yield from (b"".join(ids.pop(k)) for k in range(done + 1, n + 1))
                done = n
        flush()
        yield from (b"".join(ids.pop(k)) for k in range(done + 1, n + 1))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def load(path: str) -> ByteBPE:
    """The tokenizer of a rank file, read once per worker."""
    return ByteBPE(path)


def encode(text: Column, ranks: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    ``ranks`` is a rank file that every executor can read. NULL counts as an empty text,
    which has no tokens. Special tokens are ordinary text. The column counts as not
    deterministic only to keep Spark from computing it once per use.
    """

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        tokenizer = load(ranks)
        return pa.array(tokenizer.encode(t.as_py() or "" for t in texts), pa.binary())

    return run.asNondeterministic()(text)


def decode(ids: Column, ranks: str) -> Column:
    """The UTF-8 bytes of packed token ids; NULL gives no bytes."""

    @F.arrow_udf("binary")
    def run(packed: pa.Array) -> pa.Array:
        tokenizer = load(ranks)
        return pa.array([tokenizer.decode(x.as_py() or b"") for x in packed], pa.binary())

    return run.asNondeterministic()(ids)


def round_trip(text: Column, ranks: str) -> Column:
    """A record of ``ids``, as ``encode`` gives them, and ``decoded``, the bytes they stand for.

    One worker does both, so the tokenizer is in memory once and ids aren't sent back to it.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def run(texts: pa.Array) -> pa.Array:
        tokenizer = load(ranks)
        ids = pa.array(tokenizer.encode(t.as_py() or "" for t in texts), pa.binary())
        decoded = pa.array((tokenizer.decode(x.as_py()) for x in ids), pa.binary())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return run.asNondeterministic()(text)
