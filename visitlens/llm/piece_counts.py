"""Counting the pieces of a BPE model with byte fallback by a compiled finite-state transducer."""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = "▁"  # stands for a space in the model
#: A stretch in which all merges happen: spaces and what follows them.
SEGMENT = re.compile(f"{GAP}*[^{GAP}]+|{GAP}+")
BREAK = re.compile(f"[^{GAP}](?={GAP})")
CHUNK = 1 << 16
#: Counted segments or token pairs, and compiled transitions, that a worker holds before it starts anew.
REMEMBERED, COMPILED = 600_000, 1_000_000
NORMAL = 1


class PieceCounter:
    """A deterministic transducer over characters that emits the change of the token count.

    The last token of any prefix is the one whose text ends the prefix and that can follow the
    last token before it; two tokens can follow each other if BPE splits their joined text
    into just them. So a state holds, for every place where a token may have begun, the trie
    node reached since, the token before it and the count there, relative to the count
    now. States and transitions are compiled when a text first needs them.
    """

    START = 0

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        model = model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trainer = model.normalizer_spec, model.trainer_spec
        pieces = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model changes texts before it splits them")
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or any(BREAK.search(p) for p in pieces):
            raise ValueError("a BPE model with byte fallback and no pieces across spaces is needed")
        self.prefix, self.scores = GAP * rules.add_dummy_prefix, pieces
        self.trie: list[dict[str, int]] = [{}]
        self.token_at: dict[int, str] = {}
        for piece in pieces:
            if self._split(piece) == [piece]:
                node = 0
                for c in piece:
                    node = self.trie[node].setdefault(c, len(self.trie))
                    if node == len(self.trie):
                        self.trie.append({})
                self.token_at[node] = piece
        self.follows: dict[tuple[str, str], bool] = {}
        self._forget()

    def _forget(self) -> None:
        first = ((0, "", 0),)
        self.states, self.numbers, self.moves = [first], {first: 0}, [{}]
        self.size, self.counts = 0, {}

    def _split(self, text: str) -> list[str]:
        """BPE on a short text: the best pair merges first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -float("inf"):
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _can_follow(self, a: str, b: str) -> bool:
        if not a:
            return True
        found = self.follows.get((a, b))
        if found is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            found = self.follows[a, b] = self._split(a + b) == [a, b]
        return found

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the change of the count."""
        reached = [(self.trie[node][char], last, count) for node, last, count in self.states[state] if char in self.trie[node]]
        for node, last, count in reached:
            token = self.token_at.get(node)
            if token and self._can_follow(last, token):
                change = count + 1
                break
        else:  # a character without a piece: one token per byte, and nothing merges with it
            token, change, reached = "", len(char.encode()), []
        then = *((node, last, count - change) for node, last, count in reached if self.trie[node]), (0, token, 0)
        number = self.numbers.setdefault(then, len(self.states))
        if number == len(self.states):
            self.states.append(then)
            self.moves.append({})
        self.size += 1
        move = self.moves[state][char] = number, change
        return move

    def run(self, state: int, text: str) -> tuple[int, int]:
        """The state after a text, and how the count changes."""
        moves, total = self.moves, 0
        for char in text:
            move = moves[state].get(char) or self._compile(state, char)
            state = move[0]
            total += move[1]
        return state, total

    def chunk_map(self, chunk: str) -> tuple[str, int | None, int]:
        """What a chunk does to any state: the head to run from it, then a fixed state and count.

        Behind the first space that follows another character the state no longer depends on
        what came before. A chunk without such a place is all head.
        """
        found = BREAK.search(chunk)
        if not found:
            return chunk, None, 0
        segments = SEGMENT.findall(chunk, found.end())
        counts = self.counts
        for s in set(segments).difference(counts):
            counts[s] = self.run(self.START, s)[1]
        return chunk[: found.end()], self.run(self.START, segments[-1])[0], sum(map(counts.__getitem__, segments))

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The map of two chunks in a row."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        state, change = self.run(a[1], b[0])
        return a[0], state if b[1] is None else b[1], a[2] + change + b[2]

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        if not text:
            return 0
        if self.size > COMPILED:
            self._forget()
        if len(self.counts) > REMEMBERED:
            self.counts = {}
        text = self.prefix + text.replace(" ", GAP)
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:  # neighbours compose pairwise, in any grouping
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.compose(("", self.START, 0), maps[0])[2]


@functools.cache
def load(path: str) -> PieceCounter:
    """The counter of a model file, read once per worker."""
    return PieceCounter(path)


def count_pieces(text: Column, model: str) -> Column:
    """The number of tokens of a text column by a model file that every executor can read.

    Without begin and end marks; special tokens in a text count as ordinary characters. NULL
    and empty texts have none.
    """

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        counter = load(model)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return run.asNondeterministic()(text)
