"""Where equal windows of different texts may lie: runs of windows that share an anchor."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Symbols of a batch are numbered in so many bits, beside the bits of a hash.
PLACE = 26


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A number of 64 bits for each byte, so that sums over bytes hash well.
BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class Hashes:
    """Hashes of any run of symbols, from sums over the symbols before its ends.

    Symbols are bytes or numbers that already spread over 64 bits.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        symbols = BYTES[symbols] if symbols.dtype == np.uint8 else symbols
        power = np.full(n + 1, BASE)
        power[0] = 1
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * np.multiply.accumulate(power)[:n], out=self.sums[1:])
        power[1:] = INVERSE
        self.shift = np.multiply.accumulate(power, out=power)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


class Runs(NamedTuple):
    """Runs of window starts, ``first`` to ``last``, whose windows have the same anchor."""

    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    anchor: np.ndarray


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def anchor_runs(hashes: Hashes, ends: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all windows that lie within one text; ``ends`` are the ends of the texts.

    The anchor of a window is its run of ``gram`` symbols with the least hash, the first of
    equal ones. Equal windows so have equal anchors at equal places.
    """
    n = len(hashes.sums) - 1
    none = np.zeros(0, np.int64)
    if n < window:
        return Runs(none, none, none, none.view(np.uint64))
    grams = hashes.of(slice(0, n - gram + 1), slice(gram, n + 1))
    low = np.uint64((1 << PLACE) - 1)
    least = window_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
    place = (least & low).astype(np.int64)
    sizes = np.diff(np.append(0, ends))
    inside = np.arange(len(place)) + window <= np.repeat(ends, sizes)[: len(place)]
    change = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])))
    last = np.append(change[1:], len(place)) - 1
    keep = inside[change]
    first, last = change[keep], last[keep]
    return Runs(first, last, place[first], grams[place[first]])
