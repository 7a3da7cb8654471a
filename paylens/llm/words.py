"""Words of many texts at once, as 64-bit hashes with their places.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z count
as a-z, other letters as they are. The hash is a polynomial over random byte
values, taken for all words of a block from one running sum, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters other than letters and digits, for callers that take words without punctuation.
_SIGN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_scale = {"up": _powers(_BASE, BLOCK), "down": _powers(_INVERSE, BLOCK)}


@dataclass
class Words:
    """Words of a list of texts, in order."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte offset in the word's own text
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry at the end
    data: np.ndarray  # the bytes of all texts, a line feed after each
    offsets: np.ndarray  # where each text begins in them; one more entry at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def characters(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Byte offsets ``places`` in texts ``rows``, as offsets in code points."""
        begun = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=begun[1:])
        return begun[self.offsets[rows] + places] - begun[self.offsets[rows]]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end, the order of values counting."""
    if len(values) > len(_scale["up"]):
        _scale.update(up=_powers(_BASE, 2 * len(values)), down=_powers(_INVERSE, 2 * len(values)))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _scale["up"][: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _scale["down"][starts])


def scan(texts: Sequence[str | None], punctuation: bool = True) -> Words:
    """The words of ``texts``; a null text has none.

    Without ``punctuation``, ASCII signs and controls separate words as spaces do.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    offsets = np.zeros(len(raw) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in raw], out=offsets[1:])
    data = np.frombuffer(b"\n".join(raw) + b"\n" * bool(raw), np.uint8)
    blank = np.ones(len(data) + 1, bool)
    blank[1:] = (_SPACE if punctuation else _SIGN)[data]
    turns = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = turns[::2], turns[1::2]
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + BLOCK, "right")))
        at = starts[done]
        hashes[done:upto] = run_hashes(_VALUES[data[at : ends[upto - 1]]], starts[done:upto] - at, ends[done:upto] - at)
        done = upto
    first = np.searchsorted(starts, offsets)
    begin = np.repeat(offsets[:-1], np.diff(first))
    return Words(hashes, starts - begin, ends - begin, first, data, offsets)
