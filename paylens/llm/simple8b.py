"""Simple-8b: unsigned integers packed into 64-bit words, block by block.

The top four bits of a word select how many values it holds and how wide they are.
A value of 60 bits or more does not fit: its word holds selector 15 and the number
of the value in the block's list of escapes. Blocks hold ``BLOCK`` values (the last
one fewer) and can be decoded alone; all of their words are packed and
unpacked together, one selector at a time.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word and bits of each, by selector.
MODES = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
_COUNTS = np.array([n for n, _ in MODES] + [0, 1])


def pack(values: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """``values`` as blocks: words followed by escaped values, number of words, number of values."""
    values = values.astype(np.uint64, copy=False)
    rows = -(-len(values) // BLOCK)
    if not rows:
        return []
    grid = np.zeros(rows * BLOCK, np.uint64)
    grid[: len(values)] = values
    grid = grid.reshape(rows, BLOCK)
    flat = np.pad(grid, ((0, 0), (0, 60))).ravel()  # zeros fill a block's last word
    bits = np.frexp(grid.astype(np.float64))[1].astype(np.int16)
    place = np.arange(BLOCK, dtype=np.int16)
    choice = np.full(grid.shape, ESCAPE, np.int8)
    widest, left = int(bits.max()), np.arange(rows)
    for selector in range(len(MODES) - 1, -1, -1):  # the densest that fits wins
        if selector and MODES[selector - 1][1] >= widest:
            continue  # the next denser one fits everywhere
        n, width = MODES[selector]
        wide = np.where(bits > width, place, np.int16(BLOCK + 60))
        fits = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1] - place >= n
        choice[left] = np.where(fits, np.int8(selector), choice[left])
        some = fits.any(axis=1)  # a denser one fits only where this one does
        left, bits = left[some], bits[some]
        if not len(left):
            break
    counts = np.clip(len(values) - BLOCK * np.arange(rows), 0, BLOCK)
    row, at, steps = np.arange(rows), np.zeros(rows, np.int64), []
    while len(row):
        selectors = choice[row, at]
        steps.append((row, at, selectors))
        at = at + _COUNTS[selectors]
        row, at = row[at < counts[row]], at[at < counts[row]]
    words = np.zeros((rows, len(steps)), np.uint64)
    used = np.zeros(rows, np.int64)
    row = np.concatenate([s[0] for s in steps])
    column = np.repeat(np.arange(len(steps)), [len(s[0]) for s in steps])
    start = row * (BLOCK + 60) + np.concatenate([s[1] for s in steps])
    selectors = np.concatenate([s[2] for s in steps])
    np.maximum.at(used, row, column + 1)
    for selector in np.unique(selectors).tolist():
        mine = selectors == selector
        if selector == ESCAPE:
            order = np.lexsort((column[mine], row[mine]))
            r = row[mine][order]
            word = np.empty(len(r), np.uint64)
            word[order] = np.arange(len(r)) - np.searchsorted(r, r)
        else:
            n, width = MODES[selector]
            word = np.zeros(int(mine.sum()), np.uint64)
            for k in range(n):
                word |= flat[start[mine] + k] << np.uint64(k * width)
        words[row[mine], column[mine]] = word | np.uint64(selector << 60)
    out = []
    for r in range(rows):
        own = words[r, : used[r]]
        escaped = grid[r][choice[r] == ESCAPE] if widest > 60 and (own >> np.uint64(60) == ESCAPE).any() else own[:0]
        out.append((np.concatenate([own, escaped]), int(used[r]), int(counts[r])))
    return out


def unpack(blocks: np.ndarray, n_words: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Values of neighbouring blocks: ``sizes`` words each, escapes included, of which ``n_words`` are packed."""
    begin = np.cumsum(sizes) - sizes
    block = np.repeat(np.arange(len(sizes)), n_words)
    first = np.cumsum(n_words) - n_words
    words = blocks[begin[block] + np.arange(len(block)) - first[block]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = _COUNTS[selectors]
    ends = np.cumsum(held)
    block_start = np.concatenate(([0], ends))[first]  # in values, the fill of last words included
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors).tolist():
        mine = selectors == selector
        start = (ends - held)[mine]
        if selector == ESCAPE:
            out[start] = blocks[(begin + n_words)[block[mine]] + (words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        n, width = MODES[selector]
        for k in range(n):
            out[start + k] = words[mine] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    keep = np.repeat(block_start - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    return out[keep]
