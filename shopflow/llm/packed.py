"""Simple-8b packing of unsigned integers in 64-bit words.

The top four bits of a word select how many integers its other 60 bits hold, and
how wide each is. Integers are packed in blocks of 1,024, and the word at which each
block starts is kept, so any range of blocks can be unpacked by itself and all blocks
are packed and unpacked side by side as arrays. An integer of more than 60 bits is an
escape: its word holds its place in a list of such integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
# How many integers a word holds, and the bits of each, by selector. 0 is the escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
WIDTHS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0], np.uint8)
STRIDE = BLOCK + int(COUNTS.max())  # a block's last word may reach beyond its end


@dataclass
class Packed:
    """``size`` integers as packed ``words``, the first word of each block (and the
    end of the last one) in ``starts``, and the integers of over 60 bits."""

    size: int
    words: np.ndarray
    starts: np.ndarray
    escapes: np.ndarray


def _longest_fits(grid: np.ndarray) -> np.ndarray:
    """For each place of each block, the selector that packs the most integers
    from there on. Places behind a block's end count as zeros."""
    widest = np.frexp(grid.astype(np.float64))[1].astype(np.uint8)  # bits of each integer
    fits = np.zeros(grid.shape, np.uint8)
    for selector in range(1, len(COUNTS)):
        # From the widest of the next few integers to that of a few more.
        more = COUNTS[selector] - COUNTS[selector - 1]
        if more:
            widest[:, :-more] = np.maximum(widest[:, :-more], widest[:, more:])
        fit = widest <= WIDTHS[selector]
        if not fit.any():
            break
        np.putmask(fits, fit, selector)
    return fits


def pack(values: np.ndarray) -> Packed:
    size = len(values)
    blocks = -(-size // BLOCK)
    grid = np.zeros((blocks, STRIDE), np.uint64)
    whole = size // BLOCK
    grid[:whole, :BLOCK] = values[: whole * BLOCK].reshape(whole, BLOCK)
    grid[whole:, : size - whole * BLOCK] = values[whole * BLOCK :]
    fits = _longest_fits(grid)
    ends = np.full(blocks, BLOCK)
    ends[whole:] = size - whole * BLOCK
    first = np.zeros(grid.shape, bool)  # places where a word begins
    place, end = np.arange(blocks) * STRIDE, np.arange(blocks) * STRIDE + ends
    while len(place):  # one word of every block that has integers left
        first.ravel()[place] = True
        place = place + COUNTS[fits.ravel()[place]]
        left = place < end
        place, end = place[left], end[left]
    at = np.flatnonzero(first)
    selectors, grid = fits.ravel()[at], grid.ravel()
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == 0:
            escapes = grid[at[rows]]
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        place = at[rows]
        payload = grid[place]
        for i in range(1, COUNTS[selector] if WIDTHS[selector] else 0):
            payload |= grid[place + i] << np.uint64(i * int(WIDTHS[selector]))
        words[rows] |= payload
    if not (selectors == 0).any():
        escapes = np.empty(0, np.uint64)
    return Packed(size, words, np.append(0, np.cumsum(first.sum(axis=1))), escapes)


def unpack(packed: Packed, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The integers of all blocks, or of those from ``first_block`` up to, not
    including, ``last_block``."""
    starts = packed.starts[first_block : None if last_block is None else last_block + 1].astype(np.int64)
    blocks = len(starts) - 1
    if blocks < 1:
        return np.empty(0, np.uint64)
    words = packed.words[starts[0] : starts[-1]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.append(0, np.cumsum(COUNTS[selectors]))  # integers before each word
    starts = starts - starts[0]
    lengths = np.diff(starts)
    at = before[:-1] + np.repeat(np.arange(blocks) * STRIDE - before[starts[:-1]], lengths)
    grid = np.zeros(blocks * STRIDE, np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        payload = words[rows] & np.uint64((1 << 60) - 1)
        if selector == 0:
            grid[at[rows]] = packed.escapes[payload.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for i in range(COUNTS[selector] if mask else 0):
            grid[at[rows] + i] = payload >> np.uint64(i * int(WIDTHS[selector])) & mask
    return grid.reshape(blocks, STRIDE)[:, :BLOCK].ravel()[: packed.size - first_block * BLOCK]
