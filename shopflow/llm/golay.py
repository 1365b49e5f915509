"""The binary Golay code of 23 bits, as a way to give near bit strings a
common key.

Every 23-bit word lies within three bits of exactly one of the 4,096 code
words. Adding a parity bit makes words either close (two bits or less) to one
code word or equally far (four bits) from six. Two words that differ in at most
two bits always share one of these nearest code words.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the code.
GENERATOR = 0b110001110101
LENGTH, CHECK_BITS = 23, 11


def _remainders() -> list[int]:
    """x^i modulo the generator, for each bit i."""
    out, r = [], 1
    for _ in range(LENGTH):
        out.append(r)
        r <<= 1
        if r >> CHECK_BITS:
            r ^= GENERATOR
    return out


REMAINDERS = _remainders()


def _syndrome(words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words), np.int64)
    for i, r in enumerate(REMAINDERS):
        out ^= ((words >> i) & 1) * r
    return out


def _errors() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the flips that lead to the nearest code word, and those to
    all nearest code words with the parity bit counted (-1: none)."""
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    all_nearest = np.full((1 << CHECK_BITS, 6), -1, np.int64)
    filled = np.zeros(1 << CHECK_BITS, int)
    for weight in range(5):
        flips = np.array([sum(1 << i for i in c) for c in combinations(range(LENGTH), weight)])
        for s, e in zip(_syndrome(flips), flips, strict=True):
            if weight < 4:
                nearest[s] = e
            all_nearest[s, filled[s]] = e
            filled[s] += 1
    return nearest, all_nearest


NEAREST, ALL_NEAREST = _errors()


def nearest_index(words: np.ndarray) -> np.ndarray:
    """The number of the one code word within three bits of each word."""
    return (words ^ NEAREST[_syndrome(words)]) >> CHECK_BITS


def nearest_indices(words: np.ndarray) -> np.ndarray:
    """The numbers of each word's nearest code words, one row of six for each
    word; -1 where there are fewer."""
    flips = ALL_NEAREST[_syndrome(words)]
    return np.where(flips < 0, -1, (words[:, None] ^ flips) >> CHECK_BITS)
