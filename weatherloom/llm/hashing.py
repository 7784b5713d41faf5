"""Rabin-Karp hashes of words and word windows for many texts at once.

All arithmetic is on unsigned 64-bit integers and wraps around.  The same
words give the same hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240131)).integers(1, 2**63, 256, dtype=np.uint64)
IS_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
BLOCK_BYTES = 1 << 19


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread hashes over all 64 bits; another salt gives independent values."""
    mixed = values + np.uint64(salt * 0xD1342543DE82EF95 % 2**64)
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(32)
    return mixed


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** 0`` up to at least ``base ** (size - 1)``."""
    return _powers(base, max(1 << (size - 1).bit_length(), 2 * BLOCK_BYTES))


def blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in order, in lists of about half a megabyte, so that arrays stay small."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    blank = IS_BLANK[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    weighted = BYTE_VALUES[data]
    weighted *= powers(BASE, len(data))[: len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hashes, counts


def window_hashes(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """The hash of every run of ``size`` hashes; windows may span texts."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    terms = mix(hashes, salt) * powers(BASE, len(hashes))[: len(hashes)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    n_windows = len(hashes) - size + 1
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, len(hashes))[:n_windows], salt)
