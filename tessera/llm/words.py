"""Hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Texts are hashed in blocks of about so many bytes, cut at a space.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(12, (n - 1).bit_length())

        def series(x: int) -> np.ndarray:
            factors = np.full(size, x, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        _powers = series(_BASE), series(pow(_BASE, -1, 1 << 64))
    return _powers


def byte_values(separators: bytes) -> np.ndarray:
    """A random value for each byte, the same for A-Z as for a-z, and 0 for separators."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed_words(data: bytes, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a text in UTF-8, and the byte at which it starts.

    ``values`` must take a space as separator.
    """
    at, found, begins = 0, [], []
    while at < len(data):
        cut = data.find(b" ", at + BLOCK_BYTES)
        end = len(data) if cut < 0 else cut
        v = values[np.frombuffer(data, np.uint8, end - at, at)]
        inside = v != 0
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if inside[0]:
            starts = np.concatenate(([0], starts))
        if len(starts):
            power, inverse = powers(len(v))
            found.append(np.add.reduceat(v * power[: len(v)], starts) * inverse[starts])
            begins.append(starts + at)
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mixed(np.concatenate(found)), np.concatenate(begins)


def word_hashes(text: str, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, in order."""
    return hashed_words(text.encode(), values)[0]
