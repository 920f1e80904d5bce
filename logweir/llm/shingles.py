"""Hashed word shingles and their HyperMinHash registers."""

from __future__ import annotations

import numpy as np

WORDS = 5
BANDS, ROWS = 32, 7
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = _random.integers(0, 2**64, WORDS, dtype=np.uint64) | np.uint64(1)
_SCALE = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_IN_BAND = _random.integers(0, 2**64, ROWS, dtype=np.uint64) | np.uint64(1)
_OF_BAND = _random.integers(0, 2**64, BANDS, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16)


def _hashes_in(data: bytes, breaks: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from differences of one running sum."""
    letters = np.frombuffer(data, np.uint8)
    if not len(letters):
        return np.zeros(0, np.uint64)
    edges = np.diff(np.concatenate([[True], breaks[letters], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    size = len(letters)
    powers, inverses = ((_POWERS, _INVERSES) if size <= len(_POWERS)
                        else (_powers(_BASE, size), _powers(_BASE_INVERSE, size)))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[letters] * powers[:size], out=total[1:])
    return _mixed((total[ends] - total[starts]) * inverses[starts])


def word_hashes(data: bytes, breaks: np.ndarray = _SPACE) -> np.ndarray:
    """A hash of each word in ``data``; ``breaks`` tells for each byte if it separates words."""
    parts, at = [], 0
    while at < len(data):  # long texts are hashed in slices that end between words
        end = at + SLICE_BYTES
        while end < len(data) and not breaks[data[end]]:
            end += 1
        parts.append(_hashes_in(data[at:end], breaks))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int = WORDS) -> np.ndarray:
    """A hash of every ``width`` consecutive words, given the hashes of the words."""
    found = np.full(max(len(words) - width + 1, 0), width, np.uint64)
    for i in range(width):
        found += words[i:i + len(found)] * _PLACE[i]
    return _mixed(found)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a whole text.

    A-Z is lower-cased, and words are separated by ASCII white space.  A text of
    fewer words has one shingle, all of it; one without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    return np.unique(shingle_hashes(words, min(WORDS, len(words)))) if len(words) else words


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers: leading zeros and mantissa of each smallest hash.

    Every register has a hash function of its own rather than a share of the
    shingles, so that sets of a few shingles fill all registers too.
    """
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        hashed = short[at:at + 512, None] * _SCALE + _SHIFT
        np.minimum(least, hashed.min(axis=0), out=least)
    fraction, bits = np.frexp(least.astype(np.float64))
    mantissa = np.maximum((2 * fraction - 1) * 2**MANTISSA_BITS, 0)
    return ((32 - bits) << MANTISSA_BITS | mantissa.astype(np.int64)).astype(np.uint16)


def bands_of(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    rows = registers.reshape(BANDS, ROWS).astype(np.uint64)
    return _mixed((rows * _IN_BAND).sum(axis=1, dtype=np.uint64) + _OF_BAND).view(np.int64)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every row of ``left`` with every row of ``right``.

    Registers of unrelated sets that have the same leading zeros agree in the
    mantissa once in 2**MANTISSA_BITS; that many matches are taken off.
    """
    same = np.zeros((len(left), len(right)), np.int32)
    level = np.zeros_like(same)
    for k in range(left.shape[1]):
        a, b = left[:, k, None], right[None, :, k]
        same += a == b
        level += a >> MANTISSA_BITS == b >> MANTISSA_BITS
    return (same - (level - same) / (2**MANTISSA_BITS - 1)) / left.shape[1]
