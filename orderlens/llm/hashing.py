"""Vectorised hashes of byte ranges and words, for use inside Spark tasks.

A byte range's hash is a polynomial in an odd base modulo 2**64 over random byte
values. Prefix sums give the hash of any range from two lookups, so hashing all
windows of a text costs a few passes over an array, whatever the window length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = _inverse = np.ones(1, np.uint64)

#: Bytes that separate words: ASCII control characters, blanks and punctuation.
#: Capitals become small letters; bytes above 127 belong to words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        back[0] = 1
        _powers, _inverse = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverse


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits, so that any of them can order or bucket the hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def value_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums over ``values`` (uint64) for ``spans``."""
    powers, _ = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def prefix(data: np.ndarray) -> np.ndarray:
    """Prefix sums over ``data`` (uint8) for ``spans``."""
    return value_sums(_VALUES[data])


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges from ``starts`` to ``ends`` (exclusive)."""
    _, inverse = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of UTF-8 ``text``, case and punctuation set aside."""
    data = np.frombuffer(text.translate(WORD_BYTES), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return spans(prefix(data), starts, ends), starts, ends


def written_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of UTF-8 ``text`` as it is written, punctuation included.

    Words stand between ASCII white space or control characters. Chinese and
    Japanese don't part words, so each of their characters begins one.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data > 32
    stops = np.flatnonzero(inside[:-1] & ~inside[1:])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | ((data >= 0xE3) & (data <= 0xE9))))
    ends = np.minimum(stops[np.searchsorted(stops, starts, "right")], np.append(starts[1:], len(data))[: len(starts)])
    return spans(prefix(data), starts, ends), starts


def shingles(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; none if there are fewer words."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + word_hashes[i : i + count]
    return mix(total)
