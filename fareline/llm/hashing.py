"""64-bit hashes of words, word runs and byte windows, vectorised over one text.

A text's bytes get polynomial prefix sums modulo 2**64, from which the hash of
any stretch follows by one subtraction and one product. Work goes chunk by
chunk, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240229)
#: One random 64-bit value per byte; and the same with A-Z read as a-z.
BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS = [np.ones(1, dtype=np.uint64)] * 2


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` or more powers of the base and of its inverse."""
    if len(_POWERS[0]) < n:
        for i, factor in enumerate((BASE, pow(BASE, -1, 2**64))):
            run = np.full(max(1 << 18, 1 << (n - 1).bit_length()), factor, dtype=np.uint64)
            run[0] = 1
            _POWERS[i] = np.cumprod(run, dtype=np.uint64)
    return _POWERS


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``stretch_hashes`` reads the hash of any stretch."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], dtype=np.uint64, out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)``; equal bytes hash equally anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(data: bytes, values: np.ndarray = LOWER_VALUE, between: np.ndarray = IS_SPACE) -> np.ndarray:
    """One hash per word of UTF-8 ``data``, split at ASCII white space or the bytes marked in ``between``.

    A-Z count as lower case, unless ``values`` tells them apart.
    """
    found, at = [], 0
    raw = np.frombuffer(data, dtype=np.uint8)
    while at < len(raw):
        part = raw[at : at + CHUNK]
        if at + CHUNK < len(raw):
            spaces = np.flatnonzero(between[part])
            # A word longer than a chunk is read whole.
            size = spaces[-1] + 1 if len(spaces) else next(
                (i for i in range(at + CHUNK, len(raw)) if between[raw[i]]), len(raw)
            ) - at
            part = raw[at : at + size]
        inside = np.zeros(len(part) + 2, dtype=np.int8)
        inside[1:-1] = ~between[part]
        edges = np.flatnonzero(np.diff(inside))
        if len(edges):
            found.append(stretch_hashes(prefix_sums(values[part]), edges[::2], edges[1::2]))
        at += len(part)
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def word_starts(data: bytes) -> np.ndarray:
    """The first byte of each word of ``data``."""
    spaces = IS_SPACE[np.frombuffer(data, dtype=np.uint8)]
    return np.flatnonzero(~spaces & np.append(True, spaces[:-1])) if len(spaces) else np.empty(0, dtype=np.int64)


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words."""
    size = max(len(words) - n + 1, 0)
    total = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total + words[i : size + i])
    return total


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; numpy's own way hashes them first, which is slower here."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(data: bytes, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of runs of ``width`` words.

    A text with fewer words gives its whole word sequence as the one member; a
    text without words gives none.
    """
    words = word_hashes(data)
    return _distinct(_runs(words, min(width, len(words)))) if len(words) else words


def shingle_sets(texts: Iterable[bytes], width: int = 5) -> Iterator[list[np.ndarray]]:
    """The ``shingle_set`` of each text, in portions of bounded size.

    Short texts are joined and hashed together, which saves most of the calls.
    """
    for some in _portions(texts):
        if len(some) == 1:
            yield [shingle_set(some[0], width)]
            continue
        joined = np.frombuffer(b" ".join(some), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(~IS_SPACE[joined], prepend=False, append=False))
        words = stretch_hashes(prefix_sums(LOWER_VALUE[joined]), edges[::2], edges[1::2])
        runs = _runs(words, width)
        ends = np.searchsorted(edges[::2], np.cumsum([len(text) + 1 for text in some])).tolist()
        yield [
            _distinct(runs[a : b - width + 1] if b - a >= width else _runs(words[a:b], b - a) if b > a else words[:0])
            for a, b in zip([0, *ends], ends, strict=False)
        ]


def _portions(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of at most 500 and, unless one alone is longer, of about 256 KB."""
    some, size = [], 0
    for text in texts:
        if some and (len(some) == 500 or size + len(text) > CHUNK // 4):
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text) + 1
    if some:
        yield some
