"""Sets of word shingles as 64-bit hashes, computed on whole Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
# One random odd multiplier per byte value and per word position of a shingle.
_RANDOM = np.random.Generator(np.random.PCG64(20240304))
_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES = np.where(_SPACE, np.uint64(0), _VALUES[_LOWER])
_STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each, so working memory does not grow with a batch."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield start, min(end, len(texts))
        start = min(end, len(texts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (ASCII letters in lower case, split at ASCII white space), and the
    number of words before each text, with the total at the end."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    bounds = ends - ends[0]
    space = _SPACE[data]
    first = np.ones(len(data), bool)
    first[1:] = space[:-1]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    first &= ~space
    starts = np.flatnonzero(first)
    counts = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    word = np.cumsum(first) - 1
    inside = np.arange(len(data)) - starts[word]
    inside[:starts[0]] = 0
    powers = np.ones(int(inside.max()) + 1, np.uint64)
    powers[1:] = _STEP
    values = _VALUES[data] * np.cumprod(powers, dtype=np.uint64)[inside]
    return mix(np.add.reduceat(values, starts)), counts


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles.

    A text with fewer words is one shingle of them all; one without words has none.
    """
    words, counts = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        rolled = mix(rolled + words[i:i + len(rolled)])
    out = []
    for a, b in zip(counts, counts[1:], strict=False):
        if b - a >= n:
            out.append(np.unique(rolled[a:b - n + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                whole = mix(whole + w)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out
