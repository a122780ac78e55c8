"""Word shingles of many texts at once, as 64-bit hashes computed in numpy.

Letters A to Z are lower-cased and words are runs of anything but ASCII white
space.  A word's hash is a polynomial over its bytes, so all words of a batch
come out of a few array operations on the text buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18
"""Texts are hashed in slices of about this size; a longer text is a slice of its own."""

_rng = np.random.default_rng(20150101)
_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES[65:91] = _CODES[97:123]
_CODES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array without nulls into slices: first row, its bytes, the rows' offsets."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts in ``data``, in text order, and each text's first position.

    Repeated shingles are repeated.  A text of one to four words is one shingle.
    """
    n = len(offsets) - 1
    filled = ~_SPACE[data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = filled[at]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    up, down = (_UP, _DOWN) if len(data) <= SLICE_BYTES else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    words = mix(np.add.reduceat(_CODES[data] * up[: len(data)], starts) * down[starts])
    first_word = np.searchsorted(starts, offsets)
    counts = np.diff(first_word)
    k = SHINGLE_WORDS
    rolled = np.zeros(len(words), np.uint64)
    for j in range(min(k, len(words))):
        rolled[: len(words) - j] = rolled[: len(words) - j] * np.uint64(_BASE) + words[j:]
    per_text = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    take = np.arange(bounds[-1]) + np.repeat(first_word[:-1] - bounds[:-1], per_text)
    found = rolled[take]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        whole = 0
        for w in words[first_word[i] : first_word[i + 1]].tolist():
            whole = (whole * _BASE + w + 1) % (1 << 64)
        found[bounds[i]] = whole
    return mix(found), bounds
