"""Vectorised word and shingle hashes of whole Arrow text columns.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z count
as a-z.  A word's hash is a polynomial over its bytes, computed for all words
of a column at once with numpy, so no Python object is made per word.  Equal
words have equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)  # 3 modulo 8, so short words keep nearly all 64 bits
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLANKS = np.zeros(256, bool)
_BLANKS[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    values[65:91] = values[97:123]
    values[_BLANKS] = 0
    return values


_VALUES = _byte_values()


def slices(batch: pa.RecordBatch, text: int = 1, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each, and
    give each run with its texts (null as empty).  A longer text stands alone."""
    texts = pc.fill_null(batch.column(text), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    tables = np.full((2, n), _BASE)
    tables[1] = _BASE_INVERSE
    tables[:, 0] = 1
    return tuple(np.multiply.accumulate(tables, axis=1))


def word_hashes(texts: pa.Array, chunk: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word
    (one entry more than texts, so entry i + 1 ends text i)."""
    data, bounds = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    blank = _BLANKS[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = ~blank[firsts]  # a word never runs over from the text before
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # each chunk ends where a word begins, so that none is cut
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + chunk)))
        high = starts[to] if to < len(starts) else len(data)
        powers, inverse = _powers(1 << max(17, int(high - low).bit_length()))
        own = starts[at:to] - low
        hashes[at:to] = np.add.reduceat(_VALUES[data[low:high]] * powers[: high - low], own) * inverse[own]
        at = to
    return mix(hashes), np.searchsorted(starts, bounds)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; positions of the last n - 1 words have none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = (total + words[k : len(words) - n + 1 + k]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(total)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its n-word shingles.  A text
    of fewer words has its whole word sequence as its one shingle; a text
    without words has none."""
    words, first = word_hashes(texts)
    grams = ngram_hashes(words, n)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= n:
            own = np.sort(grams[low : high - n + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif high > low:
            yield ngram_hashes(words[low:high], high - low) + np.uint64(high - low)
        else:
            yield np.zeros(0, np.uint64)
