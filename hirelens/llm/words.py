"""Vectorised hashing of the words of many texts at once, straight from Arrow's UTF-8 buffers.

A word is a run of characters other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``); ASCII letters count without case. Hashes have 64
bits, so two different words or word runs are taken for one with a chance of
about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20  # text hashed at a time: arrays stay near the CPU's cache, whatever the batch size

_random = np.random.default_rng(20_240_601)
_BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[list(SPACES)] = 0
_IS_WORD = _BYTE_VALUES != 0
_BASE = 0x9E3779B97F4A7C15
_STEPS = [np.uint64(int(x) | 1) for x in _random.integers(1, 2**64, 64, dtype=np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` of text each; a longer text stands alone."""
    sizes = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(sizes, sizes[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts).

    ``texts`` is an Arrow string array; null counts as empty.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, first)
    offsets = offsets - first
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < size]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lengths = np.diff(starts, append=size)
    places = np.arange(starts[0], size) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = np.add.reduceat(_BYTE_VALUES[data[starts[0]:]] * powers[places], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the position of its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count] * _STEPS[0]
    for place in range(1, length):
        total = total + words[place:place + count] * _STEPS[place]
    return mix(total)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of one text's word runs; a shorter text is one run, an empty text none."""
    if 0 < len(words) < length:
        return run_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(run_hashes(words, length))
