"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased first. Each word becomes a 64-bit
hash, each run of ``width`` consecutive words another. Nothing is built per word
in Python; memory is some tens of bytes for each byte of the texts in hand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20_240_501)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_BASE, i, 1 << 64) for i in range(4096)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, after which every bit depends on every bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[bounds[i]:bounds[i + 1]]``, and each text's first word."""
    inside = ~_IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = inside[edges]  # a word never runs on into the next text
    first = np.flatnonzero(starts)
    text_first = np.searchsorted(first, bounds)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), text_first
    since = np.append(0, first)  # what stands before the first word is no part of any
    place = np.arange(len(data)) - np.repeat(since, np.diff(np.append(since, len(data))))
    values = _BYTE_VALUES[data] * _POWERS[place & 4095]
    if place.max() > 4095:
        values *= mix((place >> 12).astype(np.uint64)) | np.uint64(1)
    values[~inside] = 0
    return mix(np.add.reduceat(values, first)), text_first


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and their bounds.

    A text with fewer than ``width`` words has its whole word sequence as its one
    shingle; one without words, or NULL, has none.
    """
    words, first = word_hashes(*text_bytes(texts))
    return _distinct(*_shingles(words, first, width), len(texts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, end to end, and their bounds; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text, and the number of the text it stands in."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][text] - np.arange(len(words))  # words from here to the end of the text
    is_start = (left >= width) | ((counts[text] < width) & (left == counts[text]))
    at = np.flatnonzero(is_start)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        there = left[at] > k
        step = np.where(there, words[np.minimum(at + k, max(len(words) - 1, 0))], np.uint64(k + 1)) if len(words) else out
        out = mix(out * np.uint64(_BASE) + step)
    return out, text[at]


def _distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, end to end, and their bounds."""
    bounds = np.searchsorted(text, np.arange(texts + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.append(0, np.cumsum(fresh))[bounds]
