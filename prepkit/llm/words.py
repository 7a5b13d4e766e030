"""Word fingerprints of whole texts, one Arrow batch at a time.

The text operators compare word sequences, not single words, so each word is reduced to a
64-bit fingerprint: a polynomial over its bytes, summed for all words of a batch with a few numpy
passes over the batch's own buffer. No Python object is made per word, and temporary memory is
bounded by ``BLOCK`` bytes of text, however long a single text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# What separates words: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
# Bytes of text hashed at a time.
BLOCK = 1 << 17

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers never vanish modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(fold_case: bool = False, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """The value each byte adds to a word's fingerprint; zero for the bytes that separate words.

    With ``fold_case``, A-Z count as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its texts in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and for each text the index of its first word (n + 1 values)."""
    inside = (codes != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]  # texts lie end to end, so a text's first byte may start a word too
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts in order, and each text's first word (n + 1 values)."""
    data, offsets = text_bytes(texts)
    starts, first = word_starts(data, offsets, codes)
    out = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    powers = np.ones(1, np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK)))
        lengths = ends[i:j] - starts[i:j]
        if lengths.max() > len(powers):
            powers = np.full(int(lengths.max()), _BASE, np.uint64)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
        block = starts[i:j] - starts[i]
        within = np.arange(ends[j - 1] - starts[i]) - np.repeat(block, lengths)
        out[i:j] = np.add.reduceat(codes[data[starts[i] : ends[j - 1]]] * powers[within], block)
        i = j
    return mix(out), first


def stem_hashes(texts: pa.Array, codes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the first ``size`` bytes of every word (of all of it, if it is shorter)."""
    data, offsets = text_bytes(texts)
    starts, first = word_starts(data, offsets, codes)
    stop = np.repeat(offsets[1:], np.diff(first))
    total = np.zeros(len(starts), np.uint64)
    inside = np.ones(len(starts), bool)
    for k in range(size):
        inside &= starts + k < stop
        code = np.where(inside, codes[data[np.minimum(starts + k, len(data) - 1)]], 0)
        inside &= code != 0
        total = mix(total + code) if k else code
    return mix(total + np.uint64(size))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every ``size`` consecutive words; those across a text's end are the caller's to skip."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * _BASE % (1 << 64)
        total += words[k : k + n] * np.uint64(factor)
    return mix(total)
