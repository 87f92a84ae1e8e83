"""Whole texts as flat byte arrays, for work that numpy does inside Spark tasks.

An Arrow string column already holds its texts end to end. ``text_blocks``
hands them out in blocks of bounded size without copying, and the other
functions find and hash words or character windows in a whole block at once.
Texts are UTF-8 bytes throughout; a null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``block_bytes``.

    ``offsets`` has one entry more than the run has rows and starts at 0. One
    text is never cut, so a longer text makes a block of its own.
    """
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any bits of the result can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:size]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads the hash of any span from it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans have equal hashes wherever they lie."""
    return mix((prefix[ends] - prefix[starts]) * _power_table(_INVERSE, len(prefix))[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all words; a text's end also ends its last word."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


#: Longer words get a cryptographic hash: ``span_hash`` is known to confuse some spans of 1,024 bytes or more.
LONG_WORD = 256


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    hashes = span_hash(prefix_hash(data), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
    return hashes


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    Words are compared with A-Z lowered. A text with fewer words has one
    shingle of all its words, a text without words has none.
    """
    lowered = LOWER[data]
    starts, ends, text = word_spans(lowered, offsets)
    words = word_hashes(lowered, starts, ends)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    shingles = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        shingles += words[k : k + len(shingles)] * factors[k]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            own = np.sort(shingles[a : b - size + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif b > a:
            whole = (words[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets
