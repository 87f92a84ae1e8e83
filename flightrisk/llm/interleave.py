"""Merging Burrows-Wheeler transforms by interleave refinement.

The transform of a shard lists, for its suffixes in sorted order, the byte
before each. To merge shards it is enough to know how their sorted suffixes
interleave. That is found without comparing suffixes: knowing the interleave
by the first ``h`` bytes, one stable pass that deals all rows out by the byte
before them gives the interleave by the first ``h + 1`` bytes. Rows that no
pass has set apart share a prefix as long as passes have come, so the repeated
strings of a length come out as intervals.
"""

from __future__ import annotations

import numpy as np

#: Rows that are merged at a time if they can be; they stay in a processor's cache.
MERGE_BYTES = 1 << 15
SHARDS = 3
#: Bytes that fit in a machine word; the first interleave goes by so many.
_WORD = 8
#: Passes after which prefixes are numbered anew; a number and the bytes of so many passes fit in a word.
_RENUMBER = 4
#: Passes after which finished strings are put aside; prefixes have just been numbered then.
_CHECKS = (12, 16, 24, 36)


def _follow(step: np.ndarray, times: int) -> np.ndarray:
    """Where ``times`` steps lead from each place."""
    out = None
    while times:
        if times & 1:
            out = step if out is None else step[out]
        times >>= 1
        if times:
            step = step[step]
    return out


def _changes(values: np.ndarray) -> np.ndarray:
    """0, then how often the values have changed so far."""
    out = np.zeros(len(values), np.int64)
    np.cumsum(values[1:] != values[:-1], out=out[1:])
    return out


def _sorted_suffixes(key: np.ndarray, following: np.ndarray, length: int) -> np.ndarray:
    """Places in the order of the ``length`` symbols from each on; ``key`` holds the first ``_WORD`` of them."""
    known = _WORD
    while True:
        order = np.argsort(key)
        if known >= length:
            return order
        rank = np.empty(len(key), np.uint64)
        rank[order] = _changes(key[order])
        further = min(known, length - known)
        key = rank << np.uint64(32) | rank[_follow(following, further)]
        known += further


def repeated_strings(data: np.ndarray, lengths: np.ndarray, length: int, shards: int = SHARDS) -> np.ndarray:
    """A number for each place of the strings in ``data``: equal where the next ``length`` bytes are.

    ``lengths`` are those of the strings, which lie end to end. A place with
    fewer than ``length`` bytes left in its string has -1. The byte 255, which
    no UTF-8 text holds, may not occur, and ``length`` is at least 8.
    """
    if not len(data):
        return np.empty(0, np.int64)
    # Each string gets an end mark of 0 and is read in a circle.
    ends = np.cumsum(lengths + 1)
    symbols = np.zeros(len(data) + len(lengths), np.uint8)
    real = np.ones(len(symbols), bool)
    real[ends - 1] = False
    symbols[real] = data + 1
    following = np.arange(1, len(symbols) + 1)
    following[ends - 1] = ends - lengths - 1
    word, step, known = symbols.astype(np.uint64), following, 1
    while known < _WORD:
        word = word << np.uint64(8 * known) | word[step]
        step, known = step[step], known * 2
    # Shards are runs of whole strings of about the same size.
    targets = np.arange(1, shards) * len(symbols) // shards
    borders = np.unique(np.concatenate([[0], ends[np.searchsorted(ends, targets)], [len(symbols)]]))
    places = np.concatenate(
        [
            a + _sorted_suffixes(word[a:b], following[a:b] - a, length)
            for a, b in zip(borders[:-1], borders[1:], strict=True)
        ]
    )
    # For each row the byte before it, and the row that starts with that byte.
    before, number = np.empty(len(symbols), np.int64), np.empty(len(symbols), np.int64)
    before[following] = number[places] = np.arange(len(symbols))
    transform, previous = symbols[before[places]], number[before[places]]
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    whole = np.repeat(ends, lengths + 1) - 1 - np.arange(len(symbols)) >= length

    # ``row`` is the interleave: rows of all shards, each shard's in its own order. The shards are sorted
    # already, so by the first word they only need merging.
    row = np.argsort(word[places], kind="stable")
    prefix = _changes(word[places][row])
    out = np.full(len(symbols), -1)
    for known in range(_WORD, length):
        if known % _RENUMBER == 0:
            prefix = _changes(prefix)
        if known in _CHECKS:
            # A string that shares no prefix with others by now repeats nothing, and is done.
            place = places[row]
            shared = np.bincount(prefix)[prefix] > 1
            open_strings = np.zeros(len(lengths), bool)
            open_strings[owner[place[shared & whole[place]]]] = True
            out[place] = len(symbols) + place
            left = open_strings[owner[places]]
            kept, number = left[row], np.cumsum(left) - 1
            row, prefix = number[row[kept]], prefix[kept]
            places, transform, previous = places[left], transform[left], number[previous[left]]
        symbol = transform[row]
        dealt = np.argsort(symbol, kind="stable")
        row, prefix = previous[row[dealt]], (prefix << 8 | symbol)[dealt]
    out[places[row]] = _changes(prefix)
    out[~whole] = -1
    return out[real]
