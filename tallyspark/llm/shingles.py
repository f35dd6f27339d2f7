"""Word shingles of whole texts, hashed column-wise with numpy inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z count as a-z.  A shingle is five
consecutive words; a text with fewer words has one shingle, its whole sequence.
Shingles are 64-bit polynomial hashes over the bytes of their words, so spacing
does not matter but word boundaries do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5

# Texts hashed in one go hold about this many bytes; a longer text goes alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string array; a null text counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return starts, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def chunks(starts: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together, or one text."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def _chunk_shingles(starts: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text of one chunk."""
    origin, rows = int(starts[0]), len(starts) - 1
    raw = data[origin : int(starts[-1])]
    edges = starts - origin
    letters = np.flatnonzero(~_SPACE[raw])
    if not len(letters):
        return [np.zeros(0, np.uint64)] * rows
    text_of = np.searchsorted(edges, letters, side="right") - 1
    opens = np.empty(len(letters), dtype=bool)
    opens[0] = True
    opens[1:] = (np.diff(letters) > 1) | (np.diff(text_of) > 0)
    # A word start takes one more place, so "ab c" and "a bc" differ.
    place = np.arange(len(letters)) + np.cumsum(opens)
    size = int(place[-1]) + 1
    total = np.cumsum(_VALUES[raw[letters]] * _power_table(_BASE, size)[place], dtype=np.uint64)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(letters)) - 1
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    shift = _power_table(_BASE_INVERSE, size)[place[first]]
    word_edges = np.searchsorted(text_of[first], np.arange(rows + 1))
    sets = []
    for begin, end in zip(word_edges[:-1].tolist(), word_edges[1:].tolist()):
        if begin == end:
            sets.append(np.zeros(0, np.uint64))
            continue
        span = min(WORDS_PER_SHINGLE, end - begin) - 1
        stop = end - span
        hashes = (total[last[begin + span : end]] - before[begin:stop]) * shift[begin:stop]
        sets.append(np.unique(mix(hashes)))
    return sets


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, shingle sets of the rows from there) chunk by chunk."""
    starts, data = text_buffers(texts)
    for begin, end in chunks(starts):
        yield begin, _chunk_shingles(starts[begin : end + 1], data)
