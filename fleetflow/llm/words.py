"""Words of whole texts as arrays: splitting and hashing without a Python loop.

A batch of texts is cut into blocks of about a megabyte (a longer text is a
block of its own), and every step works on the block's UTF-8 bytes.  Separator
and letter rules that name only ASCII characters can be applied to the bytes
directly, since UTF-8 uses no ASCII byte inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Bytes that separate words: the space and the control characters tab to carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Bytes outside words made of ASCII digits, lower-case letters and non-ASCII characters.
MARKS = np.array([b < 0x30 or 0x39 < b < 0x61 or 0x7A < b < 0x80 for b in range(256)])
# Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of a block of texts: word ``k`` is ``data[starts[k]:ends[k]]``, and
    text ``i`` owns the words ``first[i]`` to ``first[i + 1]``."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text(self, k: int) -> str:
        return self.data[self.starts[k]:self.ends[k]].tobytes().decode("utf-8")


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of an odd base, modulo 2**64."""
    return _powers(int(base), max(12, int(n - 1).bit_length()))[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(row, next_row, data, offsets)`` for runs of rows; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        after = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        after = min(len(texts), max(after, row + 1))
        yield row, after, data[offsets[row]:offsets[after]], offsets[row:after + 1] - offsets[row]
        row = after


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """The words of a block: maximal runs of bytes that are not separators, within one text."""
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    closes[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial (Rabin-Karp) hashes of the slices ``values[start:end]``.

    One running sum serves all slices: the difference of two of its entries,
    divided by the power at the slice's start, depends on the slice alone.
    """
    n = len(values)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=running[1:])
    return mixed((running[ends] - running[starts]) * powers(INVERSE, n + 1)[starts])


def word_hashes(words: Words) -> np.ndarray:
    return sequence_hashes(words.data, words.starts, words.ends)


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words that start a window of ``width`` words inside their
    text, and the number of windows of each text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    before = np.cumsum(counts) - counts
    return np.repeat(first[:-1] - before, counts) + np.arange(counts.sum()), counts


def long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """64-bit arrays as an Arrow column of ``array<long>``."""
    ends = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def joined_words(words: Words, kept: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space, as UTF-8.

    A separator follows every word that has a successor in its text, so the
    result is the block with bytes masked out and those separators blanked.
    """
    data = words.data.copy()
    index = np.flatnonzero(kept)
    owner = np.searchsorted(words.first, index, "right")
    spaced = index[:-1][owner[:-1] == owner[1:]]
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.starts[index]] += 1
    edges[words.ends[index]] -= 1
    mask = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data[words.ends[spaced]] = 0x20
    mask[words.ends[spaced]] = True
    size = np.where(kept, words.ends - words.starts, 0)
    size[spaced] += 1
    ends = np.concatenate([[0], np.cumsum(size)])[words.first]
    out = data[mask].tobytes()
    return [out[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
