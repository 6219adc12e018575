"""Words and word windows of Arrow text columns as arrays of 64-bit hashes.

Splitting and hashing run in numpy over the bytes of many texts at once, so no
Python code runs per word.  Equal words and equal windows have equal hashes in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of one slice of texts; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
#: Words are runs of anything but the ASCII white space characters.
UNSPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 0x80 for b in _BYTES])

_LOW = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_HASHED_BYTES = 64


class Words(NamedTuple):
    """The words of some texts; ``first`` has the index of each text's first word, and the total."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have few bytes together; nulls become empty texts."""
    at = batch.schema.get_field_index(column)
    texts = batch.column(at).fill_null("")
    batch = batch.set_column(at, column, texts)
    ends = _offsets(texts)[1:]
    low = 0
    while low < len(batch):
        begin = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        yield batch.slice(low, high - low)
        low = high


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    found = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]
    return found.astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, one after another, and where each begins."""
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _ODD
    values ^= values >> _HALF
    return values


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the maximal runs of bytes that ``inside`` marks, none of them across two texts."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    within = inside[data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, within[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, within[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(within & ~before), np.flatnonzero(within & ~after) + 1


def words_of(texts: pa.Array, inside: np.ndarray) -> Words:
    """The words of texts without nulls: maximal runs of the bytes that ``inside`` marks."""
    data, offsets = text_bytes(texts)
    start, end = word_spans(data, offsets, inside)
    return Words(_hashes(data, start, end), np.searchsorted(start, offsets), start, end, data)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = end - start
    found = left.astype(np.uint64) * _STEP
    found = _mixed(found ^ (eight[start] & _LOW[np.minimum(left, 8)]))
    live = np.flatnonzero((left > 8) & (left <= _HASHED_BYTES))
    at, left = start[live] + 8, left[live] - 8
    while len(live):
        found[live] = _mixed(found[live] ^ (eight[at] & _LOW[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for k in np.flatnonzero(end - start > _HASHED_BYTES):
        digest = blake2b(data[start[k]:end[k]].tobytes(), digest_size=8).digest()
        found[k] = int.from_bytes(digest, "little")
    return found


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` hashes, joined from runs of 1, 2, 4, ... of them."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    level, size, done, found = hashes, 1, 0, None
    while done < width:
        if width & size:
            part = level[done:done + n]
            found = part if found is None else _mixed(found * _STEP + part)
            done += size
        if done < width:
            level = _mixed(level[:-size] * _STEP + level[size:])
            size *= 2
    return found


def within_one_text(words: Words, width: int) -> np.ndarray:
    """Marks the windows of ``width`` words that lie in a single text."""
    owner = words.owner()
    return owner[:len(owner) - width + 1] == owner[width - 1:] if len(owner) >= width else np.zeros(0, bool)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of each text, and where each text's begin.

    A text of fewer than ``width`` words has one shingle, all its words; a
    text without words has none.
    """
    counts = np.diff(words.first)
    found = windows(words.hashes, width)[within_one_text(words, width)]
    first = np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, 0))])
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [windows(words.hashes[words.first[k]:words.first[k + 1]], int(counts[k]))[0] for k in short]
        found = np.insert(found, first[short], np.array(whole, np.uint64))
        first = np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, counts > 0))])
    return found, first
