"""Vectorised word splitting and hashing over Arrow string columns.

The operators of this package compare documents word by word. This module
finds the words of a whole batch of texts with array operations, gives each
word a 64-bit hash, and hashes runs of consecutive words. Nothing here keeps
state between batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 22

_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_RUN_BASE = np.uint64(0xD6E8FEB86659FD93)


def byte_class(chars: Iterable[int]) -> np.ndarray:
    """Lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


#: Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
BETWEEN_SPACES = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Words of letters and digits; every byte outside ASCII counts as a letter.
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """The words of a batch of texts, in order; ``row`` is the text each belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    bounds: np.ndarray  #: words of text i are bounds[i]:bounds[i + 1]

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= _MULTIPLIERS[1]
    x ^= x >> np.uint64(27)
    x *= _MULTIPLIERS[2]
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets between them; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        _, at = text_buffer(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def split_words(column: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES, lower: bool = False) -> Words:
    """Find the maximal runs of ``word_bytes`` in each text; ``lower`` folds A-Z first."""
    data, at = text_buffer(column)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = at[(at > 0) & (at < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    return Words(data, start, end, row, bounds)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), shape=(len(data) + 1,), strides=(1,))
    left = (end - start).astype(np.int64)
    out = mix(left.astype(np.uint64) * _MULTIPLIERS[0] + np.uint64(1))
    masks = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
    at, todo = start, None
    while len(at):
        value = eights[at] & masks[np.minimum(left, 8)]
        if todo is None:
            out = mix(out ^ value)
            todo = np.flatnonzero(left > 8)
            at, left = at[todo] + 8, left[todo] - 8
        else:
            out[todo] = mix((out[todo] * _MULTIPLIERS[0]) ^ value)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes; entry i starts at word i."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, length):
        out *= _RUN_BASE
        out += words[k : k + count]
    return mix(out)


def run_starts(words: Words, length: int) -> np.ndarray:
    """True for each word at which a run of ``length`` words of one text starts."""
    count = max(0, len(words.row) - length + 1)
    return words.row[:count] == words.row[length - 1 :][:count]


def cover(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """True for each of ``total`` words inside a run that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=total + 1)[: total + 1].astype(np.int64)
    steps -= np.bincount(starts + lengths, minlength=total + 1)[: total + 1]
    return np.cumsum(steps[:total]) > 0


def list_column(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into one list per row, ``counts[i]`` values long."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with the given columns set in place, or added at the end."""
    names, arrays = list(batch.schema.names), list(batch.columns)
    for name, column in columns.items():
        if name in names:
            arrays[names.index(name)] = column
        else:
            names.append(name)
            arrays.append(column)
    return pa.RecordBatch.from_arrays(arrays, names)
