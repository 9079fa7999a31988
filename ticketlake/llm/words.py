"""Words of whole texts as 64-bit hashes, computed column-wise.

The helpers work on an Arrow string column at a time, without a Python object
per word, so a task handles tens of millions of words in seconds.  Null texts
have no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_FACTOR = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20


class Words(NamedTuple):
    """``hashes`` of all words in reading order; the words of row ``r`` are
    ``hashes[first[r]:first[r + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def letter_table(separators: bytes) -> np.ndarray:
    """Byte to folded byte: A-Z in lower case, 0 for a separator."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    table[0] = 0 if 0 in separators else 255
    return table


#: Words are runs of anything but ASCII white space.
NON_SPACE = letter_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are runs of ASCII letters, ASCII digits and anything beyond ASCII.
ALPHANUMERIC = letter_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_tables: dict[str, np.ndarray] = {}


def power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, ``count`` of them at least; only tables of usual length are kept."""
    if count > _CHUNK:
        return _powers(_FACTOR, count), _powers(pow(_FACTOR, -1, _MASK + 1), count)
    if not _tables:
        _tables["power"], _tables["inverse"] = _powers(_FACTOR, _CHUNK), _powers(pow(_FACTOR, -1, _MASK + 1), _CHUNK)
    return _tables["power"], _tables["inverse"]


def returning_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over batches that returns freed memory to the system after its last batch.

    Python workers live on for later stages, and the C library keeps what large arrays leave behind.
    """
    def run(batches):
        yield from work(batches)
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return run


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows together, and each row's offset (one more than rows)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def text_parts(texts: pa.Array, part_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``part_bytes``; a longer text begins a slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // part_bytes
    cuts = [*np.flatnonzero(np.diff(ends, prepend=-1)), len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        yield texts.slice(low, high - low)


def chunks(data: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges that cover ``data`` in order, each ending after a separator or at the end."""
    low = 0
    while low < len(data):
        size = _CHUNK
        while True:
            high = min(low + size, len(data))
            gaps = np.flatnonzero(letters[data[low:high]] == 0) if high < len(data) else ()
            if high == len(data) or len(gaps):
                break
            size *= 2
        high = low + int(gaps[-1]) + 1 if len(gaps) else high
        yield low, high
        low = high


def words_of(texts: pa.Array | pa.ChunkedArray, letters: np.ndarray) -> Words:
    """Hash every word of ``texts``; ``letters`` says what a word is.

    A word's hash is a polynomial in its folded bytes.  Bytes are taken in
    chunks that end between words, so a very long text needs little memory
    beyond itself.
    """
    data, offsets = text_bytes(texts)
    values = np.where(letters == 0, np.uint64(0), BYTE_VALUES[letters])
    hashes, starts = [], []
    for low, high in chunks(data, letters):
        part = data[low:high]
        inside = letters[part] != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, low): np.searchsorted(offsets, high)] - low
        begins[rows] = inside[rows]
        at = np.flatnonzero(begins)
        if len(at):
            power, inverse = power_tables(len(part))
            with np.errstate(over="ignore"):
                terms = values[part]
                terms *= power[: len(part)]
                hashes.append(mix(np.add.reduceat(terms, at) * inverse[at]))
            starts.append(at + low)
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words (across rows too)."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            out = (out + hashes[i: i + count]) * np.uint64(_FACTOR)
            out ^= out >> np.uint64(29)
    return mix(out)
