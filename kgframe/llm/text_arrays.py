"""Whole Arrow text columns as NumPy arrays: word positions and 64-bit word hashes.

Jobs that look at every word of a corpus would spend their time in a Python
loop over words.  These helpers work on the bytes of an Arrow column instead:
one pass finds all words, and prefix sums of a polynomial give the hash of each
word without touching it again.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from kgframe.session import ensure_workers_import

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SLAB = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]

_powers: dict[int, np.ndarray] = {}


def prepare_workers(spark: SparkSession, batch_bytes: str = "4m") -> None:
    """Let Python workers import this package, and send them little text at a time.

    Spark's limit of 10,000 rows a batch is made for short rows; of documents it is tens of megabytes,
    held by the executor and its worker alike.  A session that has a limit of its own keeps it.
    """
    ensure_workers_import(spark)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, batch_bytes)


class Words(NamedTuple):
    """Words of a text column in order: ``hashes``, byte ``starts`` and ``ends``, and ``counts`` per text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def text_parts(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts that hold at most ``most_bytes`` of text, or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield first, last - first
        first = last


def bounded(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts with little text each, as the memory that work on texts takes follows their length."""
    for batch in batches:
        for first, rows in text_parts(batch.column(column)):
            yield batch.slice(first, rows)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_SLAB, 1 << int(n).bit_length())
    if size not in _powers:
        if len(_powers) > 1:
            _powers.clear()
        tables = np.ones((2, size), dtype=np.uint64)
        tables[0, 1:], tables[1, 1:] = _U(_BASE), _U(_BASE_INVERSE)
        _powers[size] = np.multiply.accumulate(tables, axis=1)
    return _powers[size][0], _powers[size][1]


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans ``starts[i]:ends[i]``, which are ascending and do not overlap.

    ``lower`` takes A to Z as a to z.  Equal spans have equal hashes wherever they stand.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    codes = _LOWER_CODES if lower else _CODES
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _SLAB, side="right")))
        piece = raw[low:int(ends[j - 1])]
        powers, inverse = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(codes[piece] * powers[:len(piece)], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def find_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and how many words each text has."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    np.logical_not(_SPACE[raw], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = inside[edges]  # a text that starts with a word, whatever ends the text before it
    starts = np.flatnonzero(begins)
    stops = inside[:-1].copy()
    stops &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(stops) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hashed_words(column: pa.Array, lower: bool = False) -> Words:
    """All words of a text column with their hashes."""
    raw, offsets = text_bytes(column)
    starts, ends, counts = find_words(raw, offsets)
    return Words(hash_spans(raw, starts, ends, lower), starts, ends, counts)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after the other."""
    if not len(lengths):
        return np.zeros(0, dtype=np.int64)
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))
