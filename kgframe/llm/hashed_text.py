"""Bag-of-words features of texts, hashed into a fixed number of columns, and linear scores over them.

Features are words in lower case, how words end and whether a word repeats the
one before it.  A text's value for a feature is the logarithm of one plus its
count, so that one telling word weighs the same in a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.text_arrays import bounded, find_words, hash_spans, mix, prepare_workers, text_bytes, text_parts

BITS = 18
_REPEATS = 1


class Features(NamedTuple):
    """Sparse rows: text i has ``columns[bounds[i]:bounds[i + 1]]`` with ``values`` beside them."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    words: np.ndarray


def text_features(column: pa.Array) -> Features:
    """Features of every text of an Arrow column; a null or empty text has none."""
    raw, offsets = text_bytes(column)
    starts, ends, counts = find_words(raw, offsets)
    n, size = len(counts), np.uint64(1 << BITS)
    words = hash_spans(raw, starts, ends, lower=True)
    owner = np.repeat(np.arange(n, dtype=np.uint64), counts)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    last = raw[ends - 1].astype(np.uint64) << np.uint64(8) | raw[np.maximum(ends - 2, starts)]
    keys = np.concatenate([owner * size + words % size, owner * size + mix(last) % size,
                           owner[again] * size + np.uint64(_REPEATS)])
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    found = np.diff(first, append=len(keys))
    keys = keys[first]
    bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) * size)
    return Features(bounds, (keys % size).astype(np.int32), np.log1p(found).astype(np.float32), counts)


def judge_texts(texts: pa.Array, judge: Callable[[Features], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``judge`` makes of the features of every text, ``width`` values each, and the texts' numbers of words."""
    values, words = np.zeros((len(texts), width)), np.zeros(len(texts), dtype=np.int64)
    for first, rows in text_parts(texts):
        x = text_features(texts.slice(first, rows))
        values[first:first + rows], words[first:first + rows] = judge(x), x.words
    return values, words


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def labelled_features(docs: DataFrame, labelled: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id",
                      text_col: str = "text") -> tuple[Features, np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents, picked by a hash of their id.

    The bound makes what the driver gathers and what is broadcast independent of the corpus.
    """
    prepare_workers(docs.sparkSession)
    sample = (labelled.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .dropna().orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            x = text_features(batch.column(1))
            rows = list(zip(x.bounds[:-1].tolist(), x.bounds[1:].tolist()))
            yield pa.record_batch({
                "label": batch.column(0), "columns": pa.array([x.columns[a:b].tobytes() for a, b in rows], pa.binary()),
                "values": pa.array([x.values[a:b].tobytes() for a, b in rows], pa.binary())})

    found = (texts.join(F.broadcast(sample), "_id").select("_label", "_text")
             .mapInArrow(extract, "label int, columns binary, values binary").toArrow())
    columns = [np.frombuffer(b, np.int32) for b in found["columns"].to_pylist()]
    values = [np.frombuffer(b, np.float32) for b in found["values"].to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in columns], dtype=np.int64)]).astype(np.int64)
    none = np.zeros(0)
    return (Features(bounds, np.concatenate([*columns, none]).astype(np.int32),
                     np.concatenate([*values, none]).astype(np.float32), none), found["label"].to_numpy())


class Design:
    """The features of labelled texts laid out for training, with weights only for columns that occur.

    Entries are kept by text for scores and by column for gradients, so both are sums of neighbours.
    """

    def __init__(self, x: Features):
        self.columns, self.at = np.unique(x.columns, return_inverse=True)
        self.at, self.values, self.texts = self.at.astype(np.int32), x.values, len(x.bounds) - 1
        self.full = np.flatnonzero(np.diff(x.bounds))
        self.text_starts = x.bounds[self.full]
        order = np.argsort(self.at, kind="stable")
        self.by_column = np.repeat(np.arange(self.texts, dtype=np.int32), np.diff(x.bounds))[order]
        self.values_by_column = x.values[order]
        self.column_starts = np.searchsorted(self.at[order], np.arange(len(self.columns)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of every text's features."""
        sums = np.zeros(self.texts)
        if len(self.full):
            sums[self.full] = np.add.reduceat(weights.astype(np.float32)[self.at] * self.values, self.text_starts)
        return sums

    def gradient(self, by_text: np.ndarray) -> np.ndarray:
        """For every column the sum of its values, each times its text's number."""
        if not len(self.columns):
            return np.zeros(0)
        return np.add.reduceat(by_text.astype(np.float32)[self.by_column] * self.values_by_column, self.column_starts)

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """Weights of all hashed columns; those that never occurred have none."""
        everywhere = np.zeros((1 << BITS, *weights.shape[1:]), dtype=np.float32)
        everywhere[self.columns] = weights
        return everywhere


class Adam:
    """Full-batch Adam steps on one array of parameters."""

    def __init__(self, rate: float):
        self.rate, self.step, self.mean, self.square = rate, 0, 0.0, 0.0

    def update(self, parameters: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        self.step += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient ** 2
        mean, square = self.mean / (1 - 0.9 ** self.step), self.square / (1 - 0.999 ** self.step)
        return parameters - self.rate * mean / (np.sqrt(square) + 1e-8)
