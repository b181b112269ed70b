"""Token ids as length-delimited binary records, with an index for reading them in any order.

A record is framed as in other record files for training data::

    length of the body    8 bytes, little-endian
    masked checksum of the length    4 bytes
    body    document id (8), flags (1), ids (2 or 4 bytes each)
    masked checksum of the body    4 bytes

Checksums are CRC-32, rotated and shifted by a constant so that a checksum of
data that holds checksums stays sound.  Ids take two bytes where every id of the
tokenizer fits.

Documents are written in ascending order of their id, each task a shard of its
own under a fresh name.  The index names the shards of the tasks that succeeded,
so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgframe.llm.text_arrays import bounded
from kgframe.llm.tokens import load_encoder
from kgframe.session import ensure_workers_import, path_join

INDEX_SCHEMA = ("doc_id long, shard int, path string, offset long, size long, n_tokens long, first_token long")
_MASK = 0xA282EAD8
_NO_ID, _WIDE = 1, 2
_READ_AT_ONCE = 32 << 20


class DamagedRecord(ValueError):
    """A record whose checksum does not fit its bytes."""


def _masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame_record(doc_id: int | None, ids: np.ndarray, wide: bool) -> bytes:
    """One framed record."""
    flags = (_NO_ID if doc_id is None else 0) | (_WIDE if wide else 0)
    body = struct.pack("<qB", doc_id or 0, flags) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(body))
    return length + struct.pack("<I", _masked(length)) + body + struct.pack("<I", _masked(body))


def open_record(frame: bytes) -> tuple[int | None, np.ndarray]:
    """The document id and token ids of a framed record; raises DamagedRecord if a checksum is wrong."""
    length, check = struct.unpack_from("<QI", frame)
    body = frame[12:12 + length]
    if check != _masked(frame[:8]) or len(frame) != length + 16 or frame[-4:] != struct.pack("<I", _masked(body)):
        raise DamagedRecord(f"a record of {len(frame)} bytes does not fit its checksums")
    doc_id, flags = struct.unpack_from("<qB", body)
    ids = np.frombuffer(body, "<u4" if flags & _WIDE else "<u2", offset=9)
    return None if flags & _NO_ID else doc_id, ids.astype("<u4")


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, write the ids below ``folder`` and return the index of the records.

    The index has a row per document: its shard (numbered in order of the documents), the shard's
    path, where the record lies, how many ids it has and how many ids the shard has before it.  It is
    stored beside the shards as ``index``.  Null and empty texts have the end id alone; rows that
    repeat an id, or have none, are records of their own, null ids first; an empty table gives an
    empty index.  ``folder`` must be a new one in storage that all executors share.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encoder, shard, out = load_encoder(tokenizer_path), TaskContext.get().partitionId(), None
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        path, offset, before = f"{root}/shard-{shard:06d}-{uuid.uuid4().hex}.rec", 0, 0
        for batch in bounded(batches, 1):
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path)
            ids, counts = encoder.encode_column(batch.column(1), end_id)
            ends = np.cumsum(counts)
            sizes = []
            for doc_id, a, b in zip(batch.column(0).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                frame = frame_record(doc_id, ids[a:b], wide)
                out.write(frame)
                sizes.append(len(frame))
            sizes = np.array(sizes, dtype=np.int64)
            n = len(sizes)
            yield pa.record_batch({
                "doc_id": batch.column(0), "shard": pa.array(np.full(n, shard, np.int32)),
                "path": pa.array([path] * n), "offset": offset + np.cumsum(sizes) - sizes, "size": sizes,
                "n_tokens": counts, "first_token": before + ends - counts})
            offset, before = offset + int(sizes.sum()), before + int(counts.sum())
        if out is not None:
            out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange("doc_id", F.length("text")).sortWithinPartitions("doc_id", "text")
    index = path_join(folder, "index")
    in_order.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def with_global_start(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before this one.

    Only one row for each shard, its number of ids, is gathered and broadcast.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    shards = shards.select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return index.join(F.broadcast(shards), "shard").withColumn("start", F.col("_before") + F.col("first_token")) \
        .drop("_before")


def read_token_records(index: DataFrame, folder: str, tasks: int | None = None) -> DataFrame:
    """Read the records that an index lists, or any part of it: ``doc_id``, ``tokens`` and the index's other columns.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.  ``folder`` is the one that
    the records were written to.  Each task reads whole neighbouring records at once, so reading a shuffled sample takes one request for each record.
    """
    ensure_workers_import(index.sparkSession)
    names = [c for c in index.columns if c != "doc_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        path, file = None, None
        for batch in batches:
            at = [batch.column(c).to_pylist() for c in ("path", "offset", "size")]
            spans = list(zip(*at))
            first = 0
            while first < len(spans):
                last, end = first, spans[first][1]
                while last < len(spans) and spans[last][:2] == (spans[first][0], end) and (
                        last == first or end - spans[first][1] < _READ_AT_ONCE):
                    end += spans[last][2]
                    last += 1
                if spans[first][0] != path:
                    path = spans[first][0]
                    file = store.open_input_file(path)
                low = spans[first][1]
                data = file.read_at(end - low, low)
                found = [open_record(data[o - low:o - low + n]) for _, o, n in spans[first:last]]
                part = batch.slice(first, last - first)
                yield pa.record_batch(
                    [pa.array([d for d, _ in found], pa.int64()), pa.array([x.tobytes() for _, x in found], pa.binary()),
                     *(part.column(c) for c in names)], names=["doc_id", "tokens", *names])
                first = last

    shards = tasks or max(1, index.select("shard").distinct().count())
    spread = index.repartitionByRange(shards, "shard", "offset").sortWithinPartitions("shard", "offset")
    schema = ", ".join(["doc_id long", "tokens binary", *(f"{c} {t}" for c, t in index.dtypes if c != "doc_id")])
    return spread.mapInArrow(read, schema)
