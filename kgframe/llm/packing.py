"""Pack documents into training sequences of a fixed length with little padding.

Token ids of a document are cut into whole sequences and a rest.  The rests are
packed first-fit decreasing: longest first, each into the first sequence with
room.  A tournament tree over the sequences' free room finds that sequence in
logarithmic time.  Documents are dealt at random into groups that are packed on
their own, so no task grows with the corpus, and a group of a few thousand
documents leaves hardly more padding than the whole would.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.text_arrays import bounded, mix
from kgframe.llm.tokens import load_encoder
from kgframe.session import ensure_workers_import

PIECE_SCHEMA = "pack_group long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items of ``sizes`` (1 to ``capacity``) into bins; the bin of each item and its offset there."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[k] is the most room in a bin below node k
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, group_docs: int = 4096,
                   spaces: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token id of every document in a sequence of at most ``length`` ids.

    One row per piece: the document's id, how many of its ids come before the piece, the piece's
    length and CRC-32 (of its ids as little-endian unsigned 32-bit integers), the document's number
    of ids with its end, the sequence, and the offset there.  Offsets of a sequence have no gaps.

    Null and empty texts have the end id alone.  Each row is a document of its own, also where an id
    is null or repeated.  An empty table gives no rows.
    """
    ensure_workers_import(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    groups = max(1, -(-rows.count() // group_docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = load_encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        for batch in bounded(batches, 1):
            ids, counts = encoder.encode_column(batch.column(1), end_id, spaces)
            pieces = -(-counts // length)
            row = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            size = np.minimum(counts[row] - start, length)
            at = (np.cumsum(counts) - counts)[row] + start
            data = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + size).tolist())]
            dealt = mix(np.arange(seen, seen + len(counts), dtype=np.uint64)) % np.uint64(groups)
            seen += len(counts)
            yield pa.record_batch({
                "pack_group": pa.array(dealt[row].astype(np.int64)), "doc_id": batch.column(0).take(pa.array(row)),
                "start": pa.array(start), "length": pa.array(size), "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": pa.array(counts[row])})

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"),
                               ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        number = (group["pack_group"][0].as_py() << 32) + bins
        return group.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(number)) \
            .append_column("offset", pa.array(offsets))

    return rows.mapInArrow(cut, PIECE_SCHEMA).groupBy("pack_group").applyInArrow(pack, PACKED_SCHEMA)
