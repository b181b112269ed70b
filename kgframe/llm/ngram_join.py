"""Join documents whose sets of word n-grams are alike, without comparing all pairs.

Texts with the same set of n-grams are one class from the start.  Each class has
a MinHash signature, cut into several sequences.  Two classes are candidates if they
share a prefix in any of them.  As all pairs at the threshold are wanted, the prefix has one
length for all: the longest that finds such pairs with the wanted recall.  Classes that candidates connect are then compared
exactly, in blocks of bounded size, by counting shared n-grams.  A task counts
the links of its classes and returns one row for each class, so thousands of
near copies never become millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.text_arrays import bounded, expand, hashed_words, mix, prepare_workers
from kgframe.operators.components import connected_components
from kgframe.session import new_run_dir

_ODD = np.random.default_rng(5).integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TASK_WORDS = 1 << 15


def shingle_sets(column: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word n-grams of every text in a row, and how many each text has.

    A text of fewer words has one n-gram, all of its words; a text without words has none.
    """
    found = hashed_words(column)
    counts = np.where(found.counts >= words, found.counts - words + 1, np.minimum(found.counts, 1))
    at = expand(np.cumsum(found.counts) - found.counts, counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    last = np.cumsum(found.counts)[owner]
    hashes = np.zeros(len(at), dtype=np.uint64)
    for k in range(words):
        inside = at + k < last
        hashes[inside] = mix(hashes[inside] * _ODD[0] + found.hashes[(at + k)[inside]])
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])  # owner is in order as it was
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def set_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every set as a whole, as signed integers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes * _ODD[0]))])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def prefix_length(threshold: float, recall: float, trees: int, longest: int) -> int:
    """The longest prefix with which pairs at the threshold share one in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def _signatures(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of every set; sets must not be empty."""
    out = np.empty((size, len(counts)), dtype=np.uint64)
    ends = np.cumsum(counts)
    first = 0
    while first < len(counts):  # in parts that stay in the processor's cache
        low = int(ends[first] - counts[first])
        last = max(first + 1, int(np.searchsorted(ends, low + _TASK_WORDS, side="right")))
        part, begins = hashes[low:int(ends[last - 1])], (ends - counts)[first:last] - low
        for j in range(size):
            out[j, first:last] = np.minimum.reduceat(part * _ODD[j + 1], begins)
        first = last
    return out


def shared_counts(sets: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """How many codes each pair of n sets shares; ``codes`` are ascending, ``sets`` names the set that each is from.

    Frequent codes are counted by matrix products, rare ones by their few pairs.
    """
    shared = np.zeros((n, n), dtype=np.float32)
    often = np.bincount(codes)
    heavy = (often >= 32)[codes]
    if heavy.any():
        columns, names = pd.factorize(codes[heavy])
        rows = sets[heavy]
        for low in range(0, len(names), 2048):
            these = (columns >= low) & (columns < low + 2048)
            part = np.zeros((n, min(2048, len(names) - low)), dtype=np.float32)
            part[rows[these], columns[these] - low] = 1
            shared += part @ part.T
    sets, codes = sets[~heavy], codes[~heavy]
    flat = np.zeros(n * n, dtype=np.float32)
    for gap in range(1, 32):
        same = np.flatnonzero(codes[gap:] == codes[:-gap])
        if not len(same):
            break
        np.add.at(flat, sets[same] * n + sets[same + gap], np.float32(1))
    flat = flat.reshape(n, n)
    return shared + flat + flat.T


def compare_block(nodes: np.ndarray, copies: np.ndarray, sides: np.ndarray | None, hashes: np.ndarray, counts: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For every set of a block: how many documents it is linked to, and the smallest node that it is connected to.

    With two sides, 0 and 1, only pairs across are compared.
    """
    n = len(counts)
    codes, _ = pd.factorize(hashes)
    order = np.argsort(codes, kind="stable")
    shared = shared_counts(np.repeat(np.arange(n), counts)[order], codes[order], n)
    linked = shared * (1 + threshold) >= threshold * (counts[:, None] + counts[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    if sides is not None:
        linked &= sides[:, None] != sides[None, :]
    links = linked @ copies.astype(np.float64)
    order = np.argsort(nodes)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    while True:
        low = np.minimum(rank, np.where(linked, rank[None, :], n).min(axis=1))
        if (low == rank).all():
            return links.astype(np.int64), nodes[order][rank]
        rank = low


def similarity_classes(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.9999,
                       trees: int = 24, longest: int = 8, block_texts: int = 1024, block_chars: int = 8 << 20,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents are linked if the Jaccard similarity of their sets of word n-grams reaches the
    threshold; a class is all documents that links connect, and its id the smallest document id in
    it.  ``n_links`` counts the other documents that a document is linked to, copies included.  A
    text without words is linked to nothing and is a class of its own; so is a document without an
    id, whose class has none.  Rows that repeat an id are documents of their own.  An empty table
    gives no rows.  Texts are told apart by a 64-bit hash of their n-grams.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    length = prefix_length(threshold, recall, trees, longest)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            hashes, counts = shingle_sets(batch.column(1), words)
            some = np.flatnonzero(counts)
            values = _signatures(hashes, counts[some], trees * length)
            keys = np.zeros((len(some), trees), dtype=np.uint64)
            for t in range(trees):
                key = np.full(len(some), t + 1, dtype=np.uint64)
                for value in values[t * length:(t + 1) * length]:
                    key = mix(key * _ODD[0] + value)
                keys[:, t] = key
            bounds = np.concatenate([[0], np.cumsum(np.where(counts > 0, trees, 0))]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0), "chars": batch.column(2), "text_hash": batch.column(3),
                "node": pa.array(set_hashes(hashes, counts), mask=(counts == 0) | batch.column(0).is_null().to_numpy(False)),
                "keys": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel().view(np.int64)))})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_hash"))
    folder = new_run_dir(spark, "ngram-join")
    rows.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), "text_hash").mapInArrow(
        sign, "doc_id long, chars int, text_hash long, node long, keys array<long>").write.parquet(folder)
    signed = spark.read.parquet(folder)

    prefixes = signed.where("node is not null").select("node", F.explode("keys").alias("key"))
    shared = prefixes.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a != z")
    # A text meets the first text of each of its keys.  These few are linked by the smallest of them, so
    # thousands of near copies give about one edge each.
    meets = prefixes.join(shared, "key").groupBy("node").agg(F.min("a").alias("a"), F.collect_set("a").alias("others"))
    edges = meets.select("a", F.explode(F.array_union(F.array("node"), "others")).alias("b")).where("a != b").distinct()
    groups = connected_components(edges)

    texts = signed.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
        F.max("chars").alias("chars"))
    members = groups.join(texts, "node")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block_texts), F.ceil(F.sum("chars") / block_chars)).cast("int").alias("blocks"))
    # A group of b blocks becomes b (b + 1) / 2 tasks, one for each pair of blocks; a text goes to b of them.
    own = F.pmod("node", "blocks").cast("int")
    placed = (members.join(sizes, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", "node", "copies", "first.*", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side")))

    def compare(block: pa.Table) -> pa.Table:
        hashes, counts = shingle_sets(block["text"], words)
        node, first = np.unique(block["node"].to_numpy(), return_index=True)  # a repeated row comes once for each copy
        hashes, counts = hashes[expand((np.cumsum(counts) - counts)[first], counts[first])], counts[first]
        across = block["low"][0] != block["high"][0]  # one of the two blocks may be empty
        links, root = compare_block(node, block["copies"].to_numpy()[first],
                                    block["side"].to_numpy()[first] if across else None, hashes, counts, threshold)
        return pa.table({"node": node, "root": root, "links": links})

    chosen = rows.join(placed, ["doc_id", "text_hash"]).select("component", "low", "high", "side", "node", "copies", "text")
    compared = chosen.groupBy("component", "low", "high").applyInArrow(
        compare, "node long, root long, links long").checkpoint()
    roots = connected_components(compared.where("node != root").select(F.col("root").alias("a"), F.col("node").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (texts.join(links, "node", "left").join(roots, "node", "left")
               .select("node", "copies", "first.doc_id", F.coalesce("links", F.lit(0)).alias("links"),
                       F.coalesce("component", "node").alias("root")))
    named = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    found = classes.join(named, "root").select("node", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "node").join(found, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
