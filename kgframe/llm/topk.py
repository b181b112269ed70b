"""Exact search for the vectors with the largest inner products.

Vectors are sorted by length into blocks, and a block into buckets of similar
length.  The k-th best score that a query has so far, divided by its length and
that of a bucket's longest vector, is the least cosine that can still matter
there.  It rules out the bucket as a whole, or all vectors below some length, or
all whose coordinate along the query's largest axis is too far off; each bucket
takes whichever of the two leaves fewer products, and those are computed in full.

Queries start with the block of the longest vectors, so later blocks know a score
to beat.  Queries and vectors meet in pairs of blocks, so tasks have a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgframe.operators.ids import dense_row_numbers
from kgframe.session import ensure_workers_import

_FOUND = "query_id long, vec_id long, score double"
_BUCKET = 1024


def _buckets(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Cut descending lengths into runs of at most 1024 in which the last is no less than 0.9 of the first."""
    cuts, low = [], 0
    while low < len(lengths):
        high = min(low + _BUCKET, int(np.searchsorted(-lengths, -0.9 * lengths[low], side="right")))
        cuts.append((low, max(high, low + 1)))
        low = cuts[-1][1]
    return cuts


def _coordinate_ranges(units: np.ndarray, queries: np.ndarray, cosine: np.ndarray):
    """For each unit query its largest axis and the rows, in order along that axis, that can reach the cosine."""
    axis = np.abs(queries).argmax(axis=1)
    own = queries[np.arange(len(queries)), axis]
    t = np.clip(cosine, -1, 1)
    spread = np.sqrt((1 - t * t) * (1 - own * own))
    low = np.where(-own >= t, -1.0, own * t - spread) - 1e-9
    high = np.where(own >= t, 1.0, own * t + spread) + 1e-9
    order = {int(f): np.argsort(units[:, f], kind="stable") for f in np.unique(axis)}
    first, last = np.zeros(len(axis), dtype=np.int64), np.zeros(len(axis), dtype=np.int64)
    for f, rows in order.items():
        mine, values = axis == f, units[rows, f]
        first[mine], last[mine] = np.searchsorted(values, low[mine]), np.searchsorted(values, high[mine], side="right")
    return axis, order, first, np.maximum(first, last)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for every query: query rows, vector ids and scores.

    ``least`` is a score that a query's k-th best vector has anyway; lower ones are left out.  A query
    does not find the vector with its own id.  Ties go to the smaller id.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    query_lengths = np.sqrt((queries * queries).sum(axis=1))
    units_of = queries / np.maximum(query_lengths, 1e-300)[:, None]
    least, best = least.copy(), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for low, high in _buckets(lengths):
        part, longest = vectors[low:high], lengths[low]
        live = np.flatnonzero(least <= query_lengths * longest * (1 + 1e-9) + 1e-9)
        if not len(live):
            continue
        reach = np.maximum(query_lengths[live] * longest, 1e-300)
        cosine = np.where(least[live] > 0, least[live] / reach - 1e-9, -1)
        shortest = np.where(cosine > 0, cosine * longest, 0)
        long_enough = np.searchsorted(-lengths[low:high], -shortest, side="right")
        units = part / np.maximum(lengths[low:high], 1e-300)[:, None]
        axis, along, first, last = _coordinate_ranges(units, units_of[live], cosine)
        # single products cost about eight times those of a matrix
        if 8 * (last - first).sum() < len(live) * long_enough.max():
            rows = [along[f][a:b] for f, a, b in zip(axis.tolist(), first.tolist(), last.tolist())]
            at = np.repeat(live, last - first)
            column = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
            scores = np.concatenate([*(part[r] @ queries[q] for q, r in zip(live.tolist(), rows)), np.zeros(0)])
            kept = scores >= least[at]
            at, column, scores = at[kept], column[kept], scores[kept]
        else:
            products = queries[live] @ part[:long_enough.max()].T
            row, column = np.nonzero(products >= least[live][:, None])
            at, scores = live[row], products[row, column]
        other = ids[low + column] != query_ids[at]
        best = tuple(np.concatenate([b, x[other]]) for b, x in zip(best, (at, ids[low + column], scores)))
        ranked = np.lexsort((best[1], -best[2], best[0]))
        best = tuple(b[ranked] for b in best)
        place = np.arange(len(best[0])) - np.searchsorted(best[0], best[0])
        best = tuple(b[place < k] for b in best)
        full = np.flatnonzero(place[place < k] == k - 1)
        least[best[0][full]] = np.maximum(least[best[0][full]], best[2][full])
    return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 8192,
                query_rows: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k vectors with the largest inner product with each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of doubles; rows where ``is_query`` holds are
    the queries, and every other row is a candidate.  Scores are exact for whole numbers below 2^53.
    Rows without an id, and vectors that are null, empty or hold a null or an infinite value, take no
    part.  Vectors are compared with those of the same size.  Of rows that repeat an id the smallest
    vector counts.  A query with fewer candidates has fewer rows.
    """
    ensure_workers_import(vectors.sparkSession)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & sound)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector")))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    placed = dense_row_numbers(rows.select("vec_id", "vector", F.size("vector").alias("width"), (-length).alias("order")),
                               ["width"], ["order", "vec_id"], "place")
    blocks = placed.select("width", F.floor(F.col("place") / block_rows).alias("block"), "vec_id", "vector")
    queries = placed.where(is_query).select(
        F.col("width").alias("size"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    parts = max(1, -(-queries.count() // query_rows))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))

    def search(near: pa.Table, asked: pa.Table) -> pa.Table:
        if not near.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        names = asked["query_id"].to_numpy()
        at, ids, scores = search_block(near["vec_id"].to_numpy(), _matrix(near["vector"]), names,
                                       _matrix(asked["query"]), asked["least"].to_numpy(), k)
        return pa.table({"query_id": names[at], "vec_id": ids, "score": scores})

    def meet(some: DataFrame, asked: DataFrame) -> DataFrame:
        """Search blocks for queries; each goes to all parts, or blocks, of the other side."""
        everywhere = some.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        at = some.groupBy(F.col("width").alias("size")).agg(F.collect_set("block").alias("blocks"))
        sent = asked.join(at, "size").withColumn("at", F.explode("blocks")).drop("blocks")
        return (everywhere.groupBy("width", "block", "part").cogroup(sent.groupBy("size", "at", "part"))
                .applyInArrow(search, _FOUND))

    first = meet(blocks.where("block = 0"), queries.withColumn("least", F.lit(float("-inf")))).checkpoint()
    known = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n"))
    known = known.where(F.col("n") >= k).select("query_id", "low")
    later = queries.join(known, "query_id", "left").withColumn("least", F.coalesce("low", F.lit(float("-inf")))).drop("low")
    found = first.union(meet(blocks.where("block > 0"), later))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
