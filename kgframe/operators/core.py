"""The dense core of a graph: what is left when entities with few triples are removed again and again.

Removing an entity takes its triples from its neighbours, which can push them below the limit, too.  Each round
removes all entities below it and sends only the lost triples to their neighbours.  Once the links that are left fit
into one task, that task removes the rest, so long chains of removals do not take a round of jobs for every link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.session import checkpoint_root, ensure_workers_import

#: Links that one task may hold, at some 100 bytes each.
TASK_LINKS = 4 << 20


def peel(a: np.ndarray, b: np.ndarray, triples: np.ndarray, ids: np.ndarray, degree: np.ndarray, k: int) -> np.ndarray:
    """The ids that stay, for links from ``a`` to ``b`` in both directions, each with its number of triples."""
    order = np.argsort(ids)
    ids, degree = ids[order], degree[order].copy()
    by_a = np.argsort(a, kind="stable")
    ends, triples = np.searchsorted(ids, b[by_a]), triples[by_a]
    bounds = np.searchsorted(a[by_a], np.append(ids, np.iinfo(np.int64).max))
    stays = degree >= k
    gone = np.flatnonzero(~stays)
    while len(gone):
        sizes = bounds[gone + 1] - bounds[gone]
        links = np.repeat(bounds[gone] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        np.subtract.at(degree, ends[links], triples[links])
        touched = np.unique(ends[links])
        gone = touched[stays[touched] & (degree[touched] < k)]
        stays[gone] = False
    return ids[stays]


def core_entities(triples: DataFrame, k: int, task_links: int = TASK_LINKS) -> DataFrame:
    """``id`` of the entities in the k-core of distinct (h, r, t): each has k or more triples with others in it.

    A triple counts once for an entity that is both its head and its tail.
    """
    spark = triples.sparkSession
    checkpoint_root(spark)
    ensure_workers_import(spark)
    both = F.array(F.struct(F.col("h").alias("a"), F.col("t").alias("b")), F.struct(F.col("t").alias("a"), F.col("h").alias("b")))
    links = triples.where("h != t").select(F.inline(both)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ends = triples.select(F.explode(F.array_distinct(F.array("h", "t"))).alias("id"))
    degrees = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")).checkpoint()

    def finish(table: pa.Table) -> pa.Table:
        of_entity = table["b"].is_null().to_numpy()
        a, n = table["a"].to_numpy(), table["n"].to_numpy()
        b = table["b"].fill_null(-1).to_numpy()
        return pa.table({"id": peel(a[~of_entity], b[~of_entity], n[~of_entity], a[of_entity], n[of_entity], k)})

    while True:
        low, total = degrees.agg(F.count_if(F.col("degree") < k), F.coalesce(F.sum("degree"), F.lit(0))).first()
        if not low:
            return degrees.select("id")
        if total <= task_links:
            left = links.join(degrees.select(F.col("id").alias("a")), "a", "left_semi").join(
                degrees.select(F.col("id").alias("b")), "b", "left_semi").select("a", "b", "n")
            entities = degrees.select(F.col("id").alias("a"), F.lit(None).cast("long").alias("b"), F.col("degree").alias("n"))
            return left.unionByName(entities).withColumn("task", F.lit(0)).groupBy("task").applyInArrow(finish, "id long")
        gone = degrees.where(F.col("degree") < k).select(F.col("id").alias("a"))
        lost = links.join(gone, "a").groupBy(F.col("b").alias("id")).agg(F.sum("n").alias("lost"))
        degrees = degrees.where(F.col("degree") >= k).join(lost, "id", "left").select(
            "id", (F.col("degree") - F.coalesce("lost", F.lit(0))).alias("degree")).checkpoint()
