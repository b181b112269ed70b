"""Statistics of an encoded graph (h, r, t).

All are grouped aggregations with map-side partial aggregation.  Distinct
counts per relation are planned by Spark as an aggregation on (r, value) first,
so a relation with a huge number of triples is spread over many tasks by its
values rather than landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def graph_counts(ids: DataFrame, entities: DataFrame, relations: DataFrame) -> DataFrame:
    """One row: n_entities, n_relations (dictionary entries), n_triples (rows, repeats included)."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    marks = (
        entities.select(one.alias("e"), zero.alias("r"), zero.alias("t"))
        .unionAll(relations.select(zero.alias("e"), one.alias("r"), zero.alias("t")))
        .unionAll(ids.select(zero.alias("e"), zero.alias("r"), one.alias("t")))
    )
    return marks.agg(F.coalesce(F.sum("e"), zero).alias("n_entities"),
                     F.coalesce(F.sum("r"), zero).alias("n_relations"),
                     F.coalesce(F.sum("t"), zero).alias("n_triples"))


def entity_frequency(ids: DataFrame) -> DataFrame:
    """(id, freq): occurrences as head plus as tail; a self-loop counts twice."""
    ends = ids.select(F.col("h").alias("id")).unionAll(ids.select(F.col("t").alias("id")))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("freq"))


def relation_frequency(ids: DataFrame) -> DataFrame:
    """(r, freq): triples per relation, repeats included."""
    return ids.groupBy("r").agg(F.count(F.lit(1)).alias("freq"))


def relation_cardinality(ids: DataFrame) -> DataFrame:
    """(r, freq, n_heads, n_tails, tph, hpt) for every relation with triples."""
    agg = ids.groupBy("r").agg(
        F.count(F.lit(1)).alias("freq"),
        F.count_distinct("h").alias("n_heads"),
        F.count_distinct("t").alias("n_tails"),
    )
    return agg.select("r", "freq", "n_heads", "n_tails",
                      (F.col("freq") / F.col("n_heads")).alias("tph"),
                      (F.col("freq") / F.col("n_tails")).alias("hpt"))


def corruption_probability(ids: DataFrame) -> DataFrame:
    """(r, p_tail): chance that a negative replaces the tail, n_heads / (n_heads + n_tails).

    Equal to hpt / (hpt + tph); the exact ratio, not rounded.
    """
    card = relation_cardinality(ids)
    return card.select("r", (F.col("n_heads") / (F.col("n_heads") + F.col("n_tails"))).alias("p_tail"))


def known_ends(ids: DataFrame, anchor: str, other: str) -> DataFrame:
    """(anchor, r, known): the sorted distinct ``other`` ids of each (anchor, r).

    Pairs are deduplicated by an aggregation first, so a repeated triple never
    enters the set twice and the final set collection sees distinct values only.
    """
    pairs = ids.select(F.col(anchor).alias("anchor"), "r", F.col(other).alias("x")).distinct()
    return pairs.groupBy("anchor", "r").agg(F.sort_array(F.collect_list("x")).alias("known"))


def known_tails(ids: DataFrame) -> DataFrame:
    """Sorted true tails of each (h, r)."""
    return known_ends(ids, "h", "t")


def known_heads(ids: DataFrame) -> DataFrame:
    """Sorted true heads of each (t, r)."""
    return known_ends(ids, "t", "h")


def hub_entities(ids: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent entities: position, id, freq, share = freq / (2 * rows).

    The top-k is a global ordering with a limit; Spark plans it as a
    per-partition top-k followed by a merge of k rows per partition.
    """
    freq = entity_frequency(ids)
    ends = 2 * ids.count()
    top = freq.orderBy(F.col("freq").desc(), F.col("id").asc()).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(F.col("freq").desc(), F.col("id").asc())))
    share = F.col("freq") / F.lit(float(ends)) if ends else F.lit(None).cast("double")
    return ranked.select(F.col("position").cast("int").alias("position"), "id", "freq", share.alias("share"))


# HyperLogLog sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Below this many distinct values the sketch works in its exact coupon mode; rounding then returns the count.
_SMALL = 1000


def sketch_estimate(col_name: str, lg_k: int = HLL_LG_K):
    """Distinct-count estimate of a column from a mergeable HLL sketch."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col_name), lg_k)).cast("double")
    return F.when(est < _SMALL, F.round(est)).otherwise(est)


def approx_relation_cardinality(ids: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(r, freq, est_heads, est_tails, p_tail) from HLL sketches: one pass, no distinct shuffle."""
    agg = ids.groupBy("r").agg(F.count(F.lit(1)).alias("freq"),
                               sketch_estimate("h", lg_k).alias("est_heads"),
                               sketch_estimate("t", lg_k).alias("est_tails"))
    return agg.withColumn("p_tail", F.col("est_heads") / (F.col("est_heads") + F.col("est_tails")))
