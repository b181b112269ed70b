"""How much of one part of a graph can be read off another: repeated and reversed links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def relation_overlap(ids: DataFrame) -> DataFrame:
    """Pairs of relations that link the same entities: (r1, r2, n1, n2, n_same, n_reversed), r1 <= r2.

    n1 and n2 are the relations' distinct links (h, t); n_same of them are shared, and n_reversed
    links of r1 stand in r2 the other way round.  A relation is paired with itself if it is partly
    symmetric.  Self-loops, repeated triples and triples with a null are left out.

    Most pairs of entities are linked by the same few sets of relations.  These sets are counted
    first, so pairs of relations are made once for a set and not once for every link.
    """
    links = ids.select("h", "r", "t").dropna().where("h != t")
    ways = links.groupBy(F.least("h", "t").alias("low"), F.greatest("h", "t").alias("high"), "r").agg(
        F.max((F.col("h") < F.col("t")).cast("long")).alias("up"), F.max((F.col("h") > F.col("t")).cast("long")).alias("down"))
    # At most one entry for each relation, whatever the number of triples.
    sets = (ways.groupBy("low", "high").agg(F.sort_array(F.collect_list(F.struct("r", "up", "down"))).alias("ways"))
            .groupBy("ways").agg(F.count(F.lit(1)).alias("times")))
    pairs = (sets.select("ways", "times", F.explode("ways").alias("a")).select("a", "times", F.explode("ways").alias("b"))
             .where("a.r <= b.r").groupBy(F.col("a.r").alias("r1"), F.col("b.r").alias("r2")).agg(
                 F.sum(F.expr("times * (a.up * b.up + a.down * b.down)")).alias("n_same"),
                 F.sum(F.expr("times * (a.up * b.down + a.down * b.up)")).alias("n_reversed")))
    sizes = ways.groupBy("r").agg(F.sum(F.col("up") + F.col("down")).alias("n"))
    return (pairs.where("r1 != r2 or n_reversed > 0")
            .join(sizes.select(F.col("r").alias("r1"), F.col("n").alias("n1")), "r1")
            .join(sizes.select(F.col("r").alias("r2"), F.col("n").alias("n2")), "r2")
            .select("r1", "r2", "n1", "n2", "n_same", "n_reversed"))


def held_out_leakage(held_out: DataFrame, ids: DataFrame) -> DataFrame:
    """Held-out triples that training triples give away, per relation: (r, n, n_seen, n_same_pair, n_reversed).

    Of a relation's n held-out rows, n_seen are training triples, n_same_pair have their entities
    linked the same way by another relation, and n_reversed have them linked the other way round by
    any relation.  Repeated held-out rows count each time; repeated training rows change nothing.

    Only training triples between entities of a held-out row are grouped, so a small test set does
    not shuffle the training graph.
    """
    asked = held_out.groupBy("h", "r", "t").agg(F.count(F.lit(1)).alias("n"))
    ends = asked.select("h", "t").union(asked.select("t", "h")).distinct()
    linked = ids.join(ends, ["h", "t"], "left_semi").groupBy("h", "t").agg(F.collect_set("r").alias("by"))
    back = linked.select(F.col("h").alias("t"), F.col("t").alias("h"), F.lit(True).alias("back"))
    found = asked.join(linked, ["h", "t"], "left").join(back, ["h", "t"], "left")

    def rows(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    seen = F.array_contains("by", F.col("r"))
    return found.groupBy("r").agg(
        F.sum("n").alias("n"), rows(seen).alias("n_seen"),
        rows(F.size("by") > F.when(seen, 1).otherwise(0)).alias("n_same_pair"),
        rows(F.col("back") & (F.col("h") != F.col("t"))).alias("n_reversed"))
