"""Classes for resources without one, judged by the classes of resources that occur with the same predicates.

A trait of a resource is a predicate together with the side on which the resource occurs.  Each trait votes with the shares of the
classes among its typed resources, and weighs the more, the further these shares are from those of all typed resources.  Many
resources have the same traits, so scores are worked out once for each set of traits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgframe.operators.joins import broadcast_if_small
from kgframe.session import checkpoint_root

#: Scores that differ by no more than this are equal.
TIE = 1e-9


def suggest_classes(triples: DataFrame, type_predicate: str, k: int = 3) -> DataFrame:
    """``term``, ``position`` from 1, ``class`` and ``score`` of the k best classes of each resource without a class.

    ``triples`` has (s, p, o); repeats change nothing.  Resources of which no trait says anything get no rows.
    """
    checkpoint_root(triples.sparkSession)
    is_type = F.col("p") == type_predicate
    classes = triples.where(is_type).select(F.col("s").alias("term"), F.col("o").alias("class")).distinct().checkpoint()
    ends = F.array(F.struct(F.col("s").alias("term"), F.struct("p", F.lit("s").alias("side")).alias("trait")),
                   F.struct(F.col("o").alias("term"), F.struct("p", F.lit("o").alias("side")).alias("trait")))
    # At most two traits for each predicate, whatever the number of triples of a resource.
    sets = triples.where(~is_type).select(F.inline(ends)).groupBy("term").agg(F.sort_array(F.collect_set("trait")).alias("traits"))
    typed = classes.groupBy("term").agg(F.collect_set("class").alias("classes"))
    sets = sets.join(typed, "term", "left").checkpoint()

    n_typed = typed.count()
    of_all = classes.groupBy("class").agg((F.count(F.lit(1)) / F.lit(n_typed)).alias("share")).checkpoint()
    n_classes, squares = of_all.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("share") ** 2), F.lit(0.0))).first()

    # Typed resources with equal traits and classes are counted together before their traits are taken apart.
    groups = sets.where("classes IS NOT NULL").groupBy("traits", F.sort_array("classes").alias("classes")).agg(F.count(F.lit(1)).alias("n"))
    by_trait = groups.select(F.explode("traits").alias("trait"), "classes", "n")
    n_trait = by_trait.groupBy("trait").agg(F.sum("n").alias("n_trait"))
    votes = by_trait.select("trait", F.explode("classes").alias("class"), "n").groupBy("trait", "class").agg(F.sum("n").alias("n"))
    votes = votes.join(n_trait, "trait").join(of_all, "class").select("trait", "class", "share", (F.col("n") / F.col("n_trait")).alias("vote"))
    # Classes that a trait never has add the squares of their shares.
    absent = F.when(F.count(F.lit(1)) < n_classes, F.greatest(F.lit(squares) - F.sum(F.col("share") ** 2), F.lit(0.0))).otherwise(0.0)
    weights = votes.groupBy("trait").agg((F.sum((F.col("share") - F.col("vote")) ** 2) + absent).alias("weight")).where("weight > 0")
    votes = votes.join(weights, "trait").select("trait", "class", "vote", "weight").checkpoint()
    weights = votes.select("trait", "weight").distinct()

    open_sets = sets.where("classes IS NULL").select("term", "traits")
    wanted = open_sets.select("traits").distinct().select("traits", F.explode("traits").alias("trait"))
    total = wanted.join(weights, "trait").groupBy("traits").agg(F.sum("weight").alias("total"))
    scores = wanted.join(broadcast_if_small(votes), "trait").groupBy("traits", "class").agg(
        F.sum(F.col("vote") * F.col("weight")).alias("score")).join(total, "traits").select(
        "traits", "class", (F.col("score") / F.col("total")).alias("score"))
    down = Window.partitionBy("traits").orderBy(F.desc("score"), "class")
    step = F.coalesce((F.lag("score").over(down) - F.col("score") > TIE).cast("int"), F.lit(0))
    tied = scores.withColumn("step", step).withColumn("level", F.sum("step").over(down))
    best = tied.withColumn("position", F.row_number().over(Window.partitionBy("traits").orderBy("level", "class"))).where(F.col("position") <= k)
    lists = best.groupBy("traits").agg(F.sort_array(F.collect_list(F.struct("position", "class", "score"))).alias("best"))
    return open_sets.join(lists, "traits").select("term", F.inline("best"))
