"""Score thresholds that tell true triples from false ones as often as any threshold could."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgframe.session import checkpoint_root


def best_thresholds(scored: DataFrame, group: str) -> DataFrame:
    """(group, threshold): judging rows with ``score <= threshold`` as true is right for the most rows of the group.

    ``scored`` has ``is_true`` and ``score``, which is not negative.  Where it is best to judge nothing as true, the threshold is -1.
    Running counts are taken within ranges of scores and continued from range to range, so a large group is spread over tasks.
    """
    checkpoint_root(scored.sparkSession)
    gain = F.sum(F.when(F.col("is_true"), 1).otherwise(-1)).alias("gain")
    points = scored.groupBy(group, "score").agg(gain).repartitionByRange(group, "score").withColumn(
        "range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = points.groupBy(group, "range").agg(F.sum("gain").alias("sum")).select(
        group, "range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    upto = Window.partitionBy(group, "range").orderBy("score")
    running = points.withColumn("gained", F.sum("gain").over(upto)).join(starts, [group, "range"]).withColumn(
        "gained", F.col("gained") + F.col("start"))
    best = F.max(F.struct("gained", (-F.col("score")).alias("minus")))
    return running.groupBy(group).agg(best.alias("best")).select(
        group, F.when(F.col("best.gained") > 0, -F.col("best.minus")).otherwise(-1.0).alias("threshold"))
