"""Dense, order-defined row numbers without a single-partition window.

``row_number()`` over a window with no (or a coarse) partition key moves every
row of a group into one task.  Instead the rows are range-partitioned on the
group and order keys, each partition is sorted, rows are tagged with their
position inside the partition, and a small table of per-partition counts gives
each partition's starting offset within its group.  The range bounds come from
sampling, so the tagged rows are checkpointed before the counts are taken:
counts and positions then describe the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgframe.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def dense_row_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows 0..n-1 within each group, ascending by ``order_cols``.

    Ties in ``order_cols`` get distinct consecutive numbers in an unspecified
    order, so callers that need a unique assignment pass a unique order key.
    ``group_cols`` should have few distinct values (languages, dictionary
    kinds): the offset table holds one row per (partition, group) pair and is
    broadcast.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # At most (partitions + groups) rows; materialized so that every later use of
    # the numbering reads it instead of recounting the tagged rows.
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.checkpoint(eager=True)
    joined = tagged.join(F.broadcast(offsets), ["_pid", *group_cols])
    return joined.withColumn(id_col, F.col("_offset") + F.col("_pos") - F.col("_first")).drop(
        "_pid", "_pos", "_first", "_offset")
