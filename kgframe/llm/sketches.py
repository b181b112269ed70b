"""Fingerprints of documents that also compare texts of very unequal length.

A sketch keeps every hash of a text's word shingles that is below a fixed share
of the range of hashes.  It grows with the text, so the part of one text that
lies in another can be estimated whatever their lengths, and the sketch of
several texts together is the union of theirs.  The smallest hash is always
kept, so that a short text has a sketch, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = r"[ \t\n\x0B\f\r]+"


def sketch(text: Column | str, words: int = 5, share: float = 0.5) -> Column:
    """The sketch of a text, an ascending array of hashes.

    A text of fewer words has one shingle, all of its words; a null text or one without words has an
    empty sketch.
    """
    below = int(-(1 << 63) + share * (1 << 64))
    text = F.col(text) if isinstance(text, str) else text
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")

    def hashes(w: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(at, lambda i: F.xxhash64(F.slice(w, i, words)))).otherwise(
            F.array().cast("array<long>"))

    def keep(h: Column) -> Column:
        low = F.filter(h, lambda x: x < F.lit(below))
        return F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(
            F.filter(F.array(F.array_min(h)), lambda x: x.isNotNull()))

    return F.transform(F.transform(F.array(parts), hashes), keep)[0]


def merge(a: Column | str, b: Column | str, share: float = 0.5) -> Column:
    """The sketch of two texts together (without the shingles that would cross from one to the other)."""
    below = int(-(1 << 63) + share * (1 << 64))
    both = F.sort_array(F.array_union(a, b))
    return F.when(F.get(both, F.lit(0)) < F.lit(below), F.filter(both, lambda x: x < F.lit(below))).otherwise(F.slice(both, 1, 1))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity of two texts, 0 to 1; two empty sketches are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(F.lit(1.0))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; an empty sketch is in all."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a)).otherwise(F.lit(1.0))


def fingerprint(column: Column | str) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(column, F.hex), " ")


def key_blocks(rows: DataFrame, key: str, block_rows: int, most_blocks: int = 65536) -> Column:
    """The number of the block of each row: blocks are ranges of ``key`` with about ``block_rows`` rows each.

    Their bounds are approximate quantiles, so keys may lie anywhere.  Null keys are in the first block, and rows of one key in one.
    """
    n = rows.count()
    blocks = min(most_blocks, max(1, n // block_rows))
    if blocks == 1:
        return F.lit(0)
    shares = F.lit([i / blocks for i in range(1, blocks)])
    bounds = sorted(set(rows.agg(F.percentile_approx(key, shares, 10 * blocks)).first()[0] or []))
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    every = F.lit(bounds)

    def search(low: Column, step: Column) -> Column:
        """Bounds before ``low`` are not above the key; are those of the next step?"""
        return F.when(F.get(every, low + step - 1) <= F.col(key), low + step).otherwise(low)

    return F.aggregate(F.lit(steps), F.lit(0), search) if steps else F.lit(0)


def with_next(rows: DataFrame, key: str, value: str, block_rows: int = 2000, most_blocks: int = 65536) -> DataFrame:
    """Add ``next``: a struct of all columns of the row with the next key; the last row is followed by the first.

    Rows are cut into blocks of neighbouring keys, and the first row of each block is also sent to
    the block before it, so no task orders the whole table and each row is shuffled about once.  Null
    keys come first; rows of the same key follow each other by ``value``.
    """
    low = (rows.agg(F.min(key)).first()[0] or 0) - 1
    block = key_blocks(rows, key, block_rows, most_blocks)
    placed = rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(key, F.lit(low)).alias("at"), block.alias("block"))
    firsts = placed.groupBy("block").agg(F.min("at").alias("at"))
    order = Window.orderBy("block")  # at most most_blocks small rows
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("at", F.coalesce(F.lag("block").over(order), F.last("block").over(every)).alias("before"))

    def place(at: str, guest: bool) -> Column:
        return F.struct(F.col(at).alias("block"), F.lit(guest).alias("guest"))

    places = F.when(F.col("before").isNull(), F.array(place("block", False))).otherwise(
        F.array(place("block", False), place("before", True)))
    twice = placed.join(F.broadcast(firsts), "at", "left").select("row", "at", F.explode(places).alias("place"))
    following = Window.partitionBy("place.block").orderBy("place.guest", "at", f"row.{value}")
    return twice.withColumn("next", F.lead("row").over(following)).where("not place.guest").select("row.*", "next")
