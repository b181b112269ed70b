"""Training samples: positives drawn with replacement and corrupted negatives.

Positives.  Triples are numbered 0..N-1 in (h, r, t) order (a distributed
numbering, see ``kgframe.operators.ids``); draw ``j`` picks the triple whose
number is a hash of (seed, step, j) modulo N, and an equi-join on the number
fetches it.  Picks are uniform, so the join has no hot key.

Negatives.  A corrupted tail for (h, r) must be uniform over the entities that
are not a true tail of (h, r).  Each sample first tries a few rejection rounds:
draw a uniform entity and reject it when (h, r, candidate) is a true triple.
The membership test is an equi-join on (anchor, r, candidate), whose key is
random, so hub keys with millions of true tails spread evenly over tasks.
Samples still rejected after the rounds (keys linked to most entities) take an
exact draw: with the sorted, distinct known set ``k`` of size ``m``, a uniform
``u`` in [0, n - m) maps to the u-th entity not in ``k``, which is
``u + #{i : k[i] - i <= u}``, counted block by block of ids.  Keys linked to every entity have no valid
negative and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgframe.functions.random import uniform_double, uniform_int
from kgframe.operators.ids import dense_row_numbers
from kgframe.operators.joins import broadcast_if_small
from kgframe.operators.stats import corruption_probability

REJECTION_ROUNDS = 3
#: Ids in one block of the exact draw.
FREE_BLOCK = 1 << 20

TAIL = "tail"
HEAD = "head"


def number_triples(ids: DataFrame) -> DataFrame:
    """(ord, h, r, t) with ord 0..N-1 in (h, r, t) order; materialized."""
    return dense_row_numbers(ids.select("h", "r", "t"), [], ["h", "r", "t"], "ord")


def sample_positives(numbered: DataFrame, n: int, seed: int, steps: range | int = 0,
                     n_rows: int | None = None) -> DataFrame:
    """``n`` triples per step drawn uniformly with replacement: (step, sample_id, h, r, t).

    ``steps`` is one step number or a range of them; sample_id runs 0..n-1
    within each step.  Sampling a whole range at once lets a training epoch
    draw all of its batches in one job.
    """
    spark = numbered.sparkSession
    steps = range(steps, steps + 1) if isinstance(steps, int) else steps
    total = n_rows if n_rows is not None else numbered.count()
    if total == 0 or n <= 0 or len(steps) == 0:
        return spark.createDataFrame([], "step bigint, sample_id bigint, h bigint, r bigint, t bigint")
    ids = spark.range(len(steps) * n)
    draws = ids.select((F.lit(steps.start) + F.expr(f"id div {int(n)}") * steps.step).cast("long").alias("step"),
                       F.pmod(F.col("id"), F.lit(n)).alias("sample_id"))
    draws = draws.withColumn("ord", uniform_int(seed, "positive", total, "step", "sample_id"))
    return draws.join(numbered, "ord").select("step", "sample_id", "h", "r", "t")


def known_pairs(ids: DataFrame, side: str) -> DataFrame:
    """Distinct (anchor, r, x) of true triples: x is a true tail of (anchor=h, r) or a true head of (anchor=t, r)."""
    if side == TAIL:
        return ids.select(F.col("h").alias("anchor"), "r", F.col("t").alias("x")).distinct()
    return ids.select(F.col("t").alias("anchor"), "r", F.col("h").alias("x")).distinct()


def _exact_draw(pending: DataFrame, known: DataFrame, n_entities: int, seed: int, purpose: str,
                width: int = FREE_BLOCK) -> DataFrame:
    """Exact uniform draw over the entities outside each key's known set, for the few samples left.

    The ids of a key are cut into blocks of ``width``.  Running counts of free ids lead a draw to its block,
    and only there is it compared with known ids, so neither a row nor a task holds the whole known set of a key.
    """
    key = ["anchor", "r"]
    keys = pending.select(*key).distinct()
    taken = known.where(F.col("x").between(0, n_entities - 1)).join(keys, key, "left_semi").select(
        *key, F.expr(f"x div {width}").alias("block"), F.expr(f"x % {width}").alias("x"))
    last = max(n_entities - 1, 0) // width
    blocks = keys.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))).join(
        taken.groupBy(*key, "block").agg(F.count(F.lit(1)).alias("n")), [*key, "block"], "left")
    size = F.least(F.lit(width), F.lit(n_entities) - F.col("block") * width) - F.coalesce("n", F.lit(0))
    of_key = Window.partitionBy(*key)
    blocks = blocks.select(*key, "block", size.alias("free")).withColumns({
        "before": F.sum("free").over(of_key.orderBy("block")) - F.col("free"), "total": F.sum("free").over(of_key)})
    u = uniform_int(seed, purpose, F.greatest("total", F.lit(1)), "step", "sample_id")
    placed = pending.join(blocks, key).where((u >= F.col("before")) & (u < F.col("before") + F.col("free"))).select(
        *key, "block", "step", "sample_id", (u - F.col("before")).alias("u"))
    # A known id x with i known ids below it in its block has x - i free ones below it; draws from there on lie behind it.
    rank = F.row_number().over(Window.partitionBy(*key, "block").orderBy("x")) - 1
    steps = taken.join(placed.select(*key, "block").distinct(), [*key, "block"], "left_semi").select(
        *key, "block", F.lit(None).cast("long").alias("step"), F.lit(None).cast("long").alias("sample_id"),
        (F.col("x") - rank).alias("u"))
    upto = Window.partitionBy(*key, "block").orderBy("u").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = placed.unionByName(steps).withColumn("skipped", F.count_if(F.col("sample_id").isNull()).over(upto))
    return drawn.where("sample_id IS NOT NULL").withColumn("cand", F.col("block") * width + F.col("u") + F.col("skipped")).select(
        "step", "sample_id", *key, "cand")


def corrupt(samples: DataFrame, known: DataFrame, n_entities: int, seed: int, side: str,
            rounds: int = REJECTION_ROUNDS) -> DataFrame:
    """Replace one side of each (step, sample_id, h, r, t) with an entity that forms no true triple.

    ``known`` is ``known_pairs(ids, side)``.  All rejection rounds are drawn at
    once: ``rounds`` candidates per sample meet the true pairs in one equi-join,
    and one aggregation keeps each sample's first candidate that is not a true
    triple.  Samples with none take the exact draw.  Output adds neg_h and
    neg_t; samples whose key is linked to every entity are dropped.
    """
    anchor = "h" if side == TAIL else "t"
    key = ["step", "sample_id"]
    keyed = samples.select(*key, F.col(anchor).alias("anchor"), "r")
    tries = keyed.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    tries = tries.withColumn("cand", uniform_int(seed, side, n_entities, *key, "round"))
    truth = known.select("anchor", "r", F.col("x").alias("cand"), F.lit(True).alias("_hit"))
    tested = tries.join(truth, ["anchor", "r", "cand"], "left")
    free = F.col("_hit").isNull()
    first = tested.groupBy(*key, "anchor", "r").agg(
        F.min_by(F.when(free, F.col("cand")), F.when(free, F.col("round"))).alias("cand"))
    accepted = first.filter(F.col("cand").isNotNull()).select(*key, "cand")
    pending = first.filter(F.col("cand").isNull()).select(*key, "anchor", "r")
    exact = _exact_draw(pending, known, n_entities, seed, f"{side}:exact").select(*key, "cand")
    out = samples.join(accepted.unionByName(exact), key)
    if side == TAIL:
        return out.select(*key, "h", "r", "t", F.col("h").alias("neg_h"), F.col("cand").alias("neg_t"))
    return out.select(*key, "h", "r", "t", F.col("cand").alias("neg_h"), F.col("t").alias("neg_t"))


def training_pairs(samples: DataFrame, p_tail: DataFrame, known_tail: DataFrame, known_head: DataFrame,
                   n_entities: int, seed: int) -> DataFrame:
    """One negative per positive; the tail is replaced with the relation's ``p_tail``, else the head.

    ``samples`` is (step, sample_id, h, r, t); ``p_tail`` is (r, p_tail), one
    row per relation, broadcast after a size check.
    """
    probs = broadcast_if_small(p_tail.select("r", "p_tail"))
    cols = ["step", "sample_id", "h", "r", "t"]
    sided = samples.join(probs, "r", "left").withColumn(
        "_tail", uniform_double(seed, "side", "step", "sample_id") < F.coalesce("p_tail", F.lit(0.5)))
    # Both sides read the samples twice (draws and the final join); materialize them once.
    sided = sided.checkpoint(eager=True)
    tails = corrupt(sided.filter("_tail").select(*cols), known_tail, n_entities, seed, TAIL)
    heads = corrupt(sided.filter(~F.col("_tail")).select(*cols), known_head, n_entities, seed, HEAD)
    return tails.unionByName(heads)


def tail_probabilities(ids: DataFrame) -> DataFrame:
    """(r, p_tail) of the training triples."""
    return corruption_probability(ids)
