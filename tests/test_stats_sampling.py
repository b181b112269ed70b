"""Relation statistics and negative sampling on a small graph built here."""

import pytest
from pyspark.sql import functions as F

from kgframe.operators import sampling, stats

# Six entities; (h, r, t) rows.
TRIPLES = [(0, 0, 1), (0, 0, 2), (0, 0, 4), (3, 0, 1), (1, 1, 5), (2, 1, 5), (4, 1, 5)]


def ids(spark, rows=TRIPLES):
    return spark.createDataFrame(rows, "h long, r long, t long")


def test_relation_cardinality(spark):
    got = {r.r: r for r in stats.relation_cardinality(ids(spark)).collect()}
    assert (got[0].freq, got[0].n_heads, got[0].n_tails, got[0].tph) == (4, 2, 3, 2.0)
    assert abs(got[0].hpt - 4 / 3) < 1e-12
    assert (got[1].freq, got[1].n_heads, got[1].n_tails, got[1].hpt) == (3, 3, 1, 3.0)
    p = {r.r: r.p_tail for r in stats.corruption_probability(ids(spark)).collect()}
    assert p == {0: 0.4, 1: 0.75}


def test_entity_frequency_and_known(spark):
    freq = {r.id: r.freq for r in stats.entity_frequency(ids(spark)).collect()}
    assert freq == {0: 3, 1: 3, 2: 2, 3: 1, 4: 2, 5: 3}
    known = {(r.anchor, r.r): r.known for r in stats.known_tails(ids(spark, TRIPLES + [(0, 0, 2)])).collect()}
    assert known[(0, 0)] == [1, 2, 4]


@pytest.mark.parametrize("width", [3, 7, 1 << 20])
def test_exact_draw_is_uniform_over_free_entities(spark, width):
    """Keys with some, all and none of 20 entities taken, in blocks smaller and larger than the id range."""
    taken = {(0, 0): {0, 1, 2, 5, 9, 10, 11, 12, 13, 14, 18}, (1, 0): set(range(20)), (2, 1): set()}
    known = spark.createDataFrame([(a, r, x) for (a, r), xs in taken.items() for x in xs] + [(0, 0, 77)], "anchor long, r long, x long")
    pending = spark.range(9000).selectExpr("0L AS step", "id AS sample_id", "id % 3 AS anchor", "(id % 3) div 2 AS r")
    drawn = sampling._exact_draw(pending, known, 20, 5, "test", width)
    counts = {(r.anchor, r.cand): r["count"] for r in drawn.groupBy("anchor", "cand").count().collect()}
    for (anchor, _), xs in taken.items():
        free = set(range(20)) - xs
        assert {c for a, c in counts if a == anchor} == free
        mean = 3000 / max(len(free), 1)
        assert sum((counts[anchor, c] - mean) ** 2 / mean for c in free) < 50


def test_negatives_are_never_true(spark):
    rows = ids(spark)
    numbered = sampling.number_triples(rows)
    pos = sampling.sample_positives(numbered, 500, seed=7)
    for side in (sampling.TAIL, sampling.HEAD):
        neg = sampling.corrupt(pos, sampling.known_pairs(rows, side), 6, seed=7, side=side)
        clash = neg.join(rows.select(F.col("h").alias("neg_h"), "r", F.col("t").alias("neg_t")),
                         ["neg_h", "r", "neg_t"])
        assert clash.count() == 0
        assert neg.count() == 500
        assert neg.filter((F.col("neg_t") < 0) | (F.col("neg_t") >= 6) | (F.col("neg_h") < 0)
                          | (F.col("neg_h") >= 6)).count() == 0


def test_key_linked_to_every_entity_is_dropped(spark):
    full = [(0, 0, t) for t in range(4)]
    rows = ids(spark, full)
    pos = sampling.sample_positives(sampling.number_triples(rows), 50, seed=1)
    neg = sampling.corrupt(pos, sampling.known_pairs(rows, sampling.TAIL), 4, seed=1, side=sampling.TAIL)
    assert neg.count() == 0


def test_sampling_ignores_partitioning(spark):
    rows = ids(spark)
    a = sampling.sample_positives(sampling.number_triples(rows.repartition(1)), 200, seed=3)
    b = sampling.sample_positives(sampling.number_triples(rows.repartition(7)), 200, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_positive_draws_follow_row_shares(spark):
    rows = ids(spark, TRIPLES + [(0, 0, 1)] * 3)
    n = 20000
    got = sampling.sample_positives(sampling.number_triples(rows), n, seed=11)
    share = got.filter("h = 0 and r = 0 and t = 1").count() / n
    assert abs(share - 4 / 10) < 4 * (0.4 * 0.6 / n) ** 0.5 + 0.001


def test_training_pairs_keep_one_side(spark):
    rows = ids(spark)
    pos = sampling.sample_positives(sampling.number_triples(rows), 300, seed=5)
    pairs = sampling.training_pairs(pos, stats.corruption_probability(rows), sampling.known_pairs(rows, "tail"),
                                    sampling.known_pairs(rows, "head"), 6, seed=5)
    assert pairs.filter((F.col("neg_h") != F.col("h")) & (F.col("neg_t") != F.col("t"))).count() == 0
    again = sampling.training_pairs(pos, stats.corruption_probability(rows), sampling.known_pairs(rows, "tail"),
                                    sampling.known_pairs(rows, "head"), 6, seed=5)
    assert sorted(pairs.collect()) == sorted(again.collect())
