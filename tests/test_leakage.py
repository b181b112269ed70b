"""Repeated and reversed links on small graphs, worked out by hand."""

from kgframe.operators import leakage

IDS = "h long, r long, t long"


def test_relations_that_repeat_or_reverse(spark):
    ids = spark.createDataFrame(
        [(1, 0, 2), (1, 0, 2), (3, 0, 4), (1, 1, 2), (2, 2, 1), (1, 2, 2), (5, 3, 5), (6, 4, 7), (None, 0, 2)], IDS)
    found = {tuple(r) for r in leakage.relation_overlap(ids).collect()}
    assert found == {(0, 1, 2, 1, 1, 0), (0, 2, 2, 2, 1, 1), (1, 2, 1, 2, 1, 1), (2, 2, 2, 2, 2, 2)}
    assert leakage.relation_overlap(ids.limit(0)).count() == 0


def test_held_out_rows_given_away(spark):
    ids = spark.createDataFrame([(1, 0, 2), (1, 0, 2), (1, 1, 2), (4, 0, 3), (5, 0, 5)], IDS)
    held_out = spark.createDataFrame([(1, 0, 2), (1, 0, 2), (3, 0, 4), (5, 0, 5), (8, 0, 9), (1, 2, 2)], IDS)
    found = {tuple(r) for r in leakage.held_out_leakage(held_out, ids).collect()}
    assert found == {(0, 5, 3, 2, 1), (2, 1, 0, 1, 0)}
    assert leakage.held_out_leakage(held_out.limit(0), ids).count() == 0
    assert {tuple(r) for r in leakage.held_out_leakage(held_out, ids.limit(0)).collect()} == {(0, 5, 0, 0, 0), (2, 1, 0, 0, 0)}
