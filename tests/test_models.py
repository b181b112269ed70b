"""Scores, gradients, one optimizer step and relation ranking on vectors built here."""

import numpy as np
import pytest

from kgframe.functions import vectors as V
from kgframe.operators import scoring

H, R, T = np.array([[1.0, 2.0]]), np.array([[1.0, 1.0]]), np.array([[3.0, 1.0]])


def rel(**extra):
    out = {"vec": R[:, None]}
    out.update({k: v[:, None] for k, v in extra.items()})
    return out


@pytest.mark.parametrize("model, extra, hp, tp, l1, l2", [
    ("transe", {}, None, None, 3.0, 5.0),
    ("transh", {"normal": np.array([[0.0, 2.0]])}, None, None, 2.0, 2.0),
    ("transr", {"matrix": np.array([[[1.0, 2.0], [0.0, 3.0]]])}, None, None, 9.0, 45.0),
    ("transd", {"transfer": np.array([[2.0, 1.0]])}, np.array([[1.0, 0.0]]), np.array([[0.0, 2.0]]), 4.0, 10.0),
])
def test_scores(model, extra, hp, tp, l1, l2):
    args = (model, H[:, None], T[:, None], rel(**extra), None if hp is None else hp[:, None],
            None if tp is None else tp[:, None])
    assert V.scores(*args, norm="l1")[0, 0] == pytest.approx(l1)
    assert V.scores(*args, norm="l2sq")[0, 0] == pytest.approx(l2)


def test_transr_paper_variant():
    m = {"vec": R[:, None], "matrix": np.array([[[[1.0, 2.0], [0.0, 3.0]]]])}
    assert V.scores("transr", H[:, None], T[:, None], m, norm="l1", project_relation=False)[0, 0] == 5.0
    assert V.scores("transr", H[:, None], T[:, None], m, norm="l2sq", project_relation=False)[0, 0] == 17.0


def test_relation_ranking(spark):
    ents = spark.createDataFrame([(0, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 1.0])], "id long, vec array<double>")
    rels = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "id long, vec array<double>")
    test = spark.createDataFrame([(0, 0, 1), (1, 1, 2), (0, 0, 2), (0, 1, 2)], "h long, r long, t long")
    ranks = {(r.h, r.r, r.t): r.rank_transe for r in scoring.rank_true_relations(test, scoring.Model(ents, rels))
             .collect()}
    assert ranks == {(0, 0, 1): 1, (1, 1, 2): 1, (0, 0, 2): 2, (0, 1, 2): 3}
    scores = {(r.h, r.t, r.cand): r.score for r in scoring.candidate_scores(test.select("h", "t").distinct(),
                                                                             scoring.Model(ents, rels)).collect()}
    assert [scores[(0, 1, c)] for c in range(3)] == [0.0, 2.0, 1.0]
    top = scoring.candidate_scores(test.select("h", "t").distinct(), scoring.Model(ents, rels), k=2).collect()
    assert {(r.h, r.t, r.position): r.cand for r in top}[(0, 2, 1)] == 2


def test_ranking_in_blocks_equals_single_block(spark, monkeypatch):
    rng = np.random.default_rng(1)
    ents = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(20)], "id long, vec array<double>")
    rels = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(9)], "id long, vec array<double>")
    test = spark.createDataFrame([(int(a), int(b), int(c)) for a, b, c in rng.integers(0, [20, 9, 20], (40, 3))],
                                 "h long, r long, t long").distinct().withColumn("n", __import__(
                                     "pyspark.sql.functions", fromlist=["lit"]).lit(1).cast("long"))
    model = scoring.Model(ents, rels)
    one = {(r.h, r.r, r.t): (r.rank_transe, r.pred_transe) for r in scoring.rank_true_relations(test, model).collect()}
    monkeypatch.setattr(scoring, "RELATION_BLOCK_BYTES", 8 * 5 * 3)
    assert len(scoring.relation_blocks(rels, ["vec"])) > 1
    many = {(r.h, r.r, r.t): (r.rank_transe, r.pred_transe) for r in scoring.rank_true_relations(test, model)
            .collect()}
    assert one == many


def test_null_scores_rank_last_whatever_the_number_of_blocks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    ents = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(6)], "id long, vec array<double>")
    rels = spark.createDataFrame([(i, rng.normal(size=4).tolist(), [0.0] * 4 if i == 3 else rng.normal(size=4).tolist())
                                  for i in range(7)], "id long, vec array<double>, normal array<double>")
    test = spark.createDataFrame([(h, r, 5, 1) for h in range(3) for r in (2, 3)], "h long, r long, t long, n long")

    def ranks():
        found = scoring.rank_true_relations(test, scoring.Model(ents, rels), ["transh"]).collect()
        return {(r.h, r.r): (r.rank_transh, r.pred_transh) for r in found}

    one = ranks()
    assert all(rank == 7 for (_, r), (rank, _) in one.items() if r == 3)  # a normal of length zero has no score
    monkeypatch.setattr(scoring, "RELATION_BLOCK_BYTES", 200)
    assert ranks() == one
