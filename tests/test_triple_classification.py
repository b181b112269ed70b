"""True triples against false ones: thresholds by trying all of them, and the laws of the job on the small tables."""

import json
import os
import random
from collections import defaultdict

from kgframe.operators.thresholds import best_thresholds
from kgframe.plans import eval_jobs


def _right(rows, threshold):
    return sum((score <= threshold) == true for true, score in rows)


def _is_best(rows, threshold):
    return _right(rows, threshold) == max(_right(rows, t) for t in [-1.0, *(score for _, score in rows)])


def test_best_thresholds(spark):
    pick = random.Random(6)
    rows = [(g, pick.random() < 0.5, float(pick.randrange(30)) + g) for g in (0, 0, 0, 1) for _ in range(150)]
    rows += [(2, False, 1.0), (3, True, 0.0), (4, True, 2.0), (4, False, 2.0)]
    frame = spark.createDataFrame(rows, "r long, is_true boolean, score double")
    found = {x.r: x.threshold for x in best_thresholds(frame, "r").collect()}
    assert set(found) == {0, 1, 2, 3, 4} and found[2] == -1.0
    assert all(_is_best([x[1:] for x in rows if x[0] == r], t) for r, t in found.items())


def test_false_triples_leave_out_what_is_known(spark):
    """Entity ids have gaps.  (1, 0) is linked to all of them as a head, so its head is replaced; 50 and 60 have no free side."""
    ids = spark.createDataFrame([(i,) for i in (1, 5, 9)], "id long")
    known = [(1, 0, 1), (1, 0, 5), (1, 0, 9), (5, 0, 7)] + [(h, 2, t) for h in (1, 5, 9) for t in (1, 5, 9)]
    test = [(i, 1, 0, 5) for i in range(40)] + [(40, 1, 2, 5)]
    pairs = eval_jobs.true_and_false_triples(spark.createDataFrame(test, "row_no long, h long, r long, t long"),
                                             spark.createDataFrame(known, "h long, r long, t long"), ids, 0).collect()
    assert {(p.row_no, p.is_true) for p in pairs} == {(i, true) for i in range(40) for true in (True, False)}
    assert {(p.h, p.r, p.t) for p in pairs if not p.is_true} == {(5, 0, 5), (9, 0, 5)}


def test_triple_classification(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "run")
    rows = eval_jobs.triple_classification(spark, root, out_dir=out).collect()
    test = eval_jobs.encoded_test_set(spark, root, "drop").select("h", "r", "t").collect()
    true, false = ({r.row_no: r for r in rows if r.is_true == side} for side in (True, False))
    assert [tuple(true[i])[3:6] for i in range(len(test))] == sorted(map(tuple, test)) and set(true) == set(false)
    known = {tuple(r) for r in eval_jobs.train_triples(spark, root).select("h", "r", "t").collect()} | set(map(tuple, test))
    by_relation = defaultdict(list)
    for i, r in false.items():
        assert (r.h, r.r, r.t) not in known and r.r == true[i].r and (r.h == true[i].h or r.t == true[i].t)
        assert r.tuning == true[i].tuning
    for r in rows:
        assert r.judged_true == (r.score <= r.threshold)
        if r.tuning:
            by_relation[r.r].append((r.is_true, r.score))
    thresholds = {r.r: r.threshold for r in rows}
    every = [x for xs in by_relation.values() for x in xs]
    assert all(_is_best(by_relation.get(r, every), t) for r, t in thresholds.items())
    with open(os.path.join(out, "triple_classification.json")) as f:
        judged = [r.judged_true == r.is_true for r in rows if not r.tuning]
        assert abs(json.load(f)["accuracy"] - sum(judged) / len(judged)) < 1e-12
