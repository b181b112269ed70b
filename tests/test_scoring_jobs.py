"""Scoring and evaluation jobs against a direct NumPy computation and their laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgframe.plans import eval_jobs
from kgframe.sources.tables import read_table


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def numpy_scores(spark, root, model, project_relation=True):
    ents = {r.entity_id: (np.array(r.vec, float), np.array(r.transfer, float))
            for r in read_table(spark, root, "entity_vectors").collect()}
    rels = {r.relation_id: r for r in read_table(spark, root, "relation_vectors").collect()}
    out = []
    for row in read_table(spark, root, "train_ids").collect():
        (h, hp), (t, tp), rr = ents[row.h], ents[row.t], rels[row.r]
        r = np.array(rr.vec, float)
        if model == "transe":
            x = h + r - t
        elif model == "transh":
            w = np.array(rr.normal, float)
            n = w / np.linalg.norm(w)
            x = (h - (h @ n) * n) + r - (t - (t @ n) * n)
        elif model == "transr":
            m = np.array(rr.matrix, float).reshape(50, 50)
            x = m @ h + (m @ r if project_relation else r) - m @ t
        else:
            rp = np.array(rr.transfer, float)
            x = (h + (h @ hp) * rp) + r - (t + (t @ tp) * rp)
        out.append(((row.h, row.r, row.t), np.abs(x).sum()))
    return sorted(out)


def test_relation_prediction_laws(spark, data_dir):
    root = small(data_dir)
    hits = eval_jobs.hits_at_k(spark, root).first()
    flags = eval_jobs.hit_flags(spark, root)
    assert flags.count() == hits.n_scored
    assert 100.0 * flags.agg(F.sum("hit")).first()[0] / hits.n_scored == pytest.approx(hits.hits_pct)
    confusion = eval_jobs.relation_confusion(spark, root)
    same = confusion.filter(F.col("r") == F.col("predicted")).agg(F.sum("n")).first()[0] or 0
    assert same == flags.agg(F.sum("hit")).first()[0]
    top = eval_jobs.top_relations(spark, root, k=3)
    first = {(r.h, r.t): r.cand for r in top.filter("position = 1").collect()}
    pred = {(r.h, r.t): r.pred_transe for r in eval_jobs.ranks(spark, root).collect()}
    assert all(first[k] == v for k, v in pred.items())
    per = eval_jobs.per_relation_hits(spark, root)
    assert per.agg(F.sum("n")).first()[0] == hits.n_scored
