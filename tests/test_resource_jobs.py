"""Records, missing classes and graph patterns against plain Python."""

import itertools
import os
import random
from collections import defaultdict

import duckdb
import pytest

from kgframe.functions.ntriples import unescape_literal_text
from kgframe.operators import type_completion
from kgframe.plans import dump_jobs


@pytest.fixture(scope="module")
def stated(data_dir):
    """Distinct statements of the small dump, by SQL."""
    path = os.path.join(data_dir, "sf0.001", "rdf_lines.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rdf_lines AS SELECT * FROM read_parquet('{path}')")
    return set(con.execute(f"SELECT DISTINCT s, s_kind, p, o, o_kind, o_lang, o_datatype FROM ({dump_jobs.PARSE_NTRIPLES_SQL})").fetchall())


def _in_order(entries):
    return sorted(set(entries), key=lambda e: [(x is not None, (x or "").encode()) for x in (e if isinstance(e, tuple) else (e,))])


def _plain_suggestions(triples, k):
    classes, traits = defaultdict(set), defaultdict(set)
    for s, p, o in triples:
        if p == "type":
            classes[s].add(o)
        else:
            traits[s].add((p, "s"))
            traits[o].add((p, "o"))
    every = sorted({c for cs in classes.values() for c in cs}, key=str.encode)
    share = {c: sum(c in cs for cs in classes.values()) / len(classes) for c in every}
    votes, weight = {}, {}
    for f in {f for fs in traits.values() for f in fs}:
        having = [classes[x] for x in traits if f in traits[x] and x in classes and classes[x]]
        if having:
            votes[f] = {c: sum(c in cs for cs in having) / len(having) for c in every}
            weight[f] = sum((share[c] - votes[f][c]) ** 2 for c in every)
    rows = {}
    for x in traits:
        used = [f for f in traits[x] if weight.get(f, 0) > 0]
        if classes.get(x) or not used:
            continue
        score = {c: sum(weight[f] * votes[f][c] for f in used) / sum(weight[f] for f in used) for c in every}
        best = sorted((c for c in every if score[c] > 0), key=lambda c: (-round(score[c], 8), c.encode()))[:k]
        rows.update({(x, i + 1): (c, score[c]) for i, c in enumerate(best)})
    return rows


def _compare_suggestions(spark, triples, type_predicate="type"):
    got = type_completion.suggest_classes(spark.createDataFrame(triples, "s string, p string, o string"), type_predicate).collect()
    want = _plain_suggestions([(s, "type" if p == type_predicate else p, o) for s, p, o in triples], 3)
    assert {(r.term, r.position): r["class"] for r in got} == {key: c for key, (c, _) in want.items()}
    assert all(abs(r.score - want[r.term, r.position][1]) < 1e-9 for r in got)
    return len(got)


def test_suggest_classes_without_classes_or_rows(spark):
    for rows in ([], [("a", "p", "b")], [("a", "type", "C"), ("b", "p", "c")]):
        assert type_completion.suggest_classes(spark.createDataFrame(rows, "s string, p string, o string"), "type").count() == 0


def _plain_matches(triples, wanted):
    names = list(dict.fromkeys(t for p in wanted for t in p if t.startswith("?")))
    found = [{}]
    for pattern in wanted:
        longer = []
        for bound, triple in itertools.product(found, triples):
            new = dict(bound)
            if all((new.setdefault(t, x) if t.startswith("?") else t) == x for t, x in zip(pattern, triple, strict=True)):
                longer.append(new)
        found = longer
    return {tuple(b[n] for n in names) for b in found}
