"""The audit of filters against a plain count for every order, on small made-up documents."""

import itertools
import random

import numpy as np
import pytest

from kgframe.llm import filter_audit


def _fails(text):
    words = text.replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return [len(words) < 200, 2 * len(set(words)) < len(words), 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            any(c in "#$%&*|" for c in text)]


def test_every_step_of_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "é" * 97 + "ABC", "é" * 96 + "ABCD", "a " * 199, "a " * 200]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([20, 4000]))}" for _ in range(rng.choice([30, 199, 200, 400]))]
        if rng.random() < 0.3:
            words[3] = "50%"
        if rng.random() < 0.4:
            words = [w.upper() for w in words]
        texts.append(" ".join(words))
    texts += texts[:40]
    rows = [(i * 7 % 1009, t, rng.choice(["en", "de", None]), i) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in rows[::2]] + [(5000, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part int").repartition(4)
    ratings = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.document_failures(docs, ratings), "ABCDE").collect()

    first = {}
    for i, t, *_ in sorted(rows):
        first.setdefault(t or "", i)
    rated = {i: (q == 1, x == 1) for i, q, x in labels}
    parts = {}
    for i, t, lang, _ in rows:
        parts.setdefault(lang or "", []).append((*_fails(t or ""), i > first[t or ""], *rated.get(i, (False, False))))
    want, shares = {}, {}
    for part, found in parts.items():
        for order in itertools.permutations(range(5)):
            left = found
            for step, k in enumerate(order, 1):
                gone, left = [d for d in left if d[k]], [d for d in left if not d[k]]
                shares[part, k] = shares.get((part, k), 0) + len(gone)
                want[part, "".join("ABCDE"[j] for j in order), step] = (
                    len(left), len(gone), sum(d[k] for d in found) - len(gone),
                    sum(d[k] and sum(d[:5]) == 1 for d in found), sum(d[5] for d in gone), sum(d[6] for d in gone))
    assert len(got) == len(want) == 600 * len(parts)
    for r in got:
        assert want[r.part, r.filter_order, r.step] == (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert r.shapley == shares[r.part, "ABCDE".index(r.filter_order[r.step - 1])]
    none = filter_audit.document_failures(docs.limit(0), ratings)
    assert filter_audit.audit_filters(none, "ABCDE").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_swaps_lead_through_all_orders(n):
    order, seen = list(range(n)), {tuple(range(n))}
    for at in filter_audit.adjacent_swaps(n):
        order[at], order[at + 1] = order[at + 1], order[at]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert len(seen) == np.prod(range(1, n + 1))
