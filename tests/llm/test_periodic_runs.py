"""Runs of repeated words against a search of all stretches, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from kgframe.llm import periodic_runs
from kgframe.llm.text_arrays import prepare_workers


def _plain_runs(words, least_words=2, least_periods=2):
    found, covered = [], {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = any(s <= start and end <= e for s, e, _ in covered.get("all", []))
            if end - start >= 2 * period and not smaller:
                covered.setdefault("all", []).append((start, end, period))
                if end - start >= max(least_words, least_periods * period):
                    found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_all_runs_of_random_strings():
    rng = np.random.default_rng(2)
    for size in [0, 1, 2, 3, *rng.integers(4, 70, 400)]:
        letters = rng.integers(1, rng.integers(2, 5), size)
        assert list(map(tuple, periodic_runs.all_runs(letters).tolist())) == _plain_runs(letters.tolist())
    assert periodic_runs.all_runs(np.ones(5000, np.int64)).tolist() == [[0, 5000, 1]]


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "a a a a a", "é é é é é é", "x \x0b" * 20_000, "a b " * 3 + "a", "a b " * 4, "b a b a b a b a a a a a a a"]
    for _ in range(300):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 60))]
        for _ in range(rng.randrange(3)):
            at, size = rng.randrange(len(words)), rng.randrange(1, 9)
            words[at:at] = words[at:at + size] * rng.randrange(3, 7)
        texts.append(" ".join(words))
    texts += [" ".join(f"w{i % 700}" for i in range(4200)), " ".join(f"w{i}" for i in range(4200))]
    prepare_workers(spark)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(4)
    rows = docs.select("doc_id", periodic_runs.find_runs("text").alias("found")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        want = [(0, 20_000, 1)] if r.doc_id == 6 else [] if len(set(words)) == len(words) else _plain_runs(words, 6, 4)
        assert [tuple(x) for x in r.found.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert docs.limit(0).select(periodic_runs.find_runs("text")).count() == 0


def test_other_lengths_and_periods():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(40))) for _ in range(200)]
    for least, periods in ((2, 2), (9, 3), (4, 5)):
        runs, _ = periodic_runs.runs_of_texts(pa.array(texts), least, periods)
        assert [[tuple(x) for x in r.tolist()] for r in runs] == [_plain_runs(t.split(), least, periods) for t in texts]
