"""Classifiers, mixing, language model, token records and packing on small made-up rows."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kgframe.llm import backoff_lm, jobs, mixing, packing, quality, records
from kgframe.llm.hashed_text import Features

ODD_TEXTS = [None, "", " \n ", "a  \n b", "the <|endoftext|> end", "word " * 3000, "x y  z\n"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(name, end, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], dtype="<u4") for t in texts]


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up documents of three grades that differ in one word each."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        grade = i % 3
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 60))] + [("junk", "plain", "fine")[grade]]
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade, "old"))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int, selected string")


def test_quality_of_held_out_documents(rated):
    model = quality.train_quality_model(rated, rated.where("doc_id < 400").select("doc_id", "grade"))
    assert model.thresholds[0] < model.thresholds[1]
    graded = quality.grade_documents(rated.where("doc_id >= 400"), model, wanted=1, least=0.5).collect()
    assert np.mean([(r.grade >= 1) == r.selected for r in graded]) > 0.95
    means = [np.mean([r.expected_grade for r in graded if r.grade == g]) for g in range(3)]
    assert means[0] < means[1] < means[2]


def test_toxic_documents_are_not_selected(rated):
    """Of the made-up documents, those with "plain" count as well written but toxic."""
    labels = rated.select("doc_id", (F.col("grade") > 0).cast("int").alias("quality"),
                          (F.col("grade") == 1).cast("int").alias("toxic"))
    graded = jobs.select_good_texts(rated, labels.where("doc_id < 400")).where("doc_id >= 400").collect()
    assert np.mean([r.selected == (r.grade == 2) for r in graded]) > 0.93


def test_ordinal_fit_is_at_the_maximum_of_its_likelihood():
    """No small change of a weight or threshold makes the ratings likelier."""
    rng = np.random.default_rng(6)
    columns, truth = np.tile(np.arange(3, dtype=np.int32), 300), rng.normal(size=900).astype(np.float32)
    x = Features(np.arange(301) * 3, columns, truth, np.zeros(300))
    scores = truth.reshape(300, 3) @ [1.0, -2.0, 0.5] + rng.logistic(size=300)
    grades = (scores > -0.7).astype(int) + (scores > 1.2)
    model = quality.fit_ordinal(x, grades, 3, steps=3000, rate=0.02, penalty=0)

    def loss(weights, cuts):
        below = 1 / (1 + np.exp(truth.reshape(300, 3) @ weights - np.array([[-np.inf], [cuts[0]], [cuts[1]], [np.inf]])))
        return -np.log(below[grades + 1, np.arange(300)] - below[grades, np.arange(300)]).sum()

    best = np.concatenate([model.weights[:3], model.thresholds]).astype(float)
    for k in range(5):
        for step in (-0.05, 0.05):
            other = best.copy()
            other[k] += step
            assert loss(other[:3], other[3:]) > loss(best[:3], best[3:])


def test_quality_of_odd_texts_and_without_ratings(spark, rated):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    model = quality.train_quality_model(rated, rated.limit(0).select("doc_id", "grade"))
    assert quality.grade_documents(docs, model).count() == len(ODD_TEXTS)
    assert quality.grade_documents(docs.limit(0), model).count() == 0


def test_mixing_meets_targets_and_copies_follow_rates(rated):
    labels = rated.where("doc_id < 400").select("doc_id", "grade")
    model = mixing.train_domain_model(rated, labels, "grade", 3)
    rates, mix = mixing.mixing_rates(rated, model, [0.2, 0.3, 0.5])
    rows = rates.collect()
    tokens = sum(np.array(r.membership) * r.tokens * r.rate for r in rows)
    assert np.allclose(tokens / sum(r.tokens for r in rows), [0.2, 0.3, 0.5], atol=0.01)
    assert np.allclose(mix.reached, [0.2, 0.3, 0.5], atol=0.01) and all(r.rate >= 0 for r in rows)
    used = mixing.use_at_rate(rated, model, mix)
    copies = {r.doc_id: r["count"] for r in used.groupBy("doc_id").count().collect()}
    assert used.columns == rated.columns
    assert all(math.floor(r.rate) <= copies.get(r.doc_id, 0) <= math.ceil(r.rate) for r in rows)


def test_rare_domain_reaches_its_target_unless_rates_are_capped(spark):
    """One document in a hundred is of the first domain, which should have a tenth of the tokens."""
    judged = spark.range(1000).selectExpr("100L AS tokens", "IF(id % 100 = 0, array(0.98D, 0.02D), array(0.001D, 0.999D)) AS membership")
    free, capped = (mixing.solve_rates(judged, [0.1, 0.9], most=most) for most in (None, 4.0))
    assert np.allclose(free.reached, [0.1, 0.9], atol=0.005)
    assert capped.reached[0] < 0.05 and judged.select(F.max(mixing.rate(F.col("membership"), capped))).first()[0] <= 4


def test_mixing_of_no_documents(rated):
    model = mixing.train_domain_model(rated, rated.limit(0), "grade", 2)
    assert mixing.mixing_rates(rated.limit(0), model, [1, 1])[0].count() == 0


def test_language_model_is_a_distribution_and_learns(spark):
    rng = random.Random(5)
    phrases = ["the cat sat on", "a dog ran to", "the dog sat on"]
    texts = [" ".join(rng.choice(phrases) for _ in range(30)) for _ in range(80)]
    size = backoff_lm.training_size(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = {w for t in texts for w in [*t.split(), None]}
    assert size == (sum(len(t.split()) + 1 for t in texts), len(words))
    rest = size.tokens + size.distinct + 1
    ended = [[*t.split(), None] for t in texts]
    seen = Counter(tuple(t[i:i + k]) for t in ended for k in (1, 2, 3) for i in range(len(t) - k + 1))

    def chance(state, word):
        if not state:
            return (seen[(word,)] + 1) / rest
        fail = (seen[state] + 1) ** -0.25
        return fail * chance(state[1:], word) + (1 - fail) * seen[(*state, word)] / max(seen[state], 1)

    words = [k[0] for k in seen if len(k) == 1]
    for state in [(), ("zzz",), ("zzz", "the"), *(k for k in seen if len(k) < 3 and k[-1])]:  # all words and one unseen word
        assert abs(sum(chance(state, w) for w in [*words, "yyy"]) - 1) < 1e-9
    odd = ["the cat sat on a dog", "zzz the dog", "dog", "", "on on on the the cat", "The CAT sat on a dog ran to", None,
           " ".join(rng.choice(["the", "cat", "zzz", "a", "dog", "ran"]) for _ in range(900)), "a dog ran to " * 200]
    rows = [(-1 - i, t, True) for i, t in enumerate(texts)] + [(i, t, None if i % 2 else False) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    for chars in (9, 2000, 1 << 20):
        got = backoff_lm.score(docs, F.col("learns"), block_chars=chars, part_chars=chars).collect()
        assert len(got) == len(rows)
        for r in got:
            text = [*(texts[-1 - r.doc_id] if r.doc_id < 0 else odd[r.doc_id] or "").lower().split(), None]
            assert r.n_tokens == len(text) and r.n_known == sum(w in words for w in text)
            assert r.score == pytest.approx(sum(math.log10(chance(tuple(text[max(0, i - 2):i]), w)) for i, w in enumerate(text)))
            assert r.base_score == pytest.approx(sum(math.log10((seen[(w,)] + 1) / rest) for w in text))


def test_language_model_keeps_rare_phrases_of_large_tables(spark):
    """Phrases seen twice count as much among 400,000 other words as among few."""
    phrase = "seven green boats left harbour"
    for others in (10, 400):
        texts = [phrase, phrase, *(" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(others))]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        row = backoff_lm.score(docs, F.lit(True), part_chars=500_000).where("doc_id = 0").first()
        assert row.score > row.base_score + 10


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = backoff_lm.score(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)
    assert backoff_lm.score(docs.limit(0), F.lit(True)).count() == 0


def test_records_round_trip_and_shuffled_reads(spark, scratch):
    rows = [(9 - i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "none"), (9, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    index = records.write_token_records(docs, f"{scratch}/records", tokenizer_path("byte_bpe_50k.json"), 2)
    got = records.read_token_records(records.with_global_start(index), f"{scratch}/records").orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want = expected_ids("byte_bpe_50k.json", 2, [t for _, t in order])
    assert [(r.doc_id, r.tokens) for r in got] == [(i, x.tobytes()) for (i, _), x in zip(order, want)]
    assert [r.start for r in got] == [sum(map(len, want[:k])) for k in range(len(want))]
    some = records.read_token_records(index.where("n_tokens > 3").orderBy(F.rand(1)), f"{scratch}/records", tasks=2)
    assert {bytes(r.tokens) for r in some.collect()} == {x.tobytes() for x in want if len(x) > 3}
    empty = records.write_token_records(docs.limit(0), f"{scratch}/none", tokenizer_path("byte_bpe_50k.json"), 2)
    assert records.read_token_records(empty, f"{scratch}/none").count() == 0


def test_damaged_record_is_noticed():
    frame = bytearray(records.frame_record(5, np.arange(9), False))
    assert records.open_record(bytes(frame))[1].tolist() == list(range(9))
    for at in (0, 9, 20, len(frame) - 1):
        bad = frame.copy()
        bad[at] ^= 1
        with pytest.raises(records.DamagedRecord):
            records.open_record(bytes(bad))


def test_packing_places_every_id_once(spark):
    texts = ODD_TEXTS * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 1, length=512, group_docs=70, spaces=False)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    want, fill, covered = expected_ids("word_bpe_49k.json", 1, texts), {}, {}
    for r in rows:
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
        assert zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        covered.setdefault(r.doc_id, []).append((r.start, r.length))
    assert max(fill.values()) <= 512
    for i, spans in covered.items():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] == len(want[i])
    assert len(covered) == len(texts)
    assert packing.pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json"), 1).count() == 0


def test_first_fit_decreasing_equals_a_scan_of_bins():
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    free = []
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
        if at == len(free):
            free.append(100)
        assert (bins[i], offsets[i]) == (at, 100 - free[at])
        free[at] -= sizes[i]
