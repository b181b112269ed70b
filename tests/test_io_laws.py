"""Round trips of the text formats and checkpoints, and laws of the dump jobs."""

import os

import pytest
from pyspark.sql import functions as F

from kgframe.operators import encode
from kgframe.plans import dump_jobs, eval_jobs
from kgframe.sources import dictionaries, interchange, storage
from kgframe.sources.tables import read_table


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_dictionary_text_round_trip(spark, scratch):
    # Made-up dictionary file: a count header, tabs, a run of spaces, a space and tab, a CR ending, junk.
    raw = ["3", "/k/a\t0", "/k/b    1\r", "/k/c \t2", "not a line"]
    lines = spark.createDataFrame(list(enumerate(raw)), "line_no long, value string")
    parsed = dictionaries.read_dictionary(lines, "entity")
    assert sorted((r.term, r.id) for r in parsed.collect()) == [("/k/a", 0), ("/k/b", 1), ("/k/c", 2)]
    by_position = dictionaries.read_dictionary(lines, "entity", ids="position")
    assert sorted(r.id for r in by_position.collect()) == [0, 1, 2]
    check = dictionaries.check_dictionary(lines, "entity").first()
    assert (check.n_lines, check.n_terms, check.header_count, check.n_bad, check.n_space_separated,
            check.dense) == (5, 3, 3, 1, 1, True)
    text = dictionaries.dictionary_text_lines(parsed.select("term", "id"))
    path = os.path.join(scratch, "dict")
    dictionaries.write_text_in_order(text, path)
    back = spark.read.text(path).collect()
    assert [r.value for r in back] == ["3", "/k/a\t0", "/k/b\t1", "/k/c\t2"]


@pytest.mark.parametrize("order", ["htr", "hrt"])
@pytest.mark.parametrize("header", [True, False])
def test_id_triples_round_trip(spark, scratch, order, header):
    ids = spark.createDataFrame([(1, 5, 2), (1, 5, 2), (0, 0, 3)], "h long, t long, r long")
    path = os.path.join(scratch, f"t-{order}-{header}")
    interchange.write_id_triples(ids, path, order, header)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    first_line = open(os.path.join(path, files[0])).readline().strip() if header else None
    if header:
        assert first_line == "3"
    good, rejected = interchange.read_id_triples_text(spark, path, order)
    assert sorted(tuple(r) for r in good.collect()) == [(0, 3, 0), (1, 2, 5), (1, 2, 5)]
    assert rejected.count() == 0


def test_vectors_round_trip(spark, data_dir, scratch):
    vectors = read_table(spark, small(data_dir), "entity_vectors")
    path = os.path.join(scratch, "vec")
    interchange.write_vectors_text(vectors, path, "entity_id", "vec")
    back, rejected = interchange.read_vectors_text(spark, path)
    assert rejected.count() == 0
    want = {r.entity_id: [float(x) for x in r.vec] for r in vectors.collect()}
    assert {r.id: r.vec for r in back.collect()} == want


def test_snapshot_rerun_replaces(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    storage.write_snapshot(df, scratch)
    storage.write_snapshot(df.filter("x = 1"), scratch)
    assert storage.read_latest_snapshot(spark, scratch).count() == 1


def test_quarantine_law(spark, data_dir):
    classified = dump_jobs.classified_current(spark, small(data_dir))
    counts = dump_jobs.line_counts_per_shard(classified)
    lines = dump_jobs.current(spark, small(data_dir)).groupBy("source_file").count()
    joined = counts.join(lines, "source_file")
    assert joined.filter(F.col("n_statements") + F.col("n_comments") + F.col("n_bad") != F.col("count")).count() == 0
    assert joined.count() == lines.count()


def test_incremental_dictionary_never_renumbers(spark, data_dir, scratch):
    got = dump_jobs.incremental_dictionary_update(spark, small(data_dir), out_dir=scratch)
    first = got.filter("batch = 0")
    stored = storage.read_latest_snapshot(spark, os.path.join(scratch, "dictionaries"))
    assert first.count() > 0 and stored.count() == got.count()
    dense = got.groupBy("lang", "kind").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m"),
                                            F.count_distinct("id").alias("d"))
    assert dense.filter((F.col("m") != F.col("n") - 1) | (F.col("d") != F.col("n"))).count() == 0


def test_hits_curve_never_falls(spark, data_dir):
    curve = [r.hits_pct for r in eval_jobs.hits_at_k_curve(spark, small(data_dir)).orderBy("k").collect()]
    assert curve == sorted(curve)


def test_dump_files_bzip2_round_trip(spark, scratch):
    import bz2

    from kgframe.sources.dumps import read_dump_files, read_text_lines, write_text_lines

    # Made-up shards of two languages; the de/labels combination has no shard.
    rows = {("en", "labels"): ["<http://x/a> <http://x/p> \"é\" .", "# c"],
            ("fr", "links"): ["<http://x/b> <http://x/q> <http://x/c> ."]}
    for (lang, dataset), values in rows.items():
        os.makedirs(os.path.join(scratch, lang), exist_ok=True)
        with bz2.open(os.path.join(scratch, lang, f"{dataset}_{lang}.ttl.bz2"), "wt", encoding="utf-8") as f:
            f.write("\n".join(values) + "\n")
    got = read_dump_files(spark, scratch, langs=["en", "fr", "de"], datasets=["labels", "links"])
    want = sorted((lang, ds, v) for (lang, ds), vs in rows.items() for v in vs)
    assert sorted((r.lang, r.dataset, r.value) for r in got.collect()) == want
    assert read_dump_files(spark, scratch, langs=["de"]).count() == 0

    out = os.path.join(scratch, "filtered")
    write_text_lines(got.withColumn("line_no", F.lit(0)), out, compression="bzip2")
    assert sorted(r.value for r in read_text_lines(spark, out).collect()) == sorted(v for *_, v in want)


def test_named_triples_and_headers_from_files(spark, scratch):
    # Made-up test-set and id files: a short line, CR endings, a count header, a malformed id.
    with open(os.path.join(scratch, "test.txt"), "w", encoding="utf-8") as f:
        f.write("/k/a\t/k/b\t/r/x\r\n/k/c\n/k/d\t/k/e\t/r/y\n")
    named = interchange.read_named_triples(spark, os.path.join(scratch, "test.txt")).collect()
    assert sorted((r.head, r.tail, r.relation) for r in named) == sorted(
        [("/k/a", "/k/b", "/r/x"), ("/k/c", None, None), ("/k/d", "/k/e", "/r/y")])
    with open(os.path.join(scratch, "train2id.txt"), "w", encoding="utf-8") as f:
        f.write("3\n0 1 2\n4 5 6\r\n7 x 8\n")
    good, rejected = interchange.read_id_triples_text(spark, os.path.join(scratch, "train2id.txt"), "htr")
    assert sorted(tuple(r) for r in good.collect()) == [(0, 2, 1), (4, 6, 5)]
    assert rejected.count() == 1
