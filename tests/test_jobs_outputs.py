"""Outputs of jobs that write files or validate tables, on the small table set."""

import os

from pyspark.sql import functions as F

from kgframe.plans import dump_jobs, eval_jobs
from kgframe.sources import storage
from kgframe.sources.tables import read_table


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_land_triples_rerun_replaces(spark, data_dir, scratch):
    first = dump_jobs.land_triples(spark, small(data_dir), table_root=scratch).count()
    again = dump_jobs.land_triples(spark, small(data_dir), table_root=scratch).count()
    assert first == again == dump_jobs.parse_ntriples(spark, small(data_dir)).count()
    landed = storage.latest_snapshot(spark, os.path.join(scratch, "triples"))
    assert any(name.startswith("lang=") for name in os.listdir(landed))
    files = [sum(name.endswith(".parquet") for name in names) for _, _, names in os.walk(landed)]
    assert max(files) == 1  # little data, so one file in each folder


def test_landed_folder_named_by_digits_stays_text(spark, scratch):
    row = [("en", "007", "en/007_en.ttl", 1, "<s>", "<p>", "<o>")]
    landed = spark.createDataFrame(row, "lang string, dataset string, source_file string, line_no long, s string, p string, o string")
    storage.write_snapshot(landed, os.path.join(scratch, "triples"), partition_by=("lang", "dataset"))
    assert dump_jobs.read_landed_triples(spark, scratch).first().dataset == "007"


def test_current_lines_merge_is_idempotent(spark, data_dir, scratch):
    once = dump_jobs.current_lines_merge(spark, small(data_dir), table_root=scratch)
    n = once.count()
    twice = dump_jobs.current_lines_merge(spark, small(data_dir), table_root=scratch)
    assert twice.count() == n == dump_jobs.read_dump_set(spark, small(data_dir)).count()
    assert once.groupBy("source_file", "line_no").count().filter("count > 1").count() == 0


def test_quarantine_holds_every_bad_line(spark, data_dir, scratch):
    bad = dump_jobs.quarantine_bad_lines(spark, small(data_dir), out_dir=scratch)
    classified = dump_jobs.classified_current(spark, small(data_dir))
    assert bad.count() == classified.filter("line_kind = 'bad'").count()
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_mean_ranks_weigh_repeated_rows(spark):
    ranked = spark.createDataFrame([(1, 3), (4, 1)], "rank_transe long, n long")
    assert tuple(eval_jobs.mean_ranks(ranked).first()) == (4, 7 / 4, 3.25 / 4)
    assert tuple(eval_jobs.mean_ranks(ranked.limit(0)).first()) == (0, None, None)
