"""Streaming over landings: batch boundaries, re-landed shards and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kgframe.plans import dump_jobs
from kgframe.sources.tables import RDF_LINES

NEEDLE = "http://kb.example.org/property/"


def landings(spark, folder):
    """Made-up shard landings: shard b lands again a day later with a changed line and a new bad line."""
    t0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    a = "dumps/core/en/links_en.part-000.ttl.bz2"
    b = "dumps/core/fr/links_fr.part-000.ttl.bz2"
    first = [(a, 1, "# started", t0), (a, 2, "<http://x/a> <http://x/p> <http://x/b> .", t0),
             (a, 3, f"<http://x/a> <{NEEDLE}q> \"v\" .", t0)]
    second = [(b, 1, "<http://x/c> <http://x/p> <http://x/d> .", t0 + dt.timedelta(hours=5)),
              (b, 2, "<http://x/c> <http://x/r> \"w\"@fr .", t0 + dt.timedelta(hours=5))]
    third = [(b, 1, "<http://x/c> <http://x/q> <http://x/e> .", t0 + dt.timedelta(days=1)),
             (b, 2, "<http://x/c> <http://x/r> \"w\"@fr .", t0 + dt.timedelta(days=1)),
             (b, 3, "<http://x/c> <http://x/r", t0 + dt.timedelta(days=1))]
    for i, rows in enumerate((first, second, third)):
        spark.createDataFrame(rows, RDF_LINES).coalesce(1).write.parquet(os.path.join(folder, f"landing-{i}"))
    return os.path.join(folder, "landing-*")


def as_table(spark, source):
    return spark.read.schema(RDF_LINES).parquet(source)


def test_batch_current_lines_agree(spark, scratch):
    source = landings(spark, scratch)
    lines = as_table(spark, source)
    merged = dump_jobs.merge_landing(None, lines)
    again = dump_jobs.merge_landing(merged, lines)
    assert sorted(merged.collect()) == sorted(again.collect())
    assert merged.filter(F.col("source_file").contains("fr")).count() == 3
