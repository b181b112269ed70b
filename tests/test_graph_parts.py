"""Held-out splits, dense cores and connected parts against plain Python on small graphs."""

import os
import random

import duckdb
import pytest

from kgframe.functions import ntriples as nt
from kgframe.operators import core
from kgframe.plans import dump_jobs

IDS = "h long, r long, t long"


def _random_links(n, entities, relations, seed):
    pick = random.Random(seed)
    return [(int(entities * pick.random() ** 2), pick.randrange(relations), pick.randrange(entities)) for _ in range(n)]


def _plain_core(links, k):
    links = set(links)
    while True:
        degree = {}
        for h, r, t in links:
            for e in {h, t}:
                degree[e] = degree.get(e, 0) + 1
        left = {x for x in links if degree[x[0]] >= k and degree[x[2]] >= k}
        if left == links:
            return {e for h, _, t in links for e in (h, t)}
        links = left


@pytest.mark.parametrize("task_links", [1 << 20, 0])
def test_core_entities(spark, task_links):
    links = set(_random_links(260, 90, 3, 2)) | {(200, r, 200) for r in range(3)} | {(300, 0, 300), (300, 1, 301)}
    frame = spark.createDataFrame(sorted(links), IDS).checkpoint()
    for k in (2, 4):
        found = {r.id for r in core.core_entities(frame, k, task_links).collect()}
        assert found == _plain_core(links, k) and found
    assert core.core_entities(frame, 50, task_links).count() == 0


def test_core_of_a_long_chain_is_empty(spark):
    chain = spark.range(30_000).selectExpr("id AS h", "0L AS r", "id + 1 AS t")
    assert core.core_entities(chain, 2).count() == 0


@pytest.fixture(scope="module")
def links(data_dir):
    """Distinct IRI-to-IRI triples of the small dump, by SQL."""
    path = os.path.join(data_dir, "sf0.001", "rdf_lines.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rdf_lines AS SELECT * FROM read_parquet('{path}')")
    return set(con.execute(f"SELECT DISTINCT s, p, o FROM ({dump_jobs.RESOURCE_TRIPLES_SQL})").fetchall())


def test_training_set_files(spark, data_dir, scratch):
    split = dump_jobs.make_training_set(spark, os.path.join(data_dir, "sf0.001"), out_dir=f"{scratch}/set")
    rows = split.collect()

    def lines(name):
        folder = f"{scratch}/set/{name}"
        return [x for f in sorted(os.listdir(folder)) if f.startswith("part") for x in open(f"{folder}/{f}", encoding="utf-8").read().split("\n")[:-1]]

    names = []
    for name in ("entities", "relations"):
        count, *entries = lines(name)
        terms = [x.split("\t") for x in entries]
        assert int(count) == len(terms) and [int(i) for _, i in terms] == list(range(len(terms)))
        assert [t for t, _ in terms] == sorted((t for t, _ in terms), key=str.encode)
        names.append([t for t, _ in terms])
    count, *train = lines("train")
    assert int(count) == len(train) and sorted(train) == sorted(f"{r.h} {r.t} {r.r}" for r in rows if not r.held_out)
    held = [r for r in rows if r.held_out]
    assert len(held) == len(rows) // 20 > 0
    assert sorted(lines("test")) == sorted("\t".join([names[0][r.h], names[0][r.t], names[1][r.r]]) for r in held)
    statements = dump_jobs.statements(spark, os.path.join(data_dir, "sf0.001"), starting_with_bracket=True)
    raw = dump_jobs.current(spark, os.path.join(data_dir, "sf0.001")).where(f"value NOT LIKE '%{dump_jobs.RAW_PROPERTY_NAMESPACE}%'")
    wanted = statements.join(raw.select("source_file", "line_no"), ["source_file", "line_no"]).where(
        f"s_kind = '{nt.URI}' AND o_kind = '{nt.URI}'").select("s", "p", "o").distinct().collect()
    assert {(names[0][r.h], names[1][r.r], names[0][r.t]) for r in rows} == set(map(tuple, wanted))
