"""Path rules against SQL, with hubs and without."""

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kgframe.operators import path_rules
from kgframe.plans import stats_jobs


def _by_sql(source):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW train_ids AS {source}")
    return {r[:3]: r[3:] for r in con.execute(stats_jobs.PATH_RULES_SQL).fetchall()}


def _as_dict(rules):
    rows = [tuple(r) for r in rules.collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3:] for r in rows}


@pytest.mark.parametrize("task_paths", [path_rules.TASK_PATHS, 50])
def test_paths_through_hubs_count(spark, tmp_path, task_paths):
    pick = random.Random(5)
    links = [(int(40 * pick.random() ** 2), pick.randrange(3), int(40 * pick.random() ** 2)) for _ in range(900)]
    frame = spark.createDataFrame(links, "h long, r long, t long")
    frame.toPandas().to_parquet(tmp_path / "links.parquet")
    want = _by_sql(f"SELECT * FROM read_parquet('{tmp_path / 'links.parquet'}')")
    assert want and _as_dict(path_rules.path_rules(frame, 10, task_paths)) == want


def test_paths_of_a_task_are_counted_a_few_at_a_time():
    pick = np.random.default_rng(3)
    h, r, t = (pick.integers(0, n, 600) for n in (30, 4, 30))
    links = sorted({x for x in zip(h.tolist(), r.tolist(), t.tolist()) if x[0] != x[2]})
    first = pa.table(dict(zip("hrt", map(list, zip(*links)))))
    second = first.rename_columns(["h2", "r2", "t2"])
    pairs = {(a, b, x, z) for x, a, y in links for y2, b, z in links if y == y2 and x != z}
    known = set(links)
    want = Counter((a, b, None) for a, b, _, _ in pairs) + Counter((a, b, c) for a, b, x, z in pairs for c in range(4) if (x, c, z) in known)
    for at_once in (1, 100, 1 << 20):
        got = path_rules.count_paths(first, second, at_once).to_pylist()
        assert len(got) == len(want) and {(g["r1"], g["r2"], g["r3"]): g["n"] for g in got} == want


def test_no_rules_without_rows(spark):
    assert path_rules.path_rules(spark.createDataFrame([], "h long, r long, t long")).count() == 0


def test_rules_of_the_training_graph(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want = _by_sql(f"SELECT * FROM read_parquet('{root}/train_ids.parquet')")
    assert want and _as_dict(stats_jobs.path_rules(spark, root)) == want
