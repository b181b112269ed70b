"""Physical-plan properties the jobs rely on for scale."""

import os

from kgframe.plans import dump_jobs, stats_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_pattern_runs_once_per_line(spark, data_dir):
    plan = plan_of(dump_jobs.relation_fanout_report(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("regexp_replace(value") == 1


def test_current_lines_limit_before_shuffle(spark, data_dir):
    plan = plan_of(dump_jobs.keep_statement_lines(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(stats_jobs.relation_frequency(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<r:bigint>" in scan


def test_known_sets_aggregate_partially(spark, data_dir):
    plan = plan_of(stats_jobs.known_tails(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("HashAggregate") >= 2
