"""Statistics jobs over the encoded training triples (``train_ids`` rows as given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgframe.operators import leakage, stats
from kgframe.operators.path_rules import path_rules as mine_path_rules
from kgframe.sources.tables import read_table


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "train_ids").select("h", "r", "t")


def entity_frequency(spark: SparkSession, root: str) -> DataFrame:
    return stats.entity_frequency(training_rows(spark, root))


def relation_frequency(spark: SparkSession, root: str) -> DataFrame:
    return stats.relation_frequency(training_rows(spark, root))


def relation_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return stats.relation_cardinality(training_rows(spark, root))


def corruption_probability(spark: SparkSession, root: str) -> DataFrame:
    return stats.corruption_probability(training_rows(spark, root))


def known_tails(spark: SparkSession, root: str) -> DataFrame:
    return stats.known_tails(training_rows(spark, root))


def known_heads(spark: SparkSession, root: str) -> DataFrame:
    return stats.known_heads(training_rows(spark, root))


def hub_entities(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return stats.hub_entities(training_rows(spark, root), k)


def approx_relation_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_relation_cardinality(training_rows(spark, root))


def path_rules(spark: SparkSession, root: str, min_support: int = 10) -> DataFrame:
    """Two-step paths of the training graph that imply a direct relation, with their support and confidence."""
    return mine_path_rules(training_rows(spark, root), min_support)


def relation_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Relations that repeat or reverse one another, which makes link prediction look easier than it is."""
    return leakage.relation_overlap(training_rows(spark, root))


# DuckDB SQL stating the same results, over the ``train_ids`` table, used to test the jobs above.
ENTITY_FREQUENCY_SQL = """
SELECT id, count(*)::BIGINT AS freq
FROM (SELECT h AS id FROM train_ids UNION ALL SELECT t AS id FROM train_ids)
GROUP BY id
"""

RELATION_FREQUENCY_SQL = """
SELECT r, count(*)::BIGINT AS freq FROM train_ids GROUP BY r
"""

RELATION_CARDINALITY_SQL = """
SELECT r, count(*)::BIGINT AS freq, count(DISTINCT h)::BIGINT AS n_heads, count(DISTINCT t)::BIGINT AS n_tails,
       count(*) / count(DISTINCT h) AS tph, count(*) / count(DISTINCT t) AS hpt
FROM train_ids GROUP BY r
"""

CORRUPTION_PROBABILITY_SQL = """
SELECT r, count(DISTINCT h) / (count(DISTINCT h) + count(DISTINCT t)) AS p_tail FROM train_ids GROUP BY r
"""

KNOWN_TAILS_SQL = """
SELECT h AS anchor, r, list_sort(list(DISTINCT t)) AS known FROM train_ids GROUP BY h, r
"""

KNOWN_HEADS_SQL = """
SELECT t AS anchor, r, list_sort(list(DISTINCT h)) AS known FROM train_ids GROUP BY t, r
"""

HUB_ENTITIES_SQL = """
WITH freq AS (
  SELECT id, count(*)::BIGINT AS freq
  FROM (SELECT h AS id FROM train_ids UNION ALL SELECT t AS id FROM train_ids) GROUP BY id)
SELECT (row_number() OVER (ORDER BY freq DESC, id))::INTEGER AS position, id, freq,
       freq / (2.0 * (SELECT count(*) FROM train_ids)) AS share
FROM freq ORDER BY freq DESC, id LIMIT 20
"""

RELATION_OVERLAP_SQL = """
WITH links AS (SELECT DISTINCT h, r, t FROM train_ids WHERE h <> t),
sizes AS (SELECT r, count(*) AS n FROM links GROUP BY r),
same AS (SELECT a.r AS r1, b.r AS r2, count(*) AS n FROM links a JOIN links b ON a.h = b.h AND a.t = b.t AND a.r <= b.r
         GROUP BY ALL),
reversed AS (SELECT a.r AS r1, b.r AS r2, count(*) AS n FROM links a JOIN links b ON a.h = b.t AND a.t = b.h AND a.r <= b.r
             GROUP BY ALL)
SELECT r1, r2, x.n AS n1, y.n AS n2, coalesce(same.n, 0) AS n_same, coalesce(reversed.n, 0) AS n_reversed
FROM same FULL JOIN reversed USING (r1, r2) JOIN sizes x ON x.r = r1 JOIN sizes y ON y.r = r2
WHERE r1 <> r2 OR reversed.n > 0
"""

PATH_RULES_SQL = """
WITH links AS (SELECT DISTINCT h, r, t FROM train_ids WHERE h <> t),
paths AS (SELECT DISTINCT a.h AS x, a.r AS r1, b.r AS r2, b.t AS z FROM links a JOIN links b ON a.t = b.h WHERE a.h <> b.t),
n_paths AS (SELECT r1, r2, count(*) AS n_path FROM paths GROUP BY ALL),
n_boths AS (SELECT r1, r2, r AS r3, count(*) AS n_both FROM paths JOIN links ON h = x AND t = z GROUP BY ALL),
n_directs AS (SELECT r AS r3, count(*) AS n_direct FROM links GROUP BY ALL)
SELECT r1, r2, r3, n_path, n_both, n_direct, n_both / n_path AS confidence
FROM n_boths JOIN n_paths USING (r1, r2) JOIN n_directs USING (r3) WHERE n_both >= 10
"""
