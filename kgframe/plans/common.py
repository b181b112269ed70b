"""Shared loaders and run reports for the jobs."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.operators import encode
from kgframe.session import path_join
from kgframe.sources import storage
from kgframe.sources.dictionaries import read_dictionaries
from kgframe.sources.interchange import canonical_id_triples, clean_named_triples
from kgframe.sources.tables import read_table

log = logging.getLogger("kgframe")


def report(spark: SparkSession, out_dir: str, name: str, values: dict) -> dict:
    """Log a job's counts and keep them as ``<out_dir>/<name>.json``."""
    log.info("%s: %s", name, values)
    storage.write_text_file(spark, path_join(out_dir, f"{name}.json"), json.dumps(values, sort_keys=True, default=str))
    return values


def dictionaries(spark: SparkSession, root: str, ids: str = "stored") -> DataFrame:
    """Parsed entity and relation dictionaries: (kind, line_no, term, id)."""
    return read_dictionaries(read_table(spark, root, "entity_lines"), read_table(spark, root, "relation_lines"), ids)


def entity_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return dictionaries(spark, root).filter(F.col("kind") == encode.ENTITY).select("term", "id")


def relation_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return dictionaries(spark, root).filter(F.col("kind") == encode.RELATION).select("term", "id")


def train_triples(spark: SparkSession, root: str) -> DataFrame:
    """Valid training triples in (h, r, t) layout, repeats kept."""
    good, _ = canonical_id_triples(read_table(spark, root, "train_ids"))
    return good


def named_test_set(spark: SparkSession, root: str) -> DataFrame:
    return clean_named_triples(read_table(spark, root, "test_names"))


def encoded_test_set(spark: SparkSession, root: str, on_unknown: str = "drop") -> DataFrame:
    """The named test set encoded with the stored dictionaries: (h, r, t, unknown)."""
    return encode.encode_held_out(named_test_set(spark, root), entity_dictionary(spark, root),
                                  relation_dictionary(spark, root), on_unknown)
