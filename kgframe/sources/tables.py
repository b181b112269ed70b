"""Explicit schemas and readers for the landed project tables.

Every read names its schema; nothing is inferred.  The tables live as
``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kgframe.session import path_join

FLOATS = T.ArrayType(T.FloatType())

RDF_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

DICTIONARY_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TRAIN_IDS = T.StructType([
    T.StructField("h", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("r", T.LongType()),
])

TEST_NAMES = T.StructType([
    T.StructField("head", T.StringType()),
    T.StructField("tail", T.StringType()),
    T.StructField("relation", T.StringType()),
])

ENTITY_VECTORS = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("vec", FLOATS),
    T.StructField("transfer", FLOATS),
])

RELATION_VECTORS = T.StructType([
    T.StructField("relation_id", T.LongType()),
    T.StructField("vec", FLOATS),
    T.StructField("normal", FLOATS),
    T.StructField("transfer", FLOATS),
    T.StructField("matrix", FLOATS),
])

SCHEMAS = {
    "rdf_lines": RDF_LINES,
    "entity_lines": DICTIONARY_LINES,
    "relation_lines": DICTIONARY_LINES,
    "train_ids": TRAIN_IDS,
    "test_names": TEST_NAMES,
    "entity_vectors": ENTITY_VECTORS,
    "relation_vectors": RELATION_VECTORS,
}


def table_path(root: str, name: str) -> str:
    return path_join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
