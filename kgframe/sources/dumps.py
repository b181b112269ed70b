"""Dump lines: the current view of landed shards, path tags, text shards in and out."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ["source_file", "line_no"]


def current_lines(lines: DataFrame) -> DataFrame:
    """Keep, per (source_file, line_no), the row with the latest ``landed_at``.

    A shard that lands again repeats its lines under a later timestamp; only the
    latest landing is current.  ``row_number() = 1`` over the line key lets the
    optimizer insert a partial per-partition limit before the shuffle, so
    repeated landings are mostly dropped map-side.
    """
    latest = Window.partitionBy(*LINE_KEY).orderBy(F.col("landed_at").desc(), F.col("value").desc())
    return lines.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn")


def lang_of(source_file: Column) -> Column:
    """The folder holding the file: ``dumps/core/<lang>/...``."""
    return F.regexp_extract(source_file, r"([^/]+)/[^/]*$", 1)


def dataset_of(source_file: Column, lang: Column) -> Column:
    """The file name before ``_<lang>.``."""
    name = F.substring_index(source_file, "/", -1)
    at = F.call_function("locate", F.concat(F.lit("_"), lang, F.lit(".")), name)
    return F.when(at > 0, name.substr(F.lit(1), at - 1))


def with_path_tags(lines: DataFrame) -> DataFrame:
    """Add ``lang`` and ``dataset`` taken from ``source_file``."""
    tagged = lines.withColumn("lang", lang_of(F.col("source_file")))
    return tagged.withColumn("dataset", dataset_of(F.col("source_file"), F.col("lang")))


def read_dump_set(lines: DataFrame, langs: Sequence[str] | None = None,
                  datasets: Sequence[str] | None = None) -> DataFrame:
    """Current lines of the chosen languages and datasets, tagged with both.

    Combinations with no shard simply match nothing.  The tag filter is a
    predicate on ``source_file`` and is applied before the current-line
    window, so unwanted shards never reach the shuffle.
    """
    tagged = with_path_tags(lines)
    if langs is not None:
        tagged = tagged.filter(F.col("lang").isin(list(langs)))
    if datasets is not None:
        tagged = tagged.filter(F.col("dataset").isin(list(datasets)))
    return current_lines(tagged).select("lang", "dataset", "source_file", "line_no", "value")


def read_dump_files(spark: SparkSession, root: str, langs: Sequence[str] | None = None,
                    datasets: Sequence[str] | None = None) -> DataFrame:
    """Dump shards stored as ``<root>/<lang>/<dataset>_<lang>*`` text files (plain or compressed).

    One glob covers every chosen language and dataset, so combinations without
    a shard are skipped; rows are tagged with lang and dataset from the path.
    Output: lang, dataset, source_file, value.
    """
    def alternatives(names):
        return "*" if names is None else "{" + ",".join(names) + "}"

    pattern = f"{root.rstrip('/')}/{alternatives(langs)}/{alternatives(datasets)}_*"
    try:
        lines = read_text_lines(spark, pattern)
        lines.schema  # resolves the glob now, so that a pattern matching nothing is caught here
    except Exception as err:  # Spark reports an unmatched glob as an analysis error
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "lang string, dataset string, source_file string, value string")
    tagged = with_path_tags(lines)
    if langs is not None:
        tagged = tagged.filter(F.col("lang").isin(list(langs)))
    if datasets is not None:
        tagged = tagged.filter(F.col("dataset").isin(list(datasets)))
    return tagged.select("lang", "dataset", "source_file", "value")


def read_text_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Scan plain or compressed text shards as one line table (source_file, value)."""
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(list(paths))
    return df.select(F.col("_metadata.file_path").alias("source_file"), "value")


def write_text_lines(lines: DataFrame, path: str, compression: str = "bzip2",
                     order: Sequence[str] = ("source_file", "line_no")) -> None:
    """Write the ``value`` column as compressed text shards, keeping line order inside each shard."""
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order) if order else lines
    ordered.select("value").write.option("compression", compression).text(path)
