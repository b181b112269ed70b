"""Text interchange formats: id triples, named test sets, embedding vectors.

Readers take positions from the data itself (file path, split start and the
row order inside a split), never from a driver-side counter, and writers keep
order inside each shard with a range partition instead of a single task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.ntriples import drop_one_cr
from kgframe.operators.ids import dense_row_numbers

log = logging.getLogger(__name__)

ORDERS = {"htr": (["h", "t", "r"], " "), "hrt": (["h", "r", "t"], "\t")}


def clean_named_triples(named: DataFrame) -> DataFrame:
    """(head, tail, relation) with one trailing CR removed from each field; nulls and repeats kept."""
    return named.select(*[drop_one_cr(F.col(c)).alias(c) for c in ("head", "tail", "relation")])


def read_named_triples(spark: SparkSession, path: str) -> DataFrame:
    """Load a ``head<TAB>tail<TAB>relation`` text file; a short line leaves the missing fields null."""
    text = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 3)
    named = text.select(parts.getItem(0).alias("head"), F.try_element_at(parts, F.lit(2)).alias("tail"),
                        F.try_element_at(parts, F.lit(3)).alias("relation"))
    return clean_named_triples(named)


def canonical_id_triples(ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (h, t, r) rows into valid (h, r, t) rows and rejected rows (a null or negative id)."""
    ok = F.col("h").isNotNull() & F.col("r").isNotNull() & F.col("t").isNotNull() & \
        (F.col("h") >= 0) & (F.col("r") >= 0) & (F.col("t") >= 0)
    flagged = ids.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return (flagged.filter("_ok").select("h", "r", "t"), flagged.filter(~F.col("_ok")).drop("_ok"))


def read_id_triples_text(spark: SparkSession, path: str, order: str = "htr") -> tuple[DataFrame, DataFrame]:
    """Load whitespace-separated id triples; a one-field line is a count header and is skipped.

    Returns (valid (h, r, t), rejected raw lines).  The row count comes from the
    data, not from the header.
    """
    cols, _ = ORDERS[order]
    text = spark.read.text(path)
    fields = F.split(F.trim(drop_one_cr(F.col("value"))), r"\s+")
    parsed = text.select("value", fields.alias("_f")).filter(F.size("_f") != 1)
    typed = parsed.select("value", *[F.col("_f").getItem(i).try_cast("long").alias(c) for i, c in enumerate(cols)],
                          (F.size("_f") == 3).alias("_width_ok"))
    ok = F.col("_width_ok") & F.col("h").isNotNull() & F.col("r").isNotNull() & F.col("t").isNotNull() & \
        (F.col("h") >= 0) & (F.col("r") >= 0) & (F.col("t") >= 0)
    flagged = typed.withColumn("_ok", ok)
    return flagged.filter("_ok").select("h", "r", "t"), flagged.filter(~F.col("_ok")).select("value")


def id_triple_lines(ids: DataFrame, order: str = "htr") -> DataFrame:
    """(value) lines of id triples in the chosen column order."""
    cols, sep = ORDERS[order]
    return ids.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value"))


def write_id_triples(ids: DataFrame, path: str, order: str = "htr", header: bool = True) -> DataFrame:
    """Write id triples as text shards; with ``header`` the first shard starts with the row count.

    The header is a one-partition frame placed before the body by ``union``,
    which concatenates partitions in order, so part 0 holds it and the body
    needs no shuffle.  Returns the written lines as a frame.
    """
    spark = ids.sparkSession
    body = id_triple_lines(ids, order)
    lines = body
    if header:
        n = ids.count()
        head = spark.createDataFrame([(str(n),)], "value string").coalesce(1)
        lines = head.union(body)
    lines.write.text(path)
    return lines


def vector_text(col: str = "vec") -> F.Column:
    """Space-separated entries, each the text of the value widened to double.

    That text reads back exactly both as a double and as the original 32-bit
    float.
    """
    return F.array_join(F.col(col).cast("array<double>").cast("array<string>"), " ")


def write_vectors_text(vectors: DataFrame, path: str, id_col: str = "id", vec_col: str = "vec") -> DataFrame:
    """Write one line per row in ascending id; returns (line_no, value)."""
    lines = vectors.select(F.col(id_col).alias("line_no"), vector_text(vec_col).alias("value"))
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("value").write.text(path)
    return lines


def numbered_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, value) with line_no the 0-based position in file order (files in path order)."""
    text = spark.read.text(path)
    keyed = text.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    numbered = dense_row_numbers(keyed, [], ["_file", "_block", "_seq"], "line_no")
    return numbered.select("line_no", "value")


def read_vectors_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read vectors, id = line position; returns (vectors (id, vec), rejected (line_no, width)).

    A line is rejected when its width differs from the first line's or an entry
    is not a number.
    """
    lines = numbered_text_lines(spark, path)
    tokens = F.split(F.trim(drop_one_cr(F.col("value"))), " +")
    parsed = lines.select(F.col("line_no").alias("id"), F.transform(tokens, lambda x: x.try_cast("double")).alias(
        "vec"))
    parsed = parsed.withColumn("width", F.size("vec"))
    first = parsed.filter(F.col("id") == 0).select("width").first()
    width = first["width"] if first else 0
    ok = (F.col("width") == width) & F.forall("vec", lambda x: x.isNotNull())
    flagged = parsed.withColumn("_ok", ok)
    good = flagged.filter("_ok").select("id", "vec")
    rejected = flagged.filter(~F.col("_ok")).select(F.col("id").alias("line_no"), "width")
    return good, rejected
