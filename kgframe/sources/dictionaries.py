"""Dictionary files: ``term<TAB>id`` lines with an optional count header.

The landed files are irregular: the entity file has no header, some lines use
runs of spaces (or a space and a tab) as the separator, and some end in CR.
The parser takes the term as the text before the last run of tabs or spaces
and the id as the integer after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions.ntriples import drop_one_cr
from kgframe.operators.ids import dense_row_numbers

_ENTRY = r"^(.*?)([\t ]+)(-?[0-9]+)$"
_HEADER = r"^\s*([0-9]+)\s*$"

HEADER = "header"
ENTRY = "entry"
BAD = "bad"


def classify_dictionary_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Split raw dictionary lines into header, entry and bad lines.

    Output: kind, line_no, line_type, term, id, separator, header_count.
    """
    bare = drop_one_cr(F.col("value"))
    header = F.regexp_extract(bare, _HEADER, 1)
    term = F.regexp_extract(bare, _ENTRY, 1)
    sep = F.regexp_extract(bare, _ENTRY, 2)
    num = F.regexp_extract(bare, _ENTRY, 3)
    line_type = F.when(header != "", F.lit(HEADER)).when(sep != "", F.lit(ENTRY)).otherwise(F.lit(BAD))
    return lines.select(
        F.lit(kind).alias("kind"),
        "line_no",
        line_type.alias("line_type"),
        F.when(line_type == ENTRY, term).alias("term"),
        F.when(line_type == ENTRY, num.try_cast("bigint")).alias("id"),
        F.when(line_type == ENTRY, sep).alias("separator"),
        F.when(line_type == HEADER, header.try_cast("bigint")).alias("header_count"),
    )


def read_dictionary(lines: DataFrame, kind: str, ids: str = "stored") -> DataFrame:
    """Parse one dictionary file into (kind, line_no, term, id).

    ``ids='stored'`` takes the id written on the line; ``ids='position'``
    numbers lines 0.. in line order among non-header lines, as a reader that
    ignores the stored id would.  Lines without an integer after the term are
    dropped.
    """
    typed = classify_dictionary_lines(lines, kind)
    if ids == "stored":
        entries = typed.filter(F.col("line_type") == ENTRY)
    elif ids == "position":
        numbered = dense_row_numbers(typed.filter(F.col("line_type") != HEADER), ["kind"], ["line_no"], "pos")
        entries = numbered.filter(F.col("line_type") == ENTRY).withColumn("id", F.col("pos"))
    else:
        raise ValueError("ids must be 'stored' or 'position'")
    return entries.filter(F.col("id").isNotNull()).select("kind", "line_no", "term", "id")


def read_dictionaries(entity_lines: DataFrame, relation_lines: DataFrame, ids: str = "stored") -> DataFrame:
    """Both dictionaries as one table (kind 'entity' or 'relation')."""
    return read_dictionary(entity_lines, "entity", ids).unionByName(read_dictionary(relation_lines, "relation", ids))


def term_ids(dictionaries: DataFrame, kind: str) -> DataFrame:
    """(term, id) of one kind."""
    return dictionaries.filter(F.col("kind") == kind).select("term", "id")


def check_dictionary(lines: DataFrame, kind: str) -> DataFrame:
    """One row of validation counts for a dictionary file."""
    typed = classify_dictionary_lines(lines, kind)
    is_entry = F.col("line_type") == ENTRY
    out = typed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(is_entry.cast("long")).alias("n_terms"),
        F.min_by("header_count", F.when(F.col("line_type") == HEADER, F.col("line_no"))).alias("header_count"),
        F.sum((F.col("line_type") == BAD).cast("long")).alias("n_bad"),
        F.sum((is_entry & (F.instr("separator", "\t") == 0)).cast("long")).alias("n_space_separated"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_distinct(F.when(is_entry, F.col("id"))).alias("_ids"),
        F.count_distinct(F.when(is_entry, F.col("term"))).alias("_terms"),
    )
    n_terms = F.coalesce(F.col("n_terms"), F.lit(0))
    return out.select(
        F.lit(kind).alias("kind"),
        "n_lines",
        n_terms.alias("n_terms"),
        "header_count",
        F.coalesce("n_bad", F.lit(0)).alias("n_bad"),
        F.coalesce("n_space_separated", F.lit(0)).alias("n_space_separated"),
        (n_terms - F.col("_ids")).alias("n_repeated_ids"),
        (n_terms - F.col("_terms")).alias("n_repeated_terms"),
        "min_id",
        "max_id",
        ((n_terms == 0) | ((F.col("_ids") == n_terms) & (F.col("min_id") == 0) & (F.col("max_id") == n_terms - 1)))
        .alias("dense"),
    )


def dictionary_text_lines(dictionary: DataFrame, header: bool = True) -> DataFrame:
    """The lines of a dictionary file: optional count header, then ``term<TAB>id`` in id order.

    Input: (term, id) with unique ids.  Output: (line_no, value), line_no from 0.
    The header's count is a one-row aggregate joined on; lines are numbered by
    id order without a global sort.
    """
    ordered = dense_row_numbers(dictionary.select("term", "id"), [], ["id"], "_rank")
    shift = 1 if header else 0
    body = ordered.select((F.col("_rank") + shift).alias("line_no"),
                          F.concat_ws("\t", F.col("term"), F.col("id").cast("string")).alias("value"))
    if not header:
        return body
    head = dictionary.agg(F.count(F.lit(1)).cast("string").alias("value")).select(F.lit(0).cast("long").alias(
        "line_no"), "value")
    return head.unionByName(body)


def write_text_in_order(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write (line_no, value) as text whose part files, read in name order, give line order."""
    writer = lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("value").write
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
