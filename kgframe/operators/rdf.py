"""Parsing, cleaning and term projections over dump lines and triples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions import ntriples as nt


def keep_statement_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose first character is ``<``.

    Comments, empty lines, lines with leading white space and blank-node
    subjects all fail the test; it is a cheap prefix check that runs before any
    parsing.
    """
    return lines.filter(F.col("value").startswith("<"))


def exclude_namespace(lines: DataFrame, needle: str) -> DataFrame:
    """Drop every line containing ``needle`` anywhere (a plain, case-sensitive substring)."""
    return lines.filter(~F.col("value").contains(needle))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` (statement, comment, bad) and the parsed triple columns.

    Triple columns are null unless the line is a statement.
    """
    parts = nt.statement_parts(F.col("value"))
    # Generating the parts (one element, so one row per line) keeps the optimizer
    # from copying the regular expression into every filter and projection that
    # reads it: the statement pattern runs once per line.
    with_parts = lines.select("*", F.explode(F.array(parts)).alias("_parts"))
    kind = nt.line_kind(F.col("value"), F.col("_parts"))
    with_kind = with_parts.withColumn("line_kind", kind)
    is_stmt = F.col("line_kind") == nt.STATEMENT
    triple = nt.triple_columns(F.col("_parts"))
    out = with_kind.withColumns({name: F.when(is_stmt, expr) for name, expr in triple.items()})
    return out.drop("_parts")


def parse_ntriples(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Turn lines into typed triples: s, s_kind, p, o, o_kind, o_lang, o_datatype.

    Comments (empty, all-space, ``#``) are always skipped.  ``on_error``
    decides what happens to bad lines: ``drop`` skips them, ``keep`` keeps them
    with null triple columns and ``line_kind = 'bad'``, ``fail`` raises when
    the result is computed.
    """
    classified = classify_lines(lines)
    if on_error == "keep":
        return classified.filter(F.col("line_kind") != nt.COMMENT)
    if on_error == "fail":
        # The check must sit in a kept column: a dropped helper column would be pruned away.
        message = F.concat(F.lit("bad N-Triples line: "), F.col("value").substr(1, 200))
        checked = classified.filter(F.col("line_kind") != nt.COMMENT).withColumn(
            "s", F.when(F.col("line_kind") == nt.BAD, F.raise_error(message)).otherwise(F.col("s")))
        return checked.drop("line_kind")
    if on_error != "drop":
        raise ValueError(f"on_error must be drop, keep or fail, not {on_error!r}")
    return classified.filter(F.col("line_kind") == nt.STATEMENT).drop("line_kind")


def filter_by_kind(triples: DataFrame, position: str = "o", kind: str = nt.LITERAL) -> DataFrame:
    """Select triples whose subject (``s``) or object (``o``) has the given kind."""
    if position not in ("s", "o"):
        raise ValueError("position must be 's' or 'o'")
    if kind not in (nt.URI, nt.BLANK, nt.LITERAL):
        raise ValueError("kind must be uri, blank or literal")
    return triples.filter(F.col(f"{position}_kind") == kind)


def blank_triples(triples: DataFrame) -> DataFrame:
    """Distinct triples with a blank subject or a blank object."""
    blank = triples.filter((F.col("s_kind") == nt.BLANK) | (F.col("o_kind") == nt.BLANK))
    return blank.select(*nt.TRIPLE_COLUMNS).distinct()


def literal_triples(triples: DataFrame) -> DataFrame:
    """Triples with an IRI subject and a literal object; repeats kept."""
    return triples.filter((F.col("s_kind") == nt.URI) & (F.col("o_kind") == nt.LITERAL))


def resource_triples(triples: DataFrame) -> DataFrame:
    """Triples whose subject and object are both IRIs; repeats kept.  Only these are encoded."""
    return triples.filter((F.col("s_kind") == nt.URI) & (F.col("o_kind") == nt.URI))


def position_terms(triples: DataFrame, position: str = "s", uri_only: bool = True) -> DataFrame:
    """Project one position as a bag of (term, kind)."""
    if position == "p":
        terms = triples.select(F.col("p").alias("term"), F.lit(nt.URI).alias("kind"))
    elif position in ("s", "o"):
        terms = triples.select(F.col(position).alias("term"), F.col(f"{position}_kind").alias("kind"))
    else:
        raise ValueError("position must be 's', 'p' or 'o'")
    return terms.filter(F.col("kind") == nt.URI) if uri_only else terms


def entity_terms(triples: DataFrame, uri_only: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Distinct subject and object terms of the whole graph, with kind (and ``by`` columns).

    Both ends come from one pass over the triples (each row yields its subject
    and its object), and partial aggregation removes repeats before the shuffle.
    """
    ends = F.array(F.struct(F.col("s").alias("term"), F.col("s_kind").alias("kind")),
                   F.struct(F.col("o").alias("term"), F.col("o_kind").alias("kind")))
    terms = triples.select(*by, F.inline(ends))
    if uri_only:
        terms = terms.filter(F.col("kind") == nt.URI)
    return terms.distinct()


def dictionary_terms(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (*by, kind, term) of the entity (IRI subjects and objects) and relation dictionaries, in one pass."""
    parts = F.array(
        F.struct(F.lit("entity").alias("kind"), F.col("s").alias("term"), F.col("s_kind").alias("term_kind")),
        F.struct(F.lit("entity").alias("kind"), F.col("o").alias("term"), F.col("o_kind").alias("term_kind")),
        F.struct(F.lit("relation").alias("kind"), F.col("p").alias("term"), F.lit(nt.URI).alias("term_kind")),
    )
    terms = triples.select(*by, F.inline(parts))
    return terms.filter(F.col("term_kind") == nt.URI).select(*by, "kind", "term").distinct()


def relation_terms(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct predicates (and ``by`` columns)."""
    return triples.select(*by, F.col("p").alias("term")).distinct()


def union_graphs(*frames: DataFrame) -> DataFrame:
    """UNION ALL of several line or triple tables with the same columns."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
