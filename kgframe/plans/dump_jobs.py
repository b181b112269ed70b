"""Jobs over landed dump lines (``rdf_lines``): cleaning, parsing, dictionaries, profiles.

Every job here starts from the current lines: per (source_file, line_no) the
row of the latest landing.  Each function takes a session and the folder
holding the landed tables and returns a DataFrame; jobs with outputs write them
under a fresh run folder below ``spark.checkpoint.dir`` (or ``out_dir``).
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgframe.functions import ntriples as nt
from kgframe.operators import encode, rdf
from kgframe.operators.holdout import hold_out
from kgframe.operators.ids import dense_row_numbers
from kgframe.operators.stats import sketch_estimate
from kgframe.session import ensure_workers_import, new_run_dir, path_join
from kgframe.sources import storage
from kgframe.sources.dictionaries import dictionary_text_lines, write_text_in_order
from kgframe.sources.dumps import current_lines, read_dump_set as _read_dump_set, with_path_tags, write_text_lines
from kgframe.sources.interchange import write_id_triples
from kgframe.sources.tables import RDF_LINES, read_table

# The plain English-host raw property namespace; language hosts such as
# http://de.kb.example.org/property/ are different strings and are kept.
RAW_PROPERTY_NAMESPACE = "http://kb.example.org/property/"


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rdf_lines")


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current dump lines, tagged with lang and dataset."""
    return with_path_tags(current_lines(landed_lines(spark, root)))


def statements(spark: SparkSession, root: str, starting_with_bracket: bool = False) -> DataFrame:
    """Parsed statements of the current lines, with source_file, line_no, lang and dataset."""
    lines = current(spark, root)
    if starting_with_bracket:
        lines = rdf.keep_statement_lines(lines)
    return rdf.parse_ntriples(lines, on_error="drop")


def read_dump_set(spark: SparkSession, root: str, langs: Sequence[str] | None = None,
                  datasets: Sequence[str] | None = None) -> DataFrame:
    """Current lines of chosen languages and datasets, tagged from the file path."""
    return _read_dump_set(landed_lines(spark, root), langs, datasets)


def parse_ntriples(spark: SparkSession, root: str) -> DataFrame:
    """One typed triple row per current statement line."""
    return statements(spark, root).select("source_file", "line_no", *nt.TRIPLE_COLUMNS)


def classified_current(spark: SparkSession, root: str) -> DataFrame:
    return rdf.classify_lines(current(spark, root))


def bad_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither statements nor comments, with a short reason."""
    bad = classified.filter(F.col("line_kind") == nt.BAD)
    bare = nt.drop_one_cr(F.col("value"))
    reason = (
        F.when(F.instr(F.col("value"), "\n") > 0, F.lit("line holds a line feed"))
        .when(~bare.rlike(r"^\s*(<[^>]*>|_:[^\s<]+)"), F.lit("no subject term"))
        .when(~bare.rlike(r"\.\s*(#.*)?$"), F.lit("statement not closed by ' .'"))
        .otherwise(F.lit("malformed term"))
    )
    return bad.select("source_file", "line_no", "value", reason.alias("reason"))


def line_counts_per_shard(classified: DataFrame) -> DataFrame:
    """(source_file, n_statements, n_comments, n_bad)."""
    k = F.col("line_kind")
    return classified.groupBy("source_file").agg(
        F.sum((k == nt.STATEMENT).cast("long")).alias("n_statements"),
        F.sum((k == nt.COMMENT).cast("long")).alias("n_comments"),
        F.sum((k == nt.BAD).cast("long")).alias("n_bad"),
    )


def quarantine_bad_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set aside every bad current line; write them and per-shard counts; return the quarantine."""
    out_dir = out_dir or new_run_dir(spark, "quarantine_bad_lines")
    classified = classified_current(spark, root).select("source_file", "line_no", "value", "line_kind")
    classified = classified.checkpoint(eager=True)
    bad_lines(classified).write.parquet(path_join(out_dir, "quarantine"))
    line_counts_per_shard(classified).write.parquet(path_join(out_dir, "shard_counts"))
    return spark.read.parquet(path_join(out_dir, "quarantine"))


def keep_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose first character is '<'."""
    return rdf.keep_statement_lines(current_lines(landed_lines(spark, root))).select("source_file", "line_no", "value")


def select_by_term_kind(spark: SparkSession, root: str, position: str = "o", kind: str = nt.LITERAL) -> DataFrame:
    """Current statements whose subject or object has the given kind."""
    return rdf.filter_by_kind(statements(spark, root), position, kind).select(
        "source_file", "line_no", "s", "s_kind", "p", "o", "o_kind")


def blank_triples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct statements with a blank subject or object, across all files."""
    return rdf.blank_triples(statements(spark, root))


def literal_triples(spark: SparkSession, root: str) -> DataFrame:
    """IRI-subject, literal-object statements, repeats kept, with lang and dataset."""
    return rdf.literal_triples(statements(spark, root)).select("lang", "dataset", "s", "p", "o", "o_lang",
                                                               "o_datatype")


def resource_triples(spark: SparkSession, root: str) -> DataFrame:
    """IRI-to-IRI statements, repeats kept, with lang and dataset."""
    return rdf.resource_triples(statements(spark, root)).select("lang", "dataset", "s", "p", "o")


def position_terms(spark: SparkSession, root: str, position: str = "s", uri_only: bool = True) -> DataFrame:
    """One position of every current statement as a bag of (term, kind)."""
    return rdf.position_terms(statements(spark, root), position, uri_only)


def distinct_entities(spark: SparkSession, root: str, uri_only: bool = True) -> DataFrame:
    """Distinct subject and object terms of the whole graph, with kind."""
    return rdf.entity_terms(statements(spark, root), uri_only=uri_only)


def distinct_relations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct predicates with their statement counts."""
    return statements(spark, root).groupBy("p").agg(F.count(F.lit(1)).alias("n"))


def language_dictionaries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(statements starting with '<', their per-language dictionaries).

    The parsed statements are materialized once: the dictionaries and the
    encoding joins both read them.
    """
    triples = statements(spark, root, starting_with_bracket=True).select("lang", "dataset", *nt.TRIPLE_COLUMNS)
    triples = triples.checkpoint(eager=True)
    return triples, encode.build_dictionaries(triples, by=["lang"])


def write_language_dictionaries(dicts: DataFrame, path: str) -> None:
    """Write ``term<TAB>id`` text per lang and kind, in id order inside each folder."""
    lines = dicts.select("lang", "kind", "id", F.concat_ws("\t", "term", F.col("id").cast("string")).alias("value"))
    ordered = lines.repartitionByRange("lang", "kind", "id").sortWithinPartitions("lang", "kind", "id")
    ordered.select("lang", "kind", "value").write.partitionBy("lang", "kind").text(path)


def build_dictionaries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-language entity and relation dictionaries, written as text; returns (lang, kind, term, id)."""
    out_dir = out_dir or new_run_dir(spark, "build_dictionaries")
    _, dicts = language_dictionaries(spark, root)
    write_language_dictionaries(dicts, path_join(out_dir, "dictionaries"))
    return dicts


def encode_dump(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The dump-encoding job.

    Parses current statement lines, numbers per-language dictionaries, writes
    them, encodes IRI-to-IRI statements and writes ``h<TAB>r<TAB>t`` text per
    language and dataset.  Returns the encoded triples read back from the
    written text.
    """
    out_dir = out_dir or new_run_dir(spark, "encode_dump")
    triples, dicts = language_dictionaries(spark, root)
    write_language_dictionaries(dicts, path_join(out_dir, "dictionaries"))
    encoded = encode.encode_triples(triples, dicts, by=["lang"], keep=["dataset"])
    triples_path = path_join(out_dir, "triples")
    encoded.select("lang", "dataset", F.concat_ws("\t", "h", "r", "t").alias("value")).write.partitionBy(
        "lang", "dataset").text(triples_path)
    text = spark.read.schema("value string, lang string, dataset string").text(triples_path)
    parts = F.split("value", "\t")
    return text.select("lang", "dataset", *[parts.getItem(i).cast("long").alias(c) for i, c in enumerate("hrt")])


def make_training_set(spark: SparkSession, root: str, needle: str = RAW_PROPERTY_NAMESPACE, test_share: float = 0.05,
                      seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """The training-set job: one encoded graph of all languages and datasets, part of it held out for testing.

    Returns the distinct triples (h, r, t, held_out); see ``write_training_set`` for the files.
    """
    return write_training_set(spark, root, needle, test_share, seed, out_dir or new_run_dir(spark, "make_training_set"))[0]


def write_training_set(spark: SparkSession, root: str, needle: str, test_share: float, seed: int,
                       out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The split (h, r, t, held_out) and the dictionaries (kind, term, id) of the lines without ``needle``.

    Below ``out_dir`` are written ``entities`` and ``relations`` (a count line, then ``term<TAB>id``), ``train`` (a count line,
    then ``h t r``) and ``test`` (``head<TAB>tail<TAB>relation``, by name).
    """
    lines = rdf.keep_statement_lines(rdf.exclude_namespace(current_lines(landed_lines(spark, root)), needle))
    triples = rdf.parse_ntriples(lines, on_error="drop").select(*nt.TRIPLE_COLUMNS).checkpoint()
    dicts = encode.build_dictionaries(triples, by=[])
    for kind, name in ((encode.ENTITY, "entities"), (encode.RELATION, "relations")):
        write_text_in_order(dictionary_text_lines(dicts.where(F.col("kind") == kind)), path_join(out_dir, name))
    split_path = path_join(out_dir, "split")
    hold_out(encode.encode_triples(triples, dicts, by=[]), test_share, seed).write.parquet(split_path)
    split = spark.read.parquet(split_path)
    write_id_triples(split.where("not held_out"), path_join(out_dir, "train"))
    named = encode.decode_triples(split.where("held_out"), *(dicts.where(F.col("kind") == k).select("term", "id")
                                                             for k in (encode.ENTITY, encode.RELATION)))
    named.select(F.concat_ws("\t", "head", "tail", "relation").alias("value")).write.text(path_join(out_dir, "test"))
    return split, dicts


def filter_corpus(spark: SparkSession, root: str, needle: str = RAW_PROPERTY_NAMESPACE,
                  out_dir: str | None = None) -> DataFrame:
    """The corpus-filter job: current lines without ``needle``, written as bzip2 text shards."""
    out_dir = out_dir or new_run_dir(spark, "filter_corpus")
    kept = rdf.exclude_namespace(current_lines(landed_lines(spark, root)), needle).select(
        "source_file", "line_no", "value")
    kept = kept.checkpoint(eager=True)
    write_text_lines(kept, path_join(out_dir, "corpus"), compression="bzip2")
    return kept


def relation_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Per language and relation IRI: freq, distinct heads and tails, tph, hpt and p_tail.

    Ids are a one-to-one renaming of terms within a language, so the counts are
    taken on the terms directly; the encoding joins are not needed for them.
    """
    triples = rdf.resource_triples(statements(spark, root, starting_with_bracket=True))
    agg = triples.groupBy("lang", F.col("p").alias("relation")).agg(
        F.count(F.lit(1)).alias("freq"),
        F.count_distinct("s").alias("n_heads"),
        F.count_distinct("o").alias("n_tails"),
    )
    return agg.select(
        "lang", "relation", "freq", "n_heads", "n_tails",
        (F.col("freq") / F.col("n_heads")).alias("tph"),
        (F.col("freq") / F.col("n_tails")).alias("hpt"),
        (F.col("n_heads") / (F.col("n_heads") + F.col("n_tails"))).alias("p_tail"),
    )


def dump_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per (lang, dataset): line kinds, object kinds, blank statements, distinct statements, re-landed rows."""
    landed = with_path_tags(landed_lines(spark, root))
    all_rows = landed.groupBy("lang", "dataset").agg(F.count(F.lit(1)).alias("_rows"))
    classified = rdf.classify_lines(with_path_tags(current_lines(landed_lines(spark, root))))
    k = F.col("line_kind")
    is_stmt = k == nt.STATEMENT
    cur = classified.groupBy("lang", "dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((k == nt.COMMENT).cast("long")).alias("n_comments"),
        F.sum((k == nt.BAD).cast("long")).alias("n_bad"),
        F.sum(is_stmt.cast("long")).alias("n_statements"),
        F.sum((is_stmt & (F.col("o_kind") == nt.URI)).cast("long")).alias("n_uri_objects"),
        F.sum((is_stmt & (F.col("o_kind") == nt.LITERAL)).cast("long")).alias("n_literal_objects"),
        F.sum((is_stmt & ((F.col("s_kind") == nt.BLANK) | (F.col("o_kind") == nt.BLANK))).cast("long")).alias(
            "n_blank"),
        F.count_distinct(F.when(is_stmt, nt.drop_one_cr(F.col("value")))).alias("n_distinct_statements"),
    )
    # Both sides hold one row per (lang, dataset).
    out = cur.join(all_rows, ["lang", "dataset"])
    return out.select("lang", "dataset", "n_lines", "n_comments", "n_bad", "n_statements", "n_uri_objects",
                      "n_literal_objects", "n_blank", "n_distinct_statements",
                      (F.col("_rows") - F.col("n_lines")).alias("n_relanded"))


def language_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per lang: dictionary sizes, encoded triples, distinct triples, entities never a head.

    Every encoded id names one term, so these counts are taken on the terms:
    no dictionary numbering or encoding joins are needed.
    """
    triples = statements(spark, root, starting_with_bracket=True)
    # One pass: every statement yields its subject row (pos 0) and its object row (pos 1);
    # statement-level counts read the pos-0 rows only.
    ends = F.array(F.struct(F.col("s").alias("term"), F.col("s_kind").alias("kind")),
                   F.struct(F.col("o").alias("term"), F.col("o_kind").alias("kind")))
    rows = triples.select("lang", "s", "p", "o", "s_kind", "o_kind", F.posexplode(ends).alias("pos", "e"))
    first = F.col("pos") == 0
    res = first & (F.col("s_kind") == nt.URI) & (F.col("o_kind") == nt.URI)
    agg = rows.groupBy("lang").agg(
        F.count_distinct(F.when(F.col("e.kind") == nt.URI, F.col("e.term"))).alias("n_entities"),
        F.count_distinct(F.when(first, F.col("p"))).alias("n_relations"),
        F.sum(res.cast("long")).alias("n_triples"),
        F.count_distinct(F.when(res, F.struct("s", "p", "o"))).alias("n_distinct_triples"),
        F.count_distinct(F.when(res, F.col("s"))).alias("_heads"),
    )
    return agg.select("lang", "n_entities", "n_relations", "n_triples", "n_distinct_triples",
                      (F.col("n_entities") - F.col("_heads")).alias("n_sinks"))


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per (lang, dataset): exact statement count and sketch estimates of distinct s, p and o."""
    triples = statements(spark, root)
    subject_key = F.concat_ws("\u0001", "s_kind", "s")
    object_key = F.concat_ws("\u0001", "o_kind", "o", F.coalesce("o_lang", F.lit("")),
                             F.coalesce("o_datatype", F.lit("")))
    keyed = triples.select("lang", "dataset", subject_key.alias("_s"), F.col("p").alias("_p"), object_key.alias("_o"))
    return keyed.groupBy("lang", "dataset").agg(
        F.count(F.lit(1)).alias("n_statements"),
        sketch_estimate("_s").alias("est_subjects"),
        sketch_estimate("_p").alias("est_predicates"),
        sketch_estimate("_o").alias("est_objects"),
    )


def decode_literals(spark: SparkSession, root: str) -> DataFrame:
    """Plain Unicode text of every literal object, with its language tag and datatype."""
    ensure_workers_import(spark)
    lits = statements(spark, root).filter(F.col("o_kind") == nt.LITERAL)
    return lits.select("source_file", "line_no", nt.unescape_literal(F.col("o")).alias("text"), "o_lang",
                       "o_datatype")


LANDED_COLUMNS = ["lang", "dataset", "source_file", "line_no", *nt.TRIPLE_COLUMNS]
# Stated, as Spark would take a folder named by digits for a number.
LANDED_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "line_no" else T.StringType()) for c in LANDED_COLUMNS])


def land_triples(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Land parsed statements as Parquet partitioned by lang and dataset.

    Each run writes a new committed snapshot under ``table_root``; readers
    (``read_landed_triples``) see only the newest, so a rerun replaces the
    table rather than appending, and no earlier file is touched.  Bad lines go
    to a quarantine snapshot beside it.
    """
    table_root = table_root or new_run_dir(spark, "land_triples")
    classified = classified_current(spark, root).checkpoint(eager=True)
    good = classified.filter(F.col("line_kind") == nt.STATEMENT).select(*LANDED_COLUMNS)
    # Adaptive execution merges small folders' rows and splits large ones, so tasks do not each write to every folder.
    good = good.hint("rebalance", "lang", "dataset")
    storage.write_snapshot(good, path_join(table_root, "triples"), partition_by=("lang", "dataset"))
    storage.write_snapshot(bad_lines(classified), path_join(table_root, "quarantine"))
    return read_landed_triples(spark, table_root)


def read_landed_triples(spark: SparkSession, table_root: str) -> DataFrame:
    df = storage.read_latest_snapshot(spark, path_join(table_root, "triples"), LANDED_SCHEMA)
    if df is None:
        raise FileNotFoundError(f"no committed triple snapshot under {table_root}")
    return df.select(*LANDED_COLUMNS)


# Landings before this instant (UTC) form the first dictionary batch.
FIRST_BATCH_CUTOFF = datetime.datetime(2026, 3, 5, tzinfo=datetime.timezone.utc)


def dictionary_terms(triples: DataFrame) -> DataFrame:
    """(lang, kind, term) of the dictionaries built from ``triples``."""
    return rdf.dictionary_terms(triples, ["lang"])


def extend_dictionaries(existing: DataFrame, terms: DataFrame, batch: int) -> DataFrame:
    """Give terms missing from ``existing`` (lang, kind, term, id, batch) ids after the existing ones.

    Existing ids never change; new terms of each (lang, kind) are numbered in
    byte order from that group's current size upward.
    """
    new = terms.join(existing.select("lang", "kind", "term"), ["lang", "kind", "term"], "left_anti")
    numbered = dense_row_numbers(new, ["lang", "kind"], ["term"], "_rank")
    sizes = existing.groupBy("lang", "kind").agg(F.count(F.lit(1)).alias("_base"))
    # One row per (lang, kind): a handful of groups.
    added = numbered.join(F.broadcast(sizes), ["lang", "kind"], "left").select(
        "lang", "kind", "term", (F.coalesce("_base", F.lit(0)) + F.col("_rank")).alias("id"),
        F.lit(batch).alias("batch"))
    return existing.select("lang", "kind", "term", "id", "batch").unionByName(added)


def incremental_dictionary_update(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dictionaries of the first landings, then extended with terms first seen later."""
    out_dir = out_dir or new_run_dir(spark, "incremental_dictionary_update")
    landed = landed_lines(spark, root)
    early = landed.filter(F.col("landed_at") < F.lit(FIRST_BATCH_CUTOFF))

    def batch_terms(lines: DataFrame) -> DataFrame:
        cur = rdf.keep_statement_lines(with_path_tags(current_lines(lines)))
        return dictionary_terms(rdf.parse_ntriples(cur))

    first = dense_row_numbers(batch_terms(early), ["lang", "kind"], ["term"], "id").withColumn(
        "batch", F.lit(0))
    storage.write_snapshot(first.select("lang", "kind", "term", "id", "batch"), path_join(out_dir, "dictionaries"))
    stored = storage.read_latest_snapshot(spark, path_join(out_dir, "dictionaries"))
    updated = extend_dictionaries(stored, batch_terms(landed), batch=1)
    storage.write_snapshot(updated, path_join(out_dir, "dictionaries"))
    dicts = storage.read_latest_snapshot(spark, path_join(out_dir, "dictionaries"))
    write_language_dictionaries(dicts, path_join(out_dir, "dictionary_text"))
    return dicts.select("lang", "kind", "term", "id", F.col("batch").cast("int").alias("batch"))


MERGED_SCHEMA = "source_file string, line_no bigint, value string, landed_at timestamp"


def merge_landing(current_table: DataFrame | None, landing: DataFrame) -> DataFrame:
    """Upsert a landing into the current-lines table, keyed by (source_file, line_no).

    The later ``landed_at`` wins; merging the same landing twice changes nothing.
    """
    rows = landing.select("source_file", "line_no", "value", "landed_at")
    if current_table is not None:
        rows = current_table.select("source_file", "line_no", "value", "landed_at").unionByName(rows)
    return current_lines(rows)


def current_lines_merge(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Merge every landing of ``rdf_lines`` into a stored current-lines table and return it."""
    table_root = table_root or new_run_dir(spark, "current_lines_merge")
    stored = storage.read_latest_snapshot(spark, table_root, schema=RDF_LINES)
    merged = merge_landing(stored, landed_lines(spark, root))
    storage.write_snapshot(merged, table_root)
    return storage.read_latest_snapshot(spark, table_root, schema=RDF_LINES).select(
        "source_file", "line_no", "value", "landed_at")


# DuckDB SQL stating the same results, over ``rdf_lines``, used to test the jobs above.  The
# statement pattern is the one the parser uses, without possessive quantifiers
# (DuckDB's regular expressions never backtrack, so it needs none).
CURRENT_LINES_CTE = r"""
cur AS (
  SELECT *, regexp_extract(source_file, '([^/]+)/[^/]*$', 1) AS lang
  FROM rdf_lines
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at DESC) = 1),
tagged AS (
  SELECT *, regexp_extract(source_file, '[^/]*$', 0) AS fname FROM cur),
lines AS (
  SELECT *, CASE WHEN strpos(fname, '_' || lang || '.') > 0
                 THEN substr(fname, 1, strpos(fname, '_' || lang || '.') - 1) END AS dataset
  FROM tagged)
"""

STATEMENT_PATTERN_SQL = (r'^\s*(<[^>]*>|_:[^\s<]+)\s*<([^>]*)>\s*(?:<([^>]*)>|(_:[^\s<]*[^\s<.])|(")'
                         r'([^"\\]*(?:\\.[^"\\]*)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^>]*)>)?)'
                         r'\s*\.\s*(?:#.*)?$')

PARSED_CTE = CURRENT_LINES_CTE + ",\nparsed AS (\n  SELECT source_file, line_no, lang, dataset, value,\n" + "".join(
    f"    regexp_extract(value, '{STATEMENT_PATTERN_SQL}', {i}) AS g{i},\n" for i in range(1, 9)) + \
    f"    regexp_matches(value, '{STATEMENT_PATTERN_SQL}') AS is_statement\n  FROM lines),\n" + r"""
triples AS (
  SELECT source_file, line_no, lang, dataset, value,
         CASE WHEN starts_with(g1, '<') THEN substr(g1, 2, length(g1) - 2) ELSE g1 END AS s,
         CASE WHEN starts_with(g1, '<') THEN 'uri' ELSE 'blank' END AS s_kind,
         g2 AS p,
         CASE WHEN g5 = '"' THEN g6 WHEN g4 <> '' THEN g4 ELSE g3 END AS o,
         CASE WHEN g5 = '"' THEN 'literal' WHEN g4 <> '' THEN 'blank' ELSE 'uri' END AS o_kind,
         nullif(g7, '') AS o_lang, nullif(g8, '') AS o_datatype
  FROM parsed WHERE is_statement)
"""

READ_DUMP_SET_SQL = "WITH " + CURRENT_LINES_CTE + "SELECT lang, dataset, source_file, line_no, value FROM lines"

KEEP_STATEMENT_LINES_SQL = "WITH " + CURRENT_LINES_CTE + \
    "SELECT source_file, line_no, value FROM lines WHERE starts_with(value, '<')"

FILTER_CORPUS_SQL = "WITH " + CURRENT_LINES_CTE + \
    "SELECT source_file, line_no, value FROM lines WHERE strpos(value, 'http://kb.example.org/property/') = 0"

PARSE_NTRIPLES_SQL = "WITH " + PARSED_CTE + \
    "SELECT source_file, line_no, s, s_kind, p, o, o_kind, o_lang, o_datatype FROM triples"

DISTINCT_RELATIONS_SQL = "WITH " + PARSED_CTE + "SELECT p, count(*)::BIGINT AS n FROM triples GROUP BY p"

RESOURCE_TRIPLES_SQL = "WITH " + PARSED_CTE + \
    "SELECT lang, dataset, s, p, o FROM triples WHERE s_kind = 'uri' AND o_kind = 'uri'"

RELATION_FANOUT_REPORT_SQL = "WITH " + PARSED_CTE + """
SELECT lang, p AS relation, count(*)::BIGINT AS freq, count(DISTINCT s)::BIGINT AS n_heads,
       count(DISTINCT o)::BIGINT AS n_tails, count(*) / count(DISTINCT s) AS tph,
       count(*) / count(DISTINCT o) AS hpt,
       count(DISTINCT s) / (count(DISTINCT s) + count(DISTINCT o)) AS p_tail
FROM triples
WHERE starts_with(value, '<') AND s_kind = 'uri' AND o_kind = 'uri'
GROUP BY lang, p
"""

BUILD_DICTIONARIES_SQL = "WITH " + PARSED_CTE + r""",
kept AS (SELECT * FROM triples WHERE starts_with(value, '<')),
terms AS (
  SELECT lang, 'entity' AS kind, s AS term FROM kept WHERE s_kind = 'uri'
  UNION SELECT lang, 'entity', o FROM kept WHERE o_kind = 'uri'
  UNION SELECT lang, 'relation', p FROM kept)
SELECT lang, kind, term, (row_number() OVER (PARTITION BY lang, kind ORDER BY term) - 1)::BIGINT AS id FROM terms
"""

ENCODE_DUMP_SQL = "WITH " + PARSED_CTE + r""",
kept AS (SELECT * FROM triples WHERE starts_with(value, '<')),
terms AS (
  SELECT lang, 'entity' AS kind, s AS term FROM kept WHERE s_kind = 'uri'
  UNION SELECT lang, 'entity', o FROM kept WHERE o_kind = 'uri'
  UNION SELECT lang, 'relation', p FROM kept),
dict AS (SELECT lang, kind, term, row_number() OVER (PARTITION BY lang, kind ORDER BY term) - 1 AS id FROM terms)
SELECT k.lang, k.dataset, eh.id::BIGINT AS h, rl.id::BIGINT AS r, et.id::BIGINT AS t
FROM kept k
JOIN dict eh ON eh.lang = k.lang AND eh.kind = 'entity' AND eh.term = k.s
JOIN dict et ON et.lang = k.lang AND et.kind = 'entity' AND et.term = k.o
JOIN dict rl ON rl.lang = k.lang AND rl.kind = 'relation' AND rl.term = k.p
WHERE k.s_kind = 'uri' AND k.o_kind = 'uri'
"""

LANGUAGE_SUMMARY_SQL = "WITH " + PARSED_CTE + r""",
kept AS (SELECT * FROM triples WHERE starts_with(value, '<')),
ents AS (SELECT lang, count(*) AS n FROM (SELECT lang, s AS term FROM kept WHERE s_kind = 'uri'
                                          UNION SELECT lang, o FROM kept WHERE o_kind = 'uri') GROUP BY lang),
res AS (SELECT * FROM kept WHERE s_kind = 'uri' AND o_kind = 'uri')
SELECT e.lang, e.n::BIGINT AS n_entities,
       (SELECT count(DISTINCT p) FROM kept WHERE kept.lang = e.lang)::BIGINT AS n_relations,
       (SELECT count(*) FROM res WHERE res.lang = e.lang)::BIGINT AS n_triples,
       (SELECT count(*) FROM (SELECT DISTINCT s, p, o FROM res WHERE res.lang = e.lang))::BIGINT AS n_distinct_triples,
       (e.n - (SELECT count(DISTINCT s) FROM res WHERE res.lang = e.lang))::BIGINT AS n_sinks
FROM ents e
"""

DUMP_PROFILE_SQL = "WITH " + PARSED_CTE + r""",
all_rows AS (
  SELECT regexp_extract(source_file, '([^/]+)/[^/]*$', 1) AS lang,
         split_part(regexp_extract(source_file, '[^/]*$', 0),
                    '_' || regexp_extract(source_file, '([^/]+)/[^/]*$', 1) || '.', 1) AS dataset,
         count(*) AS n
  FROM rdf_lines GROUP BY ALL),
kinds AS (
  SELECT lang, dataset, value, is_statement AND strpos(value, chr(10)) = 0 AS st,
         NOT (is_statement AND strpos(value, chr(10)) = 0)
           AND (regexp_matches(regexp_replace(value, '\r$', ''), '^\s*$')
                OR starts_with(regexp_replace(value, '\r$', ''), '#')) AS cm,
         g3, g4, g5, g1
  FROM parsed)
SELECT k.lang, k.dataset, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE cm)::BIGINT AS n_comments,
       count(*) FILTER (WHERE NOT st AND NOT cm)::BIGINT AS n_bad, count(*) FILTER (WHERE st)::BIGINT AS n_statements,
       count(*) FILTER (WHERE st AND g5 = '' AND g4 = '')::BIGINT AS n_uri_objects,
       count(*) FILTER (WHERE st AND g5 = '"')::BIGINT AS n_literal_objects,
       count(*) FILTER (WHERE st AND (starts_with(g1, '_:') OR g4 <> ''))::BIGINT AS n_blank,
       count(DISTINCT CASE WHEN st THEN regexp_replace(value, '\r$', '') END)::BIGINT AS n_distinct_statements,
       (max(a.n) - count(*))::BIGINT AS n_relanded
FROM kinds k JOIN all_rows a ON a.lang = k.lang AND a.dataset = k.dataset
GROUP BY k.lang, k.dataset
"""

LITERAL_TRIPLES_SQL = "WITH " + PARSED_CTE + \
    "SELECT lang, dataset, s, p, o, o_lang, o_datatype FROM triples WHERE s_kind = 'uri' AND o_kind = 'literal'"

SELECT_BY_TERM_KIND_SQL = "WITH " + PARSED_CTE + \
    "SELECT source_file, line_no, s, s_kind, p, o, o_kind FROM triples WHERE o_kind = 'literal'"

POSITION_TERMS_SQL = "WITH " + PARSED_CTE + "SELECT s AS term, s_kind AS kind FROM triples WHERE s_kind = 'uri'"

DISTINCT_ENTITIES_SQL = "WITH " + PARSED_CTE + """
SELECT DISTINCT term, kind FROM (
  SELECT s AS term, s_kind AS kind FROM triples UNION ALL SELECT o, o_kind FROM triples) WHERE kind = 'uri'
"""

BLANK_TRIPLES_SQL = "WITH " + PARSED_CTE + """
SELECT DISTINCT s, s_kind, p, o, o_kind, o_lang, o_datatype FROM triples WHERE s_kind = 'blank' OR o_kind = 'blank'
"""
