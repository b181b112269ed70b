"""Cleaning, parsing and encoding on a small dump built here."""

from pyspark.sql import functions as F

from kgframe.functions import ntriples as nt
from kgframe.operators import encode, rdf

# A made-up dump: comments, repeats, a literal with escapes and a language tag,
# a typed literal, blank nodes and two raw-property namespaces.
DUMP = [
    "# started",
    "<http://ex.org/a> <http://ex.org/knows> <http://ex.org/b> .",
    "<http://ex.org/a> <http://ex.org/knows> <http://ex.org/b> .",
    "<http://ex.org/b> <http://ex.org/knows> <http://ex.org/c> .",
    '<http://ex.org/d> <http://ex.org/label> "Dé \\"x\\" ."@fr .',
    '<http://ex.org/a> <http://ex.org/age> "7"^^<http://www.w3.org/2001/XMLSchema#integer> .',
    "<http://ex.org/a> <http://ex.org/owns> _:n1 .",
    "_:n2 <http://ex.org/knows> <http://ex.org/e> .",
    "<http://ex.org/c> <http://kb.example.org/property/near> <http://ex.org/a> .",
    "<http://ex.org/c> <http://de.kb.example.org/property/nah> <http://ex.org/b> .",
]


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


def test_line_filters(spark):
    df = lines(spark, DUMP)
    assert rdf.keep_statement_lines(df).count() == 8
    assert rdf.exclude_namespace(df, "http://kb.example.org/property/").count() == 9


def test_kind_selections(spark):
    kept = rdf.parse_ntriples(rdf.keep_statement_lines(lines(spark, DUMP)))
    assert rdf.blank_triples(kept).count() == 1
    assert rdf.literal_triples(kept).count() == 2
    assert rdf.resource_triples(kept).count() == 5
    everything = rdf.parse_ntriples(lines(spark, DUMP))
    assert rdf.blank_triples(everything).count() == 2


def test_literal_columns(spark):
    parsed = rdf.parse_ntriples(lines(spark, DUMP)).filter(F.col("o_kind") == nt.LITERAL)
    rows = {r.s: r for r in parsed.collect()}
    assert rows["http://ex.org/d"].o == 'Dé \\"x\\" .'
    assert rows["http://ex.org/d"].o_lang == "fr"
    assert rows["http://ex.org/a"].o_datatype == "http://www.w3.org/2001/XMLSchema#integer"
    assert rows["http://ex.org/a"].o_lang is None


def test_dictionaries_and_encoding(spark):
    kept = rdf.parse_ntriples(rdf.keep_statement_lines(lines(spark, DUMP))).withColumn("lang", F.lit("x"))
    dicts = encode.build_dictionaries(kept, by=["lang"])
    ents = {r.term: r.id for r in dicts.filter("kind = 'entity'").collect()}
    rels = {r.term.rsplit("/", 1)[1]: r.id for r in dicts.filter("kind = 'relation'").collect()}
    assert ents == {"http://ex.org/a": 0, "http://ex.org/b": 1, "http://ex.org/c": 2, "http://ex.org/d": 3}
    # Byte order of the predicate IRIs: the de. host sorts first, the kb. host last.
    assert rels == {"nah": 0, "age": 1, "knows": 2, "label": 3, "owns": 4, "near": 5}
    encoded = sorted(tuple(r) for r in encode.encode_triples(kept, dicts, by=["lang"]).select("h", "r", "t").collect())
    assert encoded == [(0, 2, 1), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 5, 0)]


def test_odd_lines(spark):
    long_text = "x" * 240_000
    # Made-up odd lines: empty, blank, truncated, CRLF, unicode escape, very long literal, trailing comment.
    odd = [
        "",
        "   ",
        "<http://ex.org/a> <http://ex.org/p",
        "<http://ex.org/a> <http://ex.org/p> <http://ex.org/b>",
        "<http://ex.org/a> <http://ex.org/p> <http://ex.org/b> .\r",
        '<http://ex.org/a> <http://ex.org/p> "caf\\u00E9" .',
        f'<http://ex.org/a> <http://ex.org/p> "{long_text}"@en .',
        "<http://ex.org/a> <http://ex.org/p> <http://ex.org/c> . # note",
        "# comment",
    ]
    kinds = [r.line_kind for r in rdf.classify_lines(lines(spark, odd)).orderBy("line_no").collect()]
    assert kinds == ["comment", "comment", "bad", "bad", "statement", "statement", "statement", "statement",
                     "comment"]
    parsed = rdf.parse_ntriples(lines(spark, odd)).orderBy("line_no").collect()
    assert parsed[0].o == "http://ex.org/b"
    assert parsed[2].o == long_text and parsed[2].o_lang == "en"
    assert parsed[3].o == "http://ex.org/c"


def test_on_error_policies(spark):
    df = lines(spark, ["<http://ex.org/a> <http://ex.org/p> <http://ex.org/b> .", "<broken"])
    assert rdf.parse_ntriples(df, "keep").count() == 2
    try:
        rdf.parse_ntriples(df, "fail").collect()
    except Exception as err:
        assert "bad N-Triples line" in str(err)
    else:
        raise AssertionError("a bad line must fail the job")


def test_unescape():
    assert nt.unescape_literal_text('caf\\u00E9 \\"q\\" \\t \\\\u0041 \\U0001F600') == 'café "q" \t \\u0041 \U0001F600'
    assert nt.unescape_literal_text("\\uD83D\\uDE00") == "\U0001F600"
    assert nt.unescape_literal_text("plain é") == "plain é"
