"""Column expressions that read N-Triples statements.

A line is parsed with one evaluation of one anchored regular expression: the
statement pattern is rewritten by ``regexp_replace`` into its capture groups
joined by line feeds, and ``split`` turns that into an array.  A line holds no
line feed, so a line that is not a statement comes back unchanged and splits
into a single element.  This keeps parsing inside the JVM and reads a
several-hundred-kilobyte literal once; the possessive quantifiers stop the
literal's alternation from backtracking.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 subject token, 2 predicate IRI, 3 object IRI, 4 object blank node,
# 5 opening quote of a literal, 6 literal text, 7 language tag, 8 datatype IRI.
STATEMENT_PATTERN = (
    r'^\s*(<[^>]*>|_:[^\s<]+)\s*<([^>]*)>\s*'
    r'(?:<([^>]*)>|(_:[^\s<]*[^\s<.])|(")([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    r'(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^>]*)>)?)'
    r'\s*\.\s*(?:#.*)?$'
)
_GROUPS = 8
_REPLACEMENT = "\n".join(f"${i}" for i in range(1, _GROUPS + 1))

# Line kinds.
STATEMENT = "statement"
COMMENT = "comment"
BAD = "bad"

URI = "uri"
BLANK = "blank"
LITERAL = "literal"


def drop_one_cr(col: Column) -> Column:
    """Drop exactly one trailing carriage return (cheap suffix test, no regex scan)."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def statement_parts(value: Column) -> Column:
    """Array of the eight capture groups, or a one-element array for a non-statement."""
    rewritten = F.regexp_replace(value, STATEMENT_PATTERN, _REPLACEMENT)
    return F.split(rewritten, "\n")


def line_kind(value: Column, parts: Column) -> Column:
    """Classify a raw line as statement, comment or bad.

    ``value`` is the line as landed; one trailing CR is ignored.  Empty and
    all-space lines and lines starting with ``#`` are comments.
    """
    bare = drop_one_cr(value)
    is_statement = (F.size(parts) == _GROUPS) & (F.instr(value, "\n") == 0)
    is_comment = bare.rlike(r"^\s*$") | bare.startswith("#")
    return F.when(is_statement, F.lit(STATEMENT)).when(is_comment, F.lit(COMMENT)).otherwise(F.lit(BAD))


def _nz(c: Column) -> Column:
    return F.when(c != "", c)


def triple_columns(parts: Column) -> dict[str, Column]:
    """Typed triple columns from ``statement_parts``: s, s_kind, p, o, o_kind, o_lang, o_datatype."""
    s_tok = parts.getItem(0)
    s_is_uri = s_tok.startswith("<")
    s = F.when(s_is_uri, s_tok.substr(F.lit(2), F.length(s_tok) - 2)).otherwise(s_tok)
    s_kind = F.when(s_is_uri, F.lit(URI)).otherwise(F.lit(BLANK))
    p = parts.getItem(1)
    o_iri, o_blank, quote, text = parts.getItem(2), parts.getItem(3), parts.getItem(4), parts.getItem(5)
    o_kind = F.when(quote == '"', F.lit(LITERAL)).when(o_blank != "", F.lit(BLANK)).otherwise(F.lit(URI))
    o = F.when(quote == '"', text).when(o_blank != "", o_blank).otherwise(o_iri)
    o_lang = _nz(parts.getItem(6))
    o_datatype = _nz(parts.getItem(7))
    return {"s": s, "s_kind": s_kind, "p": p, "o": o, "o_kind": o_kind, "o_lang": o_lang,
            "o_datatype": o_datatype}


TRIPLE_COLUMNS = ["s", "s_kind", "p", "o", "o_kind", "o_lang", "o_datatype"]


def object_as_written(o: Column, o_kind: Column, o_lang: Column, o_datatype: Column) -> Column:
    """The object term as it appears in the statement: a literal keeps its quotes and tag or datatype.

    IRIs stay without brackets and blank nodes as ``_:label``, as in the triple columns.
    """
    suffix = F.coalesce(F.concat(F.lit("@"), o_lang), F.concat(F.lit("^^<"), o_datatype, F.lit(">")), F.lit(""))
    return F.when(o_kind == LITERAL, F.concat(F.lit('"'), o, F.lit('"'), suffix)).otherwise(o)


# N-Triples string escapes and the characters they stand for.
SIMPLE_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _unescaper():
    import re

    pattern = re.compile(
        r"\\(?:u(D[89ABab][0-9A-Fa-f]{2})\\u(D[C-Fc-f][0-9A-Fa-f]{2})"
        r"|([tbnrf\"'\\])|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8}))"
    )

    def one(m):
        if m.group(1):
            hi, lo = int(m.group(1), 16), int(m.group(2), 16)
            return chr(0x10000 + ((hi - 0xD800) << 10) + (lo - 0xDC00))
        if m.group(3):
            return SIMPLE_ESCAPES[m.group(3)]
        cp = int(m.group(4) or m.group(5), 16)
        if cp > 0x10FFFF or 0xD800 <= cp <= 0xDFFF:
            return m.group(0)
        return chr(cp)

    def decode(text):
        if text is None or "\\" not in text:
            return text
        return pattern.sub(one, text)

    return decode


def unescape_literal_text(text: str | None) -> str | None:
    """Decode the escapes of N-Triples literal text; other text, raw UTF-8 included, is kept."""
    return _unescaper()(text)


def _decode_series(texts: pd.Series) -> pd.Series:
    return texts.map(_unescaper())


def unescape_literal(col: Column) -> Column:
    """Vectorized (Arrow-batched) decoding of literal escapes.

    Spark has no built-in that maps ``\\uXXXX`` to its character, so this is a
    small pandas UDF; text without a backslash is passed through untouched.
    """
    return F.pandas_udf(_decode_series, "string")(col)
