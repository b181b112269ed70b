"""Find secrets in texts: known formats, and strings too random to be writing.

Three patterns find assignments, access keys and long hexadecimal strings.
Secrets of unknown format are found by a battery of tests on every long string
that has letters and digits.  From its characters follows an encoding
(hexadecimal, base32 or base64), and three tests ask how likely an ordinary
string of its length would look as random:

* chi-squared: are the characters of the alphabet used evenly?
* runs: do letters, capitals and digits alternate as often as chance has them?
* serial correlation: does a character say nothing about the next?

The three are combined into one p-value.  Among the strings of similar length,
the Benjamini-Hochberg procedure picks the cutoff at which a given share of the
finds are false, so a corpus of many harmless strings does not drown the finds.

All of it is SQL functions on the text; only counts of p-values are gathered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}+"  # greedy, so the same as runs of any length that are then held against 24
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Span kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

# What ordinary strings look like: the chance that two of their characters are equal, that the kind of
# character changes from one to the next, and the correlation of neighbours.
_EQUAL, _CHANGE, _CORRELATION = 0.075, 0.15, 0.5
_BINS_PER_DECADE, _MOST = 20, 400


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, accept: Callable[[Column], Column]) -> Column:
    """Start, end and string of the accepted matches of a pattern, in code points."""
    def walk(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        one = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.when(accept(x["hit"]), F.concat(seen["found"], F.array(one)))
                        .otherwise(seen["found"]).alias("found"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.zip_with(hits, F.split(text, pattern, -1), lambda h, g: F.struct(h.alias("hit"), g.alias("gap"))),
                     lambda x: x["hit"].isNotNull())
    empty = F.array().cast("array<struct<start:int,end:int,hit:string>>")
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), walk, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _as_spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
        F.lit(kind).alias("kind")))


def known_secrets(text: Column) -> Column:
    """Spans of the known formats, an array ordered by start and then kind."""
    assign = _matches(text, ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6)
    access = _matches(text, ACCESS, lambda hit: F.length(hit) >= 20)
    digits = _matches(text, HEX, lambda hit: F.lit(True))
    return F.sort_array(F.concat(_as_spans(assign, "assign"), _as_spans(access, "access"), _as_spans(digits, "hex")))


def _normal(z: Column) -> Column:
    """The normal distribution function, by its logistic approximation."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def evidence(string: Column) -> Column:
    """-log10 of the p-value that an ordinary string looks as random as this one, in steps of a twentieth."""
    size = F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(string.rlike("^[A-Z2-7=]+$"), 32).otherwise(64)
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), F.ascii)

    def tests(c: Column) -> Column:
        n = F.size(c).cast("double")
        here, after = F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c) - 1)

        def kind(x: Column) -> Column:
            return F.when(x.between(48, 57), 0).when(x.between(65, 90), 1).when(x.between(97, 122), 2).otherwise(3)

        squares = F.aggregate(F.array_distinct(c), F.lit(0.0),
                              lambda s, x: s + F.pow(F.size(F.filter(c, lambda y: y == x)).cast("double"), F.lit(2.0)))
        excess = (n - 1) * (size * _EQUAL - 1)
        even = (size * squares / n - n - (size - 1 + excess)) / F.sqrt(2 * (size - 1 + 2 * excess))
        changes = F.aggregate(F.zip_with(here, after, lambda x, y: (kind(x) != kind(y)).cast("double")), F.lit(0.0),
                              lambda s, x: s + x)
        runs = ((n - 1) * _CHANGE + 0.5 - changes) / F.sqrt((n - 1) * _CHANGE * (1 - _CHANGE))
        mean = F.aggregate(c, F.lit(0.0), lambda s, x: s + x) / n

        def correlation(m: Column) -> Column:
            spread = F.aggregate(c, F.lit(0.0), lambda s, x: s + (x - m) * (x - m))
            both = F.aggregate(F.zip_with(here, after, lambda x, y: (x - m) * (y - m)), F.lit(0.0), lambda s, x: s + x)
            return F.greatest(F.least(both / F.greatest(spread, F.lit(1e-9)), F.lit(0.999)), F.lit(-0.999))

        serial = (F.atanh(let(mean, correlation)) - F.atanh(F.lit(_CORRELATION))) * F.sqrt(n - 3)
        logs = -(F.log(_normal(even)) + F.log(_normal(runs)) + F.log(_normal(serial)))
        combined = let(logs, lambda s: (s - F.log(1 + s + s * s / 2)) / F.log(F.lit(10.0)))  # Fisher's method
        return F.least(F.floor(combined * _BINS_PER_DECADE), F.lit(_MOST)).cast("int")

    return let(codes, tests)


def judged_strings(text: Column) -> Column:
    """Every long string with letters and digits: start, end, ``band`` (log2 of its length) and ``evidence``."""
    found = _matches(text, LONG_STRING, lambda hit: hit.rlike("[0-9]") & hit.rlike("[A-Za-z]"))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"),
        F.floor(F.log2((m["end"] - m["start"]).cast("double"))).cast("int").alias("band"),
        evidence(m["hit"]).alias("evidence")))


def find_cutoffs(docs: DataFrame, text_col: str = "text", false_share: float = 0.01) -> dict[int, int]:
    """The least evidence that makes a string a find, by length band; at most ``false_share`` of the finds are false.

    The driver receives counts of at most a few hundred steps of evidence for each of some thirty bands.
    """
    strings = docs.select(F.explode(judged_strings(F.coalesce(text_col, F.lit("")))).alias("s"))
    bands: dict[int, dict[int, int]] = {}
    for row in strings.groupBy("s.band", "s.evidence").count().collect():
        bands.setdefault(row["band"], {})[row["evidence"]] = row["count"]
    cutoffs = {}
    for band, counts in bands.items():
        total, above = sum(counts.values()), 0
        for step in sorted(counts, reverse=True):
            above += counts[step]
            if total * 10 ** (-step / _BINS_PER_DECADE) <= false_share * above:
                cutoffs[band] = step
    return cutoffs


def scan_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.01, into: str = "secrets") -> DataFrame:
    """Add ``secrets``, or a column named ``into``: every find of every text as an array of ``start, rank, end, kind``, in order.

    Positions are code points and ends are exclusive.  Spans of the known formats always stay; a
    random string counts where it does not overlap one.  Null and empty texts have no finds; rows
    stay as they are, and a column of that name is replaced.
    """
    cutoffs = find_cutoffs(docs, text_col, false_share)
    text = F.coalesce(text_col, F.lit(""))
    known = known_secrets(text)
    if cutoffs:
        least = F.create_map(*(F.lit(x) for pair in cutoffs.items() for x in pair))
        strings = F.filter(judged_strings(text), lambda s: s["evidence"] >= least[s["band"]])
        known = let(known, lambda base: F.sort_array(F.concat(base, _as_spans(F.filter(
            strings, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))), "random"))))
    return docs.withColumn(into, known)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in the place of every secret; all documents and all columns stay.  A null text stays null."""
    text = F.col(text_col)

    def cut(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        joined = F.struct(F.greatest(s["end"], done["at"]).alias("at"), done["out"].alias("out"))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), more.alias("out"))).otherwise(joined)

    clean = F.aggregate("_secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    scanned = scan_secrets(docs, text_col, into="_secrets")
    return scanned.withColumn(text_col, F.when(F.size("_secrets") > 0, clean).otherwise(text)).drop("_secrets")
