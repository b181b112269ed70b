"""Judge URLs by rules on hosts and paths, with a sort-merge range join.

A rule holds for a host with all its subdomains, and for every path that starts
with its own.  Written as reversed host plus path, a rule is a prefix, and so an
interval of sorted keys; intervals of rules nest or lie apart.  A URL has one key
for each domain above its host.

The sweep sorts keys and interval ends together and keeps the stack of the rules
that are open at each point.  As nothing but the rules decides what is open after
one of their ends, each end carries that stack, and the sweep is one window
function that remembers the last.  Keys are spread over parts that each get all
rules, so a host that owns most URLs is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.encode(F.concat(F.array_join(F.reverse(labels), "."), F.lit("\0"), path), "UTF-8")


def rule_ends(rules: DataFrame) -> DataFrame:
    """Both ends of every rule's interval (``key``) with the stack of rules that are open after it (``open``).

    ``rules`` has ``host``, ``path`` and ``verdict``; where two have the same host and path, block wins.
    """
    given = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    given = given.select("host", "path", F.struct(F.length(F.concat("host", "path")).alias("length"),
                                                  F.concat("host", "path").alias("rule"), "verdict").alias("entry"))
    around = given.select("host", F.col("path").alias("inner"), F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("path"))
    stacks = around.join(given, ["host", "path"]).groupBy("host", "inner").agg(
        F.sort_array(F.collect_list("entry")).alias("stack"))
    start = _key(F.split("host", r"\."), F.col("inner"))
    return stacks.select(F.explode(F.array(
        F.struct(start.alias("key"), F.col("stack").alias("open")),
        F.struct(F.concat(start, F.lit(b"\xff")).alias("key"),
                 F.slice("stack", 1, F.size("stack") - 1).alias("open")))).alias("end")).select("end.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow",
               parts: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; the longest rule that fits a URL decides.

    A URL without a rule has a null ``rule`` and the ``default`` verdict; so have null URLs and texts
    without ``://``, whose host and path are empty.  Columns of these names in the input are
    replaced; repeated rows stay.
    """
    parts = parts or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = pages.withColumn("host", url_host(url_col)).withColumn("path", url_path(url_col)).drop("rule", "verdict")
    places = named.where("host != ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    keys = places.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, -n, n), F.col("path")))).alias("key"))
    keys = keys.select(F.pmod(F.xxhash64("host", "path"), F.lit(parts)).cast("int").alias("part"), "key",
                       F.lit(1).alias("turn"), "host", "path")
    ends = rule_ends(rules).select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "key",
                                   F.lit(0).alias("turn"), "open")
    sweep = Window.partitionBy("part").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    swept = keys.unionByName(ends, allowMissingColumns=True).withColumn("open", F.last("open", ignorenulls=True).over(sweep))
    inner = F.when(F.size("open") > 0, F.element_at("open", -1))
    found = (swept.where("turn = 1").select("host", "path", inner.alias("entry")).where("entry is not null")
             .groupBy("host", "path").agg(F.max("entry").alias("entry")))
    return named.join(found, ["host", "path"], "left").select(
        *(named[c] for c in named.columns), F.col("entry.rule").alias("rule"),
        F.coalesce("entry.verdict", F.lit(default)).alias("verdict"))
