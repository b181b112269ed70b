"""Rules of the form "r1 then r2 implies r3", mined from the two-step paths of a graph.

A graph has far more paths than links, so paths exist only inside of a task.  A task takes a block of starts and a block of
ends: the links that leave its starts, and the second links that go on from there to its ends.  It builds the
paths of a few starts at a time, drops repeats and returns how many there are for each rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.session import checkpoint_root, ensure_workers_import

#: Paths that one task builds, and second links that it holds.
TASK_PATHS, TASK_LINKS = 400_000_000, 8_000_000
_PATHS = 1 << 18  # paths that a task holds at a time


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every run, one run after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Counts:
    """How often each code has occurred."""

    def __init__(self) -> None:
        self.codes, self.counts, self.waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def add(self, codes: np.ndarray) -> None:
        self.waiting.append(codes)
        if sum(map(len, self.waiting)) > _PATHS:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        new, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *self.waiting]), return_counts=True)
        codes = np.union1d(self.codes, new)
        total = np.zeros(len(codes), np.int64)
        total[np.searchsorted(codes, self.codes)] = self.counts
        total[np.searchsorted(codes, new)] += counts
        self.codes, self.counts, self.waiting = codes, total, []
        return codes, total


def count_paths(first: pa.Table, second: pa.Table, paths_at_once: int = _PATHS) -> pa.Table:
    """(r1, r2, r3, n): pairs of entities on each path, with r3 null, and those of them that r3 links directly.

    ``first`` has all links (h, r, t) of some starts, ``second`` the links (h2, r2, t2) to some ends from where the first ones lead.
    """
    x, r1, y = (first[c].to_numpy() for c in ("h", "r", "t"))
    from_, r2, z = (second[c].to_numpy() for c in ("h2", "r2", "t2"))
    relations, ends = np.unique(np.concatenate([r1, r2])), np.unique(z)
    n = max(1, len(relations))
    order = np.lexsort((r1, x))
    x, r1, y = x[order], np.searchsorted(relations, r1[order]), y[order]
    order = np.argsort(from_, kind="stable")
    from_, r2, z = from_[order], np.searchsorted(relations, r2[order]), np.searchsorted(ends, z[order])
    # A path is one number: its first link's group, its second relation and its end, each with bits of its own.
    end_bits, relation_bits = len(ends).bit_length(), n.bit_length()
    onward = (r2 << end_bits) | z
    start = np.searchsorted(from_, y)
    sizes = np.searchsorted(from_, y, "right") - start
    before = np.append(0, np.cumsum(sizes))
    # Links with the same start and relation can repeat a path, so they stay together as a group.
    bounds = np.append(np.flatnonzero((np.diff(x, prepend=-1 - x[:1]) != 0) | (np.diff(r1, prepend=-1) != 0)), len(x))
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts, number = np.unique(x, return_inverse=True)
    own_end = np.where(np.isin(starts, ends), np.searchsorted(ends, starts), -1)
    is_end = np.isin(y, ends)
    direct = (number[is_end] << end_bits) | np.searchsorted(ends, y[is_end])
    order = np.argsort(direct, kind="stable")
    direct, r3 = direct[order], r1[is_end][order]
    of_paths, of_rules, slots, low = _Counts(), _Counts(), (1 << 20) - 1, 0
    while low + 1 < len(bounds):
        high = max(low + 1, int(np.searchsorted(before[bounds], before[bounds[low]] + paths_at_once, "right")) - 1)
        links = slice(bounds[low], bounds[high])
        path = np.repeat((group[links] - low) << (end_bits + relation_bits), sizes[links]) | onward[_runs(start[links], sizes[links])]
        path.sort()
        path = path[np.diff(path, prepend=-1) != 0]
        end, link = path & ((1 << end_bits) - 1), bounds[low + (path >> (end_bits + relation_bits))]
        other = end != own_end[number[link]]
        rule = r1[link] * n + ((path >> end_bits) & ((1 << relation_bits) - 1))
        of_paths.add(rule[other])
        # Few paths have a direct link, and a small table of marks rules out most others before the search.
        pair, marks = (number[link] << end_bits) | end, np.zeros(slots + 1, bool)
        some = slice(*np.searchsorted(direct, [number[links.start] << end_bits, (number[links.stop - 1] + 1) << end_bits]))
        marks[(direct[some] * 0x9E3779B1) & slots] = True
        near = np.flatnonzero(marks[(pair * 0x9E3779B1) & slots] & other)
        at = np.searchsorted(direct, pair[near])
        found = np.searchsorted(direct, pair[near], "right") - at
        of_rules.add(np.repeat(rule[near], found) * n + r3[_runs(at, found)])
        low = high
    (path, n_path), (rule, n_rule) = of_paths.total(), of_rules.total()
    both = np.concatenate([path, rule // n])
    implied = pa.concat_arrays([pa.nulls(len(path), pa.int64()), pa.array(relations[rule % n], pa.int64())])
    return pa.table({"r1": relations[both // n], "r2": relations[both % n], "r3": implied, "n": np.concatenate([n_path, n_rule])})


def path_rules(triples: DataFrame, min_support: int = 10, task_paths: int = TASK_PATHS, task_links: int = TASK_LINKS) -> DataFrame:
    """(r1, r2, r3, n_path, n_both, n_direct, confidence) of the rules that hold for ``min_support`` pairs or more.

    ``triples`` has (h, r, t); repeats and self-loops change nothing.  A pair of entities counts once for a path, however many
    entities lie between them, and all paths count, those through hubs as well.
    """
    spark = triples.sparkSession
    checkpoint_root(spark)
    ensure_workers_import(spark)
    links = triples.select("h", "r", "t").where("h != t AND r IS NOT NULL").distinct().checkpoint()
    into, out = (links.groupBy(F.col(c).alias("y")).agg(F.count(F.lit(1)).alias(n)) for c, n in (("t", "n_in"), ("h", "n_out")))
    n_paths = into.join(out, "y").agg(F.sum(F.col("n_in").cast("double") * F.col("n_out"))).first()[0] or 0
    end_blocks = max(1, -(-links.count() // task_links))
    start_blocks = max(1, int(n_paths / task_paths / end_blocks), int(spark.conf.get("spark.sql.shuffle.partitions")) // end_blocks)
    starts, ends = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c, n in (("h", start_blocks), ("t", end_blocks)))
    first = links.select(starts.alias("starts"), F.explode(F.sequence(F.lit(0), F.lit(end_blocks - 1))).alias("ends"), "h", "r", "t")
    reached = links.select(starts.alias("starts"), F.col("t").alias("h")).distinct()
    second = links.join(reached, "h").select("starts", ends.alias("ends"), *(F.col(c).alias(f"{c}2") for c in ("h", "r", "t")))
    counts = first.groupBy("starts", "ends").cogroup(second.groupBy("starts", "ends")).applyInArrow(
        lambda a, b: count_paths(a, b), "r1 long, r2 long, r3 long, n long").groupBy("r1", "r2", "r3").agg(F.sum("n").alias("n")).checkpoint()
    of_path = counts.where("r3 IS NULL").select("r1", "r2", F.col("n").alias("n_path"))
    of_relation = links.groupBy(F.col("r").alias("r3")).agg(F.count(F.lit(1)).alias("n_direct"))
    rules = counts.where(F.col("r3").isNotNull() & (F.col("n") >= min_support)).withColumnRenamed("n", "n_both")
    return rules.join(of_path, ["r1", "r2"]).join(of_relation, "r3").select(
        "r1", "r2", "r3", "n_path", "n_both", "n_direct", (F.col("n_both") / F.col("n_path")).alias("confidence"))
