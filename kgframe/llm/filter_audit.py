"""Show what each of several filters removes, for every order in which they could be applied.

A document's failures are a set: the filters that it does not pass.  However large a corpus
is, each part of it has at most ``2 ** filters`` different sets, so the documents are counted by part
and set first.  The counts of a part become a decision diagram.  Each node asks whether one filter
fails, each level belongs to one filter, and a node knows how many documents lie below it.

An order of filters is an order of levels.  The path on which every filter passes then reads
off the steps: at each node the documents below the failing branch are those removed there.  The next
order differs in two neighbouring levels, which are swapped in place, so no order is counted anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.text_arrays import find_words, hash_spans, mix, prepare_workers, text_bytes, text_parts
from kgframe.session import new_run_dir

#: What a text fails by, in the order of their bits.
TEXT_FILTERS = "ABCD"

_MARKS = np.zeros(256, dtype=bool)
_MARKS[[ord(c) for c in "#$%&*|"]] = True


def failed_text_filters(texts: pa.Array) -> np.ndarray:
    """Bits of the filters that each text fails; a null is an empty text.

    1: fewer than 200 words.  2: less than half of its words are distinct.  4: more than 3% of its characters are capitals A to Z.
    8: it has one of ``#$%&*|``.
    """
    failed = np.zeros(len(texts), dtype=np.int32)
    for first, rows in text_parts(texts):
        raw, offsets = text_bytes(texts.slice(first, rows))
        starts, ends, words = find_words(raw, offsets)
        owner = np.repeat(np.arange(rows, dtype=np.uint64), words)
        new = ~pd.Series(mix(owner) ^ hash_spans(raw, starts, ends)).duplicated().to_numpy()
        distinct = np.bincount(owner[new].astype(np.int64), minlength=rows)

        def number(of_bytes: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(of_bytes), offsets))

        capitals, characters = number((raw >= 65) & (raw <= 90)), number((raw & 0xC0) != 0x80)
        failed[first:first + rows] = ((words < 200) + 2 * (100 * distinct < 50 * words)
                                      + 4 * (100 * capitals > 3 * characters) + 8 * (number(_MARKS[raw]) > 0))
    return failed


def text_failures(text: Column | str) -> Column:
    """The bits of :func:`failed_text_filters` as a column."""

    @F.arrow_udf("int")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(failed_text_filters(texts))

    return judge(text)


class FailureDiagram:
    """A zero-suppressed decision diagram of failure sets with a row of weights for each set.

    A node is ``(filter, if it passes, if it fails)``.  Filters that nobody below fails have no node.
    ``weights[node]`` sums up the sets below a node, and stays as it is when levels are swapped.
    """

    NONE = 0

    def __init__(self, sets: dict[int, np.ndarray], filters: int):
        self.order = list(range(filters))
        self.nodes: list[tuple[int, int, int]] = [(-1, 0, 0)]
        self.weights = [np.zeros_like(next(iter(sets.values())))] if sets else [np.zeros(1, dtype=np.int64)]
        self.known: dict[tuple, int] = {}
        self.root = self._build(sets, 0)

    def _build(self, sets: dict[int, np.ndarray], level: int) -> int:
        if not sets:
            return self.NONE
        if level == len(self.order):
            weights = next(iter(sets.values()))
            return self._unique((-1, *weights.tolist()), (-1, 0, 0), weights)
        bit = 1 << self.order[level]
        return self._node(self.order[level], self._build({s: w for s, w in sets.items() if not s & bit}, level + 1),
                          self._build({s: w for s, w in sets.items() if s & bit}, level + 1))

    def _unique(self, key: tuple, node: tuple[int, int, int], weights: np.ndarray) -> int:
        if key not in self.known:
            self.known[key] = len(self.nodes)
            self.nodes.append(node)
            self.weights.append(weights)
        return self.known[key]

    def _node(self, name: int, passes: int, fails: int) -> int:
        if fails == self.NONE:
            return passes
        return self._unique((name, passes, fails), (name, passes, fails), self.weights[passes] + self.weights[fails])

    def _branches(self, node: int, name: int) -> tuple[int, int]:
        return self.nodes[node][1:] if self.nodes[node][0] == name else (node, self.NONE)

    def swap(self, level: int) -> None:
        """Let two neighbouring levels change places.  Nodes keep their numbers, so those above stay right."""
        upper, lower = self.order[level:level + 2]
        for node in [i for i, n in enumerate(self.nodes) if n[0] == upper]:
            _, passes, fails = self.nodes[node]
            (pass_pass, pass_fail), (fail_pass, fail_fail) = self._branches(passes, lower), self._branches(fails, lower)
            low_fails = self._node(upper, pass_fail, fail_fail)
            if low_fails == self.NONE:
                continue  # nobody here fails the lower filter, so the node just moves down
            del self.known[upper, passes, fails]
            moved = (lower, self._node(upper, pass_pass, fail_pass), low_fails)
            self.nodes[node], self.known[moved] = moved, node
        self.order[level:level + 2] = lower, upper

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Filter, weights removed and weights kept, along the path on which all filters pass."""
        node = self.root
        for name in self.order:
            passes, fails = self._branches(node, name)
            yield name, self.weights[fails], self.weights[passes]
            node = passes


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps with the next one lead through all orders of n things."""
    if n < 2:
        return
    down, up = list(range(n - 2, -1, -1)), list(range(n - 1))
    at_end = True  # the last thing wanders through an order of the others, and back through their next
    yield from down
    for inner in adjacent_swaps(n - 1):
        yield inner + 1 if at_end else inner
        yield from up if at_end else down
        at_end = not at_end


def audit_part(sets: dict[int, np.ndarray], names: str) -> dict[str, list]:
    """Every step of every order for one part; ``sets`` has documents, good and toxic ones by failure set."""
    n = len(names)
    diagram = FailureDiagram(sets, n)
    failing = [sum(int(w[0]) for s, w in sets.items() if s >> k & 1) for k in range(n)]
    alone = [int(sets[1 << k][0]) if 1 << k in sets else 0 for k in range(n)]
    shares, rows = [0] * n, []
    for swap in [None, *adjacent_swaps(n)]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(names[k] for k in diagram.order)
        for step, (k, removed, kept) in enumerate(diagram.steps(), 1):
            gone, good, toxic = removed.tolist()
            shares[k] += gone
            rows.append((order, step, int(kept[0]), gone, failing[k] - gone, alone[k], good, toxic, k))
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = dict(zip(columns, map(list, zip(*rows))))
    found["shapley"] = [shares[k] for k in found["shapley"]]
    return found


AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")


def audit_filters(failures: DataFrame, names: str) -> DataFrame:
    """What each filter removes in every part of a corpus, for all orders of the filters.

    ``failures`` has for each document its ``part``, the bits of the filters that it fails (``failed``), and whether it is known
    to be ``good`` or ``toxic`` (null: not known to be).  The result has a row for each part, order (``filter_order``, letters of
    ``names``) and ``step`` (from 1): the documents ``kept`` after it and ``removed`` by it, those that fail its filter but were removed
    before (``redundant``) or fail no other (``unique_fails``), the good and toxic ones among the removed, and the
    filter's removals summed over all orders (``shapley``).

    A null part is the empty string.  Rows that repeat count each; without rows there are no parts.
    """
    prepare_workers(failures.sparkSession)

    def number(of: str) -> Column:
        return F.count_if(F.coalesce(F.col(of).cast("boolean"), F.lit(False))).alias(of)

    counts = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        F.count(F.lit(1)).alias("n"), number("good"), number("toxic"))

    def audit(part: pa.Table) -> pa.Table:  # at most as many rows as there are sets of filters
        weights = np.stack([part[c].to_numpy() for c in ("n", "good", "toxic")], axis=1)
        found = audit_part(dict(zip(part["failed"].to_pylist(), weights)), names)
        columns = {"part": pa.array([part["part"][0].as_py()] * len(found["step"])), **found}
        return pa.table({**columns, "step": pa.array(found["step"], pa.int32())})

    return counts.groupBy("part").applyInArrow(audit, AUDIT_SCHEMA)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (the language), ``failed``, ``good`` and ``toxic`` of every document, for :func:`audit_filters`.

    To the bits of the text filters comes 16 for a text that a document with a smaller id has, too.  A
    document without an id comes after all others.  A document that is labelled more than once is good or toxic if
    any label says so.
    """
    folder = new_run_dir(docs.sparkSession, "filter-audit")
    prepare_workers(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.col("lang").alias("part"),
                F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
                text_failures("text").alias("failed")).write.parquet(folder)
    judged = docs.sparkSession.read.parquet(folder)
    # A join on text and id together has no hot key, however many copies a text has.
    first = judged.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(first, ["text_a", "text_b", "doc_id"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("failed") + F.when(F.col("is_first"), 0).otherwise(16)).alias("failed"), "good", "toxic")
