"""Mix documents of unknown domain so that each domain gets its share of the tokens.

Few documents are labelled with a domain.  A softmax classifier learned from
them gives every document a soft membership in all domains.  Each document then
gets a rate, the number of times it should be used, such that the expected
tokens of each domain meet their target.  The rates are the nonnegative solution
of a least-squares problem with one unknown per document::

    sum over domains (tokens[k] - target[k])^2 / weight[k]  +  keep * sum (rate - 1)^2

Rates can be capped, as text that is repeated often teaches little; a domain may then miss its target.  It is
solved by projected gradient steps.  A step needs only the domain totals, one
small aggregate over all documents; a task recomputes its documents' rates from
the totals of the steps before, so nothing is kept per document between steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.hashed_text import Adam, Design, Features, judge_texts, labelled_features, row_sums
from kgframe.session import new_run_dir


class DomainModel(NamedTuple):
    weights: np.ndarray
    bias: np.ndarray


class Mix(NamedTuple):
    """Solved rates: the pull on each domain at every step, how strongly rates are kept near 1, and the highest rate, if any.

    ``reached`` is the tokens of each domain at these rates, as shares of all tokens before mixing.
    """

    pulls: np.ndarray
    keep: float
    most: float | None
    reached: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def posteriors(model: DomainModel, x: Features) -> np.ndarray:
    """P(domain) of every text, a row each."""
    return _softmax(np.stack([row_sums(w[x.columns] * x.values, x.bounds) for w in model.weights.T], axis=1) + model.bias)


def train_domain_model(docs: DataFrame, labelled: DataFrame, label_col: str, n_domains: int, max_labelled: int = 8000,
                       steps: int = 80, rate: float = 0.1, penalty: float = 5e-4) -> DomainModel:
    """Softmax regression on at most ``max_labelled`` labelled documents, picked by a hash of their id.

    Labels run from 0 to ``n_domains - 1``.  Without labelled documents all domains are equally likely.
    """
    x, labels = labelled_features(docs, labelled, label_col, max_labelled)
    design = Design(x)
    weights, bias = np.zeros((len(design.columns), n_domains)), np.zeros(n_domains)
    if len(labels):
        truth = np.eye(n_domains)[np.clip(labels, 0, n_domains - 1)]
        on_weights, on_bias = Adam(rate), Adam(rate)
        for _ in range(steps):
            scores = np.stack([design.scores(w) for w in weights.T], axis=1) + bias
            wrong = (_softmax(scores) - truth) / len(labels)
            gradient = np.stack([design.gradient(g) for g in wrong.T], axis=1)
            weights = on_weights.update(weights, gradient + penalty * weights)
            bias = on_bias.update(bias, wrong.sum(axis=0))
    return DomainModel(design.spread(weights), bias)


def rate(membership: Column, mix: Mix) -> Column:
    """The rate of a document with this membership after all steps of a mix."""
    if not len(mix.pulls):
        return F.lit(1.0)

    def step(rate: Column, pull: Column) -> Column:
        toward = sum(membership[k] * pull[k] for k in range(mix.pulls.shape[1]))
        moved = rate - (toward + mix.keep * (rate - 1)) / (1 + mix.keep)
        return F.greatest(moved if mix.most is None else F.least(moved, F.lit(mix.most)), F.lit(0.0))

    return F.aggregate(F.lit(mix.pulls.tolist()), F.lit(1.0), step)


def memberships(model: DomainModel, text: Column | str) -> Column:
    """A struct with the number of words of a text, as its ``tokens``, and its ``membership`` in each domain."""
    kept = model

    @F.arrow_udf("tokens long, membership array<double>")
    def judge(texts: pa.Array) -> pa.Array:
        p, words = judge_texts(texts, lambda x: posteriors(kept, x), len(kept.bias))
        bounds = np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array(words), pa.ListArray.from_arrays(pa.array(bounds), pa.array(p.ravel()))],
            ["tokens", "membership"])

    return judge(text)


def solve_rates(judged: DataFrame, targets: list[float], steps: int = 40, keep: float = 0.01,
                most: float | None = None, settled: float = 1e-6) -> Mix:
    """Find the mix for documents with ``tokens`` and ``membership``; targets are shares of all tokens.

    Steps end when the targets are met, or when a step moves no domain by more than ``settled`` of all
    tokens.  With ``most``, no document is used more often, and a domain with too few tokens stays below its target.  A
    table without tokens gives rates of 1.
    """
    shares = np.array(targets, dtype=float) / sum(targets)
    n = len(shares)

    def totals(mix: Mix) -> np.ndarray:
        used = judged.select("membership", (F.col("tokens") * rate(F.col("membership"), mix)).alias("used"))
        return np.array(used.agg(*(F.coalesce(F.sum(F.col("used") * F.col("membership")[k]), F.lit(0.0))
                                   for k in range(n))).first(), dtype=float)

    mix = Mix(np.zeros((0, n)), keep, most, np.zeros(n))
    natural = totals(mix)
    if not natural.sum():
        return mix
    # A step moves the tokens of a domain in proportion to those that it has, so these weights give the longest steps that are stable.
    now, weight = natural, np.maximum(natural / natural.sum(), 1e-9)
    for _ in range(steps):
        off = now / natural.sum() - shares
        if np.abs(off).max() < 1e-4:
            break
        mix, before = mix._replace(pulls=np.vstack([mix.pulls, off / weight])), now
        now = totals(mix)
        if np.abs(now - before).max() < settled * natural.sum():
            break
    return mix._replace(reached=now / natural.sum())


def mixing_rates(docs: DataFrame, model: DomainModel, targets: list[float], most: float | None = None) -> tuple[DataFrame, Mix]:
    """Every document's ``doc_id``, ``tokens``, ``membership`` and ``rate``, and the mix that gives them.

    Null and empty texts have no tokens and the rate that the classifier's prior gives them.
    """
    folder = new_run_dir(docs.sparkSession, "mixing")
    found = docs.select("doc_id", memberships(model, "text").alias("_judged"))
    found.select("doc_id", "_judged.*").write.parquet(folder)
    judged = docs.sparkSession.read.parquet(folder)
    mix = solve_rates(judged, targets, most=most)
    return judged.withColumn("rate", rate(F.col("membership"), mix)), mix


def use_at_rate(docs: DataFrame, model: DomainModel, mix: Mix, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that each is used its rate times on average.

    A rate of 2.3 gives two copies, and a third for three documents in ten; the draw is a hash of the
    document, so a rerun gives the same rows.  Columns stay as they are.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    times = F.floor(rate(F.col("_judged.membership"), mix) + draw).cast("int")
    return (docs.withColumn("_judged", memberships(model, "text"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy", "_judged"))
