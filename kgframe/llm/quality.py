"""Grade documents with an ordinal regression learned from graded ratings.

The cumulative-link model has one weight per hashed text feature, shared by all
grades, and ordered thresholds between neighbouring grades::

    P(grade <= j) = sigmoid(threshold[j] - weights . features)

so a document's score moves all grades together.  Selection uses the tail
probability P(grade >= wanted); the expected grade ranks documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.hashed_text import Adam, Design, Features, judge_texts, labelled_features, row_sums


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def tail_probabilities(model: OrdinalModel, x: Features) -> np.ndarray:
    """P(grade >= j) for j = 1, 2, ... of every text, a row each."""
    scores = row_sums(model.weights[x.columns] * x.values, x.bounds)
    return _sigmoid(scores[:, None] - model.thresholds[None, :])


def fit_ordinal(x: Features, grades: np.ndarray, n_grades: int, steps: int = 100, rate: float = 0.15,
                penalty: float = 5e-4) -> OrdinalModel:
    """Fit weights and thresholds by penalised maximum likelihood.

    Grades run from 0 to ``n_grades - 1``.  Without any rated text all weights are 0.
    """
    design = Design(x)
    weights, theta = np.zeros(len(design.columns)), np.zeros(n_grades - 1)
    theta[1:] = np.log(0.5)  # the first threshold, then logarithms of the gaps
    if not len(grades):
        return OrdinalModel(design.spread(weights), np.cumsum(np.concatenate([theta[:1], np.exp(theta[1:])])))
    on_weights, on_theta = Adam(rate), Adam(rate)
    n = len(grades)
    for _ in range(steps):
        gaps = np.exp(theta[1:])
        cuts = np.concatenate([[-np.inf], np.cumsum(np.concatenate([theta[:1], gaps])), [np.inf]])
        scores = design.scores(weights)
        high, low = _sigmoid(cuts[grades + 1] - scores), _sigmoid(cuts[grades] - scores)
        likely = np.maximum(high - low, 1e-12)
        up, down = high * (1 - high) / likely, low * (1 - low) / likely
        gradient = design.gradient((up - down) / n)
        by_cut = np.bincount(grades, weights=-up, minlength=n_grades)[:n_grades - 1] / n
        by_cut += np.bincount(grades, weights=down, minlength=n_grades)[1:] / n
        after = np.cumsum(by_cut[::-1])[::-1]  # a gap moves all thresholds after it
        weights = on_weights.update(weights, gradient + penalty * weights)
        theta = on_theta.update(theta, np.concatenate([after[:1], after[1:] * gaps]))
    return OrdinalModel(design.spread(weights), np.cumsum(np.concatenate([theta[:1], np.exp(theta[1:])])))


def train_quality_model(docs: DataFrame, ratings: DataFrame, grade_col: str = "grade", n_grades: int = 3,
                        max_rated: int = 8000) -> OrdinalModel:
    """Learn from at most ``max_rated`` rated documents, picked by a hash of their id."""
    x, grades = labelled_features(docs, ratings, grade_col, max_rated)
    return fit_ordinal(x, np.clip(grades, 0, n_grades - 1).astype(np.int64), n_grades)


def quality(model: OrdinalModel, text: Column | str, wanted: int) -> Column:
    """A struct with ``expected_grade`` and ``p_wanted``, the probability of a grade of at least ``wanted``.

    A null or empty text has no features and gets what the thresholds alone say.
    """
    kept = model

    @F.arrow_udf("expected_grade double, p_wanted double")
    def grade(texts: pa.Array) -> pa.Array:
        tails, _ = judge_texts(texts, lambda x: tail_probabilities(kept, x), len(kept.thresholds))
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1].copy())],
                                          ["expected_grade", "p_wanted"])

    return grade(text)


def grade_documents(docs: DataFrame, model: OrdinalModel, wanted: int = 1, least: float = 0.8) -> DataFrame:
    """Add ``expected_grade``, ``p_wanted`` and ``selected`` (``p_wanted`` is at least ``least``) to every document.

    Columns of these names in the input are replaced; all rows stay.
    """
    graded = docs.drop("expected_grade", "p_wanted", "selected").withColumn("_quality", quality(model, "text", wanted))
    return (graded.withColumn("expected_grade", F.col("_quality.expected_grade"))
            .withColumn("p_wanted", F.col("_quality.p_wanted")).drop("_quality")
            .withColumn("selected", F.col("p_wanted") >= least))
