"""Toxic text, learned from confirmed examples and unlabelled text alone."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.common import drawn

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
# Confirmed toxic texts to learn from, at most about this many.
MAX_TOXIC = 2_000


def word_features(text: str | None) -> set[str]:
    """A text's words in lower case and their first letters, which catch new endings."""
    words = set(WORD.findall((text or "").lower()))
    return words | {word[:STEM] + "*" for word in words}


@dataclass
class Bags:
    """The features of many texts as numbers, end to end."""

    features: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[str], places: dict[str, int]) -> Bags:
        """Only features that have a place are kept."""
        lists = [[places[f] for f in places.keys() & word_features(text)] for text in texts]
        flat = np.array([f for own in lists for f in own], np.int64)
        return cls(flat, np.array([len(own) for own in lists], np.int64))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of every text's features."""
        upto = np.concatenate(([0.0], np.cumsum(weights[self.features])))
        ends = np.cumsum(self.lengths)
        return upto[ends] - upto[ends - self.lengths]

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        """For every feature, the sum of the values of the texts that have it."""
        return np.bincount(self.features, np.repeat(values, self.lengths), size)


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Score (0 to 1) of a whole text; null and empty texts get that of no words."""
        known = self.weights.keys() & word_features(text)
        return float(sigmoid(self.bias + sum(self.weights[f] for f in sorted(known))))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def telling_features(positive: list[str], unlabelled: list[str], margin: float) -> list[str]:
    """Features at least twice as common in positive as in unlabelled text, by ``margin`` standard errors."""
    least = margin * np.sqrt(len(positive) / len(unlabelled))
    counts = {f: n for f, n in Counter(f for text in positive for f in word_features(text)).items() if n > least}
    others = Counter(f for text in unlabelled for f in counts.keys() & word_features(text))

    def tells(feature: str) -> bool:
        usual = others[feature] / len(unlabelled)
        error = np.sqrt((usual + 1 / len(unlabelled)) / len(positive))
        return counts[feature] / len(positive) > 2 * usual + margin * error

    return sorted(filter(tells, counts))


def fit_positive_unlabelled(
    positive: list[str],
    unlabelled: list[str],
    prior: float,
    steps: int = 300,
    rate: float = 0.1,
    margin: float = 8.0,
) -> ToxicityModel:
    """A linear classifier by the non-negative positive-unlabelled risk.

    The loss of a text is the score it gives to the wrong answer. With a share
    ``prior`` of positives in unlabelled text, the loss of taking texts for
    negative is that of the unlabelled texts less ``prior`` times that of the
    positive ones. A true loss is never below zero: where overfitting drives the
    estimate there, the step goes back up instead. Only telling features get a
    weight, so common words weigh nothing.
    """
    names = telling_features(positive, unlabelled, margin)
    places = {name: place for place, name in enumerate(names)}
    positive, unlabelled, size = Bags.of(positive, places), Bags.of(unlabelled, places), len(names)
    weights, bias = np.zeros(size), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    n_positive, n_unlabelled = len(positive.lengths), len(unlabelled.lengths)
    for step in range(1, steps + 1):
        on_positive, on_unlabelled = positive.sums(weights) + bias, unlabelled.sums(weights) + bias
        p_positive, p_unlabelled = sigmoid(on_positive), sigmoid(on_unlabelled)
        turn_positive = prior * p_positive * (1 - p_positive) / n_positive
        turn_unlabelled = p_unlabelled * (1 - p_unlabelled) / n_unlabelled
        if p_unlabelled.mean() >= prior * p_positive.mean():
            pull_positive, pull_unlabelled = -2 * turn_positive, turn_unlabelled
        else:
            pull_positive, pull_unlabelled = turn_positive, -turn_unlabelled
        gradient = np.append(
            positive.spread(pull_positive, size) + unlabelled.spread(pull_unlabelled, size),
            pull_positive.sum() + pull_unlabelled.sum(),
        )
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
        weights -= move[:-1]
        bias -= float(move[-1])
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def fit_toxicity(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, max_toxic: int = MAX_TOXIC, max_unlabelled: int = 5_000
) -> ToxicityModel:
    """Learn from two tables with a ``text`` column: confirmed toxic texts and unlabelled ones.

    The unlabelled texts are drawn from all text, confirmed ones included, and
    ``prior`` is the share of toxic texts among them. Only about ``max_toxic`` and
    ``max_unlabelled`` whole texts are used, drawn by a hash of the text. With no
    confirmed or no unlabelled text, every text scores ``prior``. Repeated rows count as
    often as they occur.
    """

    def texts(table: DataFrame, most: int) -> list[str]:
        table = table.where(F.col("text").isNotNull()).select("text")
        return [row["text"] for row in drawn(table, most, "text").collect()]

    prior = min(max(prior, 1e-6), 1 - 1e-6)
    positive, others = texts(toxic, max_toxic), texts(unlabelled, max_unlabelled)
    if not positive or not others:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    return fit_positive_unlabelled(positive, others, prior)


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """``model``'s score of every whole text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return score(text)
