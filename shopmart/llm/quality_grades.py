"""Text quality on an ordered scale: one set of hashed-text weights, ordered thresholds.

The cumulative-link model puts every text on one line, f(text), and cuts the
line at ascending thresholds: P(grade <= k) = sigmoid(threshold_k - f).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = 1 << 18
MEMO_WORDS = 300_000
# Longer words, as in text without spaces, have one shape per piece of this many characters.
PIECE = 40
_RUNS = re.compile(r"(.)\1+", re.DOTALL)


def _bucket(feature: str) -> int:
    return xxhash.xxh3_64_intdigest(feature) % WEIGHTS


def word_shape(word: str) -> str:
    """Letters as X or x and digits as 0, repeats written once: ``Hello!!`` is ``Xx!``."""
    marks = "".join("X" if c.isupper() else "x" if c.isalpha() else "0" if c.isdigit() else c
                    for c in word)
    return _RUNS.sub(r"\1", marks)


class TextFeatures(dict):
    """Hashed features of texts: words, the shares of word shapes, and text statistics."""

    def __init__(self):
        super().__init__()
        self.buckets = array("i")

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.buckets.extend((_bucket(f"word {word.lower()}"),
                             _bucket(f"shape {word_shape(word[:PIECE])}")))
        return row

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and values. Words together and shapes together have length one."""
        if len(self) > MEMO_WORDS:
            self.clear()
            self.buckets = array("i")
        words = text.split() if text else []
        count = len(words)
        lines = text.split("\n") if text else []
        facts = [f"words {count.bit_length()}",
                 f"distinct {10 * len(set(words)) // max(1, count)}",
                 f"repeated lines {10 * (len(lines) - len(set(lines))) // max(1, len(lines))}"]
        facts = np.array([_bucket(f) for f in facts], np.int32)
        if not count:
            return facts, np.full(len(facts), 0.5, np.float32)
        rows = np.fromiter(map(self.__getitem__, words), np.int64, count)
        both = np.frombuffer(self.buckets, np.int32).reshape(-1, 2)[rows]
        seen = np.unique(both[:, 0])
        further = [_bucket(f"shape {word_shape(word[i:i + PIECE])}") for word in words
                   if len(word) > PIECE for i in range(PIECE, len(word), PIECE)]
        shapes, times = np.unique(np.concatenate([both[:, 1], np.array(further, np.int32)]),
                                  return_counts=True)
        values = [np.full(len(seen), len(seen) ** -0.5), times / np.linalg.norm(times),
                  np.full(len(facts), 0.5)]
        return (np.concatenate([seen, shapes, facts]).astype(np.int32),
                np.concatenate(values).astype(np.float32))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """Weights per bucket and the ascending thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, place: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...: one row per text."""
        return _sigmoid(np.asarray(place)[:, None] - self.thresholds)


def fit_ordinal(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray,
                top_grade: int, steps: int = 150, rate: float = 0.3,
                penalty: float = 1e-5) -> GradeModel:
    """Maximum likelihood by full-batch Adam; threshold gaps are kept positive as exponentials."""
    count = max(1, len(grades))
    shares = np.array([(np.sum(grades < k) + 0.5) / (len(grades) + 1)
                       for k in range(1, top_grade + 1)])
    start = np.maximum.accumulate(np.log(shares / (1 - shares)) + 1e-3 * np.arange(top_grade))
    gaps = np.log(np.maximum(np.diff(start), 1e-3))
    parameters = np.concatenate([np.zeros(WEIGHTS), start[:1], gaps])
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        widths = np.exp(parameters[WEIGHTS + 1:])
        thresholds = parameters[WEIGHTS] + np.concatenate([[0.0], np.cumsum(widths)])
        place = np.bincount(rows, parameters[buckets] * values, len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(edges[grades + 1] - place), _sigmoid(edges[grades] - place)
        inside = np.maximum(upper - lower, 1e-9)
        pull = (1 - upper - lower) / count
        gradient = np.zeros_like(parameters)
        gradient[:WEIGHTS] = np.bincount(buckets, pull[rows] * values, WEIGHTS)
        gradient[:WEIGHTS] += penalty * parameters[:WEIGHTS]
        by_edge = (np.bincount(grades, lower * (1 - lower) / inside, top_grade + 1)[1:]
                   - np.bincount(grades, upper * (1 - upper) / inside, top_grade + 1)[:-1]) / count
        gradient[WEIGHTS] = by_edge.sum()
        gradient[WEIGHTS + 1:] = np.cumsum(by_edge[::-1])[::-1][1:] * widths
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        parameters -= rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    widths = np.exp(parameters[WEIGHTS + 1:])
    return GradeModel(parameters[:WEIGHTS].astype(np.float32),
                      parameters[WEIGHTS] + np.concatenate([[0.0], np.cumsum(widths)]))


def fit(documents: DataFrame, ratings: DataFrame, top_grade: int,
        max_ratings: int = 10_000) -> GradeModel:
    """Learn from ratings (doc_id, grade from 0 to ``top_grade``).

    At most ``max_ratings`` rated documents are used, chosen by a hash of their
    id; their features are what the fit holds in memory. Rows with a null id,
    grade or text teach nothing; without any, all texts get the same grade.
    """
    chosen = (ratings.where("grade is not null").select("doc_id", F.col("grade").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ratings))
    rated = (documents.where("text is not null").select("doc_id", "text")
             .join(F.broadcast(chosen), "doc_id").select("text", "grade"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = TextFeatures()
        for batch in batches:
            pairs = [known.of(text) for text in batch.text]
            yield pd.DataFrame({"grade": batch.grade, "buckets": [b.tobytes() for b, _ in pairs],
                                "amounts": [v.tobytes() for _, v in pairs]})

    data = rated.mapInPandas(features, "grade int, buckets binary, amounts binary").toPandas()
    buckets = [np.frombuffer(b, np.int32) for b in data.buckets]
    sizes = np.array([len(b) for b in buckets], np.int64)
    return fit_ordinal(
        np.repeat(np.arange(len(data)), sizes),
        np.concatenate([*buckets, np.zeros(0, np.int32)]),
        np.frombuffer(b"".join(data.amounts), np.float32),
        data.grade.to_numpy().astype(np.int64), top_grade)


def grade_texts(documents: DataFrame, model: GradeModel, wanted: int) -> DataFrame:
    """Add quality: a struct of expected_grade and tail_probability, P(grade >= wanted).

    Null and empty texts are graded by their lack of words. A column named
    quality is replaced; all others stay; repeated rows are graded alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, fitted = TextFeatures(), shared.value
        for texts in batches:
            place = []
            for text in texts:
                buckets, values = known.of(text)
                place.append(float(fitted.weights[buckets] @ values))
            tails = fitted.at_least(np.array(place))
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1),
                                "tail_probability": tails[:, wanted - 1]})

    return documents.withColumn("quality", grade("text"))


def rating(quality: Column, toxic: Column) -> Column:
    """0 for junk, 1 for readable but toxic texts, 2 for good ones; null where labels leave it open."""
    return F.when(quality == 0, 0).when(quality > 0, F.when(toxic > 0, 1).when(toxic == 0, 2))
