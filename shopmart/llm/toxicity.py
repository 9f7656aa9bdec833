"""Toxic passages found as maximum-scoring segments of token log-odds.

A word's score is its log-odds of standing in a toxic text, learned from
labelled documents. Dirichlet priors pull rare words towards their beginnings
(whose endings inflect) and those towards the overall rate. One linear scan per
text finds every segment that cannot be extended or shortened without losing
score. The segments of clean texts show how high scores get by chance, which
turns scores into expected counts and those into a probability per document.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.session import fresh_work_dir

# Beginnings of a word that share evidence with it, in characters.
PREFIXES = (4, 5, 6)
LEVELS = len(PREFIXES) + 1
# Words and beginnings share this many counters.
COUNTERS = 1 << 19
MEMO_WORDS = 300_000
# Weight of the prior in documents, and what a word must exceed to add to a segment.
PRIOR = 50.0
DRIFT = 0.4
# Chance segments are fitted from this score on.
TAIL_FROM = 1.0
# Passages expected less often than this in a clean text are reported.
SIGNIFICANT = 0.01
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-|«»„“”…"

PASSAGES = "array<struct<first_word:int,last_word:int,score:double,expected:double>>"


class WordRows(dict):
    """Counters of each word: one for each beginning and one for the whole word."""

    def __init__(self):
        super().__init__()
        self.counters = array("i")

    def __missing__(self, word: str) -> int:
        bare = word.strip(PUNCTUATION) or word
        row = self[word] = len(self)
        self.counters.extend(xxhash.xxh3_64_intdigest(f"{n}{bare[:n]}") % COUNTERS
                             for n in PREFIXES)
        self.counters.append(xxhash.xxh3_64_intdigest(bare) % COUNTERS)
        return row

    def of(self, text: str | None) -> np.ndarray:
        """Counters (words by levels) of a text's words in order."""
        if len(self) > MEMO_WORDS:
            self.clear()
            self.counters = array("i")
        words = text.lower().split() if text else []
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.frombuffer(self.counters, np.int32).reshape(-1, LEVELS)[rows]


@dataclass
class ToxicityModel:
    """Document counts per counter, chance levels of segment scores, and calibration."""

    toxic: np.ndarray
    clean: np.ndarray
    rate: float
    decay: float = 1.0
    density: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def word_scores(self, counters: np.ndarray, own_label: int | None = None) -> np.ndarray:
        """Log-odds against the overall rate; a labelled text's own counts are left out."""
        toxic, clean = self.toxic[counters], self.clean[counters]
        if own_label is not None:
            toxic, clean = toxic - own_label, clean - (1 - own_label)
        rate = np.full(len(counters), self.rate)
        for level in range(LEVELS):
            seen = toxic[:, level] + clean[:, level]
            rate = (toxic[:, level] + PRIOR * rate) / (seen + PRIOR)
        return np.log(rate / (1 - rate)) - math.log(self.rate / (1 - self.rate))

    def surprise(self, scores: np.ndarray, words: int) -> np.ndarray:
        """Minus the logarithm of how many segments of at least these scores a clean text has."""
        return self.decay * scores - math.log(self.density * max(1, words))

    def evidence(self, scores: np.ndarray, words: int) -> float:
        """Surprise of all segments above chance together, on a logarithmic scale."""
        high = scores[scores >= TAIL_FROM]
        return math.log1p(float(np.maximum(self.surprise(high, words), 0).sum()))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-(self.intercept + self.slope * evidence)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment as (first, last, score), in linear time."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], scores > 0, [False]))))
    total = np.concatenate(([0.0], np.cumsum(scores)))
    # Open segments as [total before, total after, first, end, nearest one with a lower start].
    found: list[list] = []
    for first, end in edges.reshape(-1, 2).tolist():
        before, after = float(total[first]), float(total[end])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= after:
                break
            before, first = found[lower][0], found[lower][2]
            del found[lower:]
            lower = len(found) - 1
        found.append([before, after, first, end, lower])
    return [(first, end - 1, after - before) for before, after, first, end, _ in found]


def held_out(doc_id: Column) -> Column:
    """One document in five, never used for learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = WordRows()
    counts = np.zeros((2, COUNTERS), np.int64)
    for batch in batches:
        for text, label in zip(batch.text, batch.label):
            counts[label, np.unique(rows.of(text))] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"counter": used, "clean": counts[0, used], "toxic": counts[1, used]})


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic",
        max_labels: int = 40_000) -> ToxicityModel:
    """Learn from labelled documents outside the held-out fifth.

    At most ``max_labels`` labels are used, chosen by a hash of their id, so
    that they can be sent to every task and no text is moved. Rows with a null
    id, label or text teach nothing. Without any label every text scores the same.
    """
    spark = documents.sparkSession
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", (F.col(label) > 0).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    taught = (documents.where("text is not null").select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").select("text", "label"))
    counts = (taught.mapInPandas(_count_words, "counter int, clean long, toxic long")
              .groupBy("counter").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .toPandas())
    toxic, clean = np.zeros(COUNTERS), np.zeros(COUNTERS)
    toxic[counts.counter], clean[counts.counter] = counts.toxic, counts.clean
    texts, positives = chosen.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    model = ToxicityModel(toxic, clean, (positives + 0.5) / (texts + 1))
    shared = spark.sparkContext.broadcast(model)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, fitted = WordRows(), shared.value
        for batch in batches:
            words, scores = [], []
            for text, own in zip(batch.text, batch.label):
                counters = rows.of(text)
                words.append(len(counters))
                scores.append([s for *_, s in maximal_segments(
                    fitted.word_scores(counters, own) - DRIFT)])
            yield pd.DataFrame({"label": batch.label, "words": words, "scores": scores})

    path = fresh_work_dir(spark, "toxicity-segments")
    taught.mapInPandas(segments, "label int, words int, scores array<double>").write.parquet(path)
    scored = spark.read.parquet(path)
    # Above a threshold, chance scores fall off exponentially. Their median says how
    # fast; it ignores the few texts that repeat one word over and over.
    clean_texts = scored.where("label = 0")
    length = clean_texts.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    count, middle = (clean_texts.select(F.explode("scores").alias("score"))
                     .where(F.col("score") >= TAIL_FROM)
                     .agg(F.count("score"), F.percentile_approx("score", F.lit(0.5))).first())
    model.decay = math.log(2) / max(0.05, (middle or TAIL_FROM + 0.5) - TAIL_FROM)
    model.density = (count + 1) * math.exp(model.decay * TAIL_FROM) / (length + 1)
    _calibrate(model, scored)
    return model


def _calibrate(model: ToxicityModel, scored: DataFrame) -> None:
    """Logistic regression of the label on the evidence, from a histogram of evidence."""

    @F.pandas_udf("double")
    def evidence(words: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series([round(curve.evidence(np.asarray(s), n), 2)
                          for n, s in zip(words, scores)], dtype="float64")

    curve = ToxicityModel(np.zeros(0), np.zeros(0), model.rate, model.decay, model.density)
    bins = (scored.groupBy(evidence("words", "scores").alias("x"), "label").count().toPandas())
    # A few parts of a text of each kind at both ends keep the fit finite where classes separate.
    top = bins.x.max() if len(bins) else 1.0
    x = np.concatenate([bins.x, [0.0, top, 0.0, top]])
    y = np.concatenate([bins.label, [0, 1, 1, 0]])
    weight = np.concatenate([bins["count"], [1 - model.rate, model.rate, 0.1, 0.1]])
    design = np.stack([np.ones_like(x), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weight * (y - p)) - 1e-3 * beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -2, 2)
    model.intercept, model.slope = float(beta[0]), max(0.0, float(beta[1]))


def text_toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """A struct of a text's score (0 to 1) and its significant passages.

    Passages give their first and last word (from 0), score and how often a clean
    text of that length would have one. Null and empty texts have no passage and
    the score of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(f"score double, passages {PASSAGES}")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows, fitted = WordRows(), shared.value
        for texts in batches:
            probabilities, passages = [], []
            for text in texts:
                counters = rows.of(text)
                segments = maximal_segments(fitted.word_scores(counters) - DRIFT)
                values = np.array([s for *_, s in segments])
                chance = np.exp(-fitted.surprise(values, len(counters)))
                probabilities.append(fitted.probability(fitted.evidence(values, len(counters))))
                passages.append([
                    {"first_word": a, "last_word": b, "score": s, "expected": float(e)}
                    for (a, b, s), e in zip(segments, chance)
                    if s >= TAIL_FROM and e < SIGNIFICANT])
            yield pd.DataFrame({"score": probabilities, "passages": passages})

    return score(text)


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity, as :func:`text_toxicity` gives it.

    A column named toxicity is replaced; all other columns stay; repeated rows score alike.
    """
    return documents.withColumn("toxicity", text_toxicity(documents.sparkSession, F.col("text"), model))
