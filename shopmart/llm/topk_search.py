"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks of bounded size. For each pair of
blocks, a task walks the vectors' components one term at a time, scatters the
weighted postings of the term into a dense score array and selects the best of
the block; the selections of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192


def quantize(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, computed in doubles."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def is_finite(vector: Column) -> Column:
    """True for vectors that are present and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores (candidates by queries), gathered one term at a time."""
    scores = np.zeros((len(candidates), len(queries)), np.int64)
    for weights, column in zip(queries.T, candidates.T):
        postings = np.flatnonzero(column)
        asking = np.flatnonzero(weights)
        if len(asking) == len(weights):
            scores[postings] += column[postings, None] * weights
        elif len(asking):
            scores[np.ix_(postings, asking)] += column[postings, None] * weights[asking]
    return scores


def select_best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))][:k]


def _search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(candidates):
        width = max(queries.v.map(len).max(), candidates.v.map(len).max())
        ids = candidates.id.to_numpy()
        scores = accumulate(_matrix(queries.v, width), _matrix(candidates.v, width))
        for own, column in zip(queries.id, np.ascontiguousarray(scores.T)):
            others = ids != own
            best = select_best(column[others], ids[others], k)
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[others][best],
                                       "score": column[others][best]}))
    return (pd.concat(found) if found
            else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` best other vectors of each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the rows of ``vectors``; every row is a
    candidate for every query but its own. Scores are exact inner products of
    the quantized vectors; ties go to the smaller id. Null vectors and those
    with null or non-finite components take no part. Vectors of different
    lengths are compared as if filled with zeros. Fewer than ``k`` candidates
    are all returned; an empty table gives an empty result. Other columns are
    ignored, and ids are expected to be unique.
    """
    usable = (vectors.where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("id"),
                      quantize(F.col(vector_col), scale).alias("v"), is_query.alias("asks")))
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    query_blocks = max(1, -(-asking // QUERY_BLOCK))
    candidate_blocks = max(1, -(-total // CANDIDATE_BLOCK))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = (usable.where("asks").withColumn("qb", block(query_blocks))
               .select("id", "v", "qb", every(candidate_blocks).alias("cb")))
    candidates = (usable.withColumn("cb", block(candidate_blocks))
                  .select("id", "v", every(query_blocks).alias("qb"), "cb"))
    best = (queries.groupBy("qb", "cb").cogroup(candidates.groupBy("qb", "cb"))
            .applyInPandas(lambda q, c: _search_block(q, c, k),
                           "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
