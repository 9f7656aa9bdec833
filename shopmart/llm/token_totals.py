"""Token totals by source, language and tokenizer, kept current from signed changes.

A change adds (+1) or removes (-1) one document's count; a revised count is
the removal of the old one and the addition of the new one. Totals are sums, so
a batch of changes is reduced to one row per group and added to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.tokenizer import token_counter
from shopmart.sources.store import commit_version, current_version, read_current

GROUP = ["source", "lang", "tokenizer"]


def token_count(text: Column, path: str) -> Column:
    """Exact number of tokens of a text under the vocabulary at ``path``; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(path)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(text)


def _changes(counts: DataFrame, tokenizer: str, tokens: str, sign: int) -> DataFrame:
    return counts.select("source", "lang", F.lit(tokenizer).alias("tokenizer"),
                         F.lit(sign).cast("long").alias("documents"),
                         (F.lit(sign) * F.coalesce(F.col(tokens), F.lit(0))).cast("long")
                         .alias("tokens"))


def additions(counts: DataFrame, tokenizer: str, tokens: str = "tokens") -> DataFrame:
    """Changes that count new documents (source, lang and a token count per row)."""
    return _changes(counts, tokenizer, tokens, 1)


def removals(counts: DataFrame, tokenizer: str, tokens: str = "tokens") -> DataFrame:
    """Changes that take back documents counted before."""
    return _changes(counts, tokenizer, tokens, -1)


def commit_changes(changes: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Apply a batch of changes to the totals stored at ``path``; return the totals.

    Batch ids grow. A batch that was committed before is skipped, so a job may
    repeat it after a failure; one that stopped halfway leaves the last totals in
    place. Null sources and languages form groups of their own, null counts are 0,
    repeated rows count each time, and groups left without documents and tokens
    disappear. An empty batch only records its id.
    """
    spark = changes.sparkSession
    last = current_version(spark, path)
    if last is not None and batch_id <= last:
        return read_current(spark, path)
    sums = [F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")]
    totals = changes.groupBy(*GROUP).agg(*sums)
    if last is not None:
        totals = read_current(spark, path).unionByName(totals).groupBy(*GROUP).agg(*sums)
    kept = totals.where((F.col("documents") != 0) | (F.col("tokens") != 0))
    return commit_version(spark, kept, path, batch_id)
