"""Benchmark passages in training documents, found through spaced seeds.

A seed is a fixed mask over consecutive words: words under a 0 may differ. Seed
hashes of documents meet those of the benchmark; around every hit, both texts
are laid side by side and the overlap is measured, substitutions included. Items
shorter than every seed are found by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.words import mix, word_hashes
from shopmart.session import fresh_work_dir

SEEDS = ("1110111", "11011011", "110101011", "1011001011")
# Benchmark seeds mark this many bits, which let documents drop most of theirs at once.
FILTER_BITS = 24
SHORTEST = min(map(len, SEEDS))
# An overlap has at least so many equal words, or all of a shorter item; a differing word costs this many equal ones.
MIN_EQUAL = 10
MISMATCH = 2

_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def seed_hashes(words: np.ndarray, seed: str, number: int) -> np.ndarray:
    """One hash per position for the words under the seed's ones."""
    count = len(words) - len(seed) + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    total = np.full(count, number, np.uint64)
    for offset, mark in enumerate(seed):
        if mark == "1":
            total += words[offset:offset + count] * _FACTORS[offset]
    return mix(total).view(np.int64)


def _seeds(texts: DataFrame, id_col: str, marked: np.ndarray | None = None,
           short: tuple[int, ...] = ()) -> DataFrame:
    """Rows (seed, id, word, size) of all texts; size is the number of words a seed spans.

    Texts shorter than every seed are hashed whole. With ``marked``, only seeds whose bit is
    set are given, and the first place of every run of as many words as ``short`` names.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marked)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if shared.value is None else np.unpackbits(shared.value).view(bool)
        for batch in batches:
            ids, seeds, places, sizes = [], [], [], []
            for key, text in zip(batch.id, batch.text):
                words = word_hashes(text)
                whole = short if bits is not None else {len(words)} & set(range(1, SHORTEST))
                for number, seed in [*enumerate(SEEDS), *((len(SEEDS), "1" * n) for n in whole)]:
                    hashes = seed_hashes(words, seed, number)
                    at = np.arange(len(hashes))
                    if bits is not None:
                        at = np.flatnonzero(bits[hashes.view(np.uint64)
                                                 >> np.uint64(64 - FILTER_BITS)])
                        if number == len(SEEDS):
                            at = at[np.unique(hashes[at], return_index=True)[1]]
                    ids.append(np.full(len(at), key))
                    seeds.append(hashes[at])
                    places.append(at)
                    sizes.append(np.full(len(at), len(seed)))
            yield pd.DataFrame({"seed": np.concatenate(seeds), "id": np.concatenate(ids),
                                "word": np.concatenate(places), "size": np.concatenate(sizes)})

    rows = texts.where(F.col(id_col).isNotNull() & F.col("text").isNotNull())
    return rows.select(F.col(id_col).cast("long").alias("id"), "text").mapInPandas(
        find, "seed long, id long, word int, size int")


def best_overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best run of equal words with the item laid at ``shift``: first and last word, equal words."""
    start, end = max(shift, 0), min(shift + len(item), len(document))
    equal = document[start:end] == item[start - shift:end - shift]
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -MISMATCH))))
    gain = total - np.minimum.accumulate(total)
    last = int(gain.argmax())
    first = int(total[:last + 1].argmin())
    return start + first, start + last - 1, int(equal[first:last].sum())


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps between documents and benchmark items, one row per pair.

    Columns: doc_id, item_id, first_word, last_word (from 0) and equal_words of the
    pair's best overlap. Null and empty texts and null ids overlap with nothing; items
    shorter than ``MIN_EQUAL`` words only with documents that hold all of them. Repeated rows give no extra rows;
    equally good overlaps resolve to the first. Other columns are ignored.
    """
    spark = documents.sparkSession
    seeds = _seeds(benchmark.withColumnRenamed("item_id", "_item"), "_item")
    used = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("bit"),
                        "size").distinct().toPandas()
    short = tuple(int(n) for n in used["size"].unique() if n < SHORTEST)
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[used.bit.to_numpy().astype(np.int64)] = True
    hits = (_seeds(documents, "doc_id", np.packbits(marked), short)
            .select("seed", F.col("id").alias("doc_id"), "word")
            .join(seeds.select("seed", F.col("id").alias("item_id"), F.col("word").alias("at")),
                  "seed"))
    path = fresh_work_dir(spark, "benchmark-hits")
    (hits.groupBy("doc_id", "item_id")
     .agg(F.collect_set(F.col("word") - F.col("at")).alias("shifts")).write.parquet(path))
    # Read back, the pairs have a known size: few of them spare the texts a shuffle.
    pairs = spark.read.parquet(path)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             F.col("text").alias("item")).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    @F.pandas_udf("first_word int, last_word int, equal_words int, needed int")
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, item, shifts in zip(*batch):
                words, wanted = word_hashes(text), word_hashes(item)
                best = max((best_overlap(words, wanted, s) for s in sorted(shifts)),
                           key=lambda overlap: overlap[2])
                found.append((*best, min(MIN_EQUAL, len(wanted))))
            yield pd.DataFrame(found, columns=["first_word", "last_word", "equal_words", "needed"])

    return (texts.join(pairs, "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", compare("text", "item", "shifts").alias("overlap"))
            .select("doc_id", "item_id", "overlap.*")
            .where("equal_words >= needed").drop("needed").distinct())


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark overlap, unchanged; rows without an id stay."""
    path = fresh_work_dir(documents.sparkSession, "contaminated")
    find_overlaps(documents, benchmark).select("doc_id").distinct().write.parquet(path)
    return documents.join(documents.sparkSession.read.parquet(path), "doc_id", "left_anti").select(
        *documents.columns)
