"""Groups of near-equal texts: an exact Jaccard join on word shingles.

Each text's shingles are put in one global order, rare ones before frequent ones.
Two similar sets then share a rare shingle near their beginnings or, if they only
share frequent ones, two frequent shingles that follow each other in both. So
rare shingles are indexed singly and frequent ones in pairs, over a longer
prefix. Every candidate pair is verified on the full sets.

A shingle stands in no more texts than its rarest word. Words are counted, and
shingles are ordered by their rarest word's count; under those of a rare word, few
texts can meet.

With similarity t and n shingles, a partner misses at most ``n (1-t)`` of them and
the two sets differ in at most ``n (1-t)/t = d`` in all. Of the first ``d + 2``
shared shingles, some two neighbours have no differing one between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.membership import possible_matches
from shopmart.llm.words import distinct, mix, word_hashes, word_runs
from shopmart.operators.graph import connected_components
from shopmart.session import fresh_work_dir

# Words share this many counters; a word is rare if its counter stays within the limit.
COUNTERS = 1 << 20
RARE_WORDS = 24
# Bits of a set's parity sketch: 64 times this number.
SKETCH_WORDS = 16
# Sets that meet under a key are told apart by their sketches folded to this many words.
FOLDED_WORDS = 8
# Sets of more shingles than this are large for a folded sketch.
LARGE = 1024
# Comparison partners that a member of a large group gets at first.
PIVOTS = 4


def _set_id(values: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes()))))


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def commonness(times: np.ndarray) -> np.ndarray:
    """Word counts as classes from 0 (rare) to 255, in steps of an eighth of a doubling."""
    return np.clip(np.ceil(8 * np.log2(np.maximum(times, 1) / RARE_WORDS)), 0, 255).astype(np.uint8)


def prefix_keys(hashes: np.ndarray, words: int, classes: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a text's shingle set; similar but unequal sets share at least one."""
    runs = word_runs(hashes, words)
    known = classes[_counters(hashes)]
    rarest = np.minimum.reduce([known[i:i + len(runs)] for i in range(min(words, len(hashes)))])
    # In the global order a shingle's class comes first, then its hash.
    order = distinct((rarest.astype(np.uint64) << np.uint64(56)) | (runs >> np.uint64(8)))
    size, rare = len(order), int(np.searchsorted(order, np.uint64(1 << 56)))
    missed, differing = size * (100 - percent) // 100, size * (100 - percent) // percent
    chain = order[rare:max(rare, missed + differing + 2)]
    return np.concatenate([mix(order[:min(rare, missed + 1)]), mix(chain[:-1] + mix(chain[1:]))]).view(np.int64)


def parity_sketch(values: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of values falls on it.

    Two sketches differ in at most as many bits as their sets differ in values. Large
    sets have at least a bit per value, in a power of two.
    """
    bits = max(64 * SKETCH_WORDS, 1 << len(values).bit_length())
    odd = np.bincount((mix(values) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _differing_bits(one: Column, two: Column) -> Column:
    """In how many bits two sketches differ; one of twice the other's length is folded to it."""

    def folded(sketch: Column, other: Column) -> Column:
        half = F.floor(F.size(sketch) / 2).cast("int")
        return F.when(F.size(sketch) > F.size(other), F.zip_with(
            F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(sketch)

    bits = F.zip_with(folded(one, two), folded(two, one), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _describe(documents: DataFrame, words: int) -> DataFrame:
    """Per text its set size, set id and sketch; besides, partial counts of all words."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, sets, sketches = [], [], []
            for text in batch.text:
                hashes = word_hashes(text)
                np.add.at(counts, _counters(hashes), 1)
                values = distinct(word_runs(hashes, words))
                sizes.append(len(values))
                sets.append(_set_id(values))
                sketches.append(parity_sketch(values))
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_shingles": sizes, "set_id": sets,
                                "sketch": sketches, "counter": -1, "times": 0})
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"doc_id": 0, "n_shingles": 0, "set_id": 0, "sketch": None,
                            "counter": used, "times": counts[used]})

    return documents.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, set_id long, sketch array<long>, counter int, "
                  "times long")


def _keys(documents: DataFrame, words: int, percent: int, classes: np.ndarray) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(classes)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for batch in batches:
            sets, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch.text:
                hashes = word_hashes(text)
                name = _set_id(distinct(word_runs(hashes, words)))
                if len(hashes) and name not in done:
                    done.add(name)
                    keys.append(prefix_keys(hashes, words, shared.value, percent))
                    sets.append(np.full(len(keys[-1]), name))
            yield pd.DataFrame({"key": np.concatenate(keys), "set_id": np.concatenate(sets)})

    return documents.select("text").mapInPandas(index, "key long, set_id long")


def _shingle_sets(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` with the hashed shingles of each text instead of ``text``, in DataFrame functions only."""
    others = [name for name in rows.columns if name != "text"]
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    hashes = F.transform(F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), ""), lambda word: F.xxhash64(word))
    # Exploded, words and shingles are worked out once per text and not again in every later step.
    texts = rows.select(*others, F.explode(F.array(hashes)).alias("hashes"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("hashes") - words + 1, F.lit(1))),
                       lambda first: F.xxhash64(F.slice("hashes", first, words)))
    shingles = F.when(F.size("hashes") > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<long>"))
    return texts.select(*others, F.explode(F.array(shingles)).alias("shingles"))


def similar_pairs(pairs: DataFrame, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids whose texts are similar, stored.

    Texts are brought together first and then cut into shingles, which take more room.
    """
    spark = documents.sparkSession
    paths = [fresh_work_dir(spark, f"{part}-pairs") for part in ("asked", "similar")]
    pairs.write.parquet(paths[0])
    pairs = spark.read.parquet(paths[0])
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = possible_matches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ends, "doc_id")
    texts = texts.dropDuplicates(["doc_id"])
    rows = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("other")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), "text"), "b"))
    rows = _shingle_sets(rows, words).withColumnsRenamed({"shingles": "left", "other": "text"})
    rows = _shingle_sets(rows, words).withColumn("both", F.size(F.array_intersect("left", "shingles")))
    (rows.where(100 * F.col("both") >= percent * (F.size("left") + F.size("shingles") - F.col("both")))
     .select("a", "b").write.parquet(paths[1]))
    return spark.read.parquet(paths[1])


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` / 100.

    One row per document: doc_id, n_shingles (distinct runs of ``words`` words; a
    shorter text is one run) and component_id, the smallest doc_id reachable over
    links. Null and empty texts have no shingles and no link. Equal sets form one
    node, so copies are never paired with each other. Rows with a null doc_id are
    left out; repeated rows are repeated; other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_dir(spark, f"similar-groups-{name}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    described = stored(_describe(documents, words), "sets")
    texts_seen = described.where("counter < 0")
    members = texts_seen.select("doc_id", "n_shingles", "set_id")
    common = (described.where("counter >= 0").groupBy("counter").agg(F.sum("times").alias("times"))
              .where(F.col("times") > RARE_WORDS).toPandas())
    classes = np.zeros(COUNTERS, np.uint8)
    classes[common.counter] = commonness(common.times.to_numpy())
    nodes = stored(members.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size")), "nodes")
    sketches = texts_seen.select(F.col("doc_id").alias("node"), "n_shingles", "sketch").join(
        nodes.select("node"), "node").dropDuplicates(["node"])

    # Sets under one key: all are compared with a few pivots that the group agrees on.
    keys = _keys(documents, words, percent, classes).repartition("key").dropDuplicates()
    choice = F.pmod("key", F.lit(PIVOTS))
    order = Window.partitionBy("key").orderBy(F.xxhash64("set_id", choice), "set_id")
    met = stored(keys.select("key", "set_id", F.first("set_id").over(order).alias("pivot"),
                             F.lead("set_id").over(order).alias("next"))
                 .where("set_id != pivot or next is not null").drop("next"), "met")

    def possible(pairs: DataFrame) -> DataFrame:
        """The pairs of nodes (a, b) whose sizes and sketches allow a link."""
        one = sketches.select(F.col("node").alias("a"), F.col("n_shingles").alias("na"),
                              F.col("sketch").alias("sa"))
        two = sketches.select(F.col("node").alias("b"), F.col("n_shingles").alias("nb"),
                              F.col("sketch").alias("sb"))
        differing = _differing_bits(F.col("sa"), F.col("sb"))
        return (pairs.join(one, "a").join(two, "b")
                .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
                .where((100 + percent) * differing <= (100 - percent) * (F.col("na") + F.col("nb")))
                .select("a", "b"))

    def named(pairs: DataFrame) -> DataFrame:
        """Pairs of sets as pairs of nodes a > b, if their sizes allow a link."""
        one = nodes.select(F.col("set_id").alias("x"), F.col("node").alias("nx"), F.col("size").alias("sx"))
        two = nodes.select(F.col("set_id").alias("y"), F.col("node").alias("ny"), F.col("size").alias("sy"))
        fitting = 100 * F.least("sx", "sy") >= percent * F.greatest("sx", "sy")
        return pairs.join(one, "x").join(two, "y").where(fitting).select(
            F.greatest("nx", "ny").alias("a"), F.least("nx", "ny").alias("b"))

    first = stored(possible(named(met.where("set_id != pivot").select(
        F.col("set_id").alias("x"), F.col("pivot").alias("y")).distinct())), "first-pairs")

    links = similar_pairs(first, documents, words, percent)
    wanted = met.select("set_id").distinct().join(nodes, "set_id").select(F.col("node").alias("v"))
    groups = stored(connected_components(wanted, links), "first-groups")

    # What pivots have not joined is compared pair by pair, across groups only.
    placed = met.where("key is not null").select("key", "set_id").join(
        nodes.join(groups.withColumnRenamed("v", "node"), "node"), "set_id")
    # Keys under which the same sets meet are one.
    open_keys = (placed.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("times"),
        F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("two"))
        .where("low != high").groupBy("times", "one", "two").agg(F.min("key").alias("key")).select("key", "times"))
    bits = [f"bits{i}" for i in range(FOLDED_WORDS)]
    folded = sketches.select("node", F.when(F.col("n_shingles") > LARGE * percent / 100, F.col("sketch")).alias("sketch"), *[
        reduce(Column.bitwiseXOR, [F.col("sketch")[j] for j in range(i, SKETCH_WORDS, FOLDED_WORDS)])
        .alias(name) for i, name in enumerate(bits)])
    apart = stored(placed.join(open_keys, "key").join(folded, "node")
                   .select("key", "times", "node", "size", "label", "sketch", *bits), "apart")

    # Members that pivots have missed mostly resemble the set that shares most keys with others.
    fame = apart.groupBy("node").agg(F.sum("times").alias("fame"))
    typical = apart.join(fame, "node").groupBy("key").agg(
        F.max_by(F.struct("node", "label"), F.struct("fame", "node")).alias("typical"))
    second = stored(possible(
        apart.join(typical, "key").where("label != typical.label")
        .select(F.greatest("node", "typical.node").alias("a"), F.least("node", "typical.node").alias("b"))
        .distinct().join(first, ["a", "b"], "left_anti")), "second-pairs")
    found = links.unionByName(similar_pairs(second, documents, words, percent))
    groups = stored(connected_components(wanted, found), "second-groups")
    apart = apart.drop("label", "times").join(groups.withColumnRenamed("v", "node"), "node")

    def unlike(group: DataFrame, limit: Column, differing: Column) -> DataFrame:
        """Pairs of nodes a > b in different groups that meet under a key and may be similar."""
        one, two = group.alias("one"), group.alias("two")
        return (one.join(two, F.col("one.key") == F.col("two.key")).where(
            (F.col("one.node") > F.col("two.node")) & (F.col("one.label") != F.col("two.label")) & limit
            & (100 * F.least("one.size", "two.size") >= percent * F.greatest("one.size", "two.size"))
            & ((100 + percent) * differing <= (100 - percent) * (F.col("one.size") + F.col("two.size"))))
            .select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct())

    # Folded sketches of large sets are all alike, so these are told apart by their whole ones.
    small = unlike(apart.drop("sketch").where(F.col("size") <= LARGE), F.lit(True), reduce(Column.__add__, [
        F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"two.{name}"))) for name in bits]))
    large = unlike(apart.drop(*bits).where("sketch is not null"), F.greatest("one.size", "two.size") > LARGE,
                   _differing_bits(F.col("one.sketch"), F.col("two.sketch")))
    rest = small.union(large).join(first, ["a", "b"], "left_anti").join(second, ["a", "b"], "left_anti")
    more = similar_pairs(possible(rest), documents, words, percent)
    labels = groups
    if not more.isEmpty():
        labels = connected_components(groups.select("v"), found.unionByName(more))
    placed = nodes.join(labels, nodes.node == labels.v, "left").select(
        "set_id", F.coalesce("label", "node").alias("component"))
    joined = members.join(placed, "set_id", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
                         .otherwise(F.col("doc_id")).alias("component_id"))
