"""The Merkle manifest against a plain version that walks every level in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shopmart.llm import merkle

FIELDS = ("doc_id", "text")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """The top of a tree and, per leaf, the siblings on its way up."""
    steps, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        pairs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
        for i, leaves in enumerate(below):
            pair = pairs[i // 2]
            for leaf in leaves:
                steps[leaf].append((pair[0] if i % 2 else "", "".join(pair[1:]) if i % 2 == 0 else ""))
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
        digests = [sha(*pair) for pair in pairs]
    return digests[0], steps


def by_hand(rows):
    """(doc_id, subroot, root, steps) of rows (doc_id, lang, text)."""
    langs = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted((row[0], sha(*["-" if v is None else f"{len(str(v).encode())}:{v}"
                                       for v in (row[0], row[2])])) for row in rows if row[1] == lang)
        trees.append((leaves, *climb([leaf for _, leaf in leaves])))
    root, above = climb([top for _, top, _ in trees])
    return sorted((doc_id, top, root, steps[i] + above[k]) for k, (leaves, top, steps) in enumerate(trees)
                  for i, (doc_id, _) in enumerate(leaves))


def proven(spark, rows, **extra):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    docs = docs.select("*", *[value.alias(name) for name, value in extra.items()])
    leaf = merkle.row_digest([F.col(name) for name in FIELDS])
    return merkle.manifest(docs.withColumn("leaf", leaf), "lang", ["doc_id"])


@pytest.mark.parametrize("block_digits", [2, 10])
def test_manifest_equals_the_plain_version(spark, monkeypatch, block_digits):
    monkeypatch.setattr(merkle, "BLOCK_DIGITS", block_digits)
    rows = [(7 * i % 101, "en", f"text {i} é") for i in range(37)]
    rows += [(200 + i, None, None if i == 3 else "") for i in range(5)]
    rows += [(300, "", "one"), (301, "de", "a"), (302, "de", "b" * 100_000)]
    got = proven(spark, rows).collect()
    assert sorted((r.doc_id, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in got) == by_hand(rows)


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [(i, "en" if i % 3 else "fr", str(i)) for i in range(20)]
    found = proven(spark, rows).withColumn(
        "seen", F.when(F.col("doc_id") == 4, F.sha2(F.lit("made up"), 256)).otherwise(F.col("leaf")))
    wrong = found.where(merkle.fold(F.col("seen"), F.col("steps")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    rows = [(1, "en", "same"), (1, "en", "same"), (None, "en", "no id")]
    got = proven(spark, rows, tree=F.lit("kept"), rank=F.lit(5), root=F.lit("replaced"))
    found = got.collect()
    assert len(found) == 3 and {(r.tree, r["rank"]) for r in found} == {("kept", 5)}
    assert all(r.root == sha(r.subroot) or r.root == r.subroot for r in found)
    assert got.where(merkle.fold(F.col("leaf"), F.col("steps")) != F.col("root")).isEmpty()
    assert proven(spark, []).isEmpty()
