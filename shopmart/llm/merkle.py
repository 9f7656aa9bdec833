"""Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is in it.

A row's place in its group is written as binary digits. Grouping by all digits but the
last one puts siblings together; their digests give the parent's, and the siblings are
nested in it. Digit after digit is grouped away like this until one node is left of a
block of at most ``2 ** BLOCK_DIGITS`` rows. Blocks are then the rows of the next round.
On the way back, each block is unfolded and hands every node in it the siblings on its way up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.ranks import with_ranks
from shopmart.session import fresh_work_dir

BLOCK_DIGITS = 10
STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text; null as ``-``."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                               F.lit("-")) for text in texts])


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(steps: Column) -> Column:
    """Digest of the siblings from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _roll_up(nodes: DataFrame, height: int) -> DataFrame:
    """One row per block: tree, block, size (of the tree's lowest level) and the nested ``node``."""
    digits = [f"_digit{i}" for i in range(height)]
    rows = nodes.select(
        "tree", F.shiftright("rank", height).alias("block"), "size",
        *[F.shiftright("rank", i).bitwiseAND(1).alias(name) for i, name in enumerate(digits)],
        F.struct("digest", F.col("row").alias("below")).alias("node")).repartition("tree", "block")
    for level, digit in enumerate(digits):
        rest = ["tree", "block", "size", *digits[level + 1:]]
        pair = F.array_compact(F.array(*[
            F.first(F.when(F.col(digit) == side, F.col("node")), ignorenulls=True) for side in (0, 1)]))
        rows = rows.groupBy(*rest).agg(pair.alias("below"))
        joined = F.array_join(F.transform("below", lambda node: node["digest"]), "")
        # A level is hashed while the tree has several nodes; a lone node is its top.
        own = F.when(F.col("size") > (1 << level), F.sha2(joined, 256)).otherwise(joined)
        rows = rows.select(*rest, F.struct(own.alias("digest"), "below").alias("node"))
    return rows


def _unfold(blocks: DataFrame, height: int) -> DataFrame:
    """``row`` and ``steps`` of every node nested in the blocks; the other columns stay."""
    others = [name for name in blocks.columns if name not in ("tree", "block", "node", "steps")]
    for level in reversed(range(height)):
        other = F.transform("node.below", lambda node: node["digest"])
        step = F.struct(F.when(F.col("place") == 1, F.col("sides")[0]).otherwise("").alias("before"),
                        F.when(F.col("place") == 0, F.coalesce(F.get("sides", F.lit(1)), F.lit("")))
                        .otherwise("").alias("after"))
        own = F.when(F.col("size") > (1 << level), F.array(step)).otherwise(F.array().cast(STEPS))
        blocks = (blocks.select(*others, "steps", other.alias("sides"),
                                F.posexplode("node.below").alias("place", "node"))
                  .select(*others, F.concat(own, "steps").alias("steps"), "node"))
    return blocks.select(*others, "steps", F.col("node.below").alias("row"))


def _prove(nodes: DataFrame, one_tree: bool = False) -> DataFrame:
    """Per ranked node its ``row``, the ``steps`` up to the root, ``subroot`` and ``root``.

    ``nodes`` has tree, rank, size (of the tree), digest and row. All trees are rolled up
    side by side; unless there is only one, their tops are then the leaves of a last tree.
    """
    spark = nodes.sparkSession
    path = fresh_work_dir(spark, "merkle-blocks")
    largest = nodes.agg(F.max("size")).first()[0] or 1
    height = min(BLOCK_DIGITS, (largest - 1).bit_length())
    _roll_up(nodes, height).write.parquet(path)
    blocks = spark.read.parquet(path)
    place = F.struct("tree", "block").alias("row")
    if not blocks.where("block > 0").isEmpty():
        upper = _prove(blocks.select(
            "tree", F.col("block").alias("rank"), F.col("node.digest").alias("digest"), place,
            F.ceil(F.col("size") / (1 << height)).alias("size")), one_tree)
    elif not one_tree:
        tops = blocks.select(F.lit("").alias("all"), "tree", F.col("node.digest").alias("digest"), place)
        upper = _prove(with_ranks(tops, "all", ["tree"]).select(
            F.col("all").alias("tree"), "rank", "size", "digest", "row"), one_tree=True)
        upper = upper.withColumn("subroot", F.lit(None).cast("string"))
    else:
        upper = blocks.select(place, F.array().cast(STEPS).alias("steps"),
                              F.col("node.digest").alias("subroot"), F.col("node.digest").alias("root"))
    # Each block meets what lies above it by one more grouping.
    met = (blocks.select("tree", "block", "node", "size")
           .unionByName(upper.select("row.*", "steps", "subroot", "root"), allowMissingColumns=True)
           .groupBy("tree", "block").agg(*[F.first(name, ignorenulls=True).alias(name)
                                           for name in ("node", "size", "steps", "subroot", "root")]))
    return _unfold(met.withColumn("subroot", F.coalesce("subroot", "node.digest")), height).drop("size")


def manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``, the siblings on the way to the root.

    ``leaves`` has a column ``leaf`` with digests and any others, which are kept unless
    they are named like the new ones. Rows are ordered by ``order`` within ``group``,
    then by digest, so that repeated rows have a place each; nulls come first. Two
    neighbouring nodes become one; an odd last one is hashed alone. The groups' digests,
    in the groups' order, give the root the same way. No rows give no rows.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "steps")]
    places = {f"o{i}": F.col(name) for i, name in enumerate([*order, "leaf"])}
    # The group as text, with null before the empty one.
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.struct(*[F.col(name).alias(f"c{i}") for i, name in enumerate(kept)]).alias("row"),
        *[place.alias(name) for name, place in places.items()])
    ranked = with_ranks(rows, "tree", list(places))
    proven = _prove(ranked.select("tree", "rank", "size", F.col(f"o{len(order)}").alias("digest"), "row"))
    return proven.select(*[F.col(f"row.c{i}").alias(name) for i, name in enumerate(kept)],
                         "subroot", "root", "steps")
