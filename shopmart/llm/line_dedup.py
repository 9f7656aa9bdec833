"""Removal of multi-line passages that repeat across documents, in DataFrame functions only.

Texts are cut into chunks of lines where a rolling hash over two neighbouring lines says
so. The same passage is thus cut alike wherever it stands. Chunks overlap in a line, so
that every two neighbours lie in a chunk together. A chunk that repeats is a copy as a
whole. At the ends of a passage chunks differ; there, copies grow by pairs of lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.membership import possible_matches
from shopmart.session import fresh_work_dir, passing_work, passing_work_dirs

# One in so many pairs of neighbouring lines ends a chunk.
CHUNK_LINES = 4
# A passage has at least so many characters; a single line of this length is one, too.
PASSAGE_CHARS = 160


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _filled(lines: Column) -> Column:
    """Numbers, from 1, of the lines that hold more than white space."""
    numbers = F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i + 1))
    return F.array_compact(numbers)


def _computed(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` with these columns worked out once per row, not again in every step of a lambda."""
    others = [name for name in rows.columns if name not in names]
    return rows.select(*others, F.explode(F.array(F.struct(*names))).alias("_once")).select(*others, "_once.*")


def _chunks(documents: DataFrame) -> DataFrame:
    """doc_id, first (place among the filled lines), and ``lines``, the chunk's hashes and lengths."""
    line = F.filter(_lines(F.col("text")), lambda line: line.rlike(r"\S"))
    rows = (documents.where("doc_id is not null and text is not null")
            .select("doc_id", F.transform(line, lambda one: F.struct(
                F.xxhash64(one).alias("hash"), F.length(one).alias("chars"))).alias("all")))
    rows = _computed(rows, "all").where(F.size("all") > 0)
    last = F.size("all") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | (F.pmod(F.xxhash64(
        F.get("all", i)["hash"], F.get("all", i + 1)["hash"]), F.lit(CHUNK_LINES)) == 0))
    rows = _computed(rows.withColumn("ends", ends), "ends")
    begin = F.coalesce(F.get("ends", F.col("chunk") - 1) + 1, F.lit(0))
    # The line after the chunk's end belongs to both chunks.
    return (rows.select("doc_id", "all", "ends", F.posexplode("ends").alias("chunk", "end"))
            .select("doc_id", begin.alias("first"),
                    F.slice("all", begin + 1, F.col("end") - begin + 2).alias("lines")))


def _homes(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``home``, the first place of an equal piece, or null where there is no other."""
    key = F.xxhash64("lines.hash")
    homes = (pieces.groupBy(key.alias("key")).agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "first")).alias("home"))
        .where("times > 1").drop("times"))
    return pieces.withColumn("key", key).join(homes, "key", "left").drop("key")


def copied_lines(documents: DataFrame) -> DataFrame:
    """Lines that stand in copies of passages: doc_id, line, hash, chars, home_doc and home_line.

    A line has a row for every piece of a passage that it lies in. If ``stays`` is set, the
    home must not be removed. The pieces of a whole chunk stay where each of them comes
    first; such homes have rows without a doc_id.
    """
    spark = documents.sparkSession
    path = fresh_work_dir(spark, "line-copies")
    with passing_work_dirs(spark, "line-chunks", "line-pieces") as passing:
        _copies(documents, *passing).write.parquet(path)
    return spark.read.parquet(path)


def _copies(documents: DataFrame, chunk_path: str, piece_path: str) -> DataFrame:
    """What :func:`copied_lines` stores; chunks and pieces of passages are kept under the paths."""
    spark = documents.sparkSession
    _chunks(documents).write.parquet(chunk_path)
    chunks = _homes(spark.read.parquet(chunk_path))
    copied = F.coalesce((F.size("lines") > 1) & (F.struct("doc_id", "first") != F.col("home")), F.lit(False))
    # Pairs and long lines of all other chunks, homes included.
    line, after = F.col("line"), F.get("lines", F.col("at") + 1)
    pieces = (chunks.where(~copied)
              .select("doc_id", "first", F.col("home").isNotNull().alias("shared"), "lines",
                      F.posexplode("lines").alias("at", "line"))
              .select("doc_id", (F.col("first") + F.col("at")).alias("first"), "shared",
                      F.explode(F.array_compact(F.array(
                          F.when(after.isNotNull(), F.array(line, after)),
                          F.when(line["chars"] >= PASSAGE_CHARS, F.array(line))))).alias("lines")))
    place = F.struct("doc_id", "first")
    _homes(pieces).where("home is not null or shared").write.parquet(piece_path)
    small = spark.read.parquet(piece_path)
    firsts = small.where(F.col("shared") & F.coalesce(place == F.col("home"), F.lit(True)))
    return (chunks.where(copied).withColumn("stays", F.lit(False))
            .unionByName(small.where(place != F.col("home")).drop("shared").withColumn("stays", F.lit(True)))
            .unionByName(firsts.select(F.lit(None).cast("long").alias("doc_id"), "first", "lines", place.alias("home"),
                                       F.lit(True).alias("stays")))
            .select("doc_id", "first", "home", "stays", F.posexplode("lines").alias("at", "line"))
            .select("doc_id", (F.col("first") + F.col("at")).alias("line"), "line.hash", "line.chars", "stays",
                    F.col("home.doc_id").alias("home_doc"), (F.col("home.first") + F.col("at")).alias("home_line")))


def _unequal_hashes(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """Hashes that different lines share, found by comparing copies and their homes byte by byte."""
    places = copies.select("doc_id", "line").union(copies.select("home_doc", "home_line")).distinct()
    texts = possible_matches(documents.select("doc_id", "text"), places.select("doc_id").distinct(), "doc_id")
    places = places.groupBy("doc_id").agg(F.collect_list("line").alias("places"))
    texts = texts.join(places, "doc_id").select(
        "places", _lines(F.col("text")).alias("lines"))
    bodies = (_computed(_computed(texts, "lines").withColumn("filled", _filled(F.col("lines"))), "filled")
              .select(F.explode(F.transform("places", lambda place: F.get(
                  "lines", F.get("filled", place) - 1))).alias("body")))
    return (bodies.groupBy(F.xxhash64("body").alias("hash"))
            .agg(F.min("body").alias("a"), F.max("body").alias("b")).where("a != b").select("hash"))


def _without_siblings(copies: DataFrame, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Copied lines except those that a document has from one that it resembles as a whole."""
    shared = (copies.where("doc_id != home_doc").groupBy("doc_id", "home_doc").agg(F.sum("chars").alias("chars"))
              .withColumn("all", F.sum("chars").over(Window.partitionBy("doc_id"))))
    pairs = shared.where("8 * chars >= all").select(F.col("doc_id").alias("a"), F.col("home_doc").alias("b"))
    alike = similar(pairs).select(F.col("a").alias("doc_id"), F.col("b").alias("home_doc"))
    return copies.join(alike, ["doc_id", "home_doc"], "left_anti")


def repeated_passages(documents: DataFrame, similar: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Lines to remove: doc_id and disjoint, ascending ranges (first, last) of filled lines from 0.

    What is removed stands in an earlier place, which stays. Lines count as equal only if
    they are so byte by byte.
    """
    copies = copied_lines(documents)
    unequal = _unequal_hashes(documents, copies)
    if not unequal.isEmpty():
        wrong = copies.join(unequal, "hash", "left_semi").select("doc_id", "line").distinct()
        copies = copies.join(wrong, ["doc_id", "line"], "left_anti")
    if similar:
        copies = _without_siblings(copies, similar)
    lines = copies.where("doc_id is not null").groupBy("doc_id", "line").agg(F.max("chars").alias("chars"))
    order = Window.partitionBy("doc_id").orderBy("line")
    passage = Window.partitionBy("doc_id", "passage")
    lines = (lines.withColumn("passage", F.col("line") - F.row_number().over(order))
             .withColumn("size", F.sum("chars").over(passage)).where(F.col("size") >= PASSAGE_CHARS)
             .select("doc_id", "line"))
    used = copies.where("stays").join(lines, ["doc_id", "line"], "left_semi")
    homes = (used.unionByName(copies.where("doc_id is null"))
             .select(F.col("home_doc").alias("doc_id"), F.col("home_line").alias("line")).distinct())
    removed = lines.join(homes, ["doc_id", "line"], "left_anti")
    return (removed.withColumn("range", F.col("line") - F.row_number().over(order)).groupBy("doc_id", "range")
            .agg(F.min("line").alias("first"), F.max("line").alias("last"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed")))


def remove_repeated_lines(documents: DataFrame,
                          similar: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The documents without repeated passages, plus ``removed_lines``, their number of lines.

    Blank lines don't count in comparisons and go with the passage around them. Texts that
    lose nothing stay as they are, null and empty ones included; a text made of copies only
    becomes empty. Rows without a doc_id stay. Repeated doc_ids are treated as one document.
    A column named ``removed_lines`` is replaced; all others are kept.

    Given pairs (a, b) of documents, ``similar`` returns those that are near copies as a
    whole. These keep what they share, so that a later step can still tell and drop one.
    """
    columns = [name for name in documents.columns if name != "removed_lines"]
    spark = documents.sparkSession
    path = fresh_work_dir(spark, "repeated-passages")
    # The places of all copies need not lie on disk while the texts are cut.
    with passing_work(spark):
        repeated_passages(documents.select("doc_id", "text"), similar).write.parquet(path)
    found = spark.read.parquet(path).select(
        F.col("doc_id").alias("_copy_of"), F.col("removed").alias("_removed"))
    joined = (documents.select(*columns).join(found, F.col("doc_id") == F.col("_copy_of"), "left")
              .withColumn("_lines", F.when(F.col("_removed").isNotNull(), _lines(F.col("text")))))
    joined = _computed(joined, "_lines").withColumn("_filled", _filled(F.col("_lines")))
    cuts = F.transform("_removed", lambda cut: F.struct(
        F.get("_filled", cut["first"]).alias("first"), F.get("_filled", cut["last"]).alias("last")))
    joined = _computed(_computed(joined, "_filled").withColumn("_cuts", cuts), "_cuts")

    def kept(cut: Column, k: Column) -> Column:
        after = F.coalesce(F.get("_cuts", k - 1)["last"], F.lit(0))
        before = F.coalesce(cut["first"], F.size("_lines") + 1)
        return F.slice("_lines", after + 1, F.greatest(before - after - 1, F.lit(0)))

    rest = F.flatten(F.transform(F.concat("_cuts", F.array(F.lit(None))), kept))
    count = F.aggregate("_cuts", F.lit(0), lambda n, cut: n + cut["last"] - cut["first"] + 1)
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return joined.select(*[text.alias(name) if name == "text" else name for name in columns],
                         F.coalesce(count, F.lit(0)).alias("removed_lines"))
