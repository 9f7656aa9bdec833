"""The corpus operators applied to the stored tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import (decontaminate, divergence, jaccard_join, line_dedup, merkle, packing, quality_grades,
                          repeated_strings, token_totals, topk_search, toxicity, url_filter, warc)
from shopmart.llm.tokenizer import rank_file
from shopmart.llm.url_filter import SiteRule
from shopmart.session import fresh_work_dir
from shopmart.sources.tables import read_table

SITE_RULES = (
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)
TOKENIZER = "byte_bpe_50k"


def corpus_token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    Documents first enter the totals with an estimate of four characters per
    token; a second batch replaces the estimates by exact counts.
    """
    counted = fresh_work_dir(spark, "token-counts")
    read_table(spark, base_dir, "documents").select(
        "source", "lang", F.floor(F.col("n_chars") / 4).alias("estimate"),
        token_totals.token_count(F.col("text"), rank_file(TOKENIZER)).alias("tokens"),
    ).write.parquet(counted)
    counts = spark.read.parquet(counted)
    totals = fresh_work_dir(spark, "token-totals")
    arrived = token_totals.additions(counts, "estimate", "estimate")
    token_totals.commit_changes(arrived, totals, 1)
    revised = token_totals.removals(counts, "estimate", "estimate").unionByName(
        token_totals.additions(counts, TOKENIZER))
    return token_totals.commit_changes(revised, totals, 2)


def length_bucketed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document dealt into token-budget batches of similar lengths."""
    return packing.pack(read_table(spark, base_dir, "documents"), rank_file(TOKENIZER))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages the site rules and spam globs let through."""
    judged = url_filter.judge_urls(read_table(spark, base_dir, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return topk_search.top_k(read_table(spark, base_dir, "embeddings"),
                             F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, and which were held out from learning."""
    documents = read_table(spark, base_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, base_dir, "labels"))
    score = F.col("toxicity.score")
    return toxicity.score_texts(documents, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"), "toxicity.passages")


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether to keep it for training."""
    documents = read_table(spark, base_dir, "documents")
    ratings = read_table(spark, base_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    ratings = ratings.select(
        "doc_id", quality_grades.rating(F.col("quality"), F.col("toxic")).alias("grade"))
    model = quality_grades.fit(documents, ratings, top_grade=2)
    graded = quality_grades.grade_texts(documents, model, wanted=2)
    return graded.select("doc_id", "quality.*").withColumn("keep", F.expr("tail_probability >= 0.5"))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and where."""
    return decontaminate.find_overlaps(read_table(spark, base_dir, "documents"),
                                       read_table(spark, base_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that already stand in an earlier one."""
    return line_dedup.remove_repeated_lines(read_table(spark, base_dir, "documents")).select(
        "doc_id", "text", "removed_lines")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, normalise the archives and list the records read back."""
    streams, archives = (fresh_work_dir(spark, f"page-{kind}") for kind in ("streams", "archives"))
    warc.write_archives(read_table(spark, base_dir, "pages"), streams)
    warc.normalize_archives(spark, streams, archives)
    return warc.read_archives(spark, archives)


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by a similarity of at least 0.9 on three-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, base_dir, "documents"), words=3, percent=90)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in the corpus manifest, tried on a partly tampered copy.

    In about one document of seven, ``n_chars`` is raised by one before its digest is
    folded with the stored siblings; only these must miss the root.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = [F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
             if name == "n_chars" else F.col(name)
             for name in ("doc_id", "source", "lang", "n_chars", "text")]
    leaf = merkle.row_digest(fields)
    leaves = read_table(spark, base_dir, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"),
        F.when(tampered, merkle.row_digest(found)).otherwise(leaf).alias("found"))
    proven = merkle.manifest(leaves, "lang", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("steps")).alias("proof_sha256"),
        merkle.fold(F.col("found"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that are typical of each."""
    return divergence.source_divergence(read_table(spark, base_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere, too."""
    cut = repeated_strings.remove_repeated_strings(read_table(spark, base_dir, "documents"))
    left = F.octet_length("kept").cast("long")
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", (left + lost).alias("n_bytes"), lost.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
