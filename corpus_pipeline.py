"""From raw documents to training batches, one corpus operator per stage.

Every stage takes the documents its predecessor kept and returns those it keeps
with the same columns; the last one returns the batches. Stages are stored, so
a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import decontaminate, jaccard_join, line_dedup, packing, toxicity
from shopmart.llm.tokenizer import rank_file
from shopmart.session import fresh_work_dir, passing_work
from shopmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.text_toxicity(spark, F.col("text"), model)["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one.

    Near copies are only cut where the document that they copy is cut, too. They still
    resemble it then, and the next stage drops them.
    """
    kept = line_dedup.remove_repeated_lines(docs, lambda pairs: jaccard_join.similar_pairs(pairs, docs))
    changed = kept.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text"))
                              .otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-equal ones."""
    path = fresh_work_dir(spark, "near-copies")
    with passing_work(spark):
        (jaccard_join.similar_groups(docs).where("component_id != doc_id").select("doc_id")
         .write.parquet(path))
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training batches of similar lengths."""
    return packing.pack(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; return the batches."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
