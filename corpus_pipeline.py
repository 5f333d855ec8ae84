"""From raw documents to a training mix: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import decontamination, jaccard_join, line_dedup, mixture, toxicity
from staffline.llm.common import broadcast_if_small, read_table, stored
from staffline.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that score as toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line that documents share in one of them only; ``n_chars`` follows."""
    clean = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Repeated rows of one document count once.  Rows without an id stay.
    """
    classes = stored(jaccard_join.near_duplicate_classes(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("kept"), F.count("*").alias("rows")))
    others = broadcast_if_small(classes.where("kept < doc_id").select("doc_id"))
    repeated = broadcast_if_small(classes.where("kept = doc_id AND rows > 1").select("doc_id"))
    unique = docs.join(others, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return unique.select(*docs.columns).union(once.select(*docs.columns))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that contain a benchmark question."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the training mix, in shards."""
    return mixture.mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is a table in the shared work folder."""
    docs, target = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
