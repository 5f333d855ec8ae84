"""Keyed upserts into a Parquet table, without a table format that supports MERGE.

Each batch adds its winning rows to a folder of its own below the target, and a
reader takes the latest row per key over all of them.  The winner doesn't depend
on batch boundaries, order of arrival or repeats, so a batch that was stopped
half-way or comes twice is simply added again, and nothing is ever rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.operators.joins import tasks_for


def latest_rows(df: DataFrame, key: Sequence[str], order: Sequence[str], keep_ties: bool = False) -> DataFrame:
    """Per key, the winning row.

    Without ``keep_ties`` the winner is the greatest row by ``order`` and then
    by the remaining columns in table order, NULL lowest.  It is one
    aggregation of a struct, so it combines partially before the shuffle and a
    hot key never gathers its rows in one task.  With ``keep_ties`` every
    distinct row tied on the greatest ``order`` is kept.

    Both ways sort the rows they get, so these are first spread over enough tasks.
    """
    key = list(key)
    df = df.repartition(tasks_for(df), *(key if keep_ties else df.columns))
    if keep_ties:
        window = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
        return (df.withColumn("__rank", F.rank().over(window)).where(F.col("__rank") == 1)
                .drop("__rank").dropDuplicates())
    others = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + others])).alias("__best")
    won = df.groupBy(*key).agg(best)
    return won.select(*key, *[F.col(f"__best.{c}").alias(c) for c in list(order) + others]).select(*df.columns)


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def is_merged(spark: SparkSession, target_path: str, label: str) -> bool:
    """Whether the batch ``label`` has been added as a whole: Spark marks a finished write."""
    return _exists(spark, f"{target_path}/batch-{label}/_SUCCESS")


def merge_batch(batch: DataFrame, target_path: str, label: str, key: Sequence[str], order: Sequence[str],
                keep_ties: bool = False) -> None:
    """Add the winning rows of one batch to the keyed table at ``target_path``; rows with a NULL key column stay out."""
    latest_rows(batch.dropna(subset=list(key)), key, order, keep_ties).write.mode("append").parquet(f"{target_path}/batch-{label}")


def read_keyed(spark: SparkSession, target_path: str, key: Sequence[str], order: Sequence[str], keep_ties: bool = False) -> DataFrame:
    """The keyed table: the latest row per key over all batches merged so far."""
    return latest_rows(spark.read.option("recursiveFileLookup", True).parquet(target_path), key, order, keep_ties)
