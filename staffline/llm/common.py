"""What the corpus jobs share: reading tables, cutting lineage, and broadcasting checked sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.session import materialize, new_run_dir

# The characters that separate words and pad lines: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# A table of at most this many rows may be sent whole to every task.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions the session is set up for, which grows with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where every executor can reread it."""
    return materialize(df)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once as a Parquet table in the shared work folder: smaller than :func:`stored`, but it stays there."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Free the disk of intermediate results that nothing refers to any more.

    Spark does so when the driver collects its garbage, which a driver with little to do may put off until the job ends.
    """
    spark.sparkContext._jvm.System.gc()


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows; a larger one joins by a shuffle."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def ascii_lower(column):
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
