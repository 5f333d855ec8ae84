"""Writing results: catalog tables, published views and partitioned snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None, comment: str | None = None) -> None:
    """``CREATE SCHEMA IF NOT EXISTS`` -- always before anything is written into it."""
    sql = f"CREATE SCHEMA IF NOT EXISTS `{schema}`"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def write_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a managed table (replaces, never appends)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def publish_view(spark: SparkSession, view: str, sql: str, comment: str) -> None:
    """Create or replace a catalog view of the statement ``sql``, with a comment that the catalog shows."""
    text = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{text}' AS {sql}")
