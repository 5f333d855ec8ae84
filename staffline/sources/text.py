"""Loading delimited text exports into typed tables, each file once."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The exports' format.  NULL is nothing between two separators, an empty text is "", and quotes are doubled within text.
# Texts keep their outer spaces and line breaks, and times their microseconds.
TEXT_FORMAT = {
    "header": "true", "sep": "|", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# What the reader puts where there is nothing between two separators.  No text may equal it, as "" would.
_NOTHING = "\x00NULL\x00"


def load_new_files(spark: SparkSession, landing: str, schema: T.StructType, target: str, progress: str) -> None:
    """Append the files of the folder ``landing`` that earlier runs haven't loaded to the Parquet table ``target``.

    The stream's checkpoint in ``progress`` lists the files of each batch before it is written, and the table's own log
    accepts a batch once.  So a run that failed is simply repeated.  A value that doesn't fit its type ends the run.
    """
    rows = spark.readStream.schema(schema).options(**TEXT_FORMAT, multiLine="true", mode="FAILFAST", nullValue=_NOTHING).csv(landing)
    query = rows.writeStream.format("parquet").option("checkpointLocation", progress).trigger(availableNow=True).start(target)
    query.awaitTermination()


def load_tables(spark: SparkSession, landing: str, schemas: Mapping[str, T.StructType], target: str, at_once: int = 4) -> dict[str, DataFrame]:
    """:func:`load_new_files` for each table's folder below ``landing``; returns the tables loaded so far."""
    def load(name):
        load_new_files(spark, f"{landing}/{name}", schemas[name], f"{target}/{name}", f"{target}/_progress/{name}")
        return spark.read.schema(schemas[name]).parquet(f"{target}/{name}")

    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(schemas, pool.map(load, schemas)))
