"""Text exports: exact values, and each file loaded once.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from staffline.jobs.quality import load_text_extracts
from staffline.sources.text import TEXT_FORMAT

SCHEMA = "id string, note string, day date, at timestamp, pay decimal(18,3)"
ROWS = [
    ("0007", None, dt.date(1990, 1, 31), dt.datetime(2026, 3, 1, 2, 3, 4, 56), Decimal("1.500")),
    ("0008", "", None, None, None),
    ("0009", "  ", dt.date(2027, 6, 30), dt.datetime(1999, 12, 31, 23, 59, 59, 999999), Decimal("-0.001")),
    ("0010", ' a "quoted" | part,\r\nsecond line\n ', None, None, Decimal("123456789012345.678")),
    ("0011", '"', None, None, None), ("0012", "Zoë 山田 \\N \\", None, None, None), ("0012", "Zoë 山田 \\N \\", None, None, None),
]


def export(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").options(**TEXT_FORMAT).csv(folder)


def test_values_survive_and_a_second_run_loads_only_new_files(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, target = str(tmp_path / "landing"), str(tmp_path / "tables")
    for rows in (ROWS[:3], ROWS[3:]):
        export(spark, rows, f"{landing}/notes")
        profile = load_text_extracts(spark, landing, {"notes": schema}, target)
    again = load_text_extracts(spark, landing, {"notes": schema}, target)
    loaded = spark.read.parquet(f"{target}/notes")
    assert loaded.schema == schema and sorted(map(str, map(tuple, loaded.collect()))) == sorted(map(str, ROWS))
    counts = {r.column_name: tuple(r)[2:] for r in profile.collect()}
    assert counts["note"] == (7, 1, 2, 5) and counts["id"] == (7, 0, 0, 6) and counts["pay"] == (7, 4, 0, 3)
    assert {r.column_name: tuple(r)[2:] for r in again.collect()} == counts


def test_a_failed_run_can_be_repeated_without_loss_or_double_loading(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, target = str(tmp_path / "landing"), str(tmp_path / "tables")
    export(spark, ROWS[:3], f"{landing}/notes")
    broken = tmp_path / "landing" / "notes" / "broken.csv"
    broken.write_text("id|note|day|at|pay\n0013|x|not a date||\n")
    with pytest.raises(StreamingQueryException):
        load_text_extracts(spark, landing, {"notes": schema}, target)
    broken.write_text("id|note|day|at|pay\n0013|x|2026-01-01||\n")
    load_text_extracts(spark, landing, {"notes": schema}, target)
    assert sorted(r.id for r in spark.read.parquet(f"{target}/notes").collect()) == ["0007", "0008", "0009", "0013"]
