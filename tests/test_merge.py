"""Keyed merges: idempotent, order-independent, restartable (rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from staffline.jobs.changes import batch_bounds, upsert_batches
from staffline.operators.merge import latest_rows, merge_batch, read_keyed
from staffline.streaming import upserts

SCHEMA = "K string, V string, N int, T timestamp"


def _rows(spark):
    t = dt.datetime
    return spark.createDataFrame([
        ("a", "x", 1, t(2020, 1, 1)), ("a", "y", 2, t(2021, 1, 1)), ("a", "z", None, t(2021, 1, 1)),
        ("b", None, 5, t(2019, 5, 5)), ("b", None, 5, t(2019, 5, 5)), ("c", "q", 1, None), ("c", "r", 0, None),
        (None, "n", 0, t(2022, 1, 1)),
    ], SCHEMA)


def _expected(df):
    return {r["K"]: (r["V"], r["N"], r["T"]) for r in latest_rows(df.where(F.col("K").isNotNull()), ["K"], ["T"]).collect()}


def test_latest_row_breaks_ties_by_remaining_columns(spark):
    got = _expected(_rows(spark))
    assert got["a"] == ("z", None, dt.datetime(2021, 1, 1))
    assert got["c"] == ("r", 0, None)


def test_batches_and_replays_do_not_change_the_result(spark, tmp_path):
    df = _rows(spark)
    want = _expected(df)
    parts = [df.where(F.col("N") == 1), df.where(F.col("N") != 1), df.where(F.col("N").isNull())]
    for order, name in ((parts, "fwd"), (parts[::-1], "rev")):
        target = str(tmp_path / name)
        for number, part in enumerate(order + order[:1]):
            merge_batch(part, target, str(number % len(order)), ["K"], ["T"])
        got = {r["K"]: (r["V"], r["N"], r["T"]) for r in read_keyed(spark, target, ["K"], ["T"]).collect()}
        assert got == want


def test_batch_upsert_resumes_after_the_last_merged_batch(spark, tmp_path):
    df = _rows(spark).where(F.col("T").isNotNull())
    bounds = [(dt.datetime(2019, 1, 1), dt.datetime(2020, 6, 1), False),
              (dt.datetime(2020, 6, 1), dt.datetime(2022, 1, 1), True)]
    target = str(tmp_path / "t")
    upsert_batches(spark, df, target, bounds[:1], key=("K",), order=("T",), column="T")
    result = upsert_batches(spark, df, target, bounds, key=("K",), order=("T",), column="T")
    assert {r["K"]: r["V"] for r in result.collect()} == {"a": "z", "b": None}


def test_a_batch_that_stopped_half_way_is_merged_again(spark, tmp_path):
    df, target = _rows(spark).where("T IS NOT NULL"), tmp_path / "t"
    bounds = [(dt.datetime(2019, 1, 1), dt.datetime(2022, 1, 1), True)]
    merge = lambda: upsert_batches(spark, df, str(target), bounds, key=("K",), order=("T",), column="T")
    whole = merge().collect()
    (batch,) = target.iterdir()
    (batch / "_SUCCESS").unlink()
    assert sorted(merge().collect()) == sorted(whole)
    files = len(list(batch.glob("*.parquet")))
    merge()
    assert len(list(batch.glob("*.parquet"))) == files  # a complete batch is skipped


def test_feeds_with_an_empty_first_range_or_a_single_update_time(spark, tmp_path):
    df = _rows(spark).where("K IS NOT NULL").withColumn("T", F.lit(dt.datetime(2021, 1, 1)))
    run = lambda bounds, name: upsert_batches(spark, df, str(tmp_path / name), bounds, key=("K",), order=("T",), column="T")
    assert run([], "none").count() == 0
    assert run(batch_bounds(df, 4, "T"), "single").count() == 3
    empty = [(dt.datetime(2000, 1, 1), dt.datetime(2001, 1, 1), False)]
    assert run(empty, "late").count() == 0
    assert run([*empty, (dt.datetime(2001, 1, 1), dt.datetime(2022, 1, 1), True)], "late").count() == 3


def test_stream_restart_loses_and_duplicates_nothing(spark, tmp_path):
    df = _rows(spark).where(F.col("K").isNotNull())
    landing, checkpoint, target = str(tmp_path / "landing"), str(tmp_path / "cp"), str(tmp_path / "target")
    df.where(F.col("K") == "a").coalesce(1).write.mode("append").parquet(landing)
    upserts.start_upsert(upserts.file_stream(spark, landing, df.schema), target, checkpoint, ["K"],
                         ["T"]).awaitTermination()
    # More files arrive while the stream is stopped; the restart picks up only those.
    df.where(F.col("K") != "a").coalesce(1).write.mode("append").parquet(landing)
    upserts.start_upsert(upserts.file_stream(spark, landing, df.schema), target, checkpoint, ["K"],
                         ["T"]).awaitTermination()
    got = {r["K"]: (r["V"], r["N"], r["T"]) for r in read_keyed(spark, target, ["K"], ["T"]).collect()}
    assert got == _expected(df)
