"""Effective-dated rows, intervals and moves, also of a key with a long history (rows made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from staffline.operators.effective import effective_as_of, effective_on_dates, validity_intervals
from staffline.plans.history import department_moves


def _history(spark):
    start = dt.date(2000, 1, 1)
    rows = [("HOT", 0, start + dt.timedelta(days=i), i % 2, f"D{i % 7}") for i in range(400)]
    rows += [("K1", 0, start + dt.timedelta(days=3 * i), 0, f"D{i % 2}") for i in range(5)]
    rows += [("K2", 1, start, 0, None)]
    return spark.createDataFrame(rows, "EMPLID string, EMPL_RCD int, EFFDT date, EFFSEQ int, DEPTID string")


def test_multi_date_selection_equals_single_date_selection(spark):
    df = _history(spark)
    dates = [dt.date(2000, 1, 1), dt.date(2000, 3, 15), dt.date(2001, 6, 30), dt.date(1999, 1, 1)]
    many = effective_on_dates(df, ["EMPLID", "EMPL_RCD"], dates, out_col="at")
    for d in dates:
        one = effective_as_of(df, ["EMPLID", "EMPL_RCD"], F.lit(d))
        part = many.where(F.col("at") == F.lit(d)).drop("at").select(*df.columns)
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_intervals_and_moves_follow_a_long_history(spark):
    df = _history(spark)
    intervals = {(r["EMPLID"], r["valid_from"]): r["valid_to"] for r in validity_intervals(df, ["EMPLID", "EMPL_RCD"]).collect()}
    day = dt.timedelta(days=1)
    assert len(intervals) == 406
    assert intervals["HOT", dt.date(2000, 1, 1)] == dt.date(2000, 1, 1)
    assert intervals["K1", dt.date(2000, 1, 1)] == dt.date(2000, 1, 4) - day
    assert intervals["K1", dt.date(2000, 1, 13)] is None and intervals["K2", dt.date(2000, 1, 1)] is None
    moves = department_moves(df).groupBy("EMPLID").count().collect()
    assert {r["EMPLID"]: r["count"] for r in moves} == {"HOT": 399, "K1": 4}


def test_only_the_last_sequence_of_a_date_is_in_effect(spark):
    day = dt.date(2020, 5, 1)
    df = spark.createDataFrame([("A", day, 0, "x"), ("A", day, 1, "y"), ("A", day, 1, "y"), ("A", dt.date(2020, 7, 1), 0, "z"), ("A", None, 9, "n")],
                               "EMPLID string, EFFDT date, EFFSEQ int, V string")
    dates = [dt.date(2020, 4, 30), day, dt.date(2020, 6, 30), dt.date(2020, 7, 1)]
    rows = effective_on_dates(df, ["EMPLID"], dates, out_col="at").orderBy("at").collect()
    assert [(r["at"], r["V"]) for r in rows] == [(dates[1], "y"), (dates[2], "y"), (dates[3], "z")]
