"""Tables of validity periods: building, overlaying, joining up and splitting them.

A period is ``valid_from`` to ``valid_to``, both days included.  A NULL ``valid_from`` has no beginning and a NULL
``valid_to`` no end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.effective import validity_intervals

PERIOD = ("valid_from", "valid_to")
# The first and the last date that Spark's SQL supports stand for the open ends where periods are compared.
_BEFORE_ALL, _ENDLESS = "DATE'0001-01-01'", "DATE'9999-12-31'"


def covering_periods(df: DataFrame, keys: Sequence[str], columns: Sequence[str], valid: Column) -> DataFrame:
    """Per key, periods over all time: the dated rows that are ``valid``, and NULL ``columns`` whenever none is.

    So overlaying a lookup loses no day of the other side.
    """
    rows = validity_intervals(df, keys).withColumn("__valid", F.coalesce(valid, F.lit(False)))
    same_date = Window.partitionBy(*keys, "valid_from")
    rows = rows.withColumn("__any", F.max("__valid").over(same_date)).where("__valid OR NOT __any")
    present = rows.select(*keys, *PERIOD, *[F.when(F.col("__valid"), F.col(c)).alias(c) for c in columns]).dropDuplicates()
    nothing = [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns]
    before = df.where(F.col("EFFDT").isNotNull()).groupBy(*keys).agg(F.date_sub(F.min("EFFDT"), 1).alias("valid_to"))
    return present.union(before.select(*keys, F.lit(None).cast("date").alias("valid_from"), "valid_to", *nothing))


def overlay(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Rows of both sides with equal ``keys`` while both are valid; the result carries the common period.

    With ``how="left"``, rows whose keys the other side doesn't know stay as they are.  That side must then cover all
    time for each key it has (see :func:`covering_periods`).
    """
    names = {c: f"__{c}" for c in (*keys, *PERIOD)}
    other = right.withColumnsRenamed(names)
    meet = [F.col(k) == F.col(names[k]) for k in keys]
    for start, end in (("valid_from", "__valid_to"), ("__valid_from", "valid_to")):
        meet.append(F.col(start).isNull() | F.col(end).isNull() | (F.col(start) <= F.col(end)))
    joined = left.join(other, meet, how)
    # GREATEST and LEAST skip NULL, the open end.
    return (joined.withColumns({"valid_from": F.greatest("valid_from", "__valid_from"), "valid_to": F.least("valid_to", "__valid_to")})
            .drop(*names.values()))


def joined_up(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct longest periods: rows that agree in all but their period are joined where they overlap or touch.

    ``keys`` are columns to partition by; they must be among those that agree.  NULL equals NULL.
    """
    values = [c for c in df.columns if c not in PERIOD]
    # Keys first: a table already partitioned by them isn't shuffled again.
    order = Window.partitionBy(*keys, *[c for c in values if c not in keys]).orderBy(F.col("valid_from").asc_nulls_first())
    end = F.coalesce("valid_to", F.expr(_ENDLESS))
    rows = df.withColumn("__reached", F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.col("__reached").isNull() | (F.col("valid_from") > F.col("__reached") + F.expr("INTERVAL '1' DAY"))
    fresh = F.when(F.col("__reached") == F.expr(_ENDLESS), F.lit(0)).otherwise(F.coalesce(starts, F.lit(False)).cast("int"))
    rows = rows.withColumn("__run", F.sum(fresh).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (rows.groupBy(*values, "__run").agg(F.min(F.coalesce("valid_from", F.expr(_BEFORE_ALL))).alias("valid_from"), F.max(end).alias("valid_to"))
            .withColumn("valid_from", F.when(F.col("valid_from") > F.expr(_BEFORE_ALL), F.col("valid_from")))
            .withColumn("valid_to", F.when(F.col("valid_to") < F.expr(_ENDLESS), F.col("valid_to"))).select(*df.columns))


def by_month(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month that a period touches, from the month of ``start`` to that of ``end``.

    Adds ``month`` (its first day), ``days`` of the month within the period, and ``month_days``, its length.
    """
    first, last = F.greatest("valid_from", F.lit(start.replace(day=1))), F.least("valid_to", F.last_day(F.lit(end)))
    months = F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))
    rows = df.where(first <= last).withColumn("month", F.explode(months))
    within = F.datediff(F.least("valid_to", F.last_day("month")), F.greatest("valid_from", "month")) + 1
    return rows.withColumn("days", within).withColumn("month_days", F.dayofmonth(F.last_day("month")))


def current_while_known(df: DataFrame, keys: Sequence[str], known: Column) -> DataFrame:
    """Periods in which each dated row is the latest one of its key that applies and is known.

    A row counts from its date or, if that is later, from the day ``known``, until a row with a later date or sequence
    counts.  Rows that never are the latest drop out.  Ties all stay; exact repeats count once.
    """
    rows = df.dropDuplicates().withColumn("valid_from", F.greatest("EFFDT", known))
    newest = Window.partitionBy(*keys).orderBy(F.desc("EFFDT"), F.desc("EFFSEQ"))
    rows = rows.withColumn("__place", F.dense_rank().over(newest))
    later = Window.partitionBy(*keys).orderBy("__place").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("valid_to", F.date_sub(F.min("valid_from").over(later), 1)).drop("__place")
    return rows.where("valid_to IS NULL OR valid_from <= valid_to")
