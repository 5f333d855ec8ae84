"""Effective-dated history: monthly turnover, movements and cohorts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

JOB_KEY = ("EMPLID", "EMPL_RCD")


def month_range(start, end) -> list[dt.date]:
    """First days of the months from ``start`` to ``end`` inclusive."""
    first = dt.date.fromisoformat(str(start)).replace(day=1)
    last = dt.date.fromisoformat(str(end)).replace(day=1)
    out = []
    while first <= last:
        out.append(first)
        first = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def month_end(first: dt.date) -> dt.date:
    return (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    return joined.select(*[left[k] for k in keys],
                         *[left[c] for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


def monthly_turnover(spark: SparkSession, spells: DataFrame, start, end, by: Sequence[str] = ()) -> DataFrame:
    """Opening, hires, terminations, closing headcount and turnover rate per month.

    ``spells`` has the ``by`` columns, HIRE_DT (not NULL) and TERMINATION_DT.
    A spell is open at the first day f of a month when it was hired before f
    and not terminated before f.  Instead of testing every spell against every
    month, each spell emits +1 in its hire month and -1 in the month it stops
    being open (termination, or hire when the termination precedes it); events
    before the range collapse into one bucket, and a running sum per group over
    the month spine gives the opening count.  Work is linear in spells.
    """
    months = month_range(start, end)
    first, last = months[0], months[-1]
    before = (first - dt.timedelta(days=1)).replace(day=1)
    hire, term = F.col("HIRE_DT"), F.col("TERMINATION_DT")

    def bucket(d: Column) -> Column:
        return F.when(d < F.lit(first), F.lit(before)).otherwise(F.trunc(d, "MM"))

    stop = F.greatest(term, hire)
    by = list(by)
    events = (spells.select(*by, bucket(hire).alias("m"), F.lit(1).alias("delta"), F.lit(1).alias("hires"),
                            F.lit(0).alias("terms"))
              .unionByName(spells.where(term.isNotNull()).select(
                  *by, bucket(stop).alias("m"), F.lit(-1).alias("delta"), F.lit(0).alias("hires"), F.lit(0).alias("terms")))
              .unionByName(spells.where(term.isNotNull()).select(
                  *by, bucket(term).alias("m"), F.lit(0).alias("delta"), F.lit(0).alias("hires"), F.lit(1).alias("terms")))
              .where(F.col("m") <= F.lit(last)))
    per_month = events.groupBy(*by, "m").agg(F.sum("delta").alias("delta"), F.sum("hires").alias("hires"),
                                            F.sum("terms").alias("terms"))
    spine_months = F.explode(F.array(*[F.lit(m) for m in [before] + months])).alias("m")
    if by:
        spine = spells.select(*by).dropDuplicates().select(*by, spine_months)
    else:
        spine = spark.range(1).select(spine_months)
    filled = _null_safe_join(spine, per_month, by + ["m"], "left")
    window = Window.partitionBy(*by).orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(window), F.lit(0)).cast("bigint")
    hires = F.coalesce(F.col("hires"), F.lit(0)).cast("bigint")
    terms = F.coalesce(F.col("terms"), F.lit(0)).cast("bigint")
    counted = filled.select(*by, F.col("m").alias("month"), opening.alias("opening_headcount"),
                            hires.alias("hires"), terms.alias("terminations"))
    closing = F.col("opening_headcount") + F.col("hires") - F.col("terminations")
    mean_headcount = (F.col("opening_headcount") + closing).cast("double") / F.lit(2.0)
    rate = F.try_divide(F.col("terminations").cast("double") * F.lit(100.0), mean_headcount)
    return (counted.where(F.col("month") >= F.lit(first))
            .select(*by, "month", "opening_headcount", "hires", "terminations",
                    closing.cast("bigint").alias("closing_headcount"), rate.alias("turnover_rate")))


def department_moves(job: DataFrame) -> DataFrame:
    """Rows whose DEPTID differs from the record's previous row (NULL equals NULL)."""
    history = Window.partitionBy(*JOB_KEY).orderBy("EFFDT", "EFFSEQ")
    rows = job.dropDuplicates().select(
        *JOB_KEY, "EFFDT", "DEPTID", F.lag("DEPTID").over(history).alias("from_deptid"),
        F.row_number().over(history).alias("__number"))
    return (rows.where((F.col("__number") > 1) & ~F.col("DEPTID").eqNullSafe(F.col("from_deptid")))
            .select("EMPLID", "EFFDT", "DEPTID", "from_deptid"))


def record_changes(at_d1: DataFrame, at_d2: DataFrame) -> DataFrame:
    """Classify how each job record differs between two point-in-time states."""
    cols = ("EMPL_STATUS", "DEPTID", "JOBCODE", "ANNUAL_RT")
    a = at_d1.select(*JOB_KEY, *[F.col(c).alias(c + "_1") for c in cols], F.lit(True).alias("in_1"))
    b = at_d2.select(*JOB_KEY, *[F.col(c).alias(c + "_2") for c in cols], F.lit(True).alias("in_2"))
    both = a.join(b, list(JOB_KEY), "full_outer")

    def differs(c: str) -> Column:
        return ~F.col(c + "_1").eqNullSafe(F.col(c + "_2"))

    change = (F.when(F.col("in_1").isNull(), F.lit("new"))
              .when(F.col("in_2").isNull(), F.lit("gone"))
              .when(differs("EMPL_STATUS"), F.lit("status"))
              .when(differs("DEPTID"), F.lit("transfer"))
              .when(differs("JOBCODE"), F.lit("job"))
              .when(differs("ANNUAL_RT"), F.lit("pay")))
    return (both.select(*JOB_KEY, change.alias("change"),
                        F.col("EMPL_STATUS_1").alias("status_d1"), F.col("EMPL_STATUS_2").alias("status_d2"),
                        F.col("DEPTID_1").alias("deptid_d1"), F.col("DEPTID_2").alias("deptid_d2"))
            .where(F.col("change").isNotNull()))


def cohort_retention(employment: DataFrame, as_of: Column, years: Sequence[int] = (1, 2, 5)) -> DataFrame:
    """Per hire year: hires and the percentage still employed k years after hire.

    A percentage is NULL while any hire of the cohort has not yet reached k
    years at ``as_of``.
    """
    hired = employment.dropDuplicates().where(F.col("HIRE_DT").isNotNull())
    aggs = [F.count(F.lit(1)).alias("hires")]
    for k in years:
        mark = F.add_months(F.col("HIRE_DT"), 12 * k)
        kept = F.col("TERMINATION_DT").isNull() | (F.col("TERMINATION_DT") > mark)
        aggs += [F.count_if(kept).alias(f"kept_{k}"), F.max(mark).alias(f"mark_{k}")]
    per_year = hired.groupBy(F.year("HIRE_DT").alias("cohort_year")).agg(*aggs)
    outs = [F.when(F.col(f"mark_{k}") <= as_of, F.col(f"kept_{k}").cast("double") * F.lit(100.0) / F.col("hires"))
            .alias(f"retained_{k}y") for k in years]
    return per_year.select(F.col("cohort_year").cast("int"), F.col("hires").cast("bigint"), *outs)
