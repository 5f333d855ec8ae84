"""Leave jobs: accrual rows of active employees with their available balance
(``leave_balances``), the latest balance per person and plan, and department
totals at the latest accrual run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.jobs.common import DEFAULT_AS_OF, load_roster
from staffline.operators.effective import latest_per_key
from staffline.operators.joins import skew_split_join
from staffline.plans.curated import available_balance
from staffline.plans.curated import leave_balances as build_leave
from staffline.sources.tables import read_table

BALANCE_KEY = ("EMPLID", "PLAN_TYPE")


def _balances(spark, source_dir, as_of) -> DataFrame:
    return build_leave(read_table(spark, source_dir, "ps_leave_accrual"), load_roster(spark, source_dir, as_of))


def leave_balances(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every accrual row of active employees with the computed available balance."""
    return _balances(spark, source_dir, as_of)


def latest_balances(accrual: DataFrame, as_of=None) -> DataFrame:
    """Per employee and leave plan, the balance of the latest accrual run on or before ``as_of``."""
    rows = accrual if as_of is None else accrual.where(F.col("ACCRUAL_PROC_DT") <= dates.as_date(as_of))
    latest = latest_per_key(rows, BALANCE_KEY, ["ACCRUAL_PROC_DT"])
    return latest.select("EMPLID", "PLAN_TYPE", "BENEFIT_PLAN", "ACCRUAL_PROC_DT",
                         available_balance().alias("AVAILABLE_BALANCE"))


def latest_leave_balances(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Most recent leave balance per employee and leave plan as of a date."""
    return latest_balances(read_table(spark, source_dir, "ps_leave_accrual"), as_of)


def leave_balance_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total and mean available hours of active employees per department and leave type, latest run only."""
    balances = _balances(spark, source_dir, as_of).where(F.col("AS_OF_DATE") <= dates.as_date(as_of))
    last_run = balances.agg(F.max("AS_OF_DATE").alias("AS_OF_DATE"))
    latest = balances.join(F.broadcast(last_run), "AS_OF_DATE", "inner")
    return (latest.groupBy(F.col("DEPT_NAME").alias("department"), F.col("LEAVE_TYPE").alias("leave_type"))
            .agg(F.count_distinct("EMPLID").alias("people"),
                 F.sum("AVAILABLE_BALANCE").cast("double").alias("total_hours"),
                 F.try_divide(F.sum("AVAILABLE_BALANCE").cast("double"),
                              F.count("AVAILABLE_BALANCE").cast("double")).alias("mean_hours")))


def hourly_rate():
    """Hourly pay: the recorded hourly rate, else annual pay over 52 weeks of standard hours."""
    weekly_hours = F.when(F.col("STD_HOURS") > 0, F.col("STD_HOURS").cast("double"))
    return F.coalesce(F.col("HOURLY_RT").cast("double"),
                      F.col("ANNUAL_RT").cast("double") / (weekly_hours * F.lit(52.0)))


def leave_liability_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Value of available leave per department and leave type at ``as_of``.

    Each active person's latest balance per leave plan (on or before
    ``as_of``) is valued at the hourly rate of their point-in-time primary job
    (the smallest non-NULL department name when several rows remain).  Negative
    balances reduce the liability; people without a rate count in hours only.
    """
    balances = latest_balances(read_table(spark, source_dir, "ps_leave_accrual"), as_of)
    roster = load_roster(spark, source_dir, as_of, history="as_of", primary_job_only=True)
    people = (roster.where(F.col("EMPL_STATUS") == "A")
              .groupBy("EMPLID").agg(F.min(F.struct(F.col("DEPT_NAME").isNull().alias("no_dept"), F.col("DEPT_NAME"),
                                                    hourly_rate().alias("rate"))).alias("p"))
              .select("EMPLID", F.col("p.DEPT_NAME").alias("department"), F.col("p.rate").alias("rate")))
    valued = skew_split_join(balances, people, "EMPLID", "inner")
    return (valued.groupBy("department", F.col("BENEFIT_PLAN").alias("leave_type"))
            .agg(F.count_distinct("EMPLID").alias("people"),
                 F.sum("AVAILABLE_BALANCE").cast("double").alias("available_hours"),
                 F.sum(F.col("AVAILABLE_BALANCE").cast("double") * F.col("rate")).alias("liability")))
