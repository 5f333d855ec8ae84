"""Pay jobs over the roster (metric view ``mv_compensation``: active employees
with an annual rate).  Means, sums and medians run over roster rows, so a
person with two rows (second job or fan-out) counts twice; people counts are
distinct employees.  Job families are compared exactly ('nrs' and 'NRS ' are
families of their own).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.jobs.common import DEFAULT_AS_OF, DEFAULT_END_MONTH, DEFAULT_START_MONTH, load_roster
from staffline.jobs.history import job_history_intervals
from staffline.operators.dominance import with_greater_in_both
from staffline.operators.effective import effective_as_of
from staffline.operators.periods import by_month
from staffline.operators.regression import adjusted_gap_by_group
from staffline.plans.metric_views import COMPENSATION as MV
from staffline.plans.metrics import Measure
from staffline.sources.tables import read_table

NURSE_FAMILIES = ("NRS", "NURS", "NURSING")

QUARTILES = MV.with_measures(
    Measure("p25", "percentile(CAST(ANNUAL_RT AS DOUBLE), 0.25D)", "Salary 25th Percentile", format="currency",
            quantile=("ANNUAL_RT", 0.25)),
    Measure("p50", "percentile(CAST(ANNUAL_RT AS DOUBLE), 0.5D)", "Salary Median", format="currency",
            quantile=("ANNUAL_RT", 0.5)),
    Measure("p75", "percentile(CAST(ANNUAL_RT AS DOUBLE), 0.75D)", "Salary 75th Percentile", format="currency",
            quantile=("ANNUAL_RT", 0.75)),
    Measure("rows", "count(*)", "Roster Rows"),
)


def _roster(spark, source_dir, as_of):
    return load_roster(spark, source_dir, as_of)


def avg_salary_by_job_family(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean annual salary per job family."""
    return MV.query(_roster(spark, source_dir, as_of), ["job_family"], ["avg_annual_salary"])


def salary_by_job_family(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean and exact median salary and people per job family, highest mean first."""
    return MV.query(_roster(spark, source_dir, as_of), ["job_family"],
                    ["avg_annual_salary", "median_annual_salary", "employee_count"],
                    order_by=[("avg_annual_salary", False)])


def pay_equity_by_family_gender(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean and exact median salary and people by job family and gender."""
    return MV.query(_roster(spark, source_dir, as_of), ["job_family", "gender"],
                    ["avg_annual_salary", "median_annual_salary", "employee_count"])


def compensation_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All compensation measures by job family and gender."""
    return MV.query(_roster(spark, source_dir, as_of), ["job_family", "gender"], [
        "avg_annual_salary", "median_annual_salary", "min_salary", "max_salary", "total_salary_cost",
        "avg_hourly_rate", "employee_count"])


def total_payroll_cost(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total annual salary of active employees (per roster row)."""
    return MV.query(_roster(spark, source_dir, as_of), [], ["total_salary_cost"])


def nurse_median_salary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact median annual salary of the nursing job families."""
    return MV.query(_roster(spark, source_dir, as_of), [], ["median_annual_salary"],
                    where={"job_family": list(NURSE_FAMILIES)})


def flsa_pay_comparison(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean salary and hourly rate for exempt against non-exempt staff."""
    return MV.query(_roster(spark, source_dir, as_of), ["flsa_status"], ["avg_annual_salary", "avg_hourly_rate"])


def salary_percentiles_by_grade(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact salary quartiles (linear interpolation) and row count per pay grade."""
    return QUARTILES.query(_roster(spark, source_dir, as_of), ["pay_grade"], ["p25", "p50", "p75", "rows"])


def approx_salary_quantiles_by_job_family(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                          accuracy: int = 10_000) -> DataFrame:
    """Approximate salary deciles (10th, 50th, 90th) per job family.

    Each value is a salary of the group whose rank is within 1/``accuracy``
    of the group size of the exact rank; the sketch per group is bounded.
    """
    roster = _roster(spark, source_dir, as_of).where(F.expr(MV.filter))
    q = F.percentile_approx(F.col("ANNUAL_RT").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (roster.groupBy(F.col("JOB_FAMILY").alias("job_family")).agg(q.alias("q"))
            .select("job_family", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def pay_equity_adjusted_gap(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            min_rows: int = 30) -> DataFrame:
    """Gender pay gap per job family adjusted for grade and tenure (least squares).

    Fits ln(salary) = a + b*female + grade effects + c*tenure per family with
    at least ``min_rows`` rows and both genders; the gap is 100*(exp(b) - 1).
    A logarithm needs a positive salary, so other rates are left out.
    """
    rows = (_roster(spark, source_dir, as_of).where(F.expr(MV.filter))
            .where(F.col("GENDER").isin("F", "M") & F.col("TENURE_YEARS").isNotNull() & (F.col("ANNUAL_RT") > 0))
            .select(F.col("JOB_FAMILY").alias("job_family"), "GRADE",
                    F.ln(F.col("ANNUAL_RT").cast("double")).alias("y"),
                    (F.col("GENDER") == "F").cast("double").alias("female"),
                    F.col("TENURE_YEARS").cast("double").alias("tenure")))
    fitted = adjusted_gap_by_group(rows, "job_family", "GRADE", "y", "female", "tenure", min_rows)
    return fitted.select("job_family", (F.lit(100.0) * (F.exp("coef") - F.lit(1.0))).alias("adjusted_gap_pct"),
                         F.col("rows"))


def salary_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean, exact median and total salary and people per department, highest total first."""
    return MV.query(_roster(spark, source_dir, as_of), ["department"],
                    ["avg_annual_salary", "median_annual_salary", "total_salary_cost", "employee_count"],
                    order_by=[("total_salary_cost", False)])


def payroll_by_month(intervals: DataFrame, start=DEFAULT_START_MONTH, end=DEFAULT_END_MONTH) -> DataFrame:
    """Salary cost per month and department of job ``intervals``: a day costs its share of a twelfth of the annual rate.

    Every job active on a day counts.  Days without a rate cost nothing and are listed as ``unpriced_days``.
    """
    active = intervals.where(F.col("EMPL_STATUS") == "A")
    days = by_month(active, dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end)))
    # Rates are summed as exact decimals and divided once, so that whole months add up to the rate.
    weighted = F.sum((F.col("ANNUAL_RT") * F.col("days")).cast("decimal(32,3)"))
    return days.groupBy("month", "month_days", F.col("DEPTID").alias("department_id")).agg(
        F.count_distinct("EMPLID").alias("people"), F.sum("days").alias("active_days"),
        F.coalesce(F.sum(F.when(F.col("ANNUAL_RT").isNull(), F.col("days"))), F.lit(0)).alias("unpriced_days"),
        F.coalesce(weighted.cast("double"), F.lit(0.0)).alias("weighted"),
    ).select("month", "department_id", "people", "active_days", "unpriced_days", (F.col("weighted") / (12 * F.col("month_days"))).alias("salary_cost"))


def monthly_payroll_cost(spark: SparkSession, source_dir: str, start=DEFAULT_START_MONTH, end=DEFAULT_END_MONTH) -> DataFrame:
    """What each department's active jobs cost per month, from the dated job history."""
    return payroll_by_month(job_history_intervals(spark, source_dir), start, end)


def overtaken_people(jobs: DataFrame, employment: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active people whose colleagues in the same job were hired later and earn more, with how many do and the highest pay.

    Only main jobs (record 0) with a rate and a hire date count.
    """
    rows = jobs.where("EMPL_RCD = 0").select("EMPLID", "EFFDT", "EFFSEQ", "EMPL_STATUS", "DEPTID", "JOBCODE", "ANNUAL_RT")
    current = effective_as_of(rows, ["EMPLID"], dates.as_date(as_of)).where("EMPL_STATUS = 'A' AND JOBCODE IS NOT NULL AND ANNUAL_RT IS NOT NULL")
    hired = employment.where("EMPL_RCD = 0 AND HIRE_DT IS NOT NULL").select("EMPLID", "HIRE_DT").distinct()
    people = current.join(hired, "EMPLID").select("EMPLID", F.col("DEPTID").alias("department_id"), "JOBCODE", "HIRE_DT", "ANNUAL_RT")
    return with_greater_in_both(people, ["JOBCODE"], "HIRE_DT", "ANNUAL_RT", "overtaken_by", "highest_pay").select(
        *people.columns, "overtaken_by", "highest_pay")


def pay_inversions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People who earn less than colleagues hired later into the same job, for pay reviews."""
    return overtaken_people(read_table(spark, source_dir, "ps_job"), read_table(spark, source_dir, "ps_employment"), as_of)


def cost_bridge(jobs: DataFrame, start, end) -> DataFrame:
    """What changed each department's annual salary cost from ``start`` to ``end``: joiners, leavers, moves and pay changes.

    A job without a rate costs nothing.  The opening cost and the changes add up to the closing cost exactly.
    """
    record = ["EMPLID", "EMPL_RCD"]
    rows = jobs.select(*record, "EFFDT", "EFFSEQ", "EMPL_STATUS", "DEPTID", "ANNUAL_RT")

    def live(day, name):
        cost = F.coalesce("ANNUAL_RT", F.lit(0)).alias("cost")
        return effective_as_of(rows, record, dates.as_date(day)).where("EMPL_STATUS = 'A'").select(*record, F.struct(F.col("DEPTID").alias("dept"), cost).alias(name))

    both = live(start, "old").join(live(end, "new"), record, "full")
    stayed = "old IS NOT NULL AND new IS NOT NULL AND old.dept <=> new.dept"
    moved = "old IS NOT NULL AND new IS NOT NULL AND NOT old.dept <=> new.dept"
    # The cost that a job adds to the department it was in, and to the one it is in now.
    parts = {
        "opening_cost": ("old.cost", "0"),
        "joined_cost": ("0", "if(old IS NULL, new.cost, 0)"),
        "left_cost": ("if(new IS NULL, old.cost, 0)", "0"),
        "moved_in_cost": ("0", f"if({moved}, new.cost, 0)"),
        "moved_out_cost": (f"if({moved}, old.cost, 0)", "0"),
        "pay_change": ("0", f"if({stayed}, new.cost - old.cost, 0)"),
        "closing_cost": ("0", "new.cost"),
    }
    side = lambda name, at: F.when(F.col(name).isNotNull(), F.struct(
        F.col(f"{name}.dept").alias("department_id"), *(F.expr(sides[at]).cast("decimal(18,3)").alias(part) for part, sides in parts.items())))
    sides = both.select(F.explode(F.array_compact(F.array(side("old", 0), side("new", 1)))).alias("s")).select("s.*")
    return sides.groupBy("department_id").agg(*(F.sum(part).alias(part) for part in parts))


def payroll_cost_bridge(spark: SparkSession, source_dir: str, start="2025-12-31", end=DEFAULT_AS_OF) -> DataFrame:
    """How annual salary cost changed over a year, per department."""
    return cost_bridge(read_table(spark, source_dir, "ps_job"), start, end)
