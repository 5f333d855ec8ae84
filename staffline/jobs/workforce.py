"""Workforce headcount and composition jobs over the roster (metric view
``mv_headcount_workforce``: people active, terminated or on leave).

"Headcount" is always the number of distinct active employees, so a person
with several active roster rows counts once, and a group without active
people still appears with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.rules import SERVICE_LINE_EXAMPLE_RULES
from staffline.jobs.common import DEFAULT_AS_OF, load_roster
from staffline.plans.metric_views import HEADCOUNT_WORKFORCE as MV
from staffline.plans.metric_views import TURNOVER
from staffline.plans.reports import roster_grain, roster_profile as profile


def employee_roster(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The labelled roster: every job row with sequence 0 and its joined attributes."""
    return load_roster(spark, source_dir, as_of)


def employee_roster_as_of(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The point-in-time roster built from the rows in effect at ``as_of``."""
    return load_roster(spark, source_dir, as_of, history="as_of")


def roster_without_optional_sources(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The roster as built when the optional ethnicity extract is missing (same 54 columns)."""
    return load_roster(spark, source_dir, as_of, drop=("ps_divers_ethnic",))


def roster_service_line_ranges(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The roster with department-code ranges mapped to service lines."""
    return load_roster(spark, source_dir, as_of, rules=SERVICE_LINE_EXAMPLE_RULES)


def active_headcount(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct active employees."""
    return MV.query(load_roster(spark, source_dir, as_of), [], ["headcount"])


def _headcount_by(spark, source_dir, as_of, *dims) -> DataFrame:
    return MV.query(load_roster(spark, source_dir, as_of), list(dims), ["headcount"])


def headcount_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount per department name (departments sharing a name merge)."""
    return _headcount_by(spark, source_dir, as_of, "department")


def headcount_by_state(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount per state of the work location."""
    return _headcount_by(spark, source_dir, as_of, "state")


def headcount_by_tenure_band(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount per tenure band."""
    return _headcount_by(spark, source_dir, as_of, "tenure_band")


def age_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount per age band."""
    return _headcount_by(spark, source_dir, as_of, "age_band")


def ethnicity_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount per department and ethnicity."""
    return _headcount_by(spark, source_dir, as_of, "department", "ethnicity")


def gender_by_clinical_role(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount per clinical flag and gender."""
    return _headcount_by(spark, source_dir, as_of, "clinical_flag", "gender")


def clinical_share(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percentage of active people in clinical job families."""
    return MV.query(load_roster(spark, source_dir, as_of), [], ["clinical_pct"])


def headcount_by_service_line(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount, mean tenure and clinical share per service line."""
    return MV.query(load_roster(spark, source_dir, as_of), ["service_line"],
                    ["headcount", "avg_tenure_years", "clinical_pct"])


def headcount_workforce_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All workforce measures by department and state."""
    return MV.query(load_roster(spark, source_dir, as_of), ["department", "state"], [
        "headcount", "total_employees", "terminated_count", "on_leave_count", "avg_tenure_years",
        "avg_age", "clinical_headcount", "clinical_pct", "full_time_pct"])


def turnover_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Departments ranked by the share of their people who are terminated."""
    return MV.with_measures(TURNOVER).query(
        load_roster(spark, source_dir, as_of), ["department"], ["terminated_count", "total_employees", "turnover_pct"],
        order_by=[("turnover_pct", False)])


def headcount_rollup_subtotals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active headcount by service line, department and gender with subtotals and grand total."""
    return MV.query(load_roster(spark, source_dir, as_of), ["service_line", "department", "gender"],
                    ["headcount"], rollup=True)


def roster_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Roster spot check: rows against unique employees, status and clinical counts."""
    return profile(load_roster(spark, source_dir, as_of))


def roster_grain_check(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Employees on more than one roster row (join fan-out)."""
    return roster_grain(load_roster(spark, source_dir, as_of))


def approx_tenure_quantiles_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile tenure of active employees per department.

    ``percentile_approx`` keeps a bounded sketch per group, so a department
    holding a large share of staff costs no more memory than a small one; the
    rank error is at most 1/``accuracy`` of the group size.
    """
    roster = load_roster(spark, source_dir, as_of)
    active = roster.where(F.col("EMPL_STATUS").isin("A", "T", "L")).where(F.col("EMPL_STATUS") == "A")
    q = F.percentile_approx(F.col("TENURE_YEARS").cast("double"), [0.5, 0.9], accuracy)
    return (active.groupBy(F.col("DEPT_NAME").alias("department")).agg(q.alias("q"))
            .select("department", F.col("q")[0].alias("median_tenure"), F.col("q")[1].alias("p90_tenure")))


def hires_by_year(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People in scope by hire year, and how many of them are active now."""
    return MV.query(load_roster(spark, source_dir, as_of), ["hire_year"], ["total_employees", "headcount"],
                    order_by=[("hire_year", True)])
