"""Benefit jobs: elected coverage joined to the roster (``benefits_summary``)
and the ``mv_benefits`` metric view, which keeps leavers and every historical
election, plus point-in-time election and enrollment-rate reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions import dates, labels
from staffline.jobs.common import DEFAULT_AS_OF, load_roster
from staffline.jobs.history import current_rows
from staffline.operators.effective import effective_as_of
from staffline.operators.joins import skew_split_join
from staffline.plans import benefits as plans
from staffline.plans.curated import benefits_summary as build_benefits
from staffline.plans.metric_views import BENEFITS as MV
from staffline.sources.tables import read_table

CURRENT_ELECTION_COLUMNS = ("EMPLID", "EMPL_RCD", "PLAN_TYPE", "EFFDT", "COVERAGE_ELECT", "BENEFIT_PLAN",
                            "COVRG_CD", "DED_CUR")


def _summary(spark, source_dir, as_of, primary_job_only=False) -> DataFrame:
    roster = load_roster(spark, source_dir, as_of, primary_job_only=primary_job_only)
    return build_benefits(read_table(spark, source_dir, "ps_health_benefit"), roster)


def benefits_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Elected coverage with category and coverage labels and annual cost, per roster row."""
    return _summary(spark, source_dir, as_of)


def benefits_summary_primary_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Benefits summary joined only to primary-job roster rows (no double count for a second job)."""
    return _summary(spark, source_dir, as_of, primary_job_only=True)


def benefits_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All benefit measures by benefit category and coverage level."""
    return MV.query(_summary(spark, source_dir, as_of), ["benefit_category", "coverage_level"],
                    ["enrolled_count", "avg_ee_deduction", "avg_annual_ee_cost", "total_annual_ee_cost"])


def benefits_by_category(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enrolled people and mean per-period deduction per benefit category."""
    return MV.query(_summary(spark, source_dir, as_of), ["benefit_category"], ["enrolled_count", "avg_ee_deduction"])


def benefit_cost_by_category(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean annual employee cost per benefit category."""
    return MV.query(_summary(spark, source_dir, as_of), ["benefit_category"], ["avg_annual_ee_cost"])


def coverage_level_mix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enrolled people per coverage level."""
    return MV.query(_summary(spark, source_dir, as_of), ["coverage_level"], ["enrolled_count"])


def medical_enrollment_rate(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of active people with an elected medical plan (leavers never count)."""
    roster = load_roster(spark, source_dir, as_of)
    summary = build_benefits(read_table(spark, source_dir, "ps_health_benefit"), roster)
    active, enrolled = plans.active_and_enrolled(roster, summary, [], categories=["Medical"])
    joined = active.join(enrolled.select("EMPLID", F.lit(True).alias("enrolled")), "EMPLID", "left")
    active_people = F.count_distinct("EMPLID")
    enrolled_people = F.count_distinct(F.when(F.col("enrolled"), F.col("EMPLID")))
    return joined.agg(active_people.alias("active_people"), enrolled_people.alias("enrolled_people")).select(
        "active_people", "enrolled_people",
        F.try_divide(F.col("enrolled_people").cast("double") * F.lit(100.0),
                     F.col("active_people").cast("double")).alias("enrollment_rate"))


def enrollment_rate_by_category(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each department's active people enrolled in each of the six benefit categories."""
    roster = load_roster(spark, source_dir, as_of).withColumn("department", F.col("DEPT_NAME"))
    summary = build_benefits(read_table(spark, source_dir, "ps_health_benefit"), roster.drop("department"))
    active, enrolled = plans.active_and_enrolled(roster, summary, ["department"])
    per_dept = active.groupBy("department").agg(F.count_distinct("EMPLID").alias("active_people"))
    enrolled_people = (active.join(enrolled, "EMPLID", "inner")
                       .groupBy("department", F.col("BENEFIT_CATEGORY").alias("benefit_category"))
                       .agg(F.count_distinct("EMPLID").alias("enrolled_people")))
    spine = plans.category_spine(per_dept)
    joined = spine.join(enrolled_people,
                        spine["department"].eqNullSafe(enrolled_people["department"])
                        & (spine["benefit_category"] == enrolled_people["benefit_category"]), "left")
    enrolled_n = F.coalesce(enrolled_people["enrolled_people"], F.lit(0)).cast("bigint")
    return joined.select(
        spine["department"], spine["benefit_category"], spine["active_people"],
        enrolled_n.alias("enrolled_people"),
        (enrolled_n.cast("double") * F.lit(100.0) / spine["active_people"].cast("double")).alias("enrollment_rate"))


def current_benefit_elections(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The election in effect at ``as_of`` per employee job, plan type and benefit number."""
    current = plans.current_elections(read_table(spark, source_dir, "ps_health_benefit"), dates.as_date(as_of))
    return current.select(*CURRENT_ELECTION_COLUMNS)


def benefit_cost_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               pay_periods: int = 26) -> DataFrame:
    """Annual employee cost of current elections per department and benefit category.

    Elections in effect at ``as_of`` with coverage elected, attributed to the
    person's department on their active primary-job point-in-time roster row
    (the smallest department name when several rows remain).
    """
    elections = plans.current_elections(read_table(spark, source_dir, "ps_health_benefit"), dates.as_date(as_of))
    elections = elections.where(F.col("COVERAGE_ELECT") == "E")
    roster = load_roster(spark, source_dir, as_of, history="as_of", primary_job_only=True)
    home = (roster.where(F.col("EMPL_STATUS") == "A").groupBy("EMPLID")
            .agg(F.min("DEPT_NAME").alias("department")))
    joined = skew_split_join(elections, home, "EMPLID", "inner")
    return (joined.groupBy("department", labels.benefit_category("PLAN_TYPE").alias("benefit_category"))
            .agg(F.count_distinct("EMPLID").alias("people"),
                 F.sum(F.col("DED_CUR") * F.lit(pay_periods)).cast("double").alias("annual_cost")))


# Job statuses that end a job: terminated, retired, deceased.
ENDED_STATUSES = ("T", "R", "D")


def questionable_elections(elections: DataFrame, job: DataFrame, as_of=DEFAULT_AS_OF, pay_periods: int = 26) -> DataFrame:
    """Elections running at ``as_of`` that no longer should: ``no_job``, ``job_ended`` or ``double_cover``, the first that applies.

    Cover is double if the person has the same kind of plan under a lower-numbered job that still runs.  Continued
    cover after an event (a ``COBRA_EVENT_ID``) is lawful and left out.
    """
    key = ["EMPLID", "EMPL_RCD", "PLAN_TYPE", "BENEFIT_NBR"]
    running = effective_as_of(elections.where("COBRA_EVENT_ID = 0").select(*key, "EFFDT", "COVERAGE_ELECT", "BENEFIT_PLAN", "DED_CUR"),
                              key, dates.as_date(as_of)).where("COVERAGE_ELECT = 'E'")
    status = current_rows(job, as_of).groupBy("EMPLID", "EMPL_RCD").agg(F.min("EMPL_STATUS").alias("job_status"))
    rows = running.join(status, ["EMPLID", "EMPL_RCD"], "left")
    live = F.col("job_status").isNotNull() & ~F.col("job_status").isin(*ENDED_STATUSES)
    first = F.min(F.when(live, F.col("EMPL_RCD"))).over(Window.partitionBy("EMPLID", "PLAN_TYPE"))
    finding = (F.when(F.col("job_status").isNull(), "no_job").when(~live, "job_ended")
               .when(F.col("__first") < F.col("EMPL_RCD"), "double_cover"))
    return rows.withColumn("__first", first).withColumn("finding", finding).where("finding IS NOT NULL").select(
        *key, "finding", "job_status", "BENEFIT_PLAN", (F.col("DED_CUR") * F.lit(pay_periods)).cast("decimal(29,2)").alias("annual_cost"))


def benefit_eligibility_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Benefit elections still paid for ended or unknown jobs, or twice over concurrent jobs."""
    return questionable_elections(read_table(spark, source_dir, "ps_health_benefit"), read_table(spark, source_dir, "ps_job"), as_of)
