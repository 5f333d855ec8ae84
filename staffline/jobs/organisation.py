"""Reporting-line jobs over active primary jobs at a date: direct reports,
depth in the reporting tree, total people below each manager, and what their
organisations cost, lose and owe in training.

A person's manager is their SUPERVISOR_ID when it names another active
person; a blank, unknown, departed or own id means no manager.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.jobs.common import DEFAULT_AS_OF
from staffline.jobs.history import current_rows
from staffline.jobs.training import overdue_training
from staffline.operators.hierarchy import chain_depth, managed_people, subtree_sizes, subtree_sums
from staffline.session import new_run_dir
from staffline.sources.tables import read_table


def active_people(job: DataFrame, as_of) -> DataFrame:
    """One row per active person (record 0) at ``as_of``; ties take the smallest supervisor id."""
    current = current_rows(job, as_of).where((F.col("EMPL_RCD") == 0) & (F.col("EMPL_STATUS") == "A"))
    return current.groupBy("EMPLID").agg(F.min("SUPERVISOR_ID").alias("SUPERVISOR_ID"))


def reporting_links(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return managed_people(active_people(read_table(spark, source_dir, "ps_job"), as_of))


def span_of_control(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Direct reports per manager among active employees."""
    links = reporting_links(spark, source_dir, as_of)
    return (links.where(F.col("MANAGER").isNotNull()).groupBy(F.col("MANAGER").alias("EMPLID"))
            .agg(F.count(F.lit(1)).alias("direct_reports")))


def reporting_chain_depth(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          work_dir: str | None = None) -> DataFrame:
    """Steps from each active employee to the top of their chain, and who is at the top."""
    work_dir = work_dir or new_run_dir(spark, "chain_depth")
    return chain_depth(spark, reporting_links(spark, source_dir, as_of), work_dir)


def org_size_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    work_dir: str | None = None) -> DataFrame:
    """People below each manager, directly or indirectly (cycles left out)."""
    work_dir = work_dir or new_run_dir(spark, "org_size")
    links = reporting_links(spark, source_dir, as_of)
    links = spark.read.parquet(_write(links, f"{work_dir}/links"))
    depths = chain_depth(spark, links, f"{work_dir}/depth")
    return subtree_sizes(spark, links, depths, work_dir)


def scorecard(spark: SparkSession, job: DataFrame, overdue: DataFrame, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """Size, salary cost, leavers and overdue training of everyone's whole organisation, over all levels below.

    ``overdue`` has one row per overdue assignment.  A person who left within the year before ``as_of`` counts for the
    manager on their last job row and for everyone above; without an active manager they count for nobody.
    """
    work_dir = work_dir or new_run_dir(spark, "scorecard")
    links = spark.read.parquet(_write(managed_people(active_people(job, as_of)), f"{work_dir}/links"))
    primary = current_rows(job, as_of).where("EMPL_RCD = 0")
    pay = primary.where("EMPL_STATUS = 'A'").groupBy("EMPLID").agg(F.max("ANNUAL_RT").cast("decimal(38,3)").alias("salary_cost"))
    left = primary.where((F.col("EMPL_STATUS") == "T") & (F.col("EFFDT") > F.add_months(dates.as_date(as_of), -12)))
    left = left.groupBy(F.col("SUPERVISOR_ID").alias("EMPLID")).agg(F.count_distinct("EMPLID").alias("own_leavers"))
    late = overdue.groupBy("EMPLID").agg(F.count("*").alias("overdue_trainings"))
    people = links.withColumn("org_size", F.lit(1).cast("bigint"))
    for side in (pay, late, left):
        people = people.join(side, "EMPLID", "left")
    people = spark.read.parquet(_write(people.fillna(0), f"{work_dir}/people"))
    depths = chain_depth(spark, links, f"{work_dir}/depth")
    sums = subtree_sums(spark, people, depths, ["org_size", "salary_cost", "overdue_trainings", "own_leavers"], work_dir)
    reports = links.where("MANAGER IS NOT NULL").groupBy(F.col("MANAGER").alias("EMPLID")).agg(F.count("*").alias("direct_reports"))
    own = people.select("EMPLID", F.col("own_leavers").alias("leavers"))
    leavers = F.col("leavers") + F.col("own_leavers")
    return sums.where("org_size > 0").join(reports, "EMPLID").join(own, "EMPLID").select(
        "EMPLID", "direct_reports", "org_size", F.col("salary_cost").cast("double").alias("salary_cost"), "overdue_trainings",
        leavers.alias("leavers"), (F.lit(100.0) * leavers / F.col("org_size")).alias("turnover_rate"))


def manager_scorecard(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """The organisation below each manager: people, salary cost, overdue training and turnover."""
    return scorecard(spark, read_table(spark, source_dir, "ps_job"), overdue_training(spark, source_dir, as_of), as_of, work_dir)


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path
