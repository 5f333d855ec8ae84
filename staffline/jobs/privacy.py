"""Retention and release of personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.jobs.common import DEFAULT_AS_OF
from staffline.operators.joins import broadcast_if_bounded
from staffline.plans.roster import employee_roster
from staffline.session import materialize, new_run_dir
from staffline.sources.tables import ROSTER_TABLES, read_tables

DEFAULT_RETENTION_YEARS = 7
DEFAULT_GROUP_SIZE = 10

PERSONAL_TABLES = ("ps_job", "ps_employment", "ps_person", "ps_names", "ps_pers_data_effdt", "ps_divers_ethnic", "ps_dept_tbl",
                   "ps_health_benefit", "ps_leave_accrual", "ps_training", "ps_trn_assign")
# Columns that name another person, by table.
REFERENCES = {"ps_job": "SUPERVISOR_ID", "ps_dept_tbl": "MANAGER_ID"}

# What a published group may tell, in the order in which it is given up.
TRAITS = {"DEPTID": "department_id", "JOB_FAMILY": "job_family", "AGE_BAND": "age_band", "ETHNICITY_DESC": "ethnicity", "GENDER_DESC": "gender"}


def expired_people(jobs: DataFrame, as_of=DEFAULT_AS_OF, years: int = DEFAULT_RETENTION_YEARS) -> DataFrame:
    """``(EMPLID)`` of the people whose every job ended more than ``years`` before ``as_of``, later rows included."""
    ended = F.coalesce(F.col("EMPL_STATUS").isin("T", "R", "D") & (F.col("EFFDT") < F.add_months(dates.as_date(as_of), -12 * years)), F.lit(False))
    # Of rows with the same date and sequence, one that isn't an end wins.
    last = jobs.groupBy("EMPLID", "EMPL_RCD").agg(F.max(F.struct("EFFDT", "EFFSEQ", (~ended).alias("stays"))).alias("last"))
    return last.where("EMPLID IS NOT NULL").groupBy("EMPLID").agg(F.bool_or("last.stays").alias("stays")).where("NOT stays").select("EMPLID")


def _clear_references(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``rows`` with a blank in place of each reference to the people of ``gone (EMPLID)``."""
    named = broadcast_if_bounded(gone.select(F.col("EMPLID").alias(column), F.lit(True).alias("__gone")))
    return rows.join(named, column, "left").withColumn(column, F.when(F.col("__gone"), F.lit(" ")).otherwise(F.col(column)))


def erase_people(tables: dict[str, DataFrame], people: DataFrame, target: str) -> DataFrame:
    """Write each table anew below ``target`` without the rows of ``people (EMPLID)``, and report per table what went.

    In rows that stay, references to these people become a blank.  Whole rows are shuffled once at most, by their person;
    references and figures are found on the ids alone.
    """
    spark = people.sparkSession
    gone = materialize(people.distinct())
    by_person = broadcast_if_bounded(gone)
    figures = []
    for name, table in tables.items():
        reference, owner = REFERENCES.get(name), [c for c in ("EMPLID",) if c in table.columns]
        rows = table.join(by_person, "EMPLID", "left_anti") if owner else table
        if reference in table.columns:
            named = table.groupBy(*owner, reference).agg(F.count("*").alias("rows")).join(
                broadcast_if_bounded(gone.select(F.col("EMPLID").alias(reference))), reference, "left_semi")
            named = materialize(named.join(by_person, "EMPLID", "left_anti") if owner else named)
            figures.append(named.agg(F.sum("rows").alias("references_cleared")).withColumn("table_name", F.lit(name)))
            if owner:
                led = named.where("EMPLID IS NOT NULL").groupBy("EMPLID").agg(F.collect_list(reference).alias("__gone"))
                known = rows.where("EMPLID IS NOT NULL").join(broadcast_if_bounded(materialize(led)), "EMPLID", "left").withColumn(
                    reference, F.when(F.array_contains("__gone", F.col(reference)), F.lit(" ")).otherwise(F.col(reference)))
                unknown = _clear_references(table.where("EMPLID IS NULL"), reference, gone)
                rows = known.select(*table.columns).union(unknown.select(*table.columns))
            else:
                rows = _clear_references(rows, reference, gone)
        rows.select(*table.columns).write.parquet(f"{target}/{name}.parquet")
        figures.append(table.agg(F.count("*").alias("rows_in")).withColumn("table_name", F.lit(name)))
        figures.append(spark.read.parquet(f"{target}/{name}.parquet").agg(F.count("*").alias("rows_out")).withColumn("table_name", F.lit(name)))
        if owner:
            erased = table.select("EMPLID").distinct().join(by_person, "EMPLID", "left_semi")
            figures.append(erased.agg(F.count("*").alias("people_erased")).withColumn("table_name", F.lit(name)))
    names = ("rows_in", "people_erased", "references_cleared", "rows_out")
    report = reduce(DataFrame.union, (
        part.select("table_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) if c in part.columns else F.lit(0).cast("long").alias(c) for c in names))
        for part in figures))
    return report.groupBy("table_name").agg(*(F.sum(c).alias(c) for c in names)).select(
        "table_name", "rows_in", (F.col("rows_in") - F.col("rows_out")).alias("rows_erased"), "people_erased", "references_cleared", "rows_out")


def erase_expired_people(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, years: int = DEFAULT_RETENTION_YEARS,
                         target: str | None = None) -> DataFrame:
    """Apply a retention period: all tables anew without long-departed people, and a report of what was removed."""
    tables = read_tables(spark, source_dir, PERSONAL_TABLES)
    return erase_people(tables, expired_people(tables["ps_job"], as_of, years), target or new_run_dir(spark, "retention"))


def release_groups(people: DataFrame, k: int) -> DataFrame:
    """Groups of at least ``k`` people in as much detail as that allows, with their mean salary if ``k`` of them have one.

    ``people`` has one row per person with the columns of ``TRAITS`` and ANNUAL_RT.  People in smaller groups are
    grouped again with one trait less, level by level; who is left at the end is not published.
    """
    figures = ("people", "paid", "salary")
    rest = materialize(people.groupBy(*(F.col(c).alias(name) for c, name in TRAITS.items())).agg(
        F.count("*").alias("people"), F.count("ANNUAL_RT").alias("paid"), F.sum("ANNUAL_RT").alias("salary")))
    names, released = list(TRAITS.values()), None
    for level in range(len(names) + 1):
        if level:
            # A small group moves on as a whole, so its figures are enough.
            rest = rest.where(F.col("people") < k).groupBy(*names[level:]).agg(*(F.sum(f).alias(f) for f in figures))
        mean = F.when(F.col("paid") >= k, F.col("salary").cast("double") / F.col("paid"))
        shown = [F.col(n) if n in names[level:] else F.lit(None).cast("string").alias(n) for n in names]
        groups = rest.where(F.col("people") >= k).select(F.lit(level).alias("level"), *shown, "people", mean.alias("avg_annual_salary"))
        released = groups if released is None else released.union(groups)
    return released


def anonymous_workforce_release(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = DEFAULT_GROUP_SIZE) -> DataFrame:
    """Workforce and pay figures for publication: every group holds at least ``k`` people, and nobody counts twice."""
    sources = read_tables(spark, source_dir, ROSTER_TABLES)
    roster = employee_roster(sources, as_of, history="as_of", primary_job_only=True).where("EMPL_STATUS = 'A'")
    first = roster.groupBy("EMPLID").agg(F.min(F.struct(*TRAITS, "ANNUAL_RT")).alias("row"))
    return release_groups(first.select("row.*"), k)
