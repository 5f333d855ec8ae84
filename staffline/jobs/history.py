"""Job-history jobs: rows in effect at a date, validity intervals, changes,
department moves, promotions, hire cohorts, monthly turnover, point-in-time
headcount trends and snapshots, and the history of the whole roster as periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.jobs.common import DEFAULT_AS_OF, DEFAULT_END_MONTH, DEFAULT_START_MONTH, load_roster
from staffline.operators.effective import effective_as_of, effective_on_dates, validity_intervals
from staffline.operators.joins import tasks_for
from staffline.operators.periods import current_while_known
from staffline.plans import history as plans
from staffline.plans.roster import roster_snapshots
from staffline.plans.timeline import employee_timeline
from staffline.session import new_run_dir
from staffline.sources.tables import REQUIRED_TABLES, ROSTER_TABLES, read_table, read_tables

JOB_COLUMNS = ("EMPLID", "EMPL_RCD", "EFFDT", "EFFSEQ", "EMPL_STATUS", "ACTION", "ACTION_REASON", "DEPTID",
               "JOBCODE", "LOCATION", "POSITION_NBR", "FULL_PART_TIME", "REG_TEMP", "EMPL_TYPE", "FLSA_STATUS",
               "COMP_FREQUENCY", "COMPRATE", "ANNUAL_RT", "HOURLY_RT", "STD_HOURS", "GRADE", "SAL_ADMIN_PLAN",
               "SUPERVISOR_ID", "COMPANY", "BUSINESS_UNIT", "LASTUPDDTTM")
DEFAULT_CHANGE_FROM = "2025-12-31"


def job_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All job rows, with each person's in one partition."""
    job = read_table(spark, source_dir, "ps_job")
    return job.repartition(tasks_for(job), "EMPLID")


def current_rows(job: DataFrame, as_of) -> DataFrame:
    """Per job record, the rows with the greatest (EFFDT, EFFSEQ) on or before ``as_of``."""
    return effective_as_of(job, plans.JOB_KEY, dates.as_date(as_of))


def current_job_rows(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The job row in effect at ``as_of`` for every job record (future-dated rows ignored)."""
    return current_rows(job_history(spark, source_dir), as_of).select(*JOB_COLUMNS)


def job_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective-dated job rows as non-overlapping validity intervals per job record."""
    job = job_history(spark, source_dir)
    keyed = job.where(F.col("EMPLID").isNotNull() & F.col("EMPL_RCD").isNotNull()
                      & F.col("EFFDT").isNotNull() & F.col("EFFSEQ").isNotNull())
    return validity_intervals(keyed, plans.JOB_KEY).select(
        "EMPLID", "EMPL_RCD", "valid_from", "valid_to", "EMPL_STATUS", "DEPTID", "JOBCODE", "LOCATION", "ANNUAL_RT")


def roster_changes_between_dates(spark: SparkSession, source_dir: str, d1=DEFAULT_CHANGE_FROM,
                                 d2=DEFAULT_AS_OF) -> DataFrame:
    """How each job record's state differs between ``d1`` and ``d2`` (new, gone, status, transfer, job, pay)."""
    job = job_history(spark, source_dir)
    return plans.record_changes(current_rows(job, d1), current_rows(job, d2))


def department_transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between departments per year of the move, with the people moving."""
    moves = plans.department_moves(job_history(spark, source_dir))
    return (moves.groupBy(F.year("EFFDT").cast("int").alias("year"), "from_deptid", F.col("DEPTID").alias("to_deptid"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("EMPLID").alias("employees")))


def promotion_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions per department and year against the department's active people on 1 January.

    Years run from the first to the last year with job rows.  The rows in
    effect on every 1 January come from one pass over the history (see
    :func:`effective_on_dates`).  Promotion and base counts are stacked and
    summed per (year, department), so a NULL department is a group like any
    other and no join is needed.
    """
    job = job_history(spark, source_dir).dropDuplicates()
    span = job.agg(F.min("EFFDT").alias("lo"), F.max("EFFDT").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "year int, DEPTID string, promotions bigint, base bigint, promotion_rate double")
    starts = [dt.date(y, 1, 1) for y in range(span["lo"].year, span["hi"].year + 1)]
    in_effect = effective_on_dates(job, plans.JOB_KEY, starts, out_col="year_start")
    base = (in_effect.where(F.col("EMPL_STATUS") == "A")
            .groupBy(F.year("year_start").alias("year"), "DEPTID")
            .agg(F.lit(0).cast("bigint").alias("promotions"), F.count_distinct("EMPLID").alias("base")))
    promotions = (job.where(F.col("ACTION") == "PRO")
                  .groupBy(F.year("EFFDT").alias("year"), "DEPTID")
                  .agg(F.count(F.lit(1)).alias("promotions"), F.lit(0).cast("bigint").alias("base")))
    counts = (promotions.unionByName(base).groupBy("year", "DEPTID")
              .agg(F.sum("promotions").alias("promotions"), F.sum("base").alias("base")))
    rate = F.try_divide(F.col("promotions").cast("double") * F.lit(100.0), F.col("base").cast("double"))
    return (counts.where((F.col("promotions") > 0) | (F.col("base") > 0))
            .select(F.col("year").cast("int"), "DEPTID", F.col("promotions").cast("bigint"),
                    F.col("base").cast("bigint"), rate.alias("promotion_rate")))


def hire_cohort_retention(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per hire year: hires and the share retained after one, two and five years."""
    return plans.cohort_retention(read_table(spark, source_dir, "ps_employment"), dates.as_date(as_of))


def _spells(roster: DataFrame, by: list[str]) -> DataFrame:
    return (roster.where(F.col("HIRE_DT").isNotNull())
            .select("EMPLID", *by, "HIRE_DT", "TERMINATION_DT").dropDuplicates())


def monthly_turnover(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, start=DEFAULT_START_MONTH,
                     end=DEFAULT_END_MONTH) -> DataFrame:
    """Monthly opening and closing headcount, hires, terminations and turnover rate.

    Spells are the distinct (EMPLID, HIRE_DT, TERMINATION_DT) of the roster at ``as_of``.
    """
    spells = _spells(load_roster(spark, source_dir, as_of), [])
    return plans.monthly_turnover(spark, spells, start, end)


def turnover_by_department_monthly(spark: SparkSession, source_dir: str, output_path: str, as_of=DEFAULT_AS_OF,
                                   start=DEFAULT_START_MONTH, end=DEFAULT_END_MONTH) -> DataFrame:
    """Monthly turnover per current department, written to ``output_path`` partitioned by month."""
    roster = load_roster(spark, source_dir, as_of).withColumn("department", F.col("DEPT_NAME"))
    result = plans.monthly_turnover(spark, _spells(roster, ["department"]), start, end, by=["department"])
    result.write.mode("overwrite").partitionBy("month").parquet(output_path)
    written = spark.read.parquet(output_path)
    return written.select("department", F.col("month").cast("date").alias("month"), "opening_headcount", "hires",
                          "terminations", "closing_headcount", "turnover_rate")


def monthly_turnover_by_department(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                   start=DEFAULT_START_MONTH, end=DEFAULT_END_MONTH) -> DataFrame:
    """Monthly turnover per current department, stored under a fresh folder of the shared work area."""
    return turnover_by_department_monthly(spark, source_dir, new_run_dir(spark, "turnover_by_department"),
                                          as_of, start, end)


def headcount_trend_monthly(spark: SparkSession, source_dir: str, start=DEFAULT_START_MONTH,
                            end=DEFAULT_END_MONTH) -> DataFrame:
    """Point-in-time active headcount per department at each month end (one pass for all months)."""
    months = plans.month_range(start, end)
    sources = read_tables(spark, source_dir, ROSTER_TABLES)
    snaps = roster_snapshots(sources, [plans.month_end(m) for m in months])
    return (snaps.groupBy(F.trunc("SNAPSHOT_DATE", "MM").alias("month"), F.col("DEPT_NAME").alias("department"))
            .agg(F.expr("count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A')").alias("headcount")))


def write_monthly_snapshots(spark: SparkSession, source_dir: str, output_path: str, start=DEFAULT_START_MONTH,
                            end=DEFAULT_END_MONTH, months_per_write: int = 6) -> DataFrame:
    """Write the point-in-time roster at every month end, one partition per month.

    Months already present under ``output_path`` are skipped, so a restarted
    run resumes at the first month not yet written; each write replaces only
    the months it computes (dynamic partition overwrite).  Up to
    ``months_per_write`` months share one pass over the extracts.
    """
    months = plans.month_range(start, end)
    done = _written_months(spark, output_path)
    todo = [m for m in months if m not in done]
    sources = read_tables(spark, source_dir, ROSTER_TABLES)
    for i in range(0, len(todo), months_per_write):
        chunk = todo[i:i + months_per_write]
        snaps = roster_snapshots(sources, [plans.month_end(m) for m in chunk])
        out = snaps.withColumn("SNAPSHOT_MONTH", F.trunc("SNAPSHOT_DATE", "MM")).drop("SNAPSHOT_DATE")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("SNAPSHOT_MONTH").parquet(output_path))
    spine = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in months])).alias("SNAPSHOT_MONTH"))
    if not _written_months(spark, output_path):
        counts = spine.select("SNAPSHOT_MONTH", F.lit(0).cast("bigint").alias("row_count"),
                              F.lit(0).cast("bigint").alias("active_rows"))
        return counts
    written = spark.read.parquet(output_path).withColumn("SNAPSHOT_MONTH", F.col("SNAPSHOT_MONTH").cast("date"))
    counts = (written.where(F.col("SNAPSHOT_MONTH").isin(*months)).groupBy("SNAPSHOT_MONTH")
              .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("EMPL_STATUS") == "A").alias("active_rows")))
    joined = spine.join(counts, "SNAPSHOT_MONTH", "left")
    return joined.select("SNAPSHOT_MONTH", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                         F.coalesce("active_rows", F.lit(0)).cast("bigint").alias("active_rows"))


def _written_months(spark: SparkSession, output_path: str) -> set[dt.date]:
    """Months whose partition folder exists under ``output_path``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    months = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("SNAPSHOT_MONTH="):
            months.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return months


def monthly_roster_snapshots(spark: SparkSession, source_dir: str, start=DEFAULT_START_MONTH,
                             end=DEFAULT_END_MONTH, output_path: str | None = None) -> DataFrame:
    """Month-end roster snapshots, written to ``output_path``, where a second run resumes, or else a fresh folder."""
    return write_monthly_snapshots(spark, source_dir, output_path or new_run_dir(spark, "roster_snapshots"), start, end)


def employee_history_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job record's roster values as unbroken periods, from its first date on, future-dated rows included."""
    return employee_timeline(read_tables(spark, source_dir, REQUIRED_TABLES))


def restated_headcount(job: DataFrame, start=DEFAULT_START_MONTH, end=DEFAULT_END_MONTH) -> DataFrame:
    """Month-end headcount per department as known on the day, and as the records have it now.

    Each row of the history gets one period in which it is the current one, once by its date alone and once by
    the day it was entered, if that is later.  So the work doesn't grow with the months times the history.
    """
    ends = F.array(*[F.lit(plans.month_end(m)) for m in plans.month_range(start, end)])

    def counted(known, side):
        periods = current_while_known(job, plans.JOB_KEY, known).where(F.col("EMPL_STATUS") == "A")
        covered = F.filter(ends, lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d <= F.col("valid_to"))))
        return periods.select("EMPLID", F.col("DEPTID").alias("department_id"), F.explode(covered).alias("month_end"), F.lit(side).alias("side"))

    people = counted(F.to_date("LASTUPDDTTM"), "reported").union(counted(F.col("EFFDT"), "restated"))
    sides = people.groupBy("month_end", "department_id", "EMPLID").agg(
        F.bool_or(F.col("side") == "reported").alias("reported"), F.bool_or(F.col("side") == "restated").alias("restated"))
    return sides.groupBy(F.trunc("month_end", "MM").alias("month"), "department_id").agg(
        F.count_if("reported").alias("reported_headcount"), F.count_if("restated").alias("restated_headcount"),
        F.count_if(F.expr("restated AND NOT reported")).alias("late_additions"),
        F.count_if(F.expr("reported AND NOT restated")).alias("late_removals"))


def headcount_restatement(spark: SparkSession, source_dir: str, start=DEFAULT_START_MONTH, end=DEFAULT_END_MONTH) -> DataFrame:
    """How late entries changed each month-end headcount after it was first reported."""
    return restated_headcount(job_history(spark, source_dir), start, end)
