"""Extract hygiene jobs: loading text exports, rule counts, quarantine,
de-duplication, orphan codes and possible duplicate people."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators.joins import broadcast_if_bounded
from staffline.operators.profile import profile_values
from staffline.operators.quality import quarantine_reason, rule_counts
from staffline.session import new_run_dir
from staffline.sources.tables import HR_TABLES, read_table, read_tables
from staffline.sources.text import load_tables

# The key of each extract for the row rules.
TABLE_KEYS = {
    "ps_job": ("EMPLID", "EMPL_RCD", "EFFDT", "EFFSEQ"),
    "ps_employment": ("EMPLID", "EMPL_RCD"),
    "ps_person": ("EMPLID",),
    "ps_names": ("EMPLID", "NAME_TYPE", "EFFDT"),
    "ps_pers_data_effdt": ("EMPLID", "EFFDT"),
    "ps_divers_ethnic": ("EMPLID", "ETHNIC_GRP_CD", "PRIMARY_INDICATOR"),
    "ps_dept_tbl": ("SETID", "DEPTID", "EFFDT"),
    "ps_location_tbl": ("SETID", "LOCATION", "EFFDT"),
    "ps_jobcode_tbl": ("SETID", "JOBCODE", "EFFDT"),
    "ps_health_benefit": ("EMPLID", "EMPL_RCD", "COBRA_EVENT_ID", "PLAN_TYPE", "BENEFIT_NBR", "EFFDT"),
    "ps_leave_accrual": ("EMPLID", "PLAN_TYPE", "ACCRUAL_PROC_DT"),
    "ps_training": ("EMPLID", "COURSE", "COURSE_START_DT", "SESSION_NBR"),
}

# Job-row codes checked against the lookup that defines them.
LOOKUP_CODES = (
    ("DEPTID", "ps_dept_tbl"),
    ("JOBCODE", "ps_jobcode_tbl"),
    ("LOCATION", "ps_location_tbl"),
)


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and rule, the rows breaking it (zero counts included)."""
    parts = [rule_counts(df, name, TABLE_KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def write_validation_report(spark: SparkSession, source_dir: str, output_path: str) -> DataFrame:
    """Count rule breaks in every extract and write the report table to ``output_path``."""
    report = validation_report(read_tables(spark, source_dir, HR_TABLES, required=HR_TABLES))
    report.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def validate_hr_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts for the twelve extracts, written under a fresh folder of the shared work area."""
    return write_validation_report(spark, source_dir, new_run_dir(spark, "validation_report"))


def split_job_rows(spark: SparkSession, job: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean job rows (each distinct row once) and quarantined rows with their reason.

    Returns the quarantined rows, repeats kept, as written.
    """
    marked = job.withColumn("QUARANTINE_REASON", quarantine_reason())
    marked.where(F.col("QUARANTINE_REASON").isNull()).drop("QUARANTINE_REASON").dropDuplicates() \
        .write.mode("overwrite").parquet(clean_path)
    marked.where(F.col("QUARANTINE_REASON").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def quarantine_job_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined job rows (null key, unknown status, missing department) with the reason."""
    run = new_run_dir(spark, "job_quarantine")
    return split_job_rows(spark, read_table(spark, source_dir, "ps_job"), f"{run}/clean", f"{run}/quarantine")


def deduplicate_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write every table with each distinct row once; report rows before and after."""
    parts = []
    for name, df in tables.items():
        path = f"{output_dir}/{name}"
        df.dropDuplicates().write.mode("overwrite").parquet(path)
        rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"), F.lit(None).cast("bigint").alias("rows_out"))
        rows_out = spark.read.parquet(path).agg(F.lit(None).cast("bigint").alias("rows_in"),
                                                F.count(F.lit(1)).alias("rows_out"))
        parts.append(rows_in.unionByName(rows_out).agg(F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"))
                     .select(F.lit(name).alias("table_name"), "rows_in", "rows_out"))
    return reduce(DataFrame.unionByName, parts)


def deduplicate_extracts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """De-duplicated copies of the twelve extracts, replacing those in ``output_dir``, or else in a fresh folder."""
    tables = read_tables(spark, source_dir, HR_TABLES, required=HR_TABLES)
    return deduplicate_tables(spark, tables, output_dir or new_run_dir(spark, "deduplicated"))


def orphan_codes(job: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Codes used on job rows that no lookup row defines, with job rows and people carrying them."""
    parts = []
    for column, table in LOOKUP_CODES:
        raw = lookups[table]
        known = raw.select(F.col(column).alias("code")).dropDuplicates()
        used = job.where(F.col(column).isNotNull()).select(F.col(column).alias("code"), "EMPLID")
        orphan = used.join(broadcast_if_bounded(known, counted=raw), "code", "left_anti")
        parts.append(orphan.groupBy("code").agg(F.count(F.lit(1)).alias("job_rows"),
                                                F.count_distinct("EMPLID").alias("employees"))
                     .select(F.lit(column).alias("code_type"), "code", "job_rows", "employees"))
    return reduce(DataFrame.unionByName, parts)


def orphan_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department, job and location codes on job rows that no lookup row defines."""
    lookups = {t: read_table(spark, source_dir, t) for _, t in LOOKUP_CODES}
    return orphan_codes(read_table(spark, source_dir, "ps_job"), lookups)


def normalise_name(column: str):
    """Trim, collapse inner white space to one space, lower-case (accents kept)."""
    return F.lower(F.trim(F.regexp_replace(F.col(column), r"(?U)\s+", " ")))


def duplicate_people(names: DataFrame, person: DataFrame) -> DataFrame:
    """Pairs of different EMPLIDs sharing a normalised primary name and a birth date.

    The self-join is an equi-join on (first, last, birth date), so only people
    who already match are paired.
    """
    primary = (names.where(F.col("NAME_TYPE") == "PRI")
               .select("EMPLID", normalise_name("FIRST_NAME").alias("f"), normalise_name("LAST_NAME").alias("l")))
    born = person.where(F.col("BIRTHDATE").isNotNull()).select("EMPLID", "BIRTHDATE")
    cand = primary.join(born, "EMPLID").where(F.col("f").isNotNull() & F.col("l").isNotNull()).dropDuplicates()
    a = cand.select(F.col("EMPLID").alias("EMPLID_A"), "f", "l", "BIRTHDATE")
    b = cand.select(F.col("EMPLID").alias("EMPLID_B"), "f", "l", "BIRTHDATE")
    pairs = a.join(b, ["f", "l", "BIRTHDATE"]).where(F.col("EMPLID_A") < F.col("EMPLID_B"))
    best = pairs.groupBy("EMPLID_A", "EMPLID_B", "BIRTHDATE").agg(F.min(F.struct("l", "f")).alias("n"))
    return best.select("EMPLID_A", "EMPLID_B", F.col("n.f").alias("FIRST_NAME_NORM"),
                       F.col("n.l").alias("LAST_NAME_NORM"), "BIRTHDATE")


def possible_duplicate_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee ids that may be the same person (same normalised name and birth date)."""
    return duplicate_people(read_table(spark, source_dir, "ps_names"), read_table(spark, source_dir, "ps_person"))


def load_text_extracts(spark: SparkSession, landing: str, schemas: Mapping[str, T.StructType], target: str) -> DataFrame:
    """Load the new text files of each table's folder below ``landing`` into typed tables below ``target``.

    Returns a profile of all that is loaded by now: rows, NULLs, blanks and different values per table and column.
    """
    tables = load_tables(spark, landing, schemas, target)
    profiles = [profile_values(df, {c: F.col(f"`{c}`") for c in df.columns}).withColumnRenamed("field", "column_name").select(
        F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
