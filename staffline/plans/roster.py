"""The employee roster: job rows with person, employment and organisation attributes.

Two history modes:

* ``"plain"`` keeps every job row with sequence 0, and joins names,
  personal data and lookups without looking at their dates.  Every match
  multiplies rows (a second primary name, two primary ethnicity rows or two
  active rows of one department all fan out), exactly like the plain joins.
* ``"as_of"`` first keeps, per key of every dated table, the rows in effect
  at ``as_of`` (see :func:`staffline.operators.effective.effective_as_of`),
  which is the point-in-time roster for real effective-dated history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import dates, labels
from staffline.functions.rules import DEFAULT_RULES, Rules
from staffline.operators.effective import effective_as_of, effective_on_dates
from staffline.operators.joins import LOOKUP_BROADCAST_MAX_ROWS, broadcast_bounded_sides, never_broadcast, tasks_for

ROSTER_COLUMNS = (
    "EMPLID", "FIRST_NAME", "LAST_NAME", "FULL_NAME", "GENDER", "GENDER_DESC", "MAR_STATUS",
    "MAR_STATUS_DESC", "BIRTHDATE", "AGE", "AGE_BAND", "ETHNIC_GRP_CD", "ETHNICITY_DESC", "HIRE_DT",
    "REHIRE_DT", "TERMINATION_DT", "CMPNY_SENIORITY_DT", "TENURE_YEARS", "TENURE_BAND", "EMPL_STATUS",
    "EMPL_STATUS_DESC", "FULL_PART_TIME", "FULL_PART_TIME_DESC", "REG_TEMP", "EMPL_TYPE",
    "EMPL_TYPE_DESC", "DEPTID", "DEPT_NAME", "JOBCODE", "JOB_TITLE", "JOB_FAMILY", "LOCATION",
    "LOCATION_NAME", "CITY", "STATE", "COUNTRY", "FLSA_STATUS", "FLSA_DESC", "COMP_FREQUENCY",
    "COMPRATE", "ANNUAL_RT", "HOURLY_RT", "STD_HOURS", "GRADE", "SAL_ADMIN_PLAN", "SUPERVISOR_ID",
    "COMPANY", "BUSINESS_UNIT", "POSITION_NBR", "LAST_ACTION", "LAST_ACTION_REASON", "EMAIL_ADDR",
    "CLINICAL_FLAG", "SERVICE_LINE",
)

JOB_COLUMNS = (
    "EMPLID", "EMPL_RCD", "EMPL_STATUS", "FULL_PART_TIME", "REG_TEMP", "EMPL_TYPE", "DEPTID",
    "JOBCODE", "LOCATION", "FLSA_STATUS", "COMP_FREQUENCY", "COMPRATE", "ANNUAL_RT", "HOURLY_RT",
    "STD_HOURS", "GRADE", "SAL_ADMIN_PLAN", "SUPERVISOR_ID", "COMPANY", "BUSINESS_UNIT",
    "POSITION_NBR", "ACTION", "ACTION_REASON",
)

HISTORY_MODES = ("plain", "as_of")

# Keys of the dated tables for point-in-time selection.
AS_OF_KEYS = {
    "ps_job": ("EMPLID", "EMPL_RCD"),
    "ps_names": ("EMPLID", "NAME_TYPE"),
    "ps_pers_data_effdt": ("EMPLID",),
    "ps_dept_tbl": ("DEPTID",),
    "ps_location_tbl": ("LOCATION",),
    "ps_jobcode_tbl": ("JOBCODE",),
}


SNAPSHOT = "__asof"


def _dated(sources: Mapping[str, DataFrame], name: str, history: str, as_of, snapshot_dates=None) -> DataFrame:
    df = sources[name]
    if snapshot_dates is not None:
        return effective_on_dates(df, AS_OF_KEYS[name], snapshot_dates, out_col=SNAPSHOT)
    if history == "as_of":
        return effective_as_of(df, AS_OF_KEYS[name], as_of)
    return df


def job_rows(sources: Mapping[str, DataFrame], as_of=None, history: str = "plain",
             primary_job_only: bool = False) -> DataFrame:
    """The job rows a roster is built from."""
    as_of_col = dates.as_date(as_of)
    if history == "as_of":
        job = _dated(sources, "ps_job", history, as_of_col)
    else:
        job = sources["ps_job"].where(F.col("EFFSEQ") == 0)
    if primary_job_only:
        job = job.where(F.col("EMPL_RCD") == 0)
    return job.select(*JOB_COLUMNS)


def employee_roster(sources: Mapping[str, DataFrame], as_of: str | dt.date | None = None,
                    rules: Rules = DEFAULT_RULES, history: str = "plain",
                    primary_job_only: bool = False) -> DataFrame:
    """The 54-column labelled roster.

    ``sources`` maps logical table names to DataFrames.  The eight required
    tables must be present; without ``ps_divers_ethnic`` the ethnicity code is
    NULL and its label 'Not Available', and without ``ps_email_addresses`` the
    address is NULL.  ``as_of`` (default: today) measures age and tenure.
    ``primary_job_only`` keeps only job record 0 (a person's primary job).
    """
    return _build_roster(sources, as_of, rules, history, primary_job_only, None)


def roster_snapshots(sources: Mapping[str, DataFrame], snapshot_dates, rules: Rules = DEFAULT_RULES,
                     primary_job_only: bool = False) -> DataFrame:
    """Point-in-time rosters at several dates in one pass, plus ``SNAPSHOT_DATE``.

    Equal, date by date, to ``employee_roster(..., as_of=d, history="as_of")``,
    but every dated table is tagged with the dates each of its rows is in
    effect for and the joins also match on that date, so one scan serves all
    dates instead of one scan per date.
    """
    dates_ = [dt.date.fromisoformat(str(d)) for d in snapshot_dates]
    return _build_roster(sources, None, rules, "as_of", primary_job_only, dates_)


def _build_roster(sources, as_of, rules, history, primary_job_only, snapshot_dates) -> DataFrame:
    if history not in HISTORY_MODES:
        raise ValueError(f"history must be one of {HISTORY_MODES}")
    # One partitioning of the people serves the choice of their rows and all joins on them.
    tasks = tasks_for(sources["ps_job"])
    sources = {name: table.repartition(tasks, "EMPLID") if "EMPLID" in table.columns else table for name, table in sources.items()}
    snap = snapshot_dates is not None
    as_of_col = F.col(SNAPSHOT) if snap else dates.as_date(as_of)
    # In snapshot mode every dated table carries the snapshot date, and joins
    # between dated tables also match on it.
    extra = [SNAPSHOT] if snap else []
    if snap:
        job = _dated(sources, "ps_job", history, None, snapshot_dates)
        if primary_job_only:
            job = job.where(F.col("EMPL_RCD") == 0)
        job = job.select(*JOB_COLUMNS, SNAPSHOT)
    else:
        job = job_rows(sources, as_of, history, primary_job_only)

    def dated(name):
        return _dated(sources, name, history, as_of_col, snapshot_dates)

    employment = sources["ps_employment"].select(
        "EMPLID", "EMPL_RCD", "HIRE_DT", "REHIRE_DT", "TERMINATION_DT", "CMPNY_SENIORITY_DT")
    person = sources["ps_person"].select("EMPLID", "BIRTHDATE")
    names = (dated("ps_names")
             .where(F.col("NAME_TYPE") == "PRI")
             .select("EMPLID", *extra, "FIRST_NAME", "LAST_NAME", F.col("NAME").alias("FULL_NAME")))
    personal = dated("ps_pers_data_effdt").select("EMPLID", *extra, "SEX", "MAR_STATUS")

    person_joins = [(person, ["EMPLID"], "inner"), (names, ["EMPLID", *extra], "inner"),
                    (personal, ["EMPLID", *extra], "inner"), (employment, ["EMPLID", "EMPL_RCD"], "inner")]
    has_ethnicity = "ps_divers_ethnic" in sources
    if has_ethnicity:
        ethnicity = (sources["ps_divers_ethnic"].where(F.col("PRIMARY_INDICATOR") == "Y")
                     .select("EMPLID", "ETHNIC_GRP_CD"))
        person_joins.append((ethnicity, ["EMPLID"], "left"))
    has_email = "ps_email_addresses" in sources
    if has_email:
        email = (sources["ps_email_addresses"].where(F.col("E_ADDR_TYPE") == "BUSN")
                 .select("EMPLID", "EMAIL_ADDR"))
        person_joins.append((email, ["EMPLID"], "left"))
    roster = job
    for table, keys, how in person_joins:
        roster = roster.join(never_broadcast(table), keys, how)

    # Fixed-size organisation lookups: broadcast after a row-count check.
    dept_raw = sources["ps_dept_tbl"]
    dept = (dated("ps_dept_tbl").where(F.col("EFF_STATUS") == "A")
            .select("DEPTID", *extra, F.col("DESCR").alias("DEPT_NAME")))
    loc_raw = sources["ps_location_tbl"]
    loc = (dated("ps_location_tbl").where(F.col("EFF_STATUS") != "I")
           .select("LOCATION", *extra, F.col("DESCR").alias("LOCATION_NAME"), "CITY", "STATE", "COUNTRY"))
    jc_raw = sources["ps_jobcode_tbl"]
    jobcode = (dated("ps_jobcode_tbl").where(F.col("EFF_STATUS") == "A")
               .select("JOBCODE", *extra, F.col("DESCR").alias("JOB_TITLE"), "JOB_FAMILY"))
    # With snapshots a lookup has at most one copy per date, so the bound
    # scales with the (parameter-sized) number of dates.
    copies = len(snapshot_dates) if snap else 1
    limit = max(1, LOOKUP_BROADCAST_MAX_ROWS // copies)
    small = broadcast_bounded_sides({"dept": (dept, dept_raw), "loc": (loc, loc_raw), "jobcode": (jobcode, jc_raw)},
                                    limit)
    roster = (roster
              .join(small["dept"], ["DEPTID", *extra], "left")
              .join(small["loc"], ["LOCATION", *extra], "left")
              .join(small["jobcode"], ["JOBCODE", *extra], "left"))

    # The derived columns, as one SQL projection (a single plan node).
    as_of_sql = f"`{SNAPSHOT}`" if snap else dates.date_sql(as_of)
    measured, projection = roster_projection(as_of_sql, rules, history == "as_of" or snap, has_ethnicity, has_email)
    if snap:
        projection.append(f"`{SNAPSHOT}` AS SNAPSHOT_DATE")
    return roster.selectExpr("*", *measured).selectExpr(*projection)


def roster_projection(as_of_sql: str, rules: Rules, dated: bool, has_ethnicity: bool, has_email: bool) -> tuple[list[str], list[str]]:
    """SQL for the roster's columns over its joined tables: first the measured times, then all 54 columns.

    With ``dated``, a termination after the reference date hasn't happened yet.
    """
    termination = f"CASE WHEN TERMINATION_DT <= {as_of_sql} THEN TERMINATION_DT END" if dated else "TERMINATION_DT"
    measured = [
        f"{dates.age_sql('BIRTHDATE', as_of_sql)} AS __age",
        f"{dates.service_days_sql('HIRE_DT', termination, as_of_sql)} AS __service_days",
    ]
    if has_ethnicity:
        ethnic_code = "ETHNIC_GRP_CD"
        ethnic_desc = labels.decode_sql("ETHNIC_GRP_CD", labels.ETHNICITY_LABELS, labels.ETHNICITY_FALLBACK)
    else:
        ethnic_code = "CAST(NULL AS STRING)"
        ethnic_desc = labels.sql_string(labels.ETHNICITY_ABSENT)
    email = "EMAIL_ADDR" if has_email else "CAST(NULL AS STRING)"
    derived = {
        "GENDER": "SEX",
        "GENDER_DESC": labels.decode_sql("SEX", labels.GENDER_LABELS),
        "MAR_STATUS_DESC": labels.decode_sql("MAR_STATUS", labels.MARITAL_STATUS_LABELS),
        "AGE": "__age",
        "AGE_BAND": dates.age_band_sql("__age"),
        "ETHNIC_GRP_CD": ethnic_code,
        "ETHNICITY_DESC": ethnic_desc,
        "TENURE_YEARS": dates.tenure_years_sql("__service_days"),
        "TENURE_BAND": dates.tenure_band_sql("__service_days"),
        "EMPL_STATUS_DESC": labels.decode_sql("EMPL_STATUS", labels.EMPLOYEE_STATUS_LABELS),
        "FULL_PART_TIME_DESC": labels.decode_sql("FULL_PART_TIME", labels.FULL_PART_TIME_LABELS,
                                                 labels.FULL_PART_TIME_FALLBACK),
        "EMPL_TYPE_DESC": labels.decode_sql("EMPL_TYPE", labels.EMPLOYEE_TYPE_LABELS),
        "FLSA_DESC": labels.decode_sql("FLSA_STATUS", labels.FLSA_LABELS),
        "LAST_ACTION": "ACTION",
        "LAST_ACTION_REASON": "ACTION_REASON",
        "EMAIL_ADDR": email,
        "CLINICAL_FLAG": rules.clinical_flag_sql("JOB_FAMILY"),
        "SERVICE_LINE": rules.service_line_sql("DEPTID"),
    }
    return measured, [f"{derived[name]} AS {name}" if name in derived else name for name in ROSTER_COLUMNS]
