"""The curated datasets as SQL text, for catalog views that hold no data.

The text uses the same expressions as the DataFrame builders of :mod:`staffline.plans.roster` and
:mod:`staffline.plans.curated`.  ``tables`` maps logical table names to what stands for them after FROM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from staffline.functions.dates import date_sql
from staffline.functions.rules import DEFAULT_RULES, Rules
from staffline.plans.curated import ROSTER_CONTEXT, benefits_projection, leave_projection, training_projection
from staffline.plans.roster import JOB_COLUMNS, roster_projection

# How each table joins the roster's job rows: its columns, condition, join keys and kind of join.
ROSTER_JOINS = {
    "ps_person": ("EMPLID, BIRTHDATE", "true", "EMPLID", "JOIN"),
    "ps_names": ("EMPLID, FIRST_NAME, LAST_NAME, NAME AS FULL_NAME", "NAME_TYPE = 'PRI'", "EMPLID", "JOIN"),
    "ps_pers_data_effdt": ("EMPLID, SEX, MAR_STATUS", "true", "EMPLID", "JOIN"),
    "ps_employment": ("EMPLID, EMPL_RCD, HIRE_DT, REHIRE_DT, TERMINATION_DT, CMPNY_SENIORITY_DT", "true", "EMPLID, EMPL_RCD", "JOIN"),
    "ps_divers_ethnic": ("EMPLID, ETHNIC_GRP_CD", "PRIMARY_INDICATOR = 'Y'", "EMPLID", "LEFT JOIN"),
    "ps_email_addresses": ("EMPLID, EMAIL_ADDR", "E_ADDR_TYPE = 'BUSN'", "EMPLID", "LEFT JOIN"),
    "ps_dept_tbl": ("DEPTID, DESCR AS DEPT_NAME", "EFF_STATUS = 'A'", "DEPTID", "LEFT JOIN"),
    "ps_location_tbl": ("LOCATION, DESCR AS LOCATION_NAME, CITY, STATE, COUNTRY", "EFF_STATUS != 'I'", "LOCATION", "LEFT JOIN"),
    "ps_jobcode_tbl": ("JOBCODE, DESCR AS JOB_TITLE, JOB_FAMILY", "EFF_STATUS = 'A'", "JOBCODE", "LEFT JOIN"),
}

# The table that each further dataset adds to the roster.
DATASET_TABLES = {"benefits_summary": "ps_health_benefit", "leave_balances": "ps_leave_accrual", "training_compliance": "ps_training"}


# These tables grow with the workforce.  Spark would broadcast them while they look small, which takes much of the driver's memory.
PEOPLE_TABLES = tuple(name for name, (_, _, keys, _) in ROSTER_JOINS.items() if keys.startswith("EMPLID"))


def roster_sql(tables: Mapping[str, str], as_of: str | dt.date | None = None, rules: Rules = DEFAULT_RULES) -> str:
    """The roster; ``as_of=None`` measures age and tenure on the day of each query."""
    measured, projection = roster_projection(date_sql(as_of), rules, False, "ps_divers_ethnic" in tables, "ps_email_addresses" in tables)
    joins = "\n".join(f"{how} (SELECT {columns} FROM {tables[name]} WHERE {where}) AS {name} USING ({keys})"
                      for name, (columns, where, keys, how) in ROSTER_JOINS.items() if name in tables)
    people = ", ".join(name for name in PEOPLE_TABLES if name in tables)
    job = f"(SELECT {', '.join(JOB_COLUMNS)} FROM {tables['ps_job']} WHERE EFFSEQ = 0) AS ps_job"
    return f"SELECT {', '.join(projection)} FROM (\nSELECT /*+ MERGE({people}) */ *, {', '.join(measured)} FROM {job}\n{joins})"


def dataset_sql(name: str, table: str, roster: str, rules: Rules = DEFAULT_RULES) -> str:
    """Benefits, leave or training records of ``table`` joined to ``roster``."""
    people, where, projection = {
        "benefits_summary": ("", "COVERAGE_ELECT = 'E'", benefits_projection(rules)),
        "leave_balances": (", TENURE_YEARS", "true", leave_projection()),
        "training_compliance": (", CLINICAL_FLAG", "true", training_projection()),
    }[name]
    active = "EMPL_STATUS = 'A'" if name == "leave_balances" else "true"
    return (f"SELECT /*+ MERGE(people) */ {', '.join(projection)} FROM (SELECT * FROM {table} WHERE {where}) AS records\n"
            f"JOIN (SELECT {', '.join(ROSTER_CONTEXT)}{people} FROM {roster} WHERE {active}) AS people USING (EMPLID)")
