"""Small hand-built HR extracts for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

SCHEMAS = {
    "ps_job": "EMPLID string, EMPL_RCD int, EFFDT date, EFFSEQ int, EMPL_STATUS string, ACTION string, "
              "ACTION_REASON string, DEPTID string, JOBCODE string, LOCATION string, POSITION_NBR string, "
              "FULL_PART_TIME string, REG_TEMP string, EMPL_TYPE string, FLSA_STATUS string, COMP_FREQUENCY string, "
              "COMPRATE decimal(18,6), ANNUAL_RT decimal(18,3), HOURLY_RT decimal(18,6), STD_HOURS decimal(6,2), "
              "GRADE string, SAL_ADMIN_PLAN string, SUPERVISOR_ID string, COMPANY string, BUSINESS_UNIT string, "
              "LASTUPDDTTM timestamp",
    "ps_person": "EMPLID string, BIRTHDATE date",
    "ps_names": "EMPLID string, NAME_TYPE string, EFFDT date, NAME string, FIRST_NAME string, LAST_NAME string",
    "ps_pers_data_effdt": "EMPLID string, EFFDT date, SEX string, MAR_STATUS string",
    "ps_employment": "EMPLID string, EMPL_RCD int, HIRE_DT date, REHIRE_DT date, TERMINATION_DT date, "
                     "CMPNY_SENIORITY_DT date",
    "ps_divers_ethnic": "EMPLID string, ETHNIC_GRP_CD string, PRIMARY_INDICATOR string",
    "ps_dept_tbl": "SETID string, DEPTID string, EFFDT date, EFF_STATUS string, DESCR string",
    "ps_location_tbl": "SETID string, LOCATION string, EFFDT date, EFF_STATUS string, DESCR string, CITY string, "
                       "STATE string, COUNTRY string",
    "ps_jobcode_tbl": "SETID string, JOBCODE string, EFFDT date, EFF_STATUS string, DESCR string, JOB_FAMILY string",
    "ps_health_benefit": "EMPLID string, EMPL_RCD int, COBRA_EVENT_ID int, PLAN_TYPE string, BENEFIT_NBR int, "
                         "EFFDT date, COVERAGE_BEGIN_DT date, COVERAGE_ELECT string, BENEFIT_PLAN string, "
                         "COVRG_CD string, DED_CUR decimal(18,2)",
    "ps_leave_accrual": "EMPLID string, PLAN_TYPE string, BENEFIT_PLAN string, ACCRUAL_PROC_DT date, "
                        "HRS_CARRIED_OVER decimal(9,2), HRS_EARNED_YTD decimal(9,2), HRS_TAKEN_YTD decimal(9,2), "
                        "HRS_ADJUSTED_YTD decimal(9,2)",
    "ps_training": "EMPLID string, COURSE_START_DT date, COURSE string, SESSION_NBR string, COURSE_TITLE string, "
                   "ATTENDANCE string, TRAINING_REASON string, COURSE_END_DT date, COURSE_GRADE string, "
                   "TRAINING_TYPE string, PREREQ_MET string, LASTUPDDTTM timestamp",
}

D = dt.date.fromisoformat


def _columns(table: str) -> list[str]:
    return re.findall(r"(\w+)\s+(?:decimal\(\d+,\d+\)|\w+)", SCHEMAS[table])


class Extracts:
    """Rows per table, with one-call helpers for a typical person."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {t: [] for t in SCHEMAS}
        self.add("ps_dept_tbl", SETID="SHR01", DEPTID="100", EFFDT=D("1980-01-01"), EFF_STATUS="A", DESCR="Nursing")
        self.add("ps_location_tbl", SETID="SHR01", LOCATION="L1", EFFDT=D("1980-01-01"), EFF_STATUS="A",
                 DESCR="Main", CITY="Springfield", STATE="IL", COUNTRY="USA")
        self.add("ps_jobcode_tbl", SETID="SHR01", JOBCODE="J1", EFFDT=D("1980-01-01"), EFF_STATUS="A",
                 DESCR="Nurse", JOB_FAMILY="NRS")

    def add(self, table: str, **values) -> None:
        unknown = set(values) - set(_columns(table))
        assert not unknown, unknown
        self.rows[table].append(values)

    def person(self, emplid: str, birth="1980-06-15", sex="F", hire="2010-01-01", term=None, status="A",
               fpt="F", salary="60000", rcd=0, effdt=None, effseq=0, deptid="100", jobcode="J1", location="L1",
               name_type="PRI", with_person=True, supervisor=" ", action="HIR", lastupd="2020-01-01 00:00:00"):
        job = dict(EMPLID=emplid, EMPL_RCD=rcd, EFFDT=D(effdt or hire or "2010-01-01"), EFFSEQ=effseq,
                   EMPL_STATUS=status, ACTION=action, ACTION_REASON="R0", DEPTID=deptid, JOBCODE=jobcode,
                   LOCATION=location, FULL_PART_TIME=fpt, REG_TEMP="R", EMPL_TYPE="S", FLSA_STATUS="E",
                   COMP_FREQUENCY="A", ANNUAL_RT=Decimal(salary) if salary is not None else None, GRADE="01",
                   SUPERVISOR_ID=supervisor, COMPANY="C01",
                   LASTUPDDTTM=dt.datetime.fromisoformat(lastupd))
        self.add("ps_job", **job)
        self.add("ps_employment", EMPLID=emplid, EMPL_RCD=rcd, HIRE_DT=D(hire) if hire else None,
                 TERMINATION_DT=D(term) if term else None)
        if with_person:
            self.add("ps_person", EMPLID=emplid, BIRTHDATE=D(birth) if birth else None)
            self.add("ps_names", EMPLID=emplid, NAME_TYPE=name_type, EFFDT=D("2000-01-01"), NAME=f"Doe,{emplid}",
                     FIRST_NAME=emplid, LAST_NAME="Doe")
            self.add("ps_pers_data_effdt", EMPLID=emplid, EFFDT=D("2000-01-01"), SEX=sex, MAR_STATUS="S")
            self.add("ps_divers_ethnic", EMPLID=emplid, ETHNIC_GRP_CD="1", PRIMARY_INDICATOR="Y")

    def frames(self, spark, drop=()) -> dict:
        out = {}
        for table, rows in self.rows.items():
            if table in drop:
                continue
            cols = _columns(table)
            out[table] = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])
        return out
