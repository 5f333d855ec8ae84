"""The roster question answered for every date at once, as periods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.effective import validity_intervals
from staffline.operators.joins import broadcast_bounded_sides
from staffline.operators.periods import PERIOD, covering_periods, joined_up, overlay
from staffline.plans.roster import AS_OF_KEYS

TIMELINE_COLUMNS = (
    "EMPLID", "EMPL_RCD", "valid_from", "valid_to", "FULL_NAME", "GENDER", "EMPL_STATUS", "DEPTID", "DEPT_NAME", "JOBCODE",
    "JOB_TITLE", "JOB_FAMILY", "LOCATION", "STATE", "GRADE", "SUPERVISOR_ID", "ANNUAL_RT",
)


def employee_timeline(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per job record and longest period in which nothing shown about it changes.

    The rows valid on a date are the distinct rows of the point-in-time roster of that date, reduced to these columns.
    All joins on people share one partitioning by EMPLID; the organisation lookups are broadcast after a count.
    """
    def periods(name, *columns, where=None):
        rows = sources[name] if where is None else sources[name].where(where)
        return validity_intervals(rows, AS_OF_KEYS[name]).select(*columns, *PERIOD)

    job = periods("ps_job", "EMPLID", "EMPL_RCD", "EMPL_STATUS", "DEPTID", "JOBCODE", "LOCATION", "GRADE", "SUPERVISOR_ID", "ANNUAL_RT")
    known = job.join(sources["ps_person"].select("EMPLID"), "EMPLID", "left_semi").join(
        sources["ps_employment"].select("EMPLID", "EMPL_RCD"), ["EMPLID", "EMPL_RCD"], "left_semi")
    rows = overlay(known, periods("ps_names", "EMPLID", F.col("NAME").alias("FULL_NAME"), where=F.col("NAME_TYPE") == "PRI"), ["EMPLID"])
    rows = overlay(rows, periods("ps_pers_data_effdt", "EMPLID", F.col("SEX").alias("GENDER")), ["EMPLID"])

    active = F.col("EFF_STATUS") == "A"
    lookups = {
        "ps_dept_tbl": (active, {"DESCR": "DEPT_NAME"}),
        "ps_location_tbl": (F.col("EFF_STATUS") != "I", {"STATE": "STATE"}),
        "ps_jobcode_tbl": (active, {"DESCR": "JOB_TITLE", "JOB_FAMILY": "JOB_FAMILY"}),
    }
    small = broadcast_bounded_sides({
        name: (covering_periods(sources[name], AS_OF_KEYS[name], list(names), valid).withColumnsRenamed(names), sources[name])
        for name, (valid, names) in lookups.items()})
    for name, side in small.items():
        rows = overlay(rows, side, AS_OF_KEYS[name], "left")
    return joined_up(rows.select(*TIMELINE_COLUMNS), ["EMPLID", "EMPL_RCD"])
