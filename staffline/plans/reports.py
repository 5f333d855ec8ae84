"""Roster checks: the spot-check profile and the grain (fan-out) check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roster_profile(roster: DataFrame) -> DataFrame:
    """One row: rows, unique employees, active/terminated/clinical rows, states, departments.

    Rows above unique employees reveal fan-out.  Status and clinical figures
    count rows, not people.
    """
    return roster.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("EMPLID").alias("unique_employees"),
        F.count_if(F.col("EMPL_STATUS") == "A").alias("active"),
        F.count_if(F.col("EMPL_STATUS") == "T").alias("terminated"),
        F.count_if(F.col("CLINICAL_FLAG") == "Clinical").alias("clinical"),
        F.count_distinct("STATE").alias("states"),
        F.count_distinct("DEPTID").alias("departments"),
    )


def roster_grain(roster: DataFrame) -> DataFrame:
    """Employees appearing on more than one roster row, with their row count."""
    return (roster.groupBy("EMPLID").agg(F.count(F.lit(1)).alias("roster_rows"))
            .where(F.col("roster_rows") > 1))
