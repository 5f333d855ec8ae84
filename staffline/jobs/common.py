"""Shared job parameters and loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.functions.rules import DEFAULT_RULES, Rules
from staffline.plans.roster import employee_roster
from staffline.sources.tables import ROSTER_TABLES, read_tables

# The extracts run to 2027-01-05 and treat anything dated after 2026-12-31 as
# future-dated, so year end is the default reporting date.
DEFAULT_AS_OF = "2026-12-31"
# Default month range of the monthly trend jobs (first days of the months).
DEFAULT_START_MONTH = "2026-01-01"
DEFAULT_END_MONTH = "2026-12-01"
# Default target schema of the published tables.
DEFAULT_TARGET_SCHEMA = "hcm_analytics"


def load_roster(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                history: str = "plain", primary_job_only: bool = False, drop: tuple[str, ...] = ()) -> DataFrame:
    """The roster built from the extracts in ``source_dir``."""
    names = [n for n in ROSTER_TABLES if n not in drop]
    sources = read_tables(spark, source_dir, names)
    return employee_roster(sources, as_of, rules=rules, history=history, primary_job_only=primary_job_only)
