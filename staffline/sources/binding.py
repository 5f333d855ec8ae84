"""Binding logical HR table names to the physical tables that serve them.

Source systems name their tables differently (and legacy systems fold person
and personal data into one table), so each logical name lists candidate
physical names; the first that exists wins, compared without regard to case.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Logical table name -> physical candidates, tried in this order.
TABLE_CANDIDATES = {
    "ps_job": ["PS_JOB", "PSJOB", "PS_JOB_DATA", "JOB_DATA"],
    "ps_person": ["PS_PERSON", "PS_PERSONAL_DATA", "PERSONAL_DATA"],
    "ps_names": ["PS_NAMES", "PS_PERSON_NAME", "PERSON_NAME", "PS_NAME"],
    "ps_pers_data_effdt": ["PS_PERS_DATA_EFFDT", "PERS_DATA_EFFDT", "PS_PERSONAL_DATA"],
    "ps_employment": ["PS_EMPLOYMENT", "EMPLOYMENT", "PS_PER_ORG_INST"],
    "ps_dept_tbl": ["PS_DEPT_TBL", "DEPT_TBL", "DEPARTMENT"],
    "ps_location_tbl": ["PS_LOCATION_TBL", "LOCATION_TBL", "LOCATION"],
    "ps_jobcode_tbl": ["PS_JOBCODE_TBL", "JOBCODE_TBL", "JOB_CODE"],
    "ps_divers_ethnic": ["PS_DIVERS_ETHNIC", "DIVERS_ETHNIC", "DIVERSITY"],
    "ps_compensation": ["PS_COMPENSATION", "COMPENSATION"],
    "ps_health_benefit": ["PS_HEALTH_BENEFIT", "HEALTH_BENEFIT"],
    "ps_savings_plan": ["PS_SAVINGS_PLAN", "SAVINGS_PLAN"],
    "ps_leave_accrual": ["PS_LEAVE_ACCRUAL", "LEAVE_ACCRUAL"],
    "ps_training": ["PS_TRAINING", "TRAINING", "PS_LM_CI_LRNHIST"],
    "ps_email_addresses": ["PS_EMAIL_ADDRESSES", "EMAIL_ADDRESSES"],
    "ps_actn_reason_tbl": ["PS_ACTN_REASON_TBL", "ACTN_REASON_TBL"],
    "tl_rptd_time": ["TL_RPTD_TIME", "RPTD_TIME", "TIME_REPORTING"],
    "tl_payable_time": ["TL_PAYABLE_TIME", "PAYABLE_TIME"],
}

# Logical tables without which the roster cannot be built.
REQUIRED_LOGICAL = (
    "ps_job",
    "ps_person",
    "ps_names",
    "ps_pers_data_effdt",
    "ps_employment",
    "ps_dept_tbl",
    "ps_location_tbl",
    "ps_jobcode_tbl",
)

MAPPING_SCHEMA = T.StructType([
    T.StructField("logical_name", T.StringType(), False),
    T.StructField("physical_name", T.StringType(), False),
])


class MissingSourceTable(LookupError):
    """A required logical table has no physical table."""


def physical_name(logical: str, available: Iterable[str]) -> str | None:
    """The first candidate for ``logical`` among the ``available`` tables, as it is actually named."""
    by_upper: dict[str, str] = {}
    for name in available:
        by_upper.setdefault(name.upper(), name)
    candidates = (c.upper() for c in TABLE_CANDIDATES.get(logical, [logical]))
    return next((by_upper[c] for c in candidates if c in by_upper), None)


def resolve_table_names(available: Iterable[str], overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Logical name -> physical name, as the physical table is actually named.

    ``available`` lists the physical table names (metadata, not data).  An
    override always wins.  Raises :class:`MissingSourceTable` naming every
    unresolved required table.
    """
    available = list(available)
    overrides = {k.lower(): v for k, v in (overrides or {}).items()}
    resolved: dict[str, str] = {}
    for logical in TABLE_CANDIDATES:
        found = overrides.get(logical) or physical_name(logical, available)
        if found:
            resolved[logical] = found
    missing = [name for name in REQUIRED_LOGICAL if name not in resolved]
    if missing:
        raise MissingSourceTable(f"required source tables not found: {', '.join(missing)}")
    return resolved


def mapping_frame(spark: SparkSession, mapping: Mapping[str, str]) -> DataFrame:
    """The binding as a two-column DataFrame, one row per resolved logical name."""
    rows = sorted(mapping.items())
    return spark.createDataFrame(rows, MAPPING_SCHEMA)


def catalog_table_names(spark: SparkSession, schema: str) -> list[str]:
    """Table and view names in a catalog schema."""
    return [t.name for t in spark.catalog.listTables(schema)]


def load_bound_tables(spark: SparkSession, mapping: Mapping[str, str], qualifier: str | None = None) -> dict[str, DataFrame]:
    """``spark.table`` for each bound logical name (optionally schema-qualified)."""
    out = {}
    for logical, physical in mapping.items():
        out[logical] = spark.table(f"{qualifier}.{physical}" if qualifier else physical)
    return out


def load_sources(spark: SparkSession, schema: str, overrides: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Every resolvable logical table of a catalog schema as a DataFrame.

    Raises :class:`MissingSourceTable` when a required table is absent; a
    missing optional table is simply left out.
    """
    mapping = resolve_table_names(catalog_table_names(spark, schema), overrides)
    return load_bound_tables(spark, mapping, schema)
