"""Row rules for raw extracts: missing keys, repeated rows, duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_STATUSES = ("A", "T", "L", "P", "R", "S", "W", "D")
RULES = ("null_key", "repeated_row", "duplicate_key")


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def rule_counts(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Rows breaking each rule of one table: ``(table_name, rule, bad_rows)``.

    One aggregation collapses exact copies (all columns equal, NULL equal to
    NULL) with their multiplicity; a global aggregate over those distinct rows
    then counts rows with a NULL key, surplus copies, keyed rows and distinct
    keys (a multi-column distinct count skips keys with a NULL part), so no
    row pair is ever compared.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    keyed = ~any_null(key)
    both = copies.agg(
        F.sum(F.when(any_null(key), F.col("__n")).otherwise(F.lit(0))).alias("null_key"),
        F.sum(F.col("__n") - F.lit(1)).alias("repeated_row"),
        F.count_if(keyed).alias("keyed_rows"),
        F.count_distinct(*[F.col(k) for k in key]).alias("keys"),
    )
    stacked = both.select(F.explode(F.array(
        F.struct(F.lit("null_key").alias("rule"), F.coalesce("null_key", F.lit(0)).alias("bad_rows")),
        F.struct(F.lit("repeated_row").alias("rule"), F.coalesce("repeated_row", F.lit(0)).alias("bad_rows")),
        F.struct(F.lit("duplicate_key").alias("rule"), (F.col("keyed_rows") - F.col("keys")).alias("bad_rows")),
    )).alias("r"))
    return stacked.select(F.lit(table_name).alias("table_name"), F.col("r.rule").alias("rule"),
                          F.col("r.bad_rows").cast("bigint").alias("bad_rows"))


def quarantine_reason(columns: Sequence[str] = ("EMPLID", "EMPL_RCD", "EFFDT", "EFFSEQ")) -> Column:
    """The first rule a job row breaks, or NULL for a clean row."""
    status_ok = F.coalesce(F.col("EMPL_STATUS").isin(*VALID_STATUSES), F.lit(False))
    dept_missing = F.col("DEPTID").isNull() | (F.trim(F.col("DEPTID")) == F.lit(""))
    return (F.when(any_null(columns), F.lit("null_key"))
            .when(~status_ok, F.lit("unknown_status"))
            .when(dept_missing, F.lit("missing_deptid")))
