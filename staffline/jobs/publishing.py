"""Binding and publishing jobs: the source-table map, curated views and durable tables."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.rules import DEFAULT_RULES, Rules
from staffline.jobs.common import DEFAULT_AS_OF, DEFAULT_TARGET_SCHEMA
from staffline.plans.curated import benefits_summary, leave_balances, training_compliance
from staffline.plans.roster import employee_roster
from staffline.plans.view_sql import DATASET_TABLES, dataset_sql, roster_sql
from staffline.session import new_run_dir
from staffline.sources.binding import catalog_table_names, mapping_frame, resolve_table_names
from staffline.sources.sinks import ensure_schema, publish_view, write_table
from staffline.sources.tables import HR_TABLES, ROSTER_TABLES, list_parquet_tables, read_tables, table_path

SCHEMA_COMMENT = "HR analytics layer: curated datasets over the HR extracts"
MAPPING_TABLE = "source_table_map"

VIEW_COMMENTS = {
    "vw_employee_roster": "Labelled employee roster: job rows with person, employment and organisation attributes.",
    "vw_benefits_summary": "Elected benefit coverage with category and coverage labels and annual employee cost.",
    "vw_leave_balances": "Leave balances of active employees with the computed available balance.",
    "vw_training_compliance": "Training records with completion status and requirement type labels.",
}


def _schema_ready(spark: SparkSession, schema: str) -> None:
    """Create the target schema first; a new schema gets a fresh folder in the shared work area."""
    if not spark.catalog.databaseExists(schema):
        ensure_schema(spark, schema, location=f"{new_run_dir(spark, 'schemas')}/{schema}.db", comment=SCHEMA_COMMENT)


def bind_tables(spark: SparkSession, available: list[str], overrides: dict[str, str] | None = None,
                target_schema: str = DEFAULT_TARGET_SCHEMA) -> DataFrame:
    """Resolve logical names among ``available`` tables and save the map in the target schema.

    A missing required table raises before anything is written.
    """
    mapping = resolve_table_names(available, overrides)
    _schema_ready(spark, target_schema)
    table = f"{target_schema}.{MAPPING_TABLE}"
    write_table(mapping_frame(spark, mapping), table)
    return spark.table(table)


def bind_source_tables(spark: SparkSession, source_dir: str, overrides: dict[str, str] | None = None,
                       target_schema: str = DEFAULT_TARGET_SCHEMA) -> DataFrame:
    """Bind logical HR table names to the Parquet tables found in ``source_dir``."""
    return bind_tables(spark, list_parquet_tables(spark, source_dir), overrides, target_schema)


def curated_datasets(sources: dict[str, DataFrame], roster: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The datasets whose sources are present, keyed by dataset name (roster first)."""
    out = {"employee_roster": roster}
    if "ps_health_benefit" in sources:
        out["benefits_summary"] = benefits_summary(sources["ps_health_benefit"], roster, rules)
    if "ps_leave_accrual" in sources:
        out["leave_balances"] = leave_balances(sources["ps_leave_accrual"], roster)
    if "ps_training" in sources:
        out["training_compliance"] = training_compliance(sources["ps_training"], roster)
    return out


def store_curated(spark: SparkSession, sources: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                  target_schema: str = DEFAULT_TARGET_SCHEMA, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Overwrite one table per curated dataset in ``target_schema``; return their names.

    The roster table is written first and the other datasets are built from
    it, so the roster joins run once.  The others are written at the same
    time: one's last tasks leave cores that the next can use.
    """
    _schema_ready(spark, target_schema)
    roster_table = f"{target_schema}.employee_roster"
    write_table(employee_roster(sources, as_of, rules=rules), roster_table)
    datasets = curated_datasets(sources, spark.table(roster_table), rules)
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda name: write_table(datasets[name], f"{target_schema}.{name}"),
                      [name for name in datasets if name != "employee_roster"]))
    return list(datasets)


def _row_counts(spark: SparkSession, schema: str, names: list[str], label: str) -> DataFrame:
    counts = [spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
              for name in names]
    return reduce(DataFrame.unionByName, counts)


def write_curated(spark: SparkSession, sources: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                  target_schema: str = DEFAULT_TARGET_SCHEMA, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store the curated datasets as tables of ``target_schema`` and report their row counts."""
    return _row_counts(spark, target_schema, store_curated(spark, sources, as_of, target_schema, rules), "table_name")


def write_curated_tables(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         target_schema: str = DEFAULT_TARGET_SCHEMA) -> DataFrame:
    """Materialise the four curated datasets from the extracts in ``source_dir``."""
    sources = read_tables(spark, source_dir, tuple(dict.fromkeys(ROSTER_TABLES + HR_TABLES)))
    return write_curated(spark, sources, as_of, target_schema)


def publish_views(spark: SparkSession, tables: Mapping[str, str], as_of=DEFAULT_AS_OF, target_schema: str = DEFAULT_TARGET_SCHEMA,
                  rules: Rules = DEFAULT_RULES) -> list[str]:
    """Publish the datasets as replaceable commented views of ``target_schema`` that read the source tables themselves.

    ``tables`` maps logical names to table names or paths, as SQL has them after FROM.  A dataset whose optional table is
    absent is skipped.  The catalog keeps the views' text only, so later rows of the sources show up in them.
    """
    _schema_ready(spark, target_schema)
    roster = f"`{target_schema}`.vw_employee_roster"
    statements = {"vw_employee_roster": roster_sql(tables, as_of, rules)}
    for name, table in DATASET_TABLES.items():
        if table in tables:
            statements[f"vw_{name}"] = dataset_sql(name, tables[table], roster, rules)
    for view, sql in statements.items():
        publish_view(spark, f"`{target_schema}`.{view}", sql, VIEW_COMMENTS[view])
    return list(statements)


def publish_site_views(spark: SparkSession, source_schema: str, as_of=DEFAULT_AS_OF, overrides: dict[str, str] | None = None,
                       target_schema: str = DEFAULT_TARGET_SCHEMA, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set up a site: find its tables in ``source_schema`` and publish the views over them.

    Returns each view with the tables that it reads, directly or through the roster, and its rows.  A required table
    that can't be found raises before anything is published.
    """
    mapping = resolve_table_names(catalog_table_names(spark, source_schema), overrides)
    views = publish_views(spark, {k: f"`{source_schema}`.`{v}`" for k, v in mapping.items()}, as_of, target_schema, rules)
    base = {mapping[name].upper() for name in ROSTER_TABLES if name in mapping}
    read = {view: base | {mapping[table].upper() for table in [DATASET_TABLES.get(view[3:])] if table} for view in views}
    names = spark.createDataFrame([(view, ",".join(sorted(tables))) for view, tables in read.items()], "view_name string, source_tables string")
    return names.join(F.broadcast(_row_counts(spark, target_schema, views, "view_name")), "view_name")


def view_row_counts(spark: SparkSession, views: list[str], target_schema: str = DEFAULT_TARGET_SCHEMA) -> DataFrame:
    """Row count of each view whose name does not start with '_', in name order."""
    shown = sorted(v for v in views if not v.startswith("_"))
    return _row_counts(spark, target_schema, shown, "view_name").orderBy("view_name")


def curated_view_row_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            target_schema: str = DEFAULT_TARGET_SCHEMA) -> DataFrame:
    """Publish the curated views over the extracts in ``source_dir`` and count their rows."""
    tables = extract_relations(spark, source_dir)
    return view_row_counts(spark, publish_views(spark, tables, as_of, target_schema), target_schema)


def extract_relations(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """The extracts found in ``source_dir`` as SQL can name them; a missing required one is an error."""
    names = tuple(dict.fromkeys(ROSTER_TABLES + HR_TABLES))
    available = list_parquet_tables(spark, source_dir)
    return {name: f"parquet.`{table_path(spark, source_dir, name, available)}`" for name in read_tables(spark, source_dir, names)}
