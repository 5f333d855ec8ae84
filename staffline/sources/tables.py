"""Loading the HR extracts as DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staffline.sources.binding import physical_name

REQUIRED_TABLES = (
    "ps_job",
    "ps_person",
    "ps_names",
    "ps_pers_data_effdt",
    "ps_employment",
    "ps_dept_tbl",
    "ps_location_tbl",
    "ps_jobcode_tbl",
)
OPTIONAL_TABLES = (
    "ps_divers_ethnic",
    "ps_health_benefit",
    "ps_leave_accrual",
    "ps_training",
    "ps_email_addresses",
)
ROSTER_TABLES = REQUIRED_TABLES + ("ps_divers_ethnic", "ps_email_addresses")
# The twelve extracts the jobs read.
HR_TABLES = (
    "ps_job",
    "ps_employment",
    "ps_person",
    "ps_names",
    "ps_pers_data_effdt",
    "ps_divers_ethnic",
    "ps_dept_tbl",
    "ps_location_tbl",
    "ps_jobcode_tbl",
    "ps_health_benefit",
    "ps_leave_accrual",
    "ps_training",
)

# Further extracts that single jobs read.
OTHER_TABLES = ("ps_trn_assign", "ps_position_data")


# The session setting ``staffline.table.<logical name>`` names the table to read in its place.
TABLE_SETTING = "staffline.table."


def table_path(spark: SparkSession, source_dir: str, name: str, available: list[str] | None = None) -> str:
    """Where the extract that serves a logical name lies: ``<source_dir>/<its own name>.parquet``.

    A session setting (``staffline.table.ps_job``, say) decides, else the
    first known name among the tables of the folder, ``available``.
    """
    chosen = spark.conf.get(TABLE_SETTING + name, None)
    if chosen is None:
        chosen = physical_name(name, list_parquet_tables(spark, source_dir) if available is None else available)
    return f"{source_dir.rstrip('/')}/{chosen or name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, available: list[str] | None = None) -> DataFrame:
    """The extract that serves a logical name (see :func:`table_path`)."""
    return spark.read.parquet(table_path(spark, source_dir, name, available))


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str] = HR_TABLES,
                required: Iterable[str] = REQUIRED_TABLES) -> dict[str, DataFrame]:
    """The named extracts that exist; a missing required one is an error.

    Resolving a Parquet table (listing files, reading a footer for the
    schema) is driver-side metadata work, so the tables resolve concurrently.
    """
    names = list(dict.fromkeys(names))
    required = set(required)
    available = list_parquet_tables(spark, source_dir)

    def attempt(name: str):
        try:
            return read_table(spark, source_dir, name, available), None
        except AnalysisException as err:
            return None, err

    with ThreadPoolExecutor(max_workers=min(8, max(1, len(names)))) as pool:
        results = list(pool.map(attempt, names))
    found: dict[str, DataFrame] = {}
    for name, (df, err) in zip(names, results):
        if df is not None:
            found[name] = df
        elif name in required:
            raise err
    return found


def without(sources: Mapping[str, DataFrame], *names: str) -> dict[str, DataFrame]:
    """A copy of ``sources`` with some (optional) tables treated as absent."""
    return {k: v for k, v in sources.items() if k not in names}


def list_parquet_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``*.parquet`` tables in a folder on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
    return sorted(names)
