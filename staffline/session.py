"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime statistics and splits skewed join
# partitions (a placeholder worker can own a large share of training rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Stored intermediate results go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Joins keyed on (EMPLID, EMPL_RCD) may reuse an EMPLID hash partitioning.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "staffline",
                  extra: dict | None = None) -> SparkSession:
    """A local session for tests and benchmarks (UI off, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables and stream checkpoints.

    Read from the session's ``spark.checkpoint.dir``.  A local session may do
    without that setting and uses a folder under its SQL warehouse.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/_staffline_work"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For multi-pass algorithms over an expensive input: later passes read the
    checkpoint instead of recomputing the input, and lineage is cut there, so a
    lost executor recomputes only what depends on the checkpoint.  Spark
    removes the files when the DataFrame is garbage collected
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_work_dir(spark))
    return df.checkpoint(eager=True)
