"""Streams that upsert rows into keyed tables: training records, leave balances,
and the current job rows behind a live department headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staffline.functions import dates
from staffline.operators.merge import merge_batch, read_keyed
from staffline.plans.curated import available_balance

TRAINING_KEY = ("EMPLID", "COURSE", "COURSE_START_DT", "SESSION_NBR")
BALANCE_KEY = ("EMPLID", "PLAN_TYPE")
JOB_RECORD = ("EMPLID", "EMPL_RCD")


def file_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing_dir``, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def start_upsert(stream: DataFrame, target_path: str, checkpoint_path: str, key, order, keep_ties: bool = False,
                 after_merge=None, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into the keyed table at ``target_path``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, target_path, str(batch_id), key, order, keep_ties)
        if after_merge is not None:
            after_merge(batch.sparkSession)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def training_records(spark: SparkSession, landing_dir: str, schema: StructType, target_path: str,
                     checkpoint_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Keep the latest training record per (EMPLID, COURSE, COURSE_START_DT, SESSION_NBR).

    Later LASTUPDDTTM wins; ties go to the greatest remaining columns.  Late
    rows are never dropped: no watermark applies because the winner does not
    depend on arrival order.
    """
    query = start_upsert(file_stream(spark, landing_dir, schema, files_per_trigger), target_path, checkpoint_path,
                         TRAINING_KEY, ("LASTUPDDTTM",))
    query.awaitTermination()
    return read_keyed(spark, target_path, TRAINING_KEY, ("LASTUPDDTTM",))


def leave_balance_latest(spark: SparkSession, landing_dir: str, schema: StructType, target_path: str,
                         checkpoint_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Keep the latest accrual row per employee and leave plan, with its available balance."""
    query = start_upsert(file_stream(spark, landing_dir, schema, files_per_trigger), target_path, checkpoint_path,
                         BALANCE_KEY, ("ACCRUAL_PROC_DT",))
    query.awaitTermination()
    latest = read_keyed(spark, target_path, BALANCE_KEY, ("ACCRUAL_PROC_DT",))
    return latest.select("EMPLID", "PLAN_TYPE", "BENEFIT_PLAN", "ACCRUAL_PROC_DT",
                         available_balance().alias("AVAILABLE_BALANCE"))


def department_headcount(spark: SparkSession, landing_dir: str, schema: StructType, state_path: str,
                         result_path: str, checkpoint_path: str, as_of, files_per_trigger: int = 1) -> DataFrame:
    """Active headcount per department, recomputed as job changes arrive.

    Each micro-batch merges its rows dated on or before ``as_of`` into the
    current rows per job record (all distinct rows tied on the latest
    (EFFDT, EFFSEQ) kept), then rewrites the per-department result.
    """
    cutoff = dates.as_date(as_of)
    stream = file_stream(spark, landing_dir, schema, files_per_trigger).where(F.col("EFFDT") <= cutoff)

    def refresh(session: SparkSession) -> None:
        current = read_keyed(session, state_path, JOB_RECORD, ("EFFDT", "EFFSEQ"), keep_ties=True)
        counts = current.groupBy("DEPTID").agg(
            F.count_distinct(F.when(F.col("EMPL_STATUS") == "A", F.col("EMPLID"))).alias("headcount"))
        counts.write.mode("overwrite").parquet(result_path)

    query = start_upsert(stream, state_path, checkpoint_path, JOB_RECORD, ("EFFDT", "EFFSEQ"), keep_ties=True,
                         after_merge=refresh)
    query.awaitTermination()
    return spark.read.parquet(result_path)


def completions_by_course_day(spark: SparkSession, landing_dir: str, schema: StructType, result_path: str,
                              checkpoint_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Completions per course and end date from distinct completed rows, late rows included.

    Streaming de-duplication and the count both keep their state in the
    checkpoint, so a restart neither loses nor double-counts a row.  No
    watermark: rows may arrive late by any amount, so state is kept for
    every distinct completed row (a RocksDB state store suits large state).
    """
    stream = file_stream(spark, landing_dir, schema, files_per_trigger)
    done = stream.where((F.col("ATTENDANCE") == "C") & F.col("COURSE_END_DT").isNotNull()).dropDuplicates()
    counts = done.groupBy("COURSE", "COURSE_END_DT").agg(F.count(F.lit(1)).alias("completions"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(result_path)
