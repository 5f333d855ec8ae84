"""Merging job-history change batches into a keyed job table.

Batches are LASTUPDDTTM ranges of the change feed, each stored in a folder of its
own.  A restarted run skips the complete ones; replaying a batch anyway changes
nothing, as the winner per key (latest LASTUPDDTTM, then the greatest remaining
columns) stays the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.merge import is_merged, merge_batch, read_keyed
from staffline.session import new_run_dir
from staffline.sources.tables import read_table

JOB_KEY = ("EMPLID", "EMPL_RCD", "EFFDT", "EFFSEQ")
UPDATE_ORDER = ("LASTUPDDTTM",)


def batch_bounds(changes: DataFrame, batches: int, column: str = "LASTUPDDTTM") -> list[tuple]:
    """``batches`` equal time spans covering the feed's update times (last one closed)."""
    span = changes.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if span["lo"] is None:
        return []
    lo, hi = span["lo"], span["hi"]
    step = (hi - lo) / batches
    edges = [lo + step * i for i in range(batches)] + [hi]
    return [(edges[i], edges[i + 1], i == batches - 1) for i in range(batches)]


def upsert_batches(spark: SparkSession, changes: DataFrame, target_path: str, bounds: list[tuple],
                   key=JOB_KEY, order=UPDATE_ORDER, column: str = "LASTUPDDTTM") -> DataFrame:
    """Merge each LASTUPDDTTM range of ``changes`` into the keyed table at ``target_path``."""
    if not bounds:
        return changes.limit(0)
    for lo, hi, closed in bounds:
        label = f"{_stamp(lo)}-{_stamp(hi)}{'-closed' if closed else ''}"
        upper = F.col(column) <= F.lit(hi) if closed else F.col(column) < F.lit(hi)
        batch = changes.where((F.col(column) >= F.lit(lo)) & upper)
        if not is_merged(spark, target_path, label):
            merge_batch(batch, target_path, label, key, order)
    return read_keyed(spark, target_path, key, order)


def _stamp(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y%m%dT%H%M%S%f")
    return str(value).replace(" ", "T").replace(":", "")


def upsert_job_changes(spark: SparkSession, source_dir: str, batches: int = 4, target: str | None = None) -> DataFrame:
    """The job table after merging the change feed in ``batches`` update-time ranges.

    With a ``target`` folder, a run that was stopped resumes there.
    """
    job = read_table(spark, source_dir, "ps_job")
    target = target or f"{new_run_dir(spark, 'job_upsert')}/ps_job_current"
    return upsert_batches(spark, job, target, batch_bounds(job, batches))
