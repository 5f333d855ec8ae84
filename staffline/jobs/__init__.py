"""Runnable jobs over a folder of Parquet extracts (``<folder>/<table>.parquet``).

Each job is a function ``(spark, source_dir, ...)`` returning a lazy
DataFrame; parameters such as ``as_of`` have documented defaults.  Beside
the job modules, ``<job>.sql`` files restate a job's result as a DuckDB
statement over the raw extracts; :func:`staffline.jobs.checks.check_sql`
assembles them (the test-suite compares the two).
"""

from staffline.jobs.common import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
