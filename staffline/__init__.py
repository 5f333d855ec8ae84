"""Workforce (HR) analytics on Spark.

The package turns normalised HR-system extracts (job history, people, names,
employment, organisation lookups, benefits, leave and training) into labelled
datasets, metric views and reports.  Every builder takes DataFrames and
returns a lazy DataFrame; nothing is collected to the driver.

Layout:

* ``sources``   -- loading extracts, binding logical to physical tables, sinks.
* ``functions`` -- column expressions: code labels, bands, ages, tenure, rules.
* ``operators`` -- reusable DataFrame operators: as-of selection, dedup,
  keyed merges, reporting hierarchies, quality rules, quantiles, regression.
* ``plans``     -- the curated datasets, metric views and reports.
* ``streaming`` -- incremental (Structured Streaming) maintenance jobs.
* ``jobs``      -- runnable jobs of ``(spark, source_dir)`` over a folder of
  Parquet extracts, each with a DuckDB statement that restates its result.
"""

from staffline.functions.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
