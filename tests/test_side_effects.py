"""Jobs that write: resumable snapshots, quarantine, de-duplication and reports."""

from pyspark.sql import functions as F

from staffline.jobs import history, quality
from staffline.sources.tables import HR_TABLES, read_table, read_tables


def test_snapshots_resume_at_the_first_missing_month(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    out = str(tmp_path / "snapshots")
    first = history.write_monthly_snapshots(spark, source, out, "2026-01-01", "2026-02-01")
    assert [r["SNAPSHOT_MONTH"].month for r in first.orderBy("SNAPSHOT_MONTH").collect()] == [1, 2]
    before = {p.name: p.stat().st_mtime for p in (tmp_path / "snapshots").iterdir() if p.name.startswith("SNAPSHOT")}
    full = history.write_monthly_snapshots(spark, source, out, "2026-01-01", "2026-03-01")
    after = {p.name: p.stat().st_mtime for p in (tmp_path / "snapshots").iterdir() if p.name.startswith("SNAPSHOT")}
    assert set(after) == set(before) | {"SNAPSHOT_MONTH=2026-03-01"}
    assert all(after[k] == v for k, v in before.items())
    rows = {r["SNAPSHOT_MONTH"].month: (r["row_count"], r["active_rows"]) for r in full.collect()}
    assert len(rows) == 3 and all(n >= a for n, a in rows.values())


def test_quarantine_accounts_for_every_row(spark, data_root, tmp_path):
    job = read_table(spark, f"{data_root}/odd", "ps_job")
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    quarantined = quality.split_job_rows(spark, job, clean, bad)
    kept = spark.read.parquet(clean)
    assert kept.count() == kept.dropDuplicates().count()
    marked = job.withColumn("QUARANTINE_REASON", quality.quarantine_reason())
    assert kept.count() == marked.where(F.col("QUARANTINE_REASON").isNull()).drop("QUARANTINE_REASON").distinct().count()
    assert quarantined.count() == marked.where(F.col("QUARANTINE_REASON").isNotNull()).count()


def test_deduplication_is_idempotent(spark, data_root, tmp_path):
    tables = read_tables(spark, f"{data_root}/odd", HR_TABLES, required=HR_TABLES)
    first = {r["table_name"]: (r["rows_in"], r["rows_out"])
             for r in quality.deduplicate_tables(spark, tables, str(tmp_path / "once")).collect()}
    assert all(o <= i for i, o in first.values()) and any(o < i for i, o in first.values())
    again_in = {n: spark.read.parquet(str(tmp_path / "once" / n)) for n in tables}
    second = {r["table_name"]: (r["rows_in"], r["rows_out"])
              for r in quality.deduplicate_tables(spark, again_in, str(tmp_path / "twice")).collect()}
    assert all(i == o == first[n][1] for n, (i, o) in second.items())


def test_validation_report_is_written_with_every_rule(spark, data_root, tmp_path):
    out = str(tmp_path / "report")
    report = quality.write_validation_report(spark, f"{data_root}/odd", out)
    rows = report.collect()
    assert len(rows) == 36 and spark.read.parquet(out).count() == 36
    assert all(r["bad_rows"] >= 0 for r in rows)
