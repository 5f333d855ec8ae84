"""Relations that hold between measures on any data."""

from pyspark.sql import functions as F

from staffline.jobs import compensation, history, training, workforce
from staffline.jobs.common import load_roster
from staffline.plans.metric_views import COMPENSATION, HEADCOUNT_WORKFORCE
from staffline.plans.roster import employee_roster
from tests.builders import Extracts


def test_headcount_measures_are_ordered_and_percentages_bounded(spark, data_root):
    rows = workforce.headcount_workforce_metrics(spark, f"{data_root}/odd").collect()
    for r in rows:
        assert r["clinical_headcount"] <= r["headcount"] <= r["total_employees"]
        for col in ("clinical_pct", "full_time_pct"):
            assert r[col] is None or 0.0 <= r[col] <= 100.0


def test_salary_measures_are_ordered(spark, data_root):
    roster = load_roster(spark, f"{data_root}/odd")
    for r in COMPENSATION.query(roster, ["job_family"], ["min_salary", "median_annual_salary", "max_salary"]).collect():
        assert r["min_salary"] <= r["median_annual_salary"] <= r["max_salary"]


def test_training_counts_add_up(spark, data_root):
    for r in training.training_compliance_metrics(spark, f"{data_root}/odd").collect():
        assert r["completed"] + r["not_completed"] <= r["total_assigned"]
        assert r["employees_compliant"] <= r["completed"]


def test_closing_is_opening_plus_hires_minus_terminations(spark, data_root):
    for r in history.monthly_turnover(spark, f"{data_root}/odd").collect():
        assert r["closing_headcount"] == r["opening_headcount"] + r["hires"] - r["terminations"]


def test_history_modes_agree_without_history(spark):
    x = Extracts()
    for i in range(6):
        x.person(f"E{i}", hire=f"201{i}-03-01", status="AT"[i % 2], term="2020-01-01" if i % 2 else None)
    frames = x.frames(spark)
    plain = employee_roster(frames, "2026-12-31")
    as_of = employee_roster(frames, "2026-12-31", history="as_of")
    assert sorted(plain.collect()) == sorted(as_of.collect())


def test_snapshot_roster_equals_single_date_rosters(spark, data_root):
    from staffline.plans.roster import roster_snapshots
    from staffline.sources.tables import ROSTER_TABLES, read_tables
    sources = read_tables(spark, f"{data_root}/odd", ROSTER_TABLES)
    dates = ["2025-06-30", "2026-12-31"]
    snaps = roster_snapshots(sources, dates)
    for d in dates:
        one = employee_roster(sources, d, history="as_of")
        part = snaps.where(F.col("SNAPSHOT_DATE") == F.lit(d).cast("date")).drop("SNAPSHOT_DATE")
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_percentile_report_counts_rows(spark, data_root):
    total = sum(r["rows"] for r in compensation.salary_percentiles_by_grade(spark, f"{data_root}/odd").collect())
    roster = load_roster(spark, f"{data_root}/odd")
    assert total == roster.where("EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL").count()
    assert HEADCOUNT_WORKFORCE.query(roster, [], ["headcount"]).collect()[0][0] > 0
