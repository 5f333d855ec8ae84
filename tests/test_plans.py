"""Physical plans stay JVM-side, broadcast only the lookups, and push filters to the scan."""

import datetime as dt

from staffline.jobs import history, training, workforce
from staffline.operators import joins
from staffline.operators.joins import broadcast_bounded_sides
from staffline.operators.merge import latest_rows
from staffline.plans.curated import benefits_summary, leave_balances, training_compliance
from staffline.plans.models import no_show_examples
from staffline.plans.roster import employee_roster, roster_snapshots
from staffline.plans.view_sql import dataset_sql, roster_sql
from tests.builders import Extracts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_roster_plan_has_no_python_or_cartesian_step(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(workforce.headcount_workforce_metrics(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        # The people tables are shuffled on EMPLID; only the three organisation
        # lookups are broadcast, and each of the nine tables is read once.
        assert "SortMergeJoin" in plan and plan.count("BroadcastExchange") == 3
        assert plan.count("FileScan parquet") == 9
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_required_training_filter_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = training.compliance_by_course(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "In(TRAINING_REASON, [REQ,Required])" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(history.current_job_rows(spark, small_dir).select("EMPLID"))
    assert "ReadSchema" in plan
    plan = _plan(workforce.active_headcount(spark, small_dir))
    assert "ANNUAL_RT" not in plan and "LASTUPDDTTM" not in plan


def test_global_percentile_and_dedup_counts_need_no_cartesian_join(spark, small_dir, tmp_path):
    from staffline.jobs import compensation, quality
    from staffline.sources.tables import read_tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        median = compensation.nurse_median_salary(spark, small_dir)
        counts = quality.deduplicate_tables(spark, read_tables(spark, small_dir, ["ps_person"], required=[]),
                                            str(tmp_path / "dedup"))
        for df in (median, counts):
            plan = _plan(df)
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _two_people(spark, folder):
    """Extracts as files, whose sizes the plan goes by."""
    extracts = Extracts()
    extracts.person("1")
    extracts.person("2", hire="2026-02-10")
    extracts.add("ps_training", EMPLID="1", COURSE="C1", COURSE_START_DT=dt.date(2026, 3, 1), ATTENDANCE="C")
    tables = extracts.frames(spark)
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def test_snapshots_never_broadcast_people_tables_however_small_they_look(spark, tmp_path):
    plan = _plan(roster_snapshots(_two_people(spark, tmp_path), ["2026-01-31", "2026-02-28"]))
    assert "BroadcastHashJoin [EMPLID" not in plan and plan.count("BroadcastHashJoin") == 3


def test_no_show_examples_never_broadcast_people_tables(spark, tmp_path):
    tables = _two_people(spark, tmp_path)
    plan = _plan(no_show_examples(tables["ps_training"], tables["ps_job"]))
    assert "BroadcastHashJoin [EMPLID" not in plan and plan.count("SortMergeJoin [EMPLID") == 2


def test_a_lookup_beyond_the_bound_is_not_broadcast(spark, tmp_path):
    tables = _two_people(spark, tmp_path)
    dept = tables["ps_dept_tbl"].select("DEPTID", "DESCR")
    for bound, broadcast in ((1, True), (0, False)):
        side = broadcast_bounded_sides({"dept": (dept, dept)}, bound)["dept"]
        assert ("BroadcastHashJoin" in _plan(tables["ps_job"].join(side, "DEPTID", "left"))) == broadcast


def test_the_job_history_is_spread_by_its_rows(spark, tmp_path, monkeypatch):
    _two_people(spark, tmp_path)["ps_job"].write.parquet(f"{tmp_path}/extracts/ps_job.parquet")
    monkeypatch.setattr(joins, "TASK_ROWS", 1)
    plan = _plan(history.job_history_intervals(spark, f"{tmp_path}/extracts"))
    assert plan.count("Exchange hashpartitioning(EMPLID") == 1 and ", 3), REPARTITION_BY_NUM" in plan


def test_the_roster_spreads_each_table_of_people_by_the_job_rows(spark, tmp_path, monkeypatch):
    tables = _two_people(spark, tmp_path)
    monkeypatch.setattr("staffline.plans.roster.tasks_for", lambda table: 11)
    plan = _plan(employee_roster(tables, "2026-12-31", history="as_of"))
    # Neither windows nor joins shuffle them again.
    assert plan.count(", 11), REPARTITION_BY_NUM") >= 5
    assert not [line for line in plan.splitlines() if "hashpartitioning(EMPLID" in line and "ENSURE_REQUIREMENTS" in line]


def test_a_join_by_person_never_broadcasts_the_people(spark, tmp_path):
    tables = _two_people(spark, tmp_path)
    plan = _plan(joins.skew_split_join(tables["ps_training"], tables["ps_job"].select("EMPLID", "DEPTID"), "EMPLID"))
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "Inner" in line]


def test_curated_records_are_spread_by_their_rows(spark, tmp_path, monkeypatch):
    tables = _two_people(spark, tmp_path)
    monkeypatch.setattr("staffline.plans.curated.tasks_for", lambda table: 11)
    employee_roster(tables, "2026-12-31").write.parquet(f"{tmp_path}/roster")
    people = spark.read.parquet(f"{tmp_path}/roster")
    for build, table in ((benefits_summary, "ps_health_benefit"), (leave_balances, "ps_leave_accrual"), (training_compliance, "ps_training")):
        assert ", 11), REPARTITION_BY_NUM" in _plan(build(tables[table], people))


def test_views_never_broadcast_people_tables_however_small_they_look(spark, tmp_path):
    paths = {name: f"parquet.`{tmp_path}/{name}`" for name in _two_people(spark, tmp_path)}
    roster = roster_sql(paths, "2026-12-31")
    assert "BroadcastHashJoin [EMPLID" not in _plan(spark.sql(roster))
    records = dataset_sql("training_compliance", paths["ps_training"], f"({roster})")
    assert "BroadcastHashJoin [EMPLID" not in _plan(spark.sql(records))


def test_an_upsert_spreads_a_large_batch_before_it_sorts(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    batch = spark.createDataFrame([("1", 1, "a"), ("1", 2, "b"), ("2", 1, "c"), ("2", 1, "d")], "k string, at int, v string")
    latest = latest_rows(batch, ["k"], ["at"])
    assert ", 3), REPARTITION_BY_NUM" in _plan(latest)
    assert sorted(map(tuple, latest.collect())) == [("1", 2, "b"), ("2", 1, "d")]
