"""Jobs over validity periods and reporting lines, on hand-worked rows made up for the tests."""

from decimal import Decimal

import pytest

from staffline.jobs import benefits, compensation, history, organisation, positions, training
from staffline.jobs.common import load_roster
from staffline.operators.periods import joined_up, overlay
from staffline.plans.timeline import TIMELINE_COLUMNS, employee_timeline
from tests.builders import D, Extracts


def test_periods_join_up_where_they_overlap_or_touch(spark):
    rows = [(1, None, "2000-01-31"), (1, "2000-02-01", "2000-02-05"), (1, "2000-02-07", "2000-03-01"), (1, "2000-02-08", "2000-02-09"),
            (1, "2000-03-02", None), (1, "2001-01-01", "2001-01-02"), (None, "2000-01-01", None), (None, "2000-01-01", None)]
    df = spark.createDataFrame([(k, a and D(a), b and D(b)) for k, a, b in rows], "k int, valid_from date, valid_to date")
    got = {(k, str(a), str(b)) for k, a, b in joined_up(df, ["k"]).collect()}
    assert got == {(1, "None", "2000-02-05"), (1, "2000-02-07", "None"), (None, "2000-01-01", "None")}


def test_overlay_keeps_the_days_both_sides_hold(spark):
    left = spark.createDataFrame([("a", D("2000-01-01"), None), ("b", D("2000-01-01"), D("2000-01-02"))], "k string, valid_from date, valid_to date")
    right = spark.createDataFrame([("a", 1, None, D("2000-01-31")), ("a", 2, D("2000-02-01"), D("2000-02-09")), ("a", 3, None, D("1999-12-31"))],
                                  "k string, v int, valid_from date, valid_to date")
    got = sorted(map(str, overlay(left, right, ["k"], "left").select("k", "v", "valid_from", "valid_to").toLocalIterator()))
    assert [r.split("(", 1)[1] for r in got] == [
        "k='a', v=1, valid_from=datetime.date(2000, 1, 1), valid_to=datetime.date(2000, 1, 31))",
        "k='a', v=2, valid_from=datetime.date(2000, 2, 1), valid_to=datetime.date(2000, 2, 9))",
        "k='b', v=None, valid_from=datetime.date(2000, 1, 1), valid_to=datetime.date(2000, 1, 2))"]


def test_timeline_starts_a_row_only_where_a_shown_value_changes(spark):
    x = Extracts()
    x.person("E1", effdt="2010-01-01")
    x.person("E1", effdt="2012-01-01", action="DTA", with_person=False)  # nothing shown changes
    x.person("E1", effdt="2014-05-01", salary="70000", with_person=False)
    x.add("ps_dept_tbl", SETID="SHR01", DEPTID="100", EFFDT=D("2013-01-01"), EFF_STATUS="A", DESCR="Wards")
    x.add("ps_dept_tbl", SETID="SHR01", DEPTID="100", EFFDT=D("2015-01-01"), EFF_STATUS="I", DESCR="Wards")
    x.rows["ps_employment"] = x.rows["ps_employment"][:1]
    rows = employee_timeline(x.frames(spark)).orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.DEPT_NAME, int(r.ANNUAL_RT)) for r in rows] == [
        ("2010-01-01", "2012-12-31", "Nursing", 60000), ("2013-01-01", "2014-04-30", "Wards", 60000),
        ("2014-05-01", "2014-12-31", "Wards", 70000), ("2015-01-01", "None", None, 70000)]
    assert employee_timeline(Extracts().frames(spark)).count() == 0


def test_timeline_answers_the_roster_question_on_any_date(spark, data_root):
    source = f"{data_root}/odd"
    timeline = history.employee_history_timeline(spark, source).cache()
    shown = [c for c in TIMELINE_COLUMNS if c not in ("EMPL_RCD", "valid_from", "valid_to")]
    for day in ("1995-03-01", "2019-01-01", "2026-12-31", "2027-06-30"):
        want = load_roster(spark, source, day, history="as_of").select(*shown).distinct()
        got = timeline.where(f"valid_from <= DATE'{day}' AND (valid_to IS NULL OR valid_to >= DATE'{day}')").select(*shown).distinct()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert joined_up(timeline, ["EMPLID"]).count() == timeline.count()


def test_late_entries_restate_the_headcount(spark):
    x = Extracts()
    x.person("E1", effdt="2025-12-01", lastupd="2025-12-01 08:00:00")
    x.person("E2", effdt="2026-01-10", lastupd="2026-02-03 08:00:00")  # hired in January, entered in February
    x.person("E1", effdt="2026-01-20", status="T", lastupd="2026-03-01 08:00:00")  # left in January, entered in March
    rows = history.restated_headcount(x.frames(spark)["ps_job"], "2026-01-01", "2026-03-01").orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [("100", 1, 1, 1, 1), ("100", 2, 1, 0, 1), ("100", 1, 1, 0, 0)]


def test_a_full_year_at_one_rate_costs_that_rate(spark):
    x = Extracts()
    for day in ("2025-06-01", "2026-02-11", "2026-02-12", "2026-08-31"):
        x.person("E1", effdt=day, salary="61234.567", with_person=False)
    x.person("E2", effdt="2026-03-30", salary=None)
    x.person("E2", effdt="2026-04-02", status="T", with_person=False)
    from staffline.operators.effective import validity_intervals
    cost = compensation.payroll_by_month(validity_intervals(x.frames(spark)["ps_job"], ["EMPLID", "EMPL_RCD"]), "2026-01-01", "2026-12-01").collect()
    assert sum(r.salary_cost for r in cost) == pytest.approx(61234.567, abs=1e-6)
    assert {r.month.month: (r.people, r.active_days, r.unpriced_days) for r in cost if r.people == 2} == {3: (2, 33, 2), 4: (2, 31, 1)}


def test_one_completion_settles_earlier_assignments_only(spark):
    x = Extracts()
    x.person("E1")
    x.person("E2", status="T")
    x.add("ps_training", EMPLID="E1", COURSE="C1", COURSE_START_DT=D("2026-05-01"), COURSE_END_DT=D("2026-05-03"), ATTENDANCE="C")
    x.add("ps_training", EMPLID="E1", COURSE="C2", COURSE_START_DT=D("2026-05-01"), ATTENDANCE="E")
    frames = x.frames(spark)
    assigned = spark.createDataFrame([
        ("E1", "C1", D("2026-01-01"), D("2026-03-01"), "REQ"), ("E1", "C1", D("2026-05-03"), D("2026-06-01"), "REQ"),
        ("E1", "C1", D("2026-05-04"), D("2026-12-01"), "REQ"), ("E1", "C2", D("2026-01-01"), D("2026-12-30"), "REQ"),
        ("E1", "C2", D("2026-01-01"), D("2026-12-30"), "REQ"), ("E1", "C3", D("2026-01-01"), D("2026-12-31"), "REQ"),
        ("E1", "C4", D("2026-01-01"), None, "REQ"), ("E1", "C5", D("2026-01-01"), D("2026-02-01"), "CER"),
        ("E2", "C1", D("2026-01-01"), D("2026-02-01"), "REQ")], "EMPLID string, COURSE string, ASSIGN_DT date, DUE_DT date, TRAINING_REASON string")
    rows = training.overdue_assignments(assigned, frames["ps_training"], frames["ps_job"], frames["ps_jobcode_tbl"], "2026-12-31").collect()
    assert sorted((r.COURSE, str(r.ASSIGN_DT), r.days_overdue, r.department_id, r.clinical_flag) for r in rows) == [
        ("C1", "2026-05-04", 30, "100", "Clinical"), ("C2", "2026-01-01", 1, "100", "Clinical")]


def test_scorecard_equals_a_walk_over_the_tree(spark, tmp_path):
    x = Extracts()
    # B1 leads B2 and B3, B3 leads B4; X1 and X2 lead each other, and X3 is below them.
    boss = {"B1": " ", "B2": "B1", "B3": "B1", "B4": "B3", "X1": "X2", "X2": "X1", "X3": "X1"}
    for who, above in boss.items():
        x.person(who, supervisor=above, salary=None if who == "B2" else "100.5", with_person=False)
    for who, above, left in (("L1", "B3", "2026-05-01"), ("L2", "B4", "2026-05-01"), ("L3", "B3", "2025-12-31"), ("L4", "X1", "2026-05-01"), ("L5", " ", "2026-05-01")):
        x.person(who, supervisor=above, status="T", effdt=left, with_person=False)
    overdue = spark.createDataFrame([("B4",), ("B4",), ("B1",), ("X3",)], "EMPLID string")
    rows = organisation.scorecard(spark, x.frames(spark)["ps_job"], overdue, "2026-12-31", str(tmp_path / "work")).collect()
    assert {r.EMPLID: tuple(r)[1:] for r in rows} == {"B1": (2, 3, 201.0, 2, 2, 200 / 3), "B3": (1, 1, 100.5, 2, 2, 200.0)}


def test_each_benefit_finding_and_the_first_that_applies(spark):
    x = Extracts()
    for rcd, status in ((0, "A"), (1, "A"), (2, "R")):
        x.person("E1", rcd=rcd, status=status, with_person=False)

    def elect(rcd, plan, effdt="2020-01-01", elect="E", event=0, cost="10"):
        x.add("ps_health_benefit", EMPLID="E1", EMPL_RCD=rcd, COBRA_EVENT_ID=event, PLAN_TYPE=plan, BENEFIT_NBR=0, EFFDT=D(effdt),
              COVERAGE_ELECT=elect, BENEFIT_PLAN="P", DED_CUR=cost and Decimal(cost))

    elect(0, "10")
    elect(1, "10")
    elect(2, "10", cost=None)
    elect(3, "10")
    elect(2, "20", event=5)
    elect(2, "30")
    elect(2, "30", "2021-01-01", "W")
    elect(1, "20")
    frames = x.frames(spark)
    rows = benefits.questionable_elections(frames["ps_health_benefit"], frames["ps_job"], "2026-12-31").collect()
    assert {(r.EMPL_RCD, r.PLAN_TYPE): (r.finding, r.job_status, r.annual_cost) for r in rows} == {
        (1, "10"): ("double_cover", "A", Decimal("260.00")), (2, "10"): ("job_ended", "R", None), (3, "10"): ("no_job", None, Decimal("260.00"))}


def test_positions_take_the_first_set_of_a_location(spark):
    day, later = D("2020-01-01"), D("2027-01-01")
    locations = spark.createDataFrame([("B", "L1", day, "A", "TX"), ("A", "L1", day, "A", "IL"), ("A", "L2", day, None, "IL"), ("A", "L1", later, "A", "NY")],
                                      "SETID string, LOCATION string, EFFDT date, EFF_STATUS string, STATE string")
    posts = [("1", day, "A", "O", "100", "L1"), ("2", day, "A", "F", "100", "L1"), ("2", day, "A", "F", "100", "L1"), ("3", day, "A", " ", None, "L2"),
             ("4", day, "I", "O", "100", "L1"), ("5", later, "A", "O", "100", "L1")]
    rows = positions.positions_by_region(spark.createDataFrame(
        posts, "POSITION_NBR string, EFFDT date, EFF_STATUS string, FILL_STATUS string, DEPTID string, LOCATION string"), locations, "2026-12-31").collect()
    assert {tuple(r) for r in rows} == {("IL", "100", 2, 1, 1, 50.0), (None, None, 1, 0, 0, None)}
