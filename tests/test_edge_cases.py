"""Hand-computed answers for band boundaries, fallbacks and join rules."""

from decimal import Decimal

from staffline.plans.curated import benefits_summary, leave_balances, training_compliance
from staffline.plans.metric_views import BENEFITS, COMPENSATION, HEADCOUNT_WORKFORCE, TRAINING_COMPLIANCE
from staffline.plans.roster import ROSTER_COLUMNS, employee_roster
from tests.builders import D, Extracts


def _by_id(df, *cols):
    return {r["EMPLID"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_age_bands_flip_on_the_day_count(spark):
    x = Extracts()
    x.person("E1", birth="1977-01-01")
    x.person("E2", birth="1976-12-31")
    roster = employee_roster(x.frames(spark), "2002-01-01")
    got = _by_id(roster, "AGE", "AGE_BAND")
    assert got == {"E1": (24, "Under 25"), "E2": (25, "25-34")}


def test_nulls_fall_to_the_last_label(spark):
    x = Extracts()
    x.person("E1", birth=None, hire=None, fpt=None, effdt="2010-01-01")
    row = employee_roster(x.frames(spark), "2026-12-31").collect()[0]
    assert row["AGE"] is None and row["TENURE_YEARS"] is None
    assert (row["AGE_BAND"], row["TENURE_BAND"], row["FULL_PART_TIME_DESC"]) == ("55+", "10+ Years", "Per Diem")


def test_tenure_bands_change_at_the_second_of_each_pair(spark):
    x = Extracts()
    as_of = D("2026-12-31")
    pairs = [364, 365, 729, 730, 1824, 1825, 3649, 3650]
    for days in pairs:
        hire = as_of.fromordinal(as_of.toordinal() - days).isoformat()
        x.person(f"E{days}", hire=hire)
    got = _by_id(employee_roster(x.frames(spark), as_of), "TENURE_YEARS", "TENURE_BAND")
    assert got["E364"] == (Decimal("1.0"), "Under 1 Year")
    assert got["E365"] == (Decimal("1.0"), "1-2 Years")
    assert got["E729"][1] == "1-2 Years" and got["E730"][1] == "2-5 Years"
    assert got["E1824"][1] == "2-5 Years" and got["E1825"][1] == "5-10 Years"
    assert got["E3649"][1] == "5-10 Years" and got["E3650"][1] == "10+ Years"


def test_unknown_and_null_codes_pass_through(spark):
    x = Extracts()
    x.person("E1", sex="X")
    x.person("E2", sex=None)
    got = _by_id(employee_roster(x.frames(spark), "2026-12-31"), "GENDER", "GENDER_DESC")
    assert got == {"E1": ("X", "X"), "E2": (None, None)}


def test_ethnicity_missing_row_and_missing_table(spark):
    x = Extracts()
    x.person("E1")
    x.person("E2")
    x.rows["ps_divers_ethnic"] = [r for r in x.rows["ps_divers_ethnic"] if r["EMPLID"] != "E2"]
    with_table = employee_roster(x.frames(spark), "2026-12-31")
    without = employee_roster(x.frames(spark, drop=("ps_divers_ethnic",)), "2026-12-31")
    assert _by_id(with_table, "ETHNICITY_DESC") == {"E1": ("White",), "E2": ("Not Specified",)}
    assert _by_id(without, "ETHNIC_GRP_CD", "ETHNICITY_DESC") == {"E1": (None, "Not Available"),
                                                                  "E2": (None, "Not Available")}
    assert without.schema == with_table.schema
    assert tuple(without.columns) == ROSTER_COLUMNS


def test_lookup_status_p_matches_only_location_and_null_matches_nothing(spark):
    x = Extracts()
    x.rows["ps_dept_tbl"][0]["EFF_STATUS"] = "P"
    x.rows["ps_location_tbl"][0]["EFF_STATUS"] = "P"
    x.rows["ps_jobcode_tbl"][0]["EFF_STATUS"] = "P"
    x.person("E1")
    row = employee_roster(x.frames(spark), "2026-12-31").collect()[0]
    assert (row["DEPT_NAME"], row["LOCATION_NAME"], row["JOB_TITLE"]) == (None, "Main", None)
    assert row["CLINICAL_FLAG"] == "Non-Clinical"
    y = Extracts()
    y.rows["ps_location_tbl"][0]["EFF_STATUS"] = None
    y.person("E1")
    assert employee_roster(y.frames(spark), "2026-12-31").collect()[0]["LOCATION_NAME"] is None


def test_no_primary_name_drops_the_employee(spark):
    x = Extracts()
    x.person("E1")
    x.person("E2", name_type="PRF")
    assert [r["EMPLID"] for r in employee_roster(x.frames(spark), "2026-12-31").collect()] == ["E1"]


def test_history_modes(spark):
    x = Extracts()
    x.person("E1", hire="1999-01-01", effdt="1999-01-01")
    x.add("ps_job", **{**x.rows["ps_job"][0], "EFFDT": D("2001-06-01")})
    x.add("ps_job", **{**x.rows["ps_job"][0], "EFFDT": D("2001-06-01"), "EFFSEQ": 1, "EMPL_STATUS": "T"})
    frames = x.frames(spark)
    plain = employee_roster(frames, "2002-01-01")
    as_of = employee_roster(frames, "2002-01-01", history="as_of")
    measures = ["headcount", "terminated_count"]
    assert plain.count() == 2 and as_of.count() == 1
    assert HEADCOUNT_WORKFORCE.query(plain, [], measures).collect()[0][:] == (1, 0)
    assert HEADCOUNT_WORKFORCE.query(as_of, [], measures).collect()[0][:] == (0, 1)


def test_second_job_doubles_elections_unless_primary_only(spark):
    x = Extracts()
    x.person("E1")
    x.person("E1", rcd=1, with_person=False)
    x.add("ps_health_benefit", EMPLID="E1", EMPL_RCD=0, COBRA_EVENT_ID=0, PLAN_TYPE="10", BENEFIT_NBR=0,
          EFFDT=D("2020-01-01"), COVERAGE_ELECT="E", COVRG_CD="1", DED_CUR=Decimal("100.00"))
    frames = x.frames(spark)
    both = benefits_summary(frames["ps_health_benefit"], employee_roster(frames, "2026-12-31"))
    primary = benefits_summary(frames["ps_health_benefit"],
                               employee_roster(frames, "2026-12-31", primary_job_only=True))
    m = ["enrolled_count", "total_annual_ee_cost"]
    assert both.count() == 2 and BENEFITS.query(both, [], m).collect()[0][:] == (1, 5200.0)
    assert BENEFITS.query(primary, [], m).collect()[0][:] == (1, 2600.0)


def test_plan_type_40_is_other(spark):
    x = Extracts()
    x.person("E1")
    x.add("ps_health_benefit", EMPLID="E1", EMPL_RCD=0, COBRA_EVENT_ID=0, PLAN_TYPE="40", BENEFIT_NBR=0,
          EFFDT=D("2020-01-01"), COVERAGE_ELECT="E", COVRG_CD="9", DED_CUR=None)
    frames = x.frames(spark)
    row = benefits_summary(frames["ps_health_benefit"], employee_roster(frames, "2026-12-31")).collect()[0]
    assert (row["BENEFIT_CATEGORY"], row["COVERAGE_LEVEL"], row["ANNUAL_EE_COST"]) == ("Other", "9", None)


def test_available_balance_reads_null_as_zero(spark):
    x = Extracts()
    x.person("E1")
    x.add("ps_leave_accrual", EMPLID="E1", PLAN_TYPE="50", BENEFIT_PLAN="PTO", ACCRUAL_PROC_DT=D("2026-12-31"),
          HRS_EARNED_YTD=Decimal("40"), HRS_TAKEN_YTD=Decimal("55.5"))
    frames = x.frames(spark)
    row = leave_balances(frames["ps_leave_accrual"], employee_roster(frames, "2026-12-31")).collect()[0]
    assert row["AVAILABLE_BALANCE"] == Decimal("-15.50")


def test_training_measures(spark):
    x = Extracts()
    x.person("E1")
    for i, code in enumerate(["C", "E", "X", None]):
        x.add("ps_training", EMPLID="E1", COURSE_START_DT=D("2026-01-01"), COURSE="C1", SESSION_NBR=str(i),
              COURSE_TITLE="Safety", ATTENDANCE=code, TRAINING_REASON="REQ")
    frames = x.frames(spark)
    records = training_compliance(frames["ps_training"], employee_roster(frames, "2026-12-31"))
    row = TRAINING_COMPLIANCE.query(records, [], ["total_assigned", "completed", "not_completed",
                                                  "compliance_rate", "employees_compliant"]).collect()[0]
    assert row[:] == (4, 1, 2, 25.0, 1)


def test_exact_median_and_people_with_pay(spark):
    x = Extracts()
    for i, pay in enumerate(["50000", "60000", "70001", "90000", None]):
        x.person(f"E{i}", salary=pay)
    roster = employee_roster(x.frames(spark), "2026-12-31")
    row = COMPENSATION.query(roster, [], ["median_annual_salary", "employee_count", "min_salary",
                                          "max_salary"]).collect()[0]
    assert row[:] == (65000.5, 4, 50000.0, 90000.0)


def test_group_of_leavers_is_kept_with_null_means(spark):
    x = Extracts()
    x.person("E1", status="T", term="2020-01-01", deptid="100")
    x.person("E2", status="A", deptid="200")
    roster = employee_roster(x.frames(spark), "2026-12-31")
    rows = {r["department"]: r for r in HEADCOUNT_WORKFORCE.query(
        roster, ["department"], ["headcount", "avg_tenure_years", "clinical_pct", "full_time_pct"]).collect()}
    assert rows["Nursing"]["headcount"] == 0
    assert rows["Nursing"]["avg_tenure_years"] is None and rows["Nursing"]["clinical_pct"] is None
    assert rows["Nursing"]["full_time_pct"] is None
    assert rows[None]["headcount"] == 1


def test_other_statuses_are_in_the_roster_but_not_the_workforce_view(spark):
    x = Extracts()
    for status in ["P", "R", "S", "W", "D", "A"]:
        x.person(f"E{status}", status=status)
    roster = employee_roster(x.frames(spark), "2026-12-31")
    assert roster.count() == 6
    assert HEADCOUNT_WORKFORCE.query(roster, [], ["total_employees"]).collect()[0][0] == 1


def test_measure_metadata_travels_with_the_column(spark):
    x = Extracts()
    x.person("E1")
    roster = employee_roster(x.frames(spark), "2026-12-31")
    out = HEADCOUNT_WORKFORCE.query(roster, ["department"], ["clinical_pct"])
    meta = out.schema["clinical_pct"].metadata
    assert meta["format"] == "percentage" and meta["display_name"]
    assert out.schema["department"].metadata["display_name"] == "Department"


def test_every_dimension_and_measure_resolves(spark):
    from staffline.plans.curated import benefits_summary as bs, training_compliance as tc
    from staffline.plans.metric_views import METRIC_VIEWS
    x = Extracts()
    x.person("E1")
    x.add("ps_health_benefit", EMPLID="E1", EMPL_RCD=0, COBRA_EVENT_ID=0, PLAN_TYPE="10", BENEFIT_NBR=0,
          EFFDT=D("2020-01-01"), COVERAGE_ELECT="E", COVRG_CD="1", DED_CUR=Decimal("10"))
    x.add("ps_training", EMPLID="E1", COURSE_START_DT=D("2026-01-01"), COURSE="C1", SESSION_NBR="1",
          COURSE_TITLE="Safety", ATTENDANCE="C", TRAINING_REASON="REQ")
    frames = x.frames(spark)
    roster = employee_roster(frames, "2026-12-31")
    sources = {"mv_headcount_workforce": roster, "mv_compensation": roster,
               "mv_benefits": bs(frames["ps_health_benefit"], roster),
               "mv_training_compliance": tc(frames["ps_training"], roster)}
    total = 0
    for name, view in METRIC_VIEWS.items():
        out = view.query(sources[name], view.dimension_names)
        assert out.count() == 1
        total += len(view.dimensions)
    assert total >= 41
    assert sum(len(v.measures) for v in METRIC_VIEWS.values()) >= 25


def test_hot_learner_split_keeps_every_row(spark, data_root):
    from staffline.jobs.common import load_roster
    from staffline.sources.tables import read_table
    source = f"{data_root}/odd"
    roster = load_roster(spark, source)
    records = read_table(spark, source, "ps_training")
    plain = training_compliance(records, roster, hot_key_rows=10 ** 12)
    split = training_compliance(records, roster, hot_key_rows=50)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_salted_path_matches_plain_join(spark):
    from staffline.operators import joins
    big = spark.createDataFrame([("h", i) for i in range(300)] + [("g", i) for i in range(150)] + [("c", 1), ("x", 2)],
                                "k string, v int")
    small = spark.createDataFrame([("h", "a"), ("h", "b"), ("c", "z")], "k string, w string")
    for how in ("inner", "left"):
        got = joins.skew_split_join(big, small, "k", how, hot_key_rows=100, salts=4)
        want = big.join(small, "k", how)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_business_email_joins_and_other_kinds_do_not(spark):
    x = Extracts()
    x.person("E1")
    x.person("E2")
    frames = x.frames(spark)
    frames["ps_email_addresses"] = spark.createDataFrame(
        [("E1", "BUSN", "e1@example.com"), ("E1", "HOME", "home@example.com"), ("E2", "HOME", "e2@example.com")],
        "EMPLID string, E_ADDR_TYPE string, EMAIL_ADDR string")
    got = {r["EMPLID"]: r["EMAIL_ADDR"] for r in employee_roster(frames, "2026-12-31").collect()}
    assert got == {"E1": "e1@example.com", "E2": None}


def test_roster_row_worked_by_hand(spark):
    x = Extracts()
    x.person("E1", birth="1980-06-15", sex="F", hire="2010-01-01", salary="60000")
    row = employee_roster(x.frames(spark), "2026-12-31").collect()[0].asDict()
    want = {"EMPLID": "E1", "FULL_NAME": "Doe,E1", "GENDER_DESC": "Female", "AGE": 46, "TENURE_YEARS": 17.0, "DEPT_NAME": "Nursing",
            "LOCATION_NAME": "Main", "STATE": "IL", "JOB_TITLE": "Nurse", "JOB_FAMILY": "NRS", "EMPL_STATUS": "A"}
    assert {k: float(v) if k == "TENURE_YEARS" else v for k, v in row.items() if k in want} == want


def test_benefit_leave_and_training_rows_worked_by_hand(spark):
    x = Extracts()
    x.person("E1", hire="2016-12-31")
    x.person("E2", status="T", with_person=True)
    for who, elect in (("E1", "E"), ("E1", "W"), ("E2", "E"), ("E9", "E")):
        x.add("ps_health_benefit", EMPLID=who, EMPL_RCD=0, PLAN_TYPE="20", EFFDT=D("2020-01-01"), COVERAGE_ELECT=elect,
              COVERAGE_BEGIN_DT=D("2020-02-01"), BENEFIT_PLAN="DEN1", COVRG_CD="4", DED_CUR=Decimal("12.35"))
    for who in ("E1", "E2"):
        x.add("ps_leave_accrual", EMPLID=who, BENEFIT_PLAN="VAC", ACCRUAL_PROC_DT=D("2026-06-30"), HRS_CARRIED_OVER=Decimal("8"),
              HRS_EARNED_YTD=Decimal("40"), HRS_TAKEN_YTD=Decimal("16.5"), HRS_ADJUSTED_YTD=Decimal("-2"))
    x.add("ps_training", EMPLID="E1", COURSE_START_DT=D("2026-01-05"), COURSE="C1", COURSE_TITLE="Safety", ATTENDANCE="N",
          TRAINING_REASON="OPT", TRAINING_TYPE="INT")
    frames = x.frames(spark)
    roster = employee_roster(frames, "2026-12-31")
    context = ("E1", "E1", "Doe", "Nursing", "Nurse", "Unassigned")
    elected = sorted(map(tuple, benefits_summary(frames["ps_health_benefit"], roster).collect()))
    cover = ("20", "Dental", "DEN1", "E", "Enrolled", "4", "Family", Decimal("12.35"), Decimal("321.10"), D("2020-02-01"))
    assert elected == [context + cover, ("E2", "E2", *context[2:], *cover)]
    assert [tuple(r) for r in leave_balances(frames["ps_leave_accrual"], roster).collect()] == [
        (*context, Decimal("10.0"), "VAC", D("2026-06-30"), Decimal("8"), Decimal("40"), Decimal("16.5"), Decimal("-2"), Decimal("29.5"))]
    assert [tuple(r) for r in training_compliance(frames["ps_training"], roster).collect()] == [
        (*context, "Clinical", "C1", "Safety", "N", "No Show", "OPT", "Optional", D("2026-01-05"), None, None, "INT")]


def test_means_totals_and_counts_worked_by_hand(spark):
    x = Extracts()
    x.add("ps_jobcode_tbl", SETID="SHR01", JOBCODE="J2", EFFDT=D("1980-01-01"), EFF_STATUS="A", DESCR="Clerk", JOB_FAMILY="ADM")
    x.person("E1", birth="1980-06-15", salary="60000")
    x.person("E2", birth="1970-06-15", salary="45000.50", jobcode="J2")
    x.person("E3", birth="1950-01-01", salary="99999", status="L")
    x.person("E3", rcd=1, status="L", with_person=False)
    x.person("E4", birth=None, salary=None)
    x.rows["ps_job"][0]["HOURLY_RT"], x.rows["ps_job"][1]["HOURLY_RT"] = Decimal("30.25"), Decimal("20")
    for who, cost in (("E1", "10"), ("E1", "20.5"), ("E2", None)):
        x.add("ps_health_benefit", EMPLID=who, PLAN_TYPE="10", COVERAGE_ELECT="E", COVRG_CD="1", DED_CUR=cost and Decimal(cost))
    frames = x.frames(spark)
    roster = employee_roster(frames, "2026-12-31")
    staff = HEADCOUNT_WORKFORCE.query(roster, [], ["on_leave_count", "avg_age", "clinical_headcount"]).first()
    assert tuple(staff) == (1, 51.0, 2)
    pay = COMPENSATION.query(roster, [], ["avg_annual_salary", "total_salary_cost", "avg_hourly_rate"]).first()
    assert tuple(pay) == (52500.25, 105000.5, 25.125)
    cost = BENEFITS.query(benefits_summary(frames["ps_health_benefit"], roster), [], ["avg_ee_deduction", "avg_annual_ee_cost"]).first()
    assert tuple(cost) == (15.25, 396.5)
