"""Regression, forecast and approximate results against brute force (rows made up for the tests)."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from staffline.jobs import compensation, training
from staffline.jobs.models import attrition_risk_scores
from staffline.operators.regression import adjusted_gap_by_group
from staffline.plans.models import linear_trend_forecast


def test_adjusted_gap_matches_least_squares(spark):
    rng = random.Random(7)
    rows = []
    for fam, n in (("A", 60), ("B", 45), ("C", 10)):
        for _ in range(n):
            grade = rng.choice(["01", "02", "03"])
            female = float(rng.random() < 0.5)
            tenure = rng.uniform(0, 20)
            y = 10 + 0.1 * int(grade) - 0.05 * female + 0.01 * tenure + rng.gauss(0, 0.02)
            rows.append((fam, grade, y, female, tenure))
    df = spark.createDataFrame(rows, "job_family string, GRADE string, y double, female double, tenure double")
    got = {r["job_family"]: (r["coef"], r["rows"]) for r in
           adjusted_gap_by_group(df, "job_family", "GRADE", "y", "female", "tenure", 30).collect()}
    assert set(got) == {"A", "B"}
    for fam in ("A", "B"):
        sub = [r for r in rows if r[0] == fam]
        grades = sorted({r[1] for r in sub})
        x = np.array([[1.0, r[3], r[4]] + [1.0 if r[1] == g else 0.0 for g in grades[1:]] for r in sub])
        beta = np.linalg.lstsq(x, np.array([r[2] for r in sub]), rcond=None)[0]
        assert math.isclose(got[fam][0], beta[1], rel_tol=1e-6, abs_tol=1e-9)
        assert got[fam][1] == len(sub)


def test_trend_forecast_matches_polyfit(spark):
    series = [("d1", t, 10.0 + 2 * t + (t % 3)) for t in range(12)] + [("d2", t, 50.0 - 3 * t) for t in range(12)]
    df = spark.createDataFrame(series, "g string, t int, y double")
    got = {(r["g"], r["step"]): r["forecast"] for r in linear_trend_forecast(df, "g", "t", "y", [1, 2], 11).collect()}
    for g in ("d1", "d2"):
        ts = [s[1] for s in series if s[0] == g]
        ys = [s[2] for s in series if s[0] == g]
        slope, intercept = np.polyfit(ts, ys, 1)
        for step in (1, 2):
            assert math.isclose(got[(g, step)], max(0.0, intercept + slope * (11 + step)), rel_tol=1e-9)


def test_approximate_learners_within_tolerance(spark, data_root):
    source = f"{data_root}/sf0.01"
    approx = {r["COURSE"]: r["learners"] for r in training.approx_learners_by_course(spark, source).collect()}
    exact = {r["COURSE"]: r["n"] for r in spark.read.parquet(f"{source}/ps_training.parquet")
             .groupBy("COURSE").agg(F.count_distinct("EMPLID").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[c] - exact[c]) / exact[c] for c in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approximate_deciles_are_close_in_rank(spark, data_root):
    source = f"{data_root}/sf0.01"
    got = {r["job_family"]: r for r in compensation.approx_salary_quantiles_by_job_family(spark, source).collect()}
    roster = compensation._roster(spark, source, "2026-12-31").where("EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL")
    groups = {}
    for r in roster.select("JOB_FAMILY", "ANNUAL_RT").collect():
        groups.setdefault(r[0], []).append(float(r[1]))
    for fam, values in groups.items():
        values.sort()
        n = len(values)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = max(1, math.ceil(p * n))
            value = got[fam][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (fam, col, value)
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n), (fam, col)


def test_exact_percentiles_of_large_and_small_groups(spark):
    from staffline.operators.quantiles import exact_percentiles
    rng = random.Random(11)
    rows = [("big", round(rng.uniform(0, 1e5), 3)) for _ in range(5000)]
    rows += [("ties", float(v)) for v in [5] * 3000 + [6] * 1500 + [7] * 700]
    rows += [("few", v) for v in (3.0, 1.0, 2.0)] + [(None, 4.0), (None, None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = [0.0, 0.1, 0.5, 0.9, 0.999, 1.0]
    names = [f"q{i}" for i in range(len(ps))]
    got = {r["g"]: [r[n] for n in names] for r in exact_percentiles(df, ["g"], "v", ps, names, accuracy=500).collect()}
    assert "empty" not in got
    for g in ("big", "ties", "few", None):
        values = np.array(sorted(v for k, v in rows if k == g and v is not None))
        for p, value in zip(ps, got[g]):
            assert math.isclose(value, float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-9), (g, p)


def test_trend_counts_missing_months_as_zero(spark):
    df = spark.createDataFrame([("closed", t, 6.0) for t in range(6)], "g string, t int, y double")
    got = {r["step"]: r["forecast"] for r in linear_trend_forecast(df, "g", "t", "y", [1, 2], 11).collect()}
    slope, intercept = np.polyfit(range(12), [6.0] * 6 + [0.0] * 6, 1)
    assert got == {step: max(0.0, intercept + slope * (11 + step)) for step in (1, 2)} == {1: 0.0, 2: 0.0}


def test_gap_is_found_where_tenure_never_varies(spark):
    rows = [("A", str(i % 3), 10.0 - 0.1 * (i % 2), float(i % 2), 5.0) for i in range(60)]
    got = adjusted_gap_by_group(spark.createDataFrame(rows, "g string, c string, y double, x double, z double"), "g", "c", "y", "x", "z").first()
    assert math.isclose(got["coef"], -0.1, rel_tol=1e-9) and got["rows"] == 60


def test_attrition_scores_tell_leavers_apart(spark):
    """Made-up people: those on part time leave within the year, the others stay."""
    job, employment, person = [], [], []
    for i in range(400):
        leaves, year = i % 2 == 1, 2021 + i % 5
        hired = dt.date(year - 3, 3, 1)
        job.append((f"E{i}", 0, hired, 0, "A", "HIR", "D1", "P" if leaves else "F", "N", "S", 50000.0, dt.datetime(year, 1, 1)))
        employment.append((f"E{i}", 0, hired, dt.date(year + 1, 6, 1) if leaves else None))
        person.append((f"E{i}", dt.date(1980, 1, 1)))
    scores = attrition_risk_scores(
        spark.createDataFrame(job, "EMPLID string, EMPL_RCD int, EFFDT date, EFFSEQ int, EMPL_STATUS string, ACTION string, DEPTID string, "
                                   "FULL_PART_TIME string, FLSA_STATUS string, EMPL_TYPE string, ANNUAL_RT double, LASTUPDDTTM timestamp"),
        spark.createDataFrame(employment, "EMPLID string, EMPL_RCD int, HIRE_DT date, TERMINATION_DT date"),
        spark.createDataFrame(person, "EMPLID string, BIRTHDATE date"),
        spark.createDataFrame([], "EMPLID string, COURSE_START_DT date, ATTENDANCE string"), "2025-12-31").collect()
    risk = {r["EMPLID"]: r["attrition_risk"] for r in scores}
    stay, leave = ([risk[f"E{i}"] for i in range(odd, 400, 2)] for odd in (0, 1))
    assert len(risk) == 400 and min(leave) > max(stay)
