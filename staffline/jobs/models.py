"""Predictive jobs: attrition risk, training no-shows and a headcount forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.jobs.common import DEFAULT_AS_OF
from staffline.plans import history
from staffline.plans import models as plans
from staffline.plans.roster import roster_snapshots
from staffline.session import materialize
from staffline.sources.tables import ROSTER_TABLES, read_table, read_tables


def _years_back(as_of, years: int) -> dt.date:
    day = dt.date.fromisoformat(str(as_of))
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def attrition_risk_scores(job: DataFrame, employment: DataFrame, person: DataFrame, training: DataFrame,
                          as_of=DEFAULT_AS_OF, train_years: int = 4) -> DataFrame:
    """Risk that each active employee leaves within a year of ``as_of``.

    Trains on year-end snapshots 2..``train_years`` years back (outcomes
    known), evaluates on the snapshot one year back, and scores ``as_of``.
    """
    labelled = [_years_back(as_of, k) for k in range(1, train_years + 1)]
    scoring = dt.date.fromisoformat(str(as_of))
    examples = materialize(plans.attrition_examples(job, employment, person, training, labelled + [scoring]))
    train = examples.where(F.col("snapshot") < F.lit(labelled[0]))
    test = examples.where(F.col("snapshot") == F.lit(labelled[0]))
    model, auc = plans.fit_and_evaluate(train, test, plans.ATTRITION_FEATURES, "left_1y")
    scored = model.transform(examples.where(F.col("snapshot") == F.lit(scoring)))
    return scored.select("EMPLID", "DEPTID", plans.positive_probability(scored).alias("attrition_risk"),
                         F.lit(auc).cast("double").alias("holdout_auc"))


def attrition_risk_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score each active employee's risk of leaving within a year (logistic regression)."""
    return attrition_risk_scores(read_table(spark, source_dir, "ps_job"), read_table(spark, source_dir, "ps_employment"),
                                 read_table(spark, source_dir, "ps_person"), read_table(spark, source_dir, "ps_training"),
                                 as_of)


def no_show_scores(training: DataFrame, job: DataFrame, as_of=DEFAULT_AS_OF, test_from=None) -> DataFrame:
    """Probability that each open enrolment (enrolled or waitlisted) ends as a no-show or cancellation.

    Trains on resolved sessions starting before ``test_from`` (default: a year
    before ``as_of``), evaluates on resolved sessions from then to ``as_of``.
    """
    cut = dt.date.fromisoformat(str(test_from)) if test_from else _years_back(as_of, 1)
    end = dt.date.fromisoformat(str(as_of))
    examples = materialize(plans.no_show_examples(training, job))
    resolved = examples.where(F.col("no_show").isNotNull())
    train = resolved.where(F.col("COURSE_START_DT") < F.lit(cut))
    test = resolved.where((F.col("COURSE_START_DT") >= F.lit(cut)) & (F.col("COURSE_START_DT") <= F.lit(end)))
    model, auc = plans.fit_and_evaluate(train, test, plans.NO_SHOW_FEATURES, "no_show")
    scored = model.transform(examples.where(F.col("ATTENDANCE").isin("E", "W")))
    return scored.select("EMPLID", "COURSE", "COURSE_START_DT", "SESSION_NBR", "ATTENDANCE",
                         plans.positive_probability(scored).alias("no_show_risk"),
                         F.lit(auc).cast("double").alias("holdout_auc"))


def training_no_show_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score open enrolments for no-show or cancellation risk (logistic regression)."""
    return no_show_scores(read_table(spark, source_dir, "ps_training"), read_table(spark, source_dir, "ps_job"), as_of)


def headcount_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, history_months: int = 36,
                       horizon: int = 12) -> DataFrame:
    """Monthly active headcount per department for the next ``horizon`` months.

    A least-squares trend per department over ``history_months`` month-end
    point-in-time headcounts (all snapshots built in one pass).  A month in which
    a department has nobody counts as 0, so a closed one fades out.
    """
    last = dt.date.fromisoformat(str(as_of)).replace(day=1)
    first = last
    for _ in range(history_months - 1):
        first = (first - dt.timedelta(days=1)).replace(day=1)
    months = history.month_range(first, last)
    snaps = roster_snapshots(read_tables(spark, source_dir, ROSTER_TABLES), [history.month_end(m) for m in months])
    per_month = (snaps.groupBy(F.col("DEPT_NAME").alias("department"), F.trunc("SNAPSHOT_DATE", "MM").alias("month"))
                 .agg(F.expr("count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A')").alias("headcount")))
    index = F.months_between(F.col("month"), F.lit(first)).cast("int")
    series = per_month.select("department", index.alias("t"), F.col("headcount").cast("double").alias("y"))
    forecast = plans.linear_trend_forecast(series, "department", "t", "y", list(range(1, horizon + 1)),
                                           origin=len(months) - 1)
    return forecast.select("department", F.add_months(F.lit(last), F.col("step")).alias("month"),
                           F.round("forecast", 2).alias("forecast_headcount"))
