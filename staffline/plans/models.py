"""Predictive models over the HR history, trained and scored with Spark ML.

Features come from point-in-time snapshots of the history (what was known on
the snapshot date), labels from what happened afterwards, and evaluation uses
a later period than training (a time split), so the reported AUC is
out-of-sample.  Per-person and per-course history is aggregated by month
before any join, so a placeholder learner or a mandatory course holding a
large share of rows is spread over many (key, month) groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.effective import effective_on_dates
from staffline.operators.joins import never_broadcast
from staffline.operators.merge import latest_rows

JOB_RECORD = ("EMPLID", "EMPL_RCD")


def _classifier(features: Sequence[str], label: str) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01),
    ])


def fit_and_evaluate(train: DataFrame, test: DataFrame, features: Sequence[str], label: str) -> tuple[PipelineModel, float | None]:
    """Fit a scaled logistic regression; area under ROC on ``test`` (None if one class only)."""
    model = _classifier(features, label).fit(train)
    classes = test.agg(F.count_distinct(label)).first()[0]
    if classes < 2:
        return model, None
    auc = BinaryClassificationEvaluator(labelCol=label, metricName="areaUnderROC").evaluate(model.transform(test))
    return model, float(auc)


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# Attrition ----------------------------------------------------------------------------------------

ATTRITION_FEATURES = ("tenure_years", "age", "log_pay", "has_pay", "full_time", "part_time", "exempt", "hourly",
                      "changes_1y", "promotions_3y", "assigned_1y", "completion_rate_1y", "no_shows_1y")


def attrition_examples(job: DataFrame, employment: DataFrame, person: DataFrame, training: DataFrame,
                       snapshots: Sequence[dt.date]) -> DataFrame:
    """One row per person active on their primary job at each snapshot, with features and label.

    ``left_1y`` is 1 when the primary job's termination date falls within a
    year after the snapshot.
    """
    s = F.col("snapshot")
    current = effective_on_dates(job, JOB_RECORD, snapshots, out_col="snapshot")
    active = current.where((F.col("EMPL_RCD") == 0) & (F.col("EMPL_STATUS") == "A"))
    active = latest_rows(active.drop("LASTUPDDTTM"), ["EMPLID", "snapshot"], ["EFFDT", "EFFSEQ"])
    hist = job.dropDuplicates().select("EMPLID", "EFFDT", "ACTION")
    snap_arr = F.array(*[F.lit(d) for d in sorted(snapshots)])
    tagged_hist = hist.select("*", F.explode(F.filter(
        snap_arr, lambda d: (F.col("EFFDT") <= d) & (F.col("EFFDT") > F.date_sub(d, 3 * 365)))).alias("snapshot"))
    moves = tagged_hist.groupBy("EMPLID", "snapshot").agg(
        F.count_if(F.col("EFFDT") > F.date_sub(s, 365)).alias("changes_1y"),
        F.count_if(F.col("ACTION") == "PRO").alias("promotions_3y"))
    courses = training.select("EMPLID", "COURSE_START_DT", "ATTENDANCE").select("*", F.explode(F.filter(
        snap_arr, lambda d: (F.col("COURSE_START_DT") <= d) & (F.col("COURSE_START_DT") > F.date_sub(d, 365))))
        .alias("snapshot"))
    learning = courses.groupBy("EMPLID", "snapshot").agg(
        F.count(F.lit(1)).alias("assigned_1y"),
        F.count_if(F.col("ATTENDANCE") == "C").alias("completed_1y"),
        F.count_if(F.col("ATTENDANCE").isin("N", "X")).alias("no_shows_1y"))
    emp = employment.where(F.col("EMPL_RCD") == 0).groupBy("EMPLID").agg(
        F.min("HIRE_DT").alias("HIRE_DT"), F.max("TERMINATION_DT").alias("TERMINATION_DT"))
    born = person.select("EMPLID", "BIRTHDATE").dropDuplicates(["EMPLID"])
    rows = (active.join(never_broadcast(emp), "EMPLID", "left").join(never_broadcast(born), "EMPLID", "left")
            .join(never_broadcast(moves), ["EMPLID", "snapshot"], "left")
            .join(never_broadcast(learning), ["EMPLID", "snapshot"], "left"))
    z = F.lit(0.0)
    pay = F.col("ANNUAL_RT").cast("double")
    return rows.select(
        "EMPLID", "DEPTID", "snapshot",
        F.coalesce(F.datediff(s, F.col("HIRE_DT")) / F.lit(365.25), z).alias("tenure_years"),
        F.coalesce(F.datediff(s, F.col("BIRTHDATE")) / F.lit(365.25), F.lit(40.0)).alias("age"),
        F.coalesce(F.when(pay > 0, F.log(pay)), z).alias("log_pay"),
        (pay > 0).cast("double").alias("has_pay"),
        (F.col("FULL_PART_TIME") == "F").cast("double").alias("full_time"),
        (F.col("FULL_PART_TIME") == "P").cast("double").alias("part_time"),
        (F.col("FLSA_STATUS") == "E").cast("double").alias("exempt"),
        (F.col("EMPL_TYPE") == "H").cast("double").alias("hourly"),
        F.coalesce(F.col("changes_1y"), F.lit(0)).cast("double").alias("changes_1y"),
        F.coalesce(F.col("promotions_3y"), F.lit(0)).cast("double").alias("promotions_3y"),
        F.coalesce(F.col("assigned_1y"), F.lit(0)).cast("double").alias("assigned_1y"),
        F.coalesce(F.col("completed_1y") / F.col("assigned_1y"), z).alias("completion_rate_1y"),
        F.coalesce(F.col("no_shows_1y"), F.lit(0)).cast("double").alias("no_shows_1y"),
        ((F.col("TERMINATION_DT") > s) & (F.col("TERMINATION_DT") <= F.date_add(s, 365))).cast("double")
        .alias("left_1y"),
    ).fillna(0.0, subset=["has_pay", "full_time", "part_time", "exempt", "hourly", "left_1y"])


# Training no-shows ----------------------------------------------------------------------------------

NO_SHOW_FEATURES = ("learner_prior", "learner_no_show_rate", "course_prior", "course_no_show_rate",
                    "required", "external", "prereq_met", "active_at_start")


def _prior_rates(outcomes: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per (key, month): resolved sessions and no-show share up to and including that month."""
    monthly = outcomes.groupBy(key, "month").agg(F.count(F.lit(1)).alias("n"), F.sum("no_show").alias("bad"))
    window = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        key, "month",
        F.coalesce(F.sum("n").over(window), F.lit(0)).cast("double").alias(f"{prefix}_prior"),
        F.coalesce(F.sum("bad").over(window) / F.sum("n").over(window), F.lit(0.0)).alias(f"{prefix}_no_show_rate"))


def no_show_examples(training: DataFrame, job: DataFrame) -> DataFrame:
    """Training rows with learner, course and history features; ``no_show`` for resolved ones.

    History features only use months before the session's month.  Rows
    without a resolved outcome (enrolled, waitlisted) carry a NULL label.
    """
    rows = training.dropDuplicates().withColumn("month", F.trunc("COURSE_START_DT", "MM"))
    resolved = F.col("ATTENDANCE").isin("C", "N", "X")
    rows = rows.withColumn("no_show", F.when(resolved, F.col("ATTENDANCE").isin("N", "X").cast("double")))
    outcomes = rows.where(F.col("no_show").isNotNull())
    learner = _prior_rates(outcomes, "EMPLID", "learner")
    course = _prior_rates(outcomes, "COURSE", "course")
    # Learners and courses are looked up by their latest month at or before each session month.
    learner_months = rows.select("EMPLID", "month").dropDuplicates()
    course_months = rows.select("COURSE", "month").dropDuplicates()
    learner_at = _as_of_month(learner_months, learner, "EMPLID", "learner")
    course_at = _as_of_month(course_months, course, "COURSE", "course")
    status = _status_by_month(job, rows.select("EMPLID", "month").dropDuplicates())
    feats = (rows.join(never_broadcast(learner_at), ["EMPLID", "month"], "left")
             .join(course_at, ["COURSE", "month"], "left")
             .join(never_broadcast(status), ["EMPLID", "month"], "left"))
    z = F.lit(0.0)
    return feats.select(
        "EMPLID", "COURSE", "COURSE_START_DT", "SESSION_NBR", "ATTENDANCE", "no_show",
        F.coalesce("learner_prior", z).alias("learner_prior"),
        F.coalesce("learner_no_show_rate", z).alias("learner_no_show_rate"),
        F.coalesce("course_prior", z).alias("course_prior"),
        F.coalesce("course_no_show_rate", z).alias("course_no_show_rate"),
        (F.col("TRAINING_REASON") == "REQ").cast("double").alias("required"),
        (F.col("TRAINING_TYPE") == "EXT").cast("double").alias("external"),
        (F.col("PREREQ_MET") == "Y").cast("double").alias("prereq_met"),
        F.coalesce("active_at_start", z).alias("active_at_start"),
    ).fillna(0.0, subset=["required", "external", "prereq_met"])


def _as_of_month(wanted: DataFrame, history: DataFrame, key: str, prefix: str) -> DataFrame:
    """For each (key, month) wanted, the cumulative history of that key's latest earlier month.

    Both sides are per (key, month), so the union and window stay small even
    for a key with many rows in the raw table.  A wanted month sorts before a
    history row of the same month, so a session never sees its own month.
    """
    both = (wanted.select(key, "month", F.lit(1).alias("__want"))
            .unionByName(history.withColumn("__want", F.lit(0)), allowMissingColumns=True))
    window = (Window.partitionBy(key).orderBy(F.col("month"), F.col("__want").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    cols = [f"{prefix}_prior", f"{prefix}_no_show_rate"]
    filled = both.select(key, "month", "__want", *[F.last(c, ignorenulls=True).over(window).alias(c) for c in cols])
    return filled.where(F.col("__want") == 1).drop("__want")


def _status_by_month(job: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whether the learner's primary job was active at the start of each wanted month."""
    months = wanted.select("month").dropDuplicates()
    firsts = sorted(r[0] for r in months.collect())
    if not firsts:
        return wanted.withColumn("active_at_start", F.lit(0.0))
    at = effective_on_dates(job.where(F.col("EMPL_RCD") == 0), JOB_RECORD, firsts, out_col="month")
    return at.groupBy("EMPLID", "month").agg(F.max((F.col("EMPL_STATUS") == "A").cast("double")).alias("active_at_start"))


# Headcount forecast -------------------------------------------------------------------------------

def linear_trend_forecast(history: DataFrame, group: str, t: str, y: str, horizon: Sequence[int],
                          origin: int | None = None) -> DataFrame:
    """Per group, least-squares line of ``y`` on ``t`` at ``origin + step`` for each horizon step (floored at 0).

    ``origin`` defaults to each group's last ``t``.  If it is given, every series
    runs from 0 to ``origin``, and a time without a row counts as 0.  Fitted from
    five sums per group, so a group of any size is one row.
    """
    sums = history.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(F.col(t) * F.col(t)).alias("stt"), F.sum(F.col(t) * F.col(y)).alias("sty"),
        F.max(t).alias("last_t"))
    if origin is not None:
        times = range(origin + 1)
        sums = sums.withColumns({"n": F.lit(len(times)), "st": F.lit(sum(times)), "stt": F.lit(sum(i * i for i in times))})
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    last_t = F.col("last_t") if origin is None else F.lit(origin)
    fitted = sums.select(group, last_t.alias("last_t"), slope.alias("slope"),
                         ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"))
    steps = F.explode(F.array(*[F.lit(h) for h in horizon])).alias("step")
    ahead = fitted.select(group, "last_t", "slope", "intercept", steps)
    value = F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step"))
    return ahead.select(group, "step", F.greatest(value, F.lit(0.0)).alias("forecast"), "slope", "intercept")
