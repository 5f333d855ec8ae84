"""Training jobs: every training record joined to the roster
(``training_compliance``) and the ``mv_training_compliance`` metric view over
required training (leavers included), plus completion counts from the raw
extract.  Completion means attendance 'C'; cancellations, no-shows, enrolments
and raw codes are "not completed", while a NULL status counts in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.functions.rules import DEFAULT_RULES, Rules
from staffline.jobs.common import DEFAULT_AS_OF, load_roster
from staffline.jobs.history import current_rows
from staffline.operators.effective import effective_as_of
from staffline.operators.joins import broadcast_if_bounded
from staffline.plans.curated import training_compliance as build_training
from staffline.plans.metric_views import PEOPLE_NOT_COMPLETED
from staffline.plans.metric_views import TRAINING_COMPLIANCE as MV
from staffline.sources.tables import read_table


def _records(spark, source_dir, as_of) -> DataFrame:
    return build_training(read_table(spark, source_dir, "ps_training"), load_roster(spark, source_dir, as_of))


def training_compliance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All training records of known employees, labelled, per roster row."""
    return _records(spark, source_dir, as_of)


def training_compliance_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Required assignments, completions, rate and compliant people by course title and clinical flag."""
    return MV.query(_records(spark, source_dir, as_of), ["course_title", "clinical_flag"],
                    ["total_assigned", "completed", "not_completed", "compliance_rate", "employees_compliant"])


def compliance_by_course(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compliance rate, completions and non-completions per course title, lowest rate first."""
    return MV.query(_records(spark, source_dir, as_of), ["course_title"],
                    ["compliance_rate", "completed", "not_completed"], order_by=[("compliance_rate", True)])


def overall_training_compliance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completion rate of all required training rows."""
    return MV.query(_records(spark, source_dir, as_of), [], ["compliance_rate"])


def weakest_courses(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Course titles by completion rate of required training, lowest first."""
    return MV.query(_records(spark, source_dir, as_of), ["course_title"], ["compliance_rate"],
                    order_by=[("compliance_rate", True)])


def clinical_training_gaps(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Required training of clinical staff not completed: rows and distinct people."""
    return MV.with_measures(PEOPLE_NOT_COMPLETED).query(_records(spark, source_dir, as_of), [], ["not_completed", "people_not_completed"],
                    where={"clinical_flag": "Clinical"})


def completed_sessions(training: DataFrame) -> DataFrame:
    """Distinct training rows completed ('C') with an end date."""
    return (training.where((F.col("ATTENDANCE") == "C") & F.col("COURSE_END_DT").isNotNull())
            .dropDuplicates())


def training_completions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed sessions and distinct learners per course and month of completion.

    The placeholder learner counts like anyone else; its rows spread over
    courses and months, and the distinct count aggregates partially per
    (course, month, learner) before the shuffle.
    """
    done = completed_sessions(read_table(spark, source_dir, "ps_training"))
    return (done.groupBy("COURSE", F.trunc("COURSE_END_DT", "MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("completions"), F.count_distinct("EMPLID").alias("learners")))


def approx_learners_by_course(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct learners per course (HyperLogLog++, relative error ``rsd``).

    A fixed-size sketch per course replaces the exact distinct set, so the
    hot compliance course costs no more memory than any other.
    """
    training = read_table(spark, source_dir, "ps_training")
    return training.groupBy("COURSE").agg(F.approx_count_distinct("EMPLID", rsd).alias("learners"))


def overdue_assignments(assignments: DataFrame, training: DataFrame, job: DataFrame, jobcodes: DataFrame, as_of=DEFAULT_AS_OF,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Required assignments past their due date that active employees have not completed by ``as_of``.

    Any completion from the day of the assignment on counts, late ones too.  It exists exactly if the latest one isn't
    before that day, so sessions shrink to one row per person and course before they meet the assignments.
    """
    day = dates.as_date(as_of)
    due = assignments.where((F.col("TRAINING_REASON") == "REQ") & (F.col("DUE_DT") < day)).select(
        "EMPLID", "COURSE", "ASSIGN_DT", "DUE_DT").dropDuplicates()
    ended = F.coalesce("COURSE_END_DT", "COURSE_START_DT")
    done = training.where((F.col("ATTENDANCE") == "C") & (ended <= day)).groupBy("EMPLID", "COURSE").agg(F.max(ended).alias("completed"))
    late = due.join(done, ["EMPLID", "COURSE"], "left").where("completed IS NULL OR completed < ASSIGN_DT")
    people = current_rows(job, as_of).where("EMPL_RCD = 0 AND EMPL_STATUS = 'A'").select("EMPLID", "DEPTID", "JOBCODE").dropDuplicates()
    clinical = effective_as_of(jobcodes, ["JOBCODE"], day).where((F.col("EFF_STATUS") == "A") & F.col("JOB_FAMILY").isin(*rules.clinical_families))
    clinical = broadcast_if_bounded(clinical.select("JOBCODE", F.lit("Clinical").alias("clinical")).dropDuplicates(), counted=jobcodes)
    return late.join(people, "EMPLID").join(clinical, "JOBCODE", "left").select(
        "EMPLID", "COURSE", "ASSIGN_DT", "DUE_DT", F.datediff(day, "DUE_DT").alias("days_overdue"), F.col("DEPTID").alias("department_id"),
        F.coalesce("clinical", F.lit("Non-Clinical")).alias("clinical_flag"))


def overdue_training(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Required training that active employees should have completed by ``as_of``, with the days since it was due."""
    tables = [read_table(spark, source_dir, name) for name in ("ps_trn_assign", "ps_training", "ps_job", "ps_jobcode_tbl")]
    return overdue_assignments(*tables, as_of=as_of)
