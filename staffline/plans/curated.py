"""Benefits, leave and training datasets, each joined to the roster on EMPLID.

The joins use EMPLID alone, so an employee with two roster rows (a second job,
or fan-out) doubles their benefit, leave and training rows; callers that want
one row per election build the roster with ``primary_job_only=True``.  Each
join splits off employees with very many rows (a placeholder worker) so that
no single task receives them all, and spreads the others by their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions import labels
from staffline.functions.rules import DEFAULT_RULES, Rules
from staffline.operators.joins import HOT_KEY_ROWS, skew_split_join, tasks_for

ROSTER_CONTEXT = ("EMPLID", "FIRST_NAME", "LAST_NAME", "DEPT_NAME", "JOB_TITLE", "SERVICE_LINE")

BENEFITS_COLUMNS = ROSTER_CONTEXT + (
    "PLAN_TYPE", "BENEFIT_CATEGORY", "BENEFIT_PLAN", "COVERAGE_ELECT", "ENROLLMENT_STATUS", "COVRG_CD",
    "COVERAGE_LEVEL", "DEDUCTION_PER_PERIOD", "ANNUAL_EE_COST", "COVERAGE_BEGIN_DT",
)
LEAVE_COLUMNS = ROSTER_CONTEXT + (
    "TENURE_YEARS", "LEAVE_TYPE", "AS_OF_DATE", "HRS_CARRIED_OVER", "HRS_EARNED_YTD", "HRS_TAKEN_YTD",
    "HRS_ADJUSTED_YTD", "AVAILABLE_BALANCE",
)
TRAINING_COLUMNS = ROSTER_CONTEXT + (
    "CLINICAL_FLAG", "COURSE", "COURSE_TITLE", "ATTENDANCE", "COMPLETION_STATUS", "TRAINING_REASON",
    "REQUIREMENT_TYPE", "COURSE_START_DT", "COURSE_END_DT", "COURSE_GRADE", "TRAINING_TYPE",
)


# Hours left: carried over, earned, taken and adjusted, each NULL read as 0; may be negative.
AVAILABLE_BALANCE = ("CAST(coalesce(HRS_CARRIED_OVER, 0) + coalesce(HRS_EARNED_YTD, 0) - coalesce(HRS_TAKEN_YTD, 0) "
                     "+ coalesce(HRS_ADJUSTED_YTD, 0) AS DECIMAL(14, 2))")


def available_balance() -> Column:
    return F.expr(AVAILABLE_BALANCE)


def benefits_projection(rules: Rules = DEFAULT_RULES) -> list[str]:
    """SQL for the columns of :func:`benefits_summary` over elections joined to the roster."""
    derived = {
        "BENEFIT_CATEGORY": labels.benefit_category_sql("PLAN_TYPE"),
        "ENROLLMENT_STATUS": labels.decode_sql("COVERAGE_ELECT", labels.ENROLLMENT_STATUS_LABELS),
        "COVERAGE_LEVEL": labels.decode_sql("COVRG_CD", labels.COVERAGE_LEVEL_LABELS),
        "DEDUCTION_PER_PERIOD": "DED_CUR",
        "ANNUAL_EE_COST": f"CAST(DED_CUR * {rules.pay_periods} AS DECIMAL(29, 2))",
    }
    return _projection(BENEFITS_COLUMNS, derived)


def leave_projection() -> list[str]:
    """SQL for the columns of :func:`leave_balances` over accruals joined to the roster."""
    return _projection(LEAVE_COLUMNS, {"LEAVE_TYPE": "BENEFIT_PLAN", "AS_OF_DATE": "ACCRUAL_PROC_DT", "AVAILABLE_BALANCE": AVAILABLE_BALANCE})


def training_projection() -> list[str]:
    """SQL for the columns of :func:`training_compliance` over training records joined to the roster."""
    return _projection(TRAINING_COLUMNS, {
        "COMPLETION_STATUS": labels.decode_sql("ATTENDANCE", labels.COMPLETION_STATUS_LABELS),
        "REQUIREMENT_TYPE": labels.decode_sql("TRAINING_REASON", labels.REQUIREMENT_TYPE_LABELS),
    })


def _projection(columns: tuple[str, ...], derived: dict[str, str]) -> list[str]:
    return [f"{derived[c]} AS {c}" if c in derived else c for c in columns]


def benefits_summary(health_benefit: DataFrame, roster: DataFrame, rules: Rules = DEFAULT_RULES,
                     hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Elected coverage (COVERAGE_ELECT 'E') with labels and annual employee cost."""
    elected = health_benefit.where(F.col("COVERAGE_ELECT") == "E").select(
        "EMPLID", "PLAN_TYPE", "BENEFIT_PLAN", "COVERAGE_ELECT", "COVRG_CD", "DED_CUR", "COVERAGE_BEGIN_DT")
    joined = skew_split_join(elected, roster.select(*ROSTER_CONTEXT), "EMPLID", "inner", hot_key_rows=hot_key_rows,
                             tasks=tasks_for(health_benefit))
    return joined.selectExpr(*benefits_projection(rules))


def leave_balances(leave_accrual: DataFrame, roster: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every accrual row of active employees with the computed available balance."""
    active = roster.where(F.col("EMPL_STATUS") == "A").select(*ROSTER_CONTEXT, "TENURE_YEARS")
    accrual = leave_accrual.select("EMPLID", "BENEFIT_PLAN", "ACCRUAL_PROC_DT", "HRS_CARRIED_OVER",
                                   "HRS_EARNED_YTD", "HRS_TAKEN_YTD", "HRS_ADJUSTED_YTD")
    joined = skew_split_join(accrual, active, "EMPLID", "inner", hot_key_rows=hot_key_rows, tasks=tasks_for(leave_accrual))
    return joined.selectExpr(*leave_projection())


def training_compliance(training: DataFrame, roster: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every training record of a known employee, with completion and requirement labels.

    A placeholder worker may own a large share of training rows, so the join
    splits off employees with more than ``hot_key_rows`` records and joins
    them through a broadcast (see :func:`skew_split_join`).
    """
    records = training.select("EMPLID", "COURSE", "COURSE_TITLE", "ATTENDANCE", "TRAINING_REASON",
                              "COURSE_START_DT", "COURSE_END_DT", "COURSE_GRADE", "TRAINING_TYPE")
    joined = skew_split_join(records, roster.select(*ROSTER_CONTEXT, "CLINICAL_FLAG"), "EMPLID", "inner",
                             hot_key_rows=hot_key_rows, tasks=tasks_for(training))
    return joined.selectExpr(*training_projection())
