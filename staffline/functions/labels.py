"""Code-to-label decodes and ordered bands, as plain Spark ``CASE`` expressions.

Each table below lists source-system codes and the labels the curated datasets
show for them.  Codes compare exactly (case and spaces matter).  Where a
decode has no fallback, unknown codes and NULL pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes and their labels.
GENDER_LABELS = {"M": "Male", "F": "Female", "U": "Unknown", "O": "Other"}

# Marital status codes and their labels.
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married", "D": "Divorced", "W": "Widowed"}

# Ethnic group codes and their labels; anything else is 'Not Specified'.
ETHNICITY_LABELS = {
    "1": "White",
    "2": "Black/African American",
    "3": "Hispanic/Latino",
    "4": "Asian",
    "5": "American Indian/Alaska Native",
    "6": "Native Hawaiian/Pacific Islander",
    "7": "Two or More Races",
}
ETHNICITY_FALLBACK = "Not Specified"
ETHNICITY_ABSENT = "Not Available"

# Employee status codes and their labels.
EMPLOYEE_STATUS_LABELS = {
    "A": "Active",
    "T": "Terminated",
    "L": "Leave of Absence",
    "R": "Retired",
    "S": "Suspended",
    "P": "Leave with Pay",
    "W": "Short Work Break",
    "D": "Deceased",
}

# Full/part-time codes and their labels; anything else, NULL too, is 'Per Diem'.
FULL_PART_TIME_LABELS = {"F": "Full-Time", "P": "Part-Time"}
FULL_PART_TIME_FALLBACK = "Per Diem"

# Employee type codes and their labels.
EMPLOYEE_TYPE_LABELS = {"S": "Salaried", "H": "Hourly"}

# FLSA status codes and their labels.
FLSA_LABELS = {"E": "Exempt", "N": "Non-Exempt"}

# Benefit plan-type first characters and the benefit category they denote.
BENEFIT_CATEGORY_BY_PREFIX = {
    "1": "Medical",
    "2": "Dental",
    "3": "Vision",
    "6": "Life Insurance",
    "7": "Disability",
}
BENEFIT_CATEGORY_FALLBACK = "Other"
BENEFIT_CATEGORIES = ("Medical", "Dental", "Vision", "Life Insurance", "Disability", "Other")

# Coverage election codes and their labels.
ENROLLMENT_STATUS_LABELS = {"E": "Enrolled", "T": "Terminated", "W": "Waived"}

# Coverage codes and their labels.
COVERAGE_LEVEL_LABELS = {"1": "Employee Only", "2": "EE + Spouse", "3": "EE + Children", "4": "Family"}

# Training attendance codes and their labels.
COMPLETION_STATUS_LABELS = {
    "C": "Completed",
    "E": "Enrolled",
    "W": "Waitlisted",
    "N": "No Show",
    "X": "Cancelled",
}

# Training reason codes and their labels.
REQUIREMENT_TYPE_LABELS = {"REQ": "Required", "OPT": "Optional", "CER": "Certification"}

# Age bands: (exclusive upper bound in whole years, label), then the last label.
AGE_BANDS = ((25, "Under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"))
AGE_BAND_LAST = "55+"

# Tenure bands: (exclusive upper bound in days of service, label), then the last label.
TENURE_BANDS = ((365, "Under 1 Year"), (730, "1-2 Years"), (1825, "2-5 Years"), (3650, "5-10 Years"))
TENURE_BAND_LAST = "10+ Years"


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_sql(expr: str, labels: Mapping[str, str], fallback: str | None = None) -> str:
    """``CASE expr WHEN k THEN v ... ELSE fallback END`` as SQL; no fallback keeps the code."""
    whens = " ".join(f"WHEN {sql_string(k)} THEN {sql_string(v)}" for k, v in labels.items())
    other = sql_string(fallback) if fallback is not None else expr
    return f"CASE {expr} {whens} ELSE {other} END"


def band_sql(expr: str, bounds: Sequence[tuple[float, str]], last: str) -> str:
    """First label whose bound exceeds ``expr``; ``last`` otherwise, NULL too."""
    whens = " ".join(f"WHEN {expr} < {bound} THEN {sql_string(label)}" for bound, label in bounds)
    return f"CASE {whens} ELSE {sql_string(last)} END"


def benefit_category_sql(plan_type: str) -> str:
    """Benefit category from the first character of the plan type."""
    whens = " ".join(f"WHEN startswith({plan_type}, {sql_string(p)}) THEN {sql_string(label)}"
                     for p, label in BENEFIT_CATEGORY_BY_PREFIX.items())
    return f"CASE {whens} ELSE {sql_string(BENEFIT_CATEGORY_FALLBACK)} END"


def decode(column: str, labels: Mapping[str, str], fallback: str | None = None) -> Column:
    """Column form of :func:`decode_sql` for a named column."""
    return F.expr(decode_sql(f"`{column}`", labels, fallback))


def band(column: str, bounds: Sequence[tuple[float, str]], last: str) -> Column:
    return F.expr(band_sql(f"`{column}`", bounds, last))


def benefit_category(column: str) -> Column:
    return F.expr(benefit_category_sql(f"`{column}`"))
