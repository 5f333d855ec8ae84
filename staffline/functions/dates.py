"""Age and tenure measured in days to a reference date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions import labels

DAYS_PER_YEAR = 365.25


def as_date(value: str | dt.date | Column | None) -> Column:
    """A date literal (or column); ``None`` means the current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    return F.lit(dt.date.fromisoformat(str(value)))


def date_sql(value: str | dt.date | None) -> str:
    """SQL for a reference date: a literal, ``current_date()`` for ``None``."""
    if value is None:
        return "current_date()"
    return f"DATE'{dt.date.fromisoformat(str(value)).isoformat()}'"


def age_sql(birthdate: str, as_of: str) -> str:
    """Whole years lived: days / 365.25, floored (not calendar age)."""
    return f"CAST(floor(datediff({as_of}, {birthdate}) / {DAYS_PER_YEAR}D) AS BIGINT)"


def service_days_sql(hire_dt: str, termination_dt: str, as_of: str) -> str:
    """Days from hire to termination, or to ``as_of`` while employed (may be negative)."""
    return f"datediff(coalesce({termination_dt}, {as_of}), {hire_dt})"


def tenure_years_sql(days: str) -> str:
    """Service days in 365.25-day years, rounded to one place."""
    return f"CAST(round({days} / {DAYS_PER_YEAR}D, 1) AS DECIMAL(5,1))"


def age_band_sql(age: str) -> str:
    return labels.band_sql(age, labels.AGE_BANDS, labels.AGE_BAND_LAST)


def tenure_band_sql(days: str) -> str:
    """Bands on the day count itself (365-day years), so 364 days is 'Under 1 Year'."""
    return labels.band_sql(days, labels.TENURE_BANDS, labels.TENURE_BAND_LAST)
