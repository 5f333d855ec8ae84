"""Benefit reports that need more than a metric-view query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions import labels
from staffline.operators.effective import latest_per_key

ELECTION_KEY = ("EMPLID", "EMPL_RCD", "COBRA_EVENT_ID", "PLAN_TYPE", "BENEFIT_NBR")


def current_elections(health_benefit: DataFrame, as_of: Column) -> DataFrame:
    """Per election key, the distinct row with the greatest EFFDT on or before ``as_of``."""
    dated = health_benefit.where(F.col("EFFDT") <= as_of)
    return latest_per_key(dated, ELECTION_KEY, ["EFFDT"])


def active_and_enrolled(roster: DataFrame, benefits: DataFrame, by: list[str], categories=None):
    """Distinct active people (per ``by`` group) and distinct enrolled (EMPLID, category) pairs.

    Joining the two keeps only active people as enrolled, unlike a ratio of
    enrolled to active counts (which would include leavers' elections).
    """
    active = roster.where(F.col("EMPL_STATUS") == "A").select(*by, "EMPLID").dropDuplicates()
    enrolled = benefits.select("EMPLID", "BENEFIT_CATEGORY").dropDuplicates()
    if categories is not None:
        enrolled = enrolled.where(F.col("BENEFIT_CATEGORY").isin(*categories))
    return active, enrolled


def category_spine(df: DataFrame, categories=labels.BENEFIT_CATEGORIES) -> DataFrame:
    """Each row of ``df`` once per benefit category (a fixed list of six)."""
    return df.withColumn("benefit_category", F.explode(F.array(*[F.lit(c) for c in categories])))
