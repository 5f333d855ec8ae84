"""Vacancy reporting from the dated position table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.jobs.common import DEFAULT_AS_OF
from staffline.operators.effective import effective_as_of
from staffline.operators.joins import broadcast_if_bounded
from staffline.sources.tables import read_table


def positions_by_region(positions: DataFrame, locations: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open and filled positions at ``as_of`` per state of the workplace and department.

    A location in several sets of the same date counts with the first set.  Unknown and closed locations have no region.
    """
    day = dates.as_date(as_of)
    current = effective_as_of(positions.select("POSITION_NBR", "EFFDT", "EFF_STATUS", "FILL_STATUS", "DEPTID", "LOCATION"), ["POSITION_NBR"], day)
    latest = locations.where(F.col("EFFDT") <= day).groupBy("LOCATION").agg(
        F.min_by(F.struct("STATE", "EFF_STATUS"), F.struct(-F.unix_date("EFFDT"), "SETID")).alias("row"))
    regions = latest.where("row.EFF_STATUS != 'I'").select("LOCATION", F.col("row.STATE").alias("region"))
    placed = current.where("EFF_STATUS = 'A'").join(broadcast_if_bounded(regions, counted=locations), "LOCATION", "left")
    counts = placed.groupBy("region", F.col("DEPTID").alias("department_id")).agg(
        F.count("*").alias("positions"), F.count_if(F.col("FILL_STATUS") == "O").alias("open_positions"),
        F.count_if(F.col("FILL_STATUS") == "F").alias("filled_positions"))
    return counts.withColumn("open_rate", F.try_divide(100.0 * F.col("open_positions"), F.col("open_positions") + F.col("filled_positions")))


def open_positions_by_region(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where positions stand open: open and filled ones per region and department."""
    return positions_by_region(read_table(spark, source_dir, "ps_position_data"), read_table(spark, source_dir, "ps_location_tbl"), as_of)


def vacancies(positions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``(POSITION_NBR, DEPTID, opened, closed, outcome)``: each time a position stood open, known up to ``as_of``.

    A vacancy runs from the first row that calls the position open to the next that calls it ``filled`` or
    ``abolished``; without one it is ``open`` and ``closed`` is NULL.
    """
    state = (F.when(~F.col("EFF_STATUS").eqNullSafe("A"), "abolished").when(F.col("FILL_STATUS") == "O", "open")
             .when(F.col("FILL_STATUS") == "F", "filled"))
    rows = positions.where(F.col("EFFDT") <= dates.as_date(as_of)).select("POSITION_NBR", "EFFDT", "DEPTID", state.alias("state"))
    in_order = Window.partitionBy("POSITION_NBR").orderBy("EFFDT")
    told = rows.where("state IS NOT NULL").distinct().withColumn("before", F.lag("state").over(in_order))
    turns = told.where("state != 'open' OR before IS NULL OR before != 'open'")
    turns = turns.withColumns({"closed": F.lead("EFFDT").over(in_order), "outcome": F.coalesce(F.lead("state").over(in_order), F.lit("open"))})
    return turns.where("state = 'open'").select("POSITION_NBR", "DEPTID", F.col("EFFDT").alias("opened"), "closed", "outcome")


def time_to_fill(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long positions stood open before someone filled them, per department and year, and how many still are."""
    found = vacancies(read_table(spark, source_dir, "ps_position_data"), as_of)
    days = F.when(F.col("outcome") == "filled", F.datediff("closed", "opened"))
    still = F.when(F.col("outcome") == "open", F.datediff(dates.as_date(as_of), "opened"))
    count = lambda outcome: F.count_if(F.col("outcome") == outcome)
    # The exact median keeps one counter per length in days, however many vacancies there are.
    return found.groupBy(F.year("opened").alias("year"), F.col("DEPTID").alias("department_id")).agg(
        F.count("*").alias("vacancies"), count("filled").alias("filled"), count("abolished").alias("abolished"), count("open").alias("still_open"),
        F.avg(days).alias("mean_days_to_fill"), F.percentile(days, F.lit(0.5)).alias("median_days_to_fill"), F.max(still).alias("longest_open_days"))
