"""Counting, for each row of a group, the rows that are greater in two columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values of the second column are counted in bands of this width first, so that no window holds a whole large group.
BAND_WIDTH = 100


def with_greater_in_both(df: DataFrame, groups: Sequence[str], first: str, second: str, count: str, highest: str) -> DataFrame:
    """Rows of ``df`` for which others of their group have a greater ``first`` and a greater ``second``.

    Adds their number as ``count`` and their greatest ``second`` as ``highest``.  ``first`` must be a column of few
    different values, such as dates, and ``second`` a number; neither may be NULL.

    No rows are paired.  The values of ``first`` are numbered, and two numbers differ first at exactly one binary
    digit.  So for each digit, rows with a 0 there count those with a 1 among the rows that agree in all higher digits.
    """
    groups = list(groups)
    points = df.groupBy(*groups, first, second).agg(F.count("*").alias("__n"))
    later = Window.partitionBy(*groups).orderBy(F.desc(first))
    steps = points.groupBy(*groups, first).agg(F.max(second).alias("__top")).withColumns({
        highest: F.max("__top").over(later.rowsBetween(Window.unboundedPreceding, -1)), "__place": F.row_number().over(later.orderBy(first)) - 1,
        "__digits": F.length(F.bin(F.count("*").over(Window.partitionBy(*groups))))}).drop("__top")
    placed = points.join(steps, [*groups, first]).withColumn("__seeks", F.coalesce(F.col(highest) > F.col(second), F.lit(False)))
    digits = placed.withColumn("__digit", F.explode(F.sequence(F.lit(0), F.col("__digits") - 1))).withColumns({
        "__block": F.expr("shiftright(__place, __digit + 1)"), "__one": F.expr("shiftright(__place, __digit) & 1"),
        "__band": F.floor(F.col(second) / BAND_WIDTH)}).where("__one = 1 OR __seeks")

    block = [*groups, "__digit", "__block"]
    greater = Window.partitionBy(*block).orderBy(F.desc("__band")).rowsBetween(Window.unboundedPreceding, -1)
    counted = F.when(F.col("__one") == 1, F.col("__n")).otherwise(0)
    bands = digits.groupBy(*block, "__band").agg(F.sum(counted).alias("__in_band")).withColumn("__above", F.coalesce(F.sum("__in_band").over(greater), F.lit(0)))
    # At equal values, rows that count others come before those that are counted.
    within = Window.partitionBy(*block, "__band").orderBy(F.desc(second), "__one").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = digits.withColumn("__before", F.sum(counted).over(within)).where("__one = 0").join(bands, [*block, "__band"])
    totals = found.groupBy(*groups, first, second, highest).agg(F.sum(F.col("__before") + F.col("__above")).alias(count))
    return df.join(totals, [*groups, first, second])
