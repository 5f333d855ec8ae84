"""Effective-dated history: rows in effect at a date, and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(df: DataFrame, date_col: str = "EFFDT", seq_col: str = "EFFSEQ") -> list[str]:
    """The ordering columns of a dated table: its date, then its sequence if it has one."""
    return [date_col] + ([seq_col] if seq_col in df.columns else [])


def effective_as_of(df: DataFrame, keys: Sequence[str], as_of: Column | None,
                    date_col: str = "EFFDT", seq_col: str = "EFFSEQ") -> DataFrame:
    """Per key, the rows with the greatest (date, sequence) on or before ``as_of``.

    Distinct rows tied on the order all stay; exact repeats are kept once.
    A key with no row on or before ``as_of`` contributes nothing.  One shuffle
    on the key: the rank filter is applied per key partition (and partially
    before the shuffle), and the final de-duplication reuses that partitioning.
    """
    rows = df if as_of is None else df.where(F.col(date_col) <= as_of)
    order = [F.col(c).desc() for c in order_columns(df, date_col, seq_col)]
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = rows.withColumn("__rank", F.rank().over(window)).where(F.col("__rank") == 1).drop("__rank")
    return ranked.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the distinct rows with the greatest ``order`` (ties all kept)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("__rank", F.rank().over(window)).where(F.col("__rank") == 1)
            .drop("__rank").dropDuplicates())


def last_of_each_date(df: DataFrame, keys: Sequence[str], next_col: str, date_col: str = "EFFDT",
                      seq_col: str = "EFFSEQ") -> DataFrame:
    """Per key and date, the distinct rows with the last sequence; ``next_col`` is the key's next later date.

    ``next_col`` is NULL for the latest date.  Rows without a date are left out.
    One shuffle on the key serves the windows and the de-duplication.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.unix_date(date_col).desc())
    later = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    rows = df.where(F.col(date_col).isNotNull()).withColumn(next_col, F.min(date_col).over(later))
    if seq_col in df.columns:
        same_date = newest_first.rangeBetween(Window.currentRow, Window.currentRow)
        rows = rows.withColumn("__last", F.max(seq_col).over(same_date))
        rows = rows.where(F.col(seq_col).eqNullSafe(F.col("__last"))).drop("__last")
    return rows.dropDuplicates()


def validity_intervals(df: DataFrame, keys: Sequence[str], date_col: str = "EFFDT",
                       seq_col: str = "EFFSEQ") -> DataFrame:
    """Per key, turn dated rows into non-overlapping ``[valid_from, valid_to]`` intervals.

    Only the last sequence of each date forms an interval; ``valid_to`` is the
    day before the record's next later date, NULL for the latest.
    """
    rows = last_of_each_date(df, keys, "__next", date_col, seq_col)
    return (rows.withColumn("valid_from", F.col(date_col)).withColumn("valid_to", F.date_sub("__next", 1))
            .drop("__next"))


def effective_on_dates(df: DataFrame, keys: Sequence[str], dates: Sequence, out_col: str = "__asof",
                       date_col: str = "EFFDT", seq_col: str = "EFFSEQ") -> DataFrame:
    """Rows in effect at each of several dates, tagged with that date in ``out_col``.

    The multi-date form of :func:`effective_as_of`.  A row is copied only to
    the dates from its own up to the key's next one, so the result has no more
    rows than the single-date results together.
    """
    rows = last_of_each_date(df, keys, "__next", date_col, seq_col)
    wanted = F.array(*[F.lit(d) for d in sorted(dates)])
    covered = F.filter(wanted, lambda d: (d >= F.col(date_col)) & (F.col("__next").isNull() | (d < F.col("__next"))))
    return rows.withColumn(out_col, F.explode(covered)).drop("__next")
