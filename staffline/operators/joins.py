"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Organisation lookups (departments, locations, job codes) hold hundreds to
# thousands of rows whatever the workforce size.  A side is broadcast only
# after its row count is checked against this bound; a larger side takes a
# shuffle join.
LOOKUP_BROADCAST_MAX_ROWS = 200_000


def never_broadcast(side: DataFrame) -> DataFrame:
    """``side`` for a shuffle join, however small it looks.

    For tables that grow with the workforce.  Spark estimates a side by its
    compressed size, in which a few megabytes can hold millions of short rows,
    and building the broadcast table of those takes gigabytes on the driver.
    """
    return side.hint("merge")


# About so many rows of a shuffled table go to one task.
TASK_ROWS = 100_000


def tasks_for(table: DataFrame) -> int:
    """Over how many tasks to spread the rows of ``table``, so that a task needs no more memory when the table grows.

    Adaptive execution joins shuffle partitions by their compressed size, and a few dozen megabytes of that can hold
    millions of rows.  Give this number to ``repartition``, whose partitions stay as they are.
    """
    return table.count() // TASK_ROWS + 1


def broadcast_if_bounded(side: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS,
                         counted: DataFrame | None = None) -> DataFrame:
    """``F.broadcast(side)`` when it has at most ``max_rows`` rows, else ``side`` for a shuffle join.

    ``counted`` may name a cheaper superset of ``side`` to count (for example
    the raw lookup before its filters), so the check stays a metadata-only scan.
    """
    rows = (counted if counted is not None else side).count()
    return F.broadcast(side) if rows <= max_rows else never_broadcast(side)


def broadcast_bounded_sides(sides: dict[str, tuple[DataFrame, DataFrame]],
                            max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> dict[str, DataFrame]:
    """:func:`broadcast_if_bounded` for several sides with one counting job.

    ``sides`` maps a name to ``(side, counted)``; each result is broadcast
    only when its ``counted`` frame has at most ``max_rows`` rows.
    """
    counts = None
    for name, (_, counted) in sides.items():
        one = counted.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("side"), "n")
        counts = one if counts is None else counts.unionByName(one)
    rows = {r["side"]: r["n"] for r in counts.collect()} if counts is not None else {}
    return {name: F.broadcast(side) if rows[name] <= max_rows else never_broadcast(side)
            for name, (side, _) in sides.items()}


# A join key holding more rows than this on the large side is treated as hot.
HOT_KEY_ROWS = 1_000_000
# Hot keys' rows are spread over this many salts.
HOT_KEY_SALTS = 64


def salt_column(salts: int) -> Column:
    """A salt in ``[0, salts)`` drawn per row.

    Random rather than a hash of the row, so that exact copies of one row
    spread too and no extra column has to be read.  Any salt is correct (each
    row meets the one copy of the other side with its salt); Spark reruns a
    recomputed random stage as a whole.
    """
    return F.floor(F.rand(17) * F.lit(salts)).cast("int")


def skew_split_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                    hot_key_rows: int = HOT_KEY_ROWS, salts: int = HOT_KEY_SALTS, tasks: int | None = None) -> DataFrame:
    """``big.join(small, key, how)`` that does not send a hot key's rows to one task.

    Keys with more than ``hot_key_rows`` rows on ``big`` number at most
    rows / ``hot_key_rows``, so that set is broadcast (a proven bound).  Their
    rows join through a salted shuffle join: big rows spread over ``salts``
    random salts, and the small side's matching rows copied once per salt.  All other rows take the ordinary shuffle join.  The plan is one
    query; with no hot key the salted branch is empty and adaptive execution
    drops it.  ``how`` is ``inner`` or ``left``.  Adaptive skew handling
    cannot do this split when the small side's partitioning is reused from
    earlier joins.  ``tasks`` spreads the ordinary join over so many tasks
    (see :func:`tasks_for`); by default, compressed sizes decide.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = F.broadcast(big.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
                      .where(F.col("__rows") > hot_key_rows).select(key))
    small = never_broadcast(small)
    cold = big.join(hot, key, "left_anti")
    cold = (cold if tasks is None else cold.repartition(tasks, key)).join(small, key, how)
    big_hot = big.join(hot, key, "left_semi")
    salted_big = big_hot.withColumn("__salt", salt_column(salts))
    salted_small = (small.join(hot, key, "left_semi")
                    .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    warm = salted_big.join(never_broadcast(salted_small), [key, "__salt"], how).drop("__salt")
    return cold.unionByName(warm)
