"""Reporting hierarchies as distributed iterations.

Input is one row per person with their manager (NULL for none).  Depth and
top of chain use pointer doubling: every unresolved person jumps to their
pointer's pointer each round, so chains of length L resolve in about log2(L)
rounds, each one join.  Subtree sizes add up level by level from the deepest
level.  Each round's state is written to the shared work folder and read back,
so lineage stays one round long and a lost executor recomputes only its round.
People without a manager take no part in the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def managed_people(people: DataFrame, person: str = "EMPLID", manager: str = "SUPERVISOR_ID") -> DataFrame:
    """``(EMPLID, MANAGER)``: a manager only when it is another person of the input.

    Blank managers and people who manage themselves are set aside before the
    join, where they would all meet in one task.
    """
    links = people.select(F.col(person).alias("EMPLID"), F.col(manager).alias("MANAGER"))
    led = F.coalesce((F.trim("MANAGER") != "") & (F.col("MANAGER") != F.col("EMPLID")), F.lit(False))
    ids = people.select(F.col(person).alias("__id")).distinct()
    checked = links.where(led).join(ids, F.col("MANAGER") == F.col("__id"), "left").select("EMPLID", F.col("__id").alias("MANAGER"))
    return checked.union(links.where(~led).select("EMPLID", F.lit(None).cast("string").alias("MANAGER")))


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def chain_depth(spark: SparkSession, links: DataFrame, work_dir: str) -> DataFrame:
    """``(EMPLID, depth, top_emplid)``; people on or below a cycle get NULLs.

    ``links`` is ``(EMPLID, MANAGER)`` with one row per person.
    """
    state = links.select(
        "EMPLID",
        F.col("MANAGER").alias("ptr"),
        F.when(F.col("MANAGER").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("MANAGER").isNull(), F.col("EMPLID")).alias("top"),
        F.col("MANAGER").isNull().alias("done"),
    )
    state = _stage(spark, state, f"{work_dir}/depth_0")
    open_count = state.where(~F.col("done")).count()
    round_no = 0
    while open_count:
        round_no += 1
        target = state.select(F.col("EMPLID").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
                              F.col("top").alias("t_top"), F.col("done").alias("t_done"))
        open_rows = state.where(~F.col("done")).join(target, F.col("ptr") == F.col("t_id"), "inner")
        stepped = open_rows.select(
            "EMPLID",
            F.when(F.col("t_done"), F.lit(None).cast("string")).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_done"), F.col("t_top")).alias("top"),
            F.col("t_done").alias("done"),
        )
        state = _stage(spark, state.where(F.col("done")).unionByName(stepped), f"{work_dir}/depth_{round_no}")
        still_open = state.where(~F.col("done")).count()
        resolved_now = open_count - still_open
        open_count = still_open
        if resolved_now == 0:
            # Every remaining pointer circles without reaching a top: cycles.
            break
    return state.select("EMPLID", F.when(F.col("done"), F.col("dist").cast("int")).alias("depth"),
                        F.when(F.col("done"), F.col("top")).alias("top_emplid"))


def subtree_sums(spark: SparkSession, people: DataFrame, depths: DataFrame, columns: Sequence[str], work_dir: str) -> DataFrame:
    """``(EMPLID, ...)``: each of ``columns`` summed over everyone whose chain of managers reaches the person.

    ``people`` is ``(EMPLID, MANAGER, ...)`` with one row per person and numbers without NULL.  People without a depth
    (on or below a cycle) are left out of every sum and get no row.  Sums flow up one level per step: each person
    hands on their own numbers and those from below.
    """
    nodes = people.join(depths.where(F.col("depth").isNotNull()).select("EMPLID", "depth"), "EMPLID", "inner")
    nodes = _stage(spark, nodes, f"{work_dir}/sum_nodes")
    totals = {c: nodes.schema[c].dataType for c in columns}
    below = {c: F.coalesce(F.col(f"__{c}"), F.lit(0)).cast(kind).alias(f"__{c}") for c, kind in totals.items()}
    carried = None
    for level in range(nodes.agg(F.max("depth")).first()[0] or 0, -1, -1):
        here = nodes.where(F.col("depth") == level).drop("depth")
        if carried is None:
            here = here.withColumns({f"__{c}": F.lit(0) for c in columns})
        else:
            up = carried.groupBy("MANAGER").agg(*[F.sum(F.col(c) + F.col(f"__{c}")).alias(f"__{c}") for c in columns])
            here = here.join(up.withColumnRenamed("MANAGER", "EMPLID"), "EMPLID", "left")
        carried = _stage(spark, here.select("EMPLID", "MANAGER", *columns, *below.values()), f"{work_dir}/sums/depth={level}")
    return spark.read.parquet(f"{work_dir}/sums").select("EMPLID", *[F.col(f"__{c}").alias(c) for c in columns])


def subtree_sizes(spark: SparkSession, links: DataFrame, depths: DataFrame, work_dir: str) -> DataFrame:
    """``(EMPLID, org_size)``: people whose chain of managers reaches each person, if there are any."""
    people = links.withColumn("org_size", F.lit(1).cast("bigint"))
    return subtree_sums(spark, people, depths, ["org_size"], work_dir).where("org_size > 0")
