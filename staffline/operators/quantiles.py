"""Exact percentiles (linear interpolation) without gathering a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, so a group holding a large share of the rows lands in one task.  Here
each group is handled in two passes over its rows:

1. an aggregation yields the group's row count and a bounded sketch
   (``percentile_approx``) whose values ``lo`` and ``hi`` bracket the wanted
   ranks: its rank error is at most n/accuracy, and the bracket is widened by
   four times that.  Groups with fewer than ``accuracy`` rows take the whole
   value range as their bracket;
2. every row is tagged per percentile as below the bracket (only counted) or
   inside it (kept with ties collapsed to one row per value), so at most about
   8n/accuracy values of a large group, or fewer than ``accuracy`` of a small
   one, are ranked with a running count to find the two neighbours.

The first pass can ride along with other aggregates of the same grouping
(see :func:`sketch_columns`).  Group keys may be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.joins import HOT_KEY_ROWS

KEY = "__qkey"
DEFAULT_ACCURACY = 10_000


def with_group_key(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``rows`` plus a non-NULL string key identifying the group (NULL parts included)."""
    if groups:
        key = F.to_json(F.struct(*[F.col(g) for g in groups]), {"ignoreNullFields": "false"})
    else:
        key = F.lit("{}")
    return rows.withColumn(KEY, key)


def _brackets(percentages: Sequence[float], accuracy: int) -> list[float]:
    delta = 4.0 / accuracy
    out: list[float] = []
    for p in percentages:
        out += [max(0.0, p - delta), min(1.0, p + delta)]
    return out


def sketch_columns(value: str, percentages: Sequence[float], prefix: str,
                   accuracy: int = DEFAULT_ACCURACY) -> list[Column]:
    """First-pass aggregates for :func:`exact_from_sketch`: non-NULL count and bracket values."""
    x = F.col(value).cast("double")
    return [F.count(x).alias(f"{prefix}_n"),
            F.percentile_approx(x, _brackets(percentages, accuracy), accuracy).alias(f"{prefix}_br")]


def _attach(keyed: DataFrame, stats: DataFrame, n_col: str) -> DataFrame:
    """Join per-group stats onto rows without sending a hot group to one task.

    Groups with more than HOT_KEY_ROWS rows number at most rows/HOT_KEY_ROWS,
    so their stats are broadcast; the remaining groups take a shuffle join.
    """
    hot = F.broadcast(stats.where(F.col(n_col) > HOT_KEY_ROWS))
    warm = keyed.join(hot, KEY, "inner")
    cold = (keyed.join(hot.select(KEY), KEY, "left_anti")
            .join(stats.where(F.col(n_col) <= HOT_KEY_ROWS), KEY, "inner"))
    return warm.unionByName(cold)


def exact_from_sketch(keyed_rows: DataFrame, stats: DataFrame, value: str, percentages: Sequence[float],
                      names: Sequence[str], prefix: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Second pass: ``KEY`` plus one exact percentile column per name.

    ``keyed_rows`` carries ``KEY`` and ``value``; ``stats`` carries ``KEY``
    and the :func:`sketch_columns` of the same grouping.
    """
    n_col, br_col = f"{prefix}_n", f"{prefix}_br"
    x = F.col(value).cast("double")
    rows = keyed_rows.where(x.isNotNull()).select(KEY, x.alias("__x"))
    joined = _attach(rows, stats.select(KEY, n_col, br_col).where(F.col(n_col) > 0), n_col)
    n = F.col(n_col)
    large = n >= F.lit(accuracy)
    tags = []
    for i in range(len(percentages)):
        lo = F.when(large, F.col(br_col)[2 * i])
        hi = F.when(large, F.col(br_col)[2 * i + 1])
        below = lo.isNotNull() & (F.col("__x") < lo)
        inside = (lo.isNull() | (F.col("__x") >= lo)) & (hi.isNull() | (F.col("__x") <= hi))
        tags.append(F.when(below, F.struct(F.lit(i).alias("i"), F.lit(None).cast("double").alias("v")))
                    .when(inside, F.struct(F.lit(i).alias("i"), F.col("__x").alias("v"))))
    tagged = joined.select(KEY, n.alias("n"), F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
    counts = (tagged.groupBy(KEY, "n", F.col("t.i").alias("i"), F.col("t.v").alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    window = Window.partitionBy(KEY, "i").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = counts.withColumn("last_rank", F.sum("c").over(window) - F.lit(1)).where(F.col("v").isNotNull())
    position = F.element_at(F.array(*[F.lit(float(p)) for p in percentages]), F.col("i") + F.lit(1)) \
        * (F.col("n") - F.lit(1)).cast("double")
    ranked = ranked.withColumn("pos", position).withColumn("k", F.floor("pos").cast("bigint"))
    k1 = F.least(F.col("k") + F.lit(1), F.col("n") - F.lit(1))
    picked = ranked.groupBy(KEY, "i").agg(
        F.min(F.when(F.col("last_rank") >= F.col("k"), F.col("v"))).alias("vk"),
        F.min(F.when(F.col("last_rank") >= k1, F.col("v"))).alias("vk1"),
        F.first("pos").alias("pos"), F.first("k").alias("k"))
    value_at = F.col("vk") + (F.col("pos") - F.col("k")) * (F.col("vk1") - F.col("vk"))
    wide = picked.groupBy(KEY).agg(*[
        F.max(F.when(F.col("i") == i, value_at)).alias(name) for i, name in enumerate(names)])
    return wide


def exact_percentiles(rows: DataFrame, groups: Sequence[str], value: str, percentages: Sequence[float],
                      names: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group, exact percentiles of ``value`` (NULLs ignored) as double columns ``names``.

    A percentile p is the value at zero-based position p*(n-1) of the sorted
    values, interpolating between neighbours.  Groups whose values are all
    NULL are absent.
    """
    groups = list(groups)
    keyed = with_group_key(rows, groups)
    stats = keyed.groupBy(KEY, *groups).agg(*sketch_columns(value, percentages, "__q", accuracy))
    values = exact_from_sketch(keyed, stats, value, percentages, names, "__q", accuracy)
    return stats.where(F.col("__q_n") > 0).join(values, KEY, "inner").select(*groups, *names)
