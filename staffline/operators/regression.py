"""Least squares with group fixed effects, from aggregated sufficient statistics.

The model per group g is ``y = a + b*x + c*z + effect[cell]`` for categorical
cells (for example pay grades).  Absorbing the cell effects (the within
transformation) leaves a 2x2 normal system in the cell-demeaned x and z, whose
entries are sums over cells of ``sum(u*v) - sum(u)*sum(v)/n``.  Only one row
of sums per (group, cell) is shuffled, so a group holding most of the rows
costs no more than a small one and no group is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjusted_gap_by_group(rows: DataFrame, group: str, cell: str, y: str, x: str, z: str,
                          min_rows: int = 30) -> DataFrame:
    """Per ``group``: the OLS coefficient of ``x`` (``coef``) and the rows used.

    Groups need at least ``min_rows`` rows and both values of the 0/1 ``x``;
    where ``z`` doesn't vary within cells, the fit does without it, and
    where ``x`` can't be told from the rest the coefficient is NULL.
    """
    c = F.col
    cells = rows.groupBy(group, cell).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"), F.sum(z).alias("sz"), F.sum(y).alias("sy"),
        F.sum(c(x) * c(x)).alias("sxx"), F.sum(c(z) * c(z)).alias("szz"), F.sum(c(x) * c(z)).alias("sxz"),
        F.sum(c(x) * c(y)).alias("sxy"), F.sum(c(z) * c(y)).alias("szy"),
    )
    within = cells.select(
        group, "n", "sx", "szz",
        (c("sxx") - c("sx") * c("sx") / c("n")).alias("wxx"),
        (c("szz") - c("sz") * c("sz") / c("n")).alias("wzz"),
        (c("sxz") - c("sx") * c("sz") / c("n")).alias("wxz"),
        (c("sxy") - c("sx") * c("sy") / c("n")).alias("wxy"),
        (c("szy") - c("sz") * c("sy") / c("n")).alias("wzy"),
    )
    sums = within.groupBy(group).agg(
        F.sum("n").alias("rows"), F.sum("sx").alias("ones"), F.sum("szz").alias("szz"),
        F.sum("wxx").alias("wxx"), F.sum("wzz").alias("wzz"), F.sum("wxz").alias("wxz"),
        F.sum("wxy").alias("wxy"), F.sum("wzy").alias("wzy"),
    )
    det = c("wxx") * c("wzz") - c("wxz") * c("wxz")
    scale = F.greatest(F.abs(c("wxx") * c("wzz")), F.lit(1e-300))
    z_is_flat = c("wzz") <= c("szz") * F.lit(1e-12)
    x_varies = c("wxx") > c("ones") * F.lit(1e-12)
    coef = F.when(z_is_flat, F.when(x_varies, c("wxy") / c("wxx"))).when(F.abs(det) > scale * F.lit(1e-12), (c("wzz") * c("wxy") - c("wxz") * c("wzy")) / det)
    return (sums.where((c("rows") >= min_rows) & (c("ones") > 0) & (c("ones") < c("rows")))
            .select(group, coef.alias("coef"), c("rows").cast("bigint").alias("rows")))
