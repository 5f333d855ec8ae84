"""Metric views: measures defined once, queried at any grain of their dimensions.

A :class:`MetricView` holds a source filter, named dimensions (row-level
expressions) and named measures (aggregates, or arithmetic over aggregates),
all as Spark SQL expression text so a definition is plain data that can be
extended with :func:`dataclasses.replace`.  :meth:`MetricView.query` applies
the filter, groups by the chosen dimensions (none gives one grand-total row)
and computes every measure from the source rows of each group -- distinct
counts, medians and ratios are never rolled up from a finer result.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.operators.quantiles import KEY, exact_from_sketch, sketch_columns, with_group_key
from staffline.session import materialize

_PRIVATE = "__dim_"
_ALL = "__all_rows"


@dataclass(frozen=True)
class Dimension:
    """A named row-level expression to group by."""

    name: str
    expr: str
    display_name: str = ""
    synonyms: tuple[str, ...] = ()
    format: str | None = None

    def metadata(self) -> dict:
        return _metadata(self.display_name, "", self.synonyms, self.format)


@dataclass(frozen=True)
class Measure:
    """A named aggregate expression.

    A measure with ``quantile=(column, p)`` is the exact interpolated
    percentile p of ``column``; it is computed in a separate pass that never
    gathers a whole group in one task (see
    :func:`staffline.operators.quantiles.exact_percentiles`), and ``expr``
    only documents it.
    """

    name: str
    expr: str
    display_name: str = ""
    comment: str = ""
    synonyms: tuple[str, ...] = ()
    format: str | None = None
    quantile: tuple[str, float] | None = None

    def metadata(self) -> dict:
        return _metadata(self.display_name, self.comment, self.synonyms, self.format)


def _metadata(display_name: str, comment: str, synonyms: Sequence[str], fmt: str | None) -> dict:
    meta: dict = {}
    if display_name:
        meta["display_name"] = display_name
    if comment:
        meta["comment"] = comment
    if synonyms:
        meta["synonyms"] = list(synonyms)
    if fmt:
        meta["format"] = fmt
    return meta


@dataclass(frozen=True)
class MetricView:
    """A source filter plus named dimensions and measures over one dataset."""

    name: str
    comment: str
    filter: str | None
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]

    def dimension(self, name: str) -> Dimension:
        for dim in self.dimensions:
            if dim.name == name:
                return dim
        raise KeyError(f"{self.name} has no dimension {name!r}")

    def measure(self, name: str) -> Measure:
        for measure in self.measures:
            if measure.name == name:
                return measure
        raise KeyError(f"{self.name} has no measure {name!r}")

    @property
    def dimension_names(self) -> tuple[str, ...]:
        return tuple(d.name for d in self.dimensions)

    @property
    def measure_names(self) -> tuple[str, ...]:
        return tuple(m.name for m in self.measures)

    def with_dimensions(self, *dims: Dimension) -> MetricView:
        return dataclasses.replace(self, dimensions=self.dimensions + tuple(dims))

    def with_measures(self, *measures: Measure) -> MetricView:
        return dataclasses.replace(self, measures=self.measures + tuple(measures))

    def query(self, source: DataFrame, dimensions: Iterable[str] = (), measures: Iterable[str] | None = None,
              where: Mapping[str, object] | None = None,
              order_by: Sequence[tuple[str, bool]] = (), rollup: bool = False) -> DataFrame:
        """Measures by the chosen dimensions.

        ``where`` maps dimension names to a value, a list of values (IN; ``None``
        in it keeps NULL too) or ``None`` (IS NULL); it applies to source rows before grouping.
        ``order_by`` lists ``(column, ascending)`` pairs; ascending puts NULL
        first and descending puts it last.  ``rollup`` adds subtotal rows for
        every prefix of the dimensions and the grand total, with a leading
        ``level`` column counting the dimensions grouped (rolled-up ones are
        NULL); each subtotal is computed from source rows, not from finer rows.
        """
        dims = [self.dimension(n) for n in dimensions]
        chosen = [self.measure(n) for n in (self.measure_names if measures is None else measures)]
        where = dict(where or {})
        needed = {d.name: d for d in dims}
        for name in where:
            needed.setdefault(name, self.dimension(name))

        rows = source if not self.filter else source.where(F.expr(self.filter))
        # Dimensions go under private names: Spark resolves names without case,
        # so a dimension 'gender' would otherwise collide with a raw GENDER column.
        rows = rows.select("*", *[F.expr(d.expr).alias(_PRIVATE + d.name) for d in needed.values()])
        for name, value in where.items():
            rows = rows.where(_match(F.col(_PRIVATE + name), value))

        quantiles = [m for m in chosen if m.quantile is not None]
        if quantiles:
            # Exact percentiles take two passes over the rows: keep only the
            # columns the measures and dimensions use, and compute them once.
            # Without dimensions, a stored constant column stands in as the
            # group so that later joins have a real key, not a literal.
            kept = _used_columns(rows, dims + list(needed.values()), chosen)
            if not dims:
                rows, kept = rows.withColumn(_ALL, F.lit(0)), kept + [_ALL]
            rows = materialize(rows.select(*kept))
        aggregates = [F.expr(m.expr).alias(m.name) for m in chosen if m.quantile is None]
        by_column: dict[str, list[Measure]] = {}
        for m in quantiles:
            by_column.setdefault(m.quantile[0], []).append(m)
        for i, (column, group) in enumerate(by_column.items()):
            # The first pass of the exact percentiles rides along with the other aggregates.
            aggregates += sketch_columns(column, [m.quantile[1] for m in group], f"__q{i}")
        if not aggregates:
            aggregates = [F.count(F.lit(1)).alias("__rows")]
        group_cols = [F.col(_PRIVATE + d.name) for d in dims]
        lead: list[Column] = []
        if rollup and quantiles:
            raise ValueError("exact quantile measures are not available with rollup")
        if quantiles and not dims:
            return self._order(self._global_with_quantiles(rows, aggregates, by_column, chosen), order_by)
        if rollup:
            level = sum((F.lit(1) - F.grouping(c) for c in group_cols), F.lit(0)).cast("int")
            aggregates.append(level.alias("level"))
            result = rows.rollup(*group_cols).agg(*aggregates)
            lead = [F.col("level")]
        elif dims:
            result = rows.groupBy(*group_cols).agg(*aggregates)
        else:
            result = rows.agg(*aggregates)
        if quantiles:
            result = self._join_quantiles(result, rows, [_PRIVATE + d.name for d in dims], by_column)
        result = result.select(
            *lead,
            *[F.col(_PRIVATE + d.name).alias(d.name, metadata=d.metadata()) for d in dims],
            *[F.col(m.name).alias(m.name, metadata=m.metadata()) for m in chosen],
        )
        return self._order(result, order_by)

    @staticmethod
    def _order(result: DataFrame, order_by: Sequence[tuple[str, bool]]) -> DataFrame:
        if not order_by:
            return result
        return result.orderBy(*[
            F.col(col).asc_nulls_first() if ascending else F.col(col).desc_nulls_last()
            for col, ascending in order_by
        ])

    def _global_with_quantiles(self, rows: DataFrame, aggregates: list[Column],
                               by_column: dict[str, list[Measure]], chosen: list[Measure]) -> DataFrame:
        """One row of measures over all rows, exact percentiles included.

        The plain aggregate always yields one row (also over no rows); the
        percentiles come from the grouped two-pass computation over the stored
        constant group (no row when there are no values).  The two are stacked
        and folded with ``max``, so no join on a constant is needed.
        """
        plain = rows.agg(*aggregates)
        grouped = rows.groupBy(_ALL).agg(*aggregates)
        values = self._join_quantiles(grouped, rows, [_ALL], by_column)
        names = [m.name for m in chosen if m.quantile is None] + [m.name for m in chosen if m.quantile is not None]
        types = {f.name: f.dataType for f in plain.schema.fields}
        q_names = {m.name for m in chosen if m.quantile is not None}
        top = plain.select(*[F.col(n) if n in types else F.lit(None).cast("double").alias(n) for n in names])
        bottom = values.select(*[F.col(n) if n in q_names else F.lit(None).cast(types[n]).alias(n) for n in names])
        folded = top.unionByName(bottom).agg(*[F.max(n).alias(n) for n in names])
        return folded.select(*[F.col(m.name).alias(m.name, metadata=m.metadata()) for m in chosen])

    @staticmethod
    def _join_quantiles(result: DataFrame, rows: DataFrame, group_cols: list[str],
                        by_column: dict[str, list[Measure]]) -> DataFrame:
        stats = with_group_key(result, group_cols)
        keyed_rows = with_group_key(rows, group_cols)
        out = stats
        for i, (column, group) in enumerate(by_column.items()):
            values = exact_from_sketch(keyed_rows, stats, column, [m.quantile[1] for m in group],
                                       [m.name for m in group], f"__q{i}")
            out = out.join(values, KEY, "left")
        return out.drop(KEY)


def _used_columns(rows: DataFrame, dims: list[Dimension], measures: list[Measure]) -> list[str]:
    """Columns of ``rows`` that the given dimensions (private copies) and measures refer to."""
    text = " ".join([m.expr for m in measures] + [m.quantile[0] for m in measures if m.quantile])
    private = {_PRIVATE + d.name for d in dims}
    used = [c for c in rows.columns if c in private
            or (not c.startswith(_PRIVATE) and re.search(rf"(?<![\w`]){re.escape(c)}(?![\w`])", text, re.IGNORECASE))]
    return used or [c for c in rows.columns if c in private] or rows.columns[:1]


def _match(column: Column, value: object) -> Column:
    if value is None:
        return column.isNull()
    if isinstance(value, (list, tuple, set, frozenset)):
        listed = column.isin(*[v for v in value if v is not None])
        return listed | column.isNull() if None in value else listed
    return column == F.lit(value)


# Expression builders for measure text.
def people(condition: str | None = None) -> str:
    """Distinct employees among rows meeting ``condition``."""
    if condition is None:
        return "count(DISTINCT EMPLID)"
    return f"count(DISTINCT EMPLID) FILTER (WHERE {condition})"


def pct(numerator: str, denominator: str) -> str:
    """``100 * numerator / denominator`` in double precision, NULL when the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE) * 100.0D, CAST({denominator} AS DOUBLE))"


def mean(column: str, condition: str | None = None) -> str:
    """Mean of the non-NULL values, exact sum over count, as a double."""
    flt = f" FILTER (WHERE {condition})" if condition else ""
    return f"try_divide(CAST(sum({column}){flt} AS DOUBLE), CAST(count({column}){flt} AS DOUBLE))"


def total(column: str) -> str:
    return f"CAST(sum({column}) AS DOUBLE)"


def median(column: str) -> str:
    """Exact median, interpolating between the two middle values."""
    return f"percentile(CAST({column} AS DOUBLE), 0.5D)"
