"""Row-level transforms: split by a condition, NULL handling, limits, metrics."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.lake import quote_name


def _condition(cond: Column | str | None) -> Column | None:
    if cond is None or (isinstance(cond, str) and not cond.strip()):
        return None
    return F.expr(cond) if isinstance(cond, str) else cond


def condition_holds(cond: Column | str | None) -> Column:
    """TRUE only where the condition is true; FALSE for false or NULL."""
    c = _condition(cond)
    return F.lit(True) if c is None else F.coalesce(c, F.lit(False))


def filter_split(df: DataFrame, cond: Column | str | None) -> tuple[DataFrame, DataFrame]:
    """Rows kept by ``cond`` and the rest (condition false or NULL).

    The kept side is a plain ``filter(cond)`` so Catalyst pushes it into the
    scan; wrapping it in ``coalesce`` would block that. An empty condition
    keeps everything and leaves an empty excluded side with the same columns.
    """
    c = _condition(cond)
    if c is None:
        return df, df.limit(0)
    return df.filter(c), df.filter(~F.coalesce(c, F.lit(False)))


def flag_split(df: DataFrame, cond: Column | str | None, name: str = "kept") -> DataFrame:
    """Every row once, with a boolean column saying which side it goes to."""
    return df.withColumn(name, condition_holds(cond))


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any (or the given) column.

    Names are backtick-quoted, so dotted names such as ``capital.gain`` work.
    """
    cols = subset or df.columns
    return df.dropna(how="any", subset=[quote_name(c) for c in cols])


def limit_rows(df: DataFrame, n: int | None, enabled: bool = True) -> DataFrame:
    """At most ``n`` rows; a disabled step yields its columns and no rows."""
    if not enabled:
        return df.limit(0)
    return df if n is None else df.limit(int(n))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows. They are dealt out by their values first, so
    that a task holds the distinct rows of its share and not, before the shuffle,
    those of its whole split of the input, which seldom has copies to save."""
    return df.repartition(*[F.col(quote_name(c)) for c in df.columns]).dropDuplicates()


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, dotted names included; missing names are ignored."""
    return df.withColumnsRenamed(mapping)


@dataclass
class MetricView:
    """Named dimensions and measures over one source.

    ``query`` answers a request with fixed rules: dimensions and measures
    give a grouped aggregate, measures only give one row, dimensions only give
    their distinct values, and neither gives the source rows.
    """

    source: DataFrame
    dimensions: dict[str, Column] = field(default_factory=dict)
    measures: dict[str, Column] = field(default_factory=dict)

    def query(self, dimensions: list[str] | None, measures: list[str] | None) -> DataFrame:
        if dimensions is None or measures is None:
            raise ValueError("a metric request needs a dimensions list and a measures list")
        unknown = [d for d in dimensions if d not in self.dimensions] + \
                  [m for m in measures if m not in self.measures]
        if unknown:
            raise ValueError(f"unknown metric names: {unknown}")
        dims = [self.dimensions[d].alias(d) for d in dimensions]
        meas = [self.measures[m].alias(m) for m in measures]
        if dims and meas:
            return self.source.groupBy(*dims).agg(*meas)
        if meas:
            return self.source.agg(*meas)
        if dims:
            return self.source.select(*dims).distinct()
        return self.source
