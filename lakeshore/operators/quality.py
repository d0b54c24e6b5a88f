"""Data-quality rules: expectations, NOT NULL, primary and foreign keys.

Every check is one distributed aggregate (or anti join) whose output is the
violations, so an empty result means the rule holds. Counts are
pre-aggregated by key before any join, which keeps a hot key to one row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeshore.lake import quote_name


class QualityError(RuntimeError):
    """A load was stopped by a failing check. ``report`` holds what it found."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def expect_or_drop(df: DataFrame, name: str, predicate: Column | str) -> tuple[DataFrame, Observation]:
    """Keep rows satisfying ``predicate`` (NULL counts as a violation).

    Returns the filtered frame and an ``Observation`` whose ``get`` holds
    ``{name: dropped_rows}`` once the frame has run. The count is gathered
    while the data flows, without a second pass.
    """
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    ok = F.coalesce(p, F.lit(False))
    obs = Observation(f"expect_{name}")
    observed = df.observe(obs, F.count_if(~ok).alias(name))
    return observed.filter(ok), obs


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count``."""
    agg = df.agg(*[F.count_if(F.col(quote_name(c)).isNull()).alias(f"_n{i}")
                   for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_n{i}").cast("bigint").alias("null_count"))
                      for i, c in enumerate(columns)])
    return agg.select(F.inline(pairs))


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """The NULL counts of the columns, as a table of one row each. Stops the
    load when any count is above zero; the error carries the counts."""
    counts = null_counts(df, columns)
    rows = counts.collect()  # one row per checked column
    report = df.sparkSession.createDataFrame(rows, counts.schema)
    bad = {r["column_name"]: r["null_count"] for r in rows if r["null_count"]}
    if bad:
        raise QualityError(f"NOT NULL violated: {bad}", report)
    return report


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part.

    NULL parts group together as equal; ``row_count`` is the rows holding
    the value.
    """
    cols = [F.col(quote_name(k)) for k in keys]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .filter((F.col("row_count") > 1) | any_null))


def foreign_key_violations(child: DataFrame, child_key: str, parent: DataFrame,
                           parent_key: str, name: str | None = None) -> DataFrame:
    """Child key values with no parent row: ``key_value``, ``child_rows``.

    NULL child keys are not checked. Child rows are counted per key before
    the anti join, so only distinct keys cross the shuffle.
    """
    counts = (child.filter(F.col(quote_name(child_key)).isNotNull())
              .groupBy(F.col(quote_name(child_key)).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(quote_name(parent_key)).alias("_parent"))
    missing = counts.join(parents, counts["key_value"] == parents["_parent"], "left_anti")
    if name is not None:
        missing = missing.select(F.lit(name).alias("fk_name"), "key_value", "child_rows")
    return missing


def unique_by_key(df: DataFrame, keys: list[str], what: str = "rows") -> DataFrame:
    """One row per key: identical rows collapse, different rows raise.

    The check rides along in a single aggregate keyed on ``keys``, so it
    costs no extra pass and fires when the data runs: the rows of a key agree
    exactly when the smallest equals the largest. Rows are dealt out by key and
    sorted before they are aggregated. So a task holds its share of the rows
    once, as they are, which it can also do in parts, and one key's state.
    """
    others = [c for c in df.columns if c not in keys]
    key_cols = [F.col(quote_name(k)) for k in keys]
    label = F.concat_ws(", ", *[F.coalesce(F.col(quote_name(k)).cast("string"), F.lit("NULL"))
                               for k in keys])
    error = F.raise_error(F.concat(F.lit(f"two different {what} for key ({', '.join(keys)}) = ("),
                                   label, F.lit(")")))
    row = F.struct(*[F.col(quote_name(c)) for c in others])
    agg = df.repartition(*key_cols).groupBy(*key_cols).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = agg.filter(guard(F.col("_lo").eqNullSafe(F.col("_hi")), error))
    return checked.select(*key_cols, *[F.col(f"_lo.{quote_name(c)}").alias(c) for c in others])


def guard(ok, error):
    """A filter condition that keeps every row and raises ``error`` on a row
    where ``ok`` is not true. Living in a filter, the check runs even when a
    consumer needs no columns (a count), which a projection would not."""
    return F.when(ok, F.lit(True)).otherwise(error.cast("boolean"))


def record_expectation(spark, table: str, dataset: str, name: str, dropped: int) -> None:
    """Append one row (checked_at, dataset, expectation, dropped_rows) to an
    expectation log table."""
    from datetime import datetime, timezone
    row = [(datetime.now(timezone.utc).replace(tzinfo=None), dataset, name, int(dropped))]
    (spark.createDataFrame(row, "checked_at timestamp_ntz, dataset string, expectation string, "
                                "dropped_rows bigint")
     .write.mode("append").format("parquet").saveAsTable(table))
