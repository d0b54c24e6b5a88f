"""Exact counts of all columns of a table, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.lake import quote_name


def column_counts(df: DataFrame) -> DataFrame:
    """(position, row_count, null_count, distinct_count) per column, positions
    from 1; no rows for an empty table.

    A column's values are counted in the task that reads them, so a frequent value
    costs one row per task. Each column is read by tasks of its own, which a table
    stored by column allows at no further cost. So a task holds the distinct values
    of one column, however many the table has.
    """
    def counts(place: int, column: str) -> DataFrame:
        values = df.groupBy(F.col(quote_name(column)).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.groupBy(F.lit(place).alias("position")).agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
            .alias("null_count"), F.count("value").alias("distinct_count"))

    return reduce(DataFrame.unionAll, [counts(place, column) for place, column in enumerate(df.columns, 1)])
