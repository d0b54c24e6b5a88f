"""Reading an operational database in place, in parallel.

The read is split into ``partitions`` ranges of a numeric column, so each
executor task issues its own bounded query; bounds only shape the ranges,
rows outside them still land in the first or last range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """``table`` (a name or a parenthesised query) read through JDBC."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        raise ValueError("a partitioned read needs lower and upper bounds")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def land_jdbc(spark: SparkSession, url: str, table: str, target: str, **kwargs) -> str:
    """Read ``table`` in parallel and overwrite the lake table ``target``."""
    read_jdbc(spark, url, table, **kwargs).write.mode("overwrite").format("parquet").saveAsTable(target)
    return target
