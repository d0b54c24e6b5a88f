"""Snapshot jobs over the sales history table.

The history is loaded once per arrival month (the ``yyyy-MM`` in the
landing file name), in month order; load k appends that month's lines and
is stamped with the latest modification time of its files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.lake import Lake
from lakeshore.operators.history import SnapshotTable
from lakeshore.plans.feeds import feed
from lakeshore.sources.schemas import SALES_COLUMNS

ARRIVAL_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})"


def load_monthly_history(lake: Lake, sales_feed: DataFrame, name: str = "sales_history") -> SnapshotTable:
    """One snapshot per arrival month, written in a single job."""
    table = SnapshotTable(lake, name)
    loads = sales_feed.select(
        *SALES_COLUMNS,
        F.regexp_extract("source_file", ARRIVAL_MONTH_PATTERN, 1).alias("_arrival"),
        "file_modified_ts")
    table.append_loads(loads, "_arrival", loaded_at_col="file_modified_ts")
    return table


def _history(spark: SparkSession, folder: str) -> SnapshotTable:
    return load_monthly_history(Lake.open(spark, "dev", isolated=True),
                                feed(spark, folder, "sales_feed"))


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).history()


def read_as_of_version(spark: SparkSession, folder: str, version: int = 6) -> DataFrame:
    return _history(spark, folder).read_version(version)


def read_as_of_time(spark: SparkSession, folder: str,
                    when: datetime = datetime(2026, 1, 1)) -> DataFrame:
    return _history(spark, folder).read_as_of(when)


def restore_snapshot(spark: SparkSession, folder: str, version: int = 3) -> DataFrame:
    table = _history(spark, folder)
    table.restore(version)
    return table.read_current()


def expire_snapshots(spark: SparkSession, folder: str, now: datetime = datetime(2027, 6, 5),
                     retention_hours: float = 168) -> DataFrame:
    table = _history(spark, folder)
    table.expire(now, retention_hours)
    return table.history()


# -- reference SQL (DuckDB, tables as views under their names) -------------

_LOADS_CTE = """
loads AS (SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS m,
                 max(file_modified_ts) AS loaded_at, count(*) AS n FROM sales_feed GROUP BY 1),
numbered AS (SELECT m, loaded_at, n, row_number() OVER (ORDER BY m) AS k FROM loads),
history AS (SELECT k AS snapshot_id, loaded_at, 'APPEND' AS operation,
                   CAST(sum(n) OVER (ORDER BY k) AS BIGINT) AS row_count FROM numbered),
rows_by_load AS (SELECT s.order_id, s.customer_id, s.transaction_id, s.product_id, s.store_id, s.quantity,
                        s.discount_amount, s.total_amount, s.order_date, n.k
                 FROM sales_feed s
                 JOIN numbered n ON regexp_extract(s.source_file, '([0-9]{4}-[0-9]{2})', 1) = n.m)"""
_DATA = ("order_id, customer_id, transaction_id, product_id, store_id, quantity, discount_amount, "
         "total_amount, order_date")

SNAPSHOT_HISTORY_SQL = f"WITH {_LOADS_CTE} SELECT * FROM history"

READ_AS_OF_VERSION_SQL = f"WITH {_LOADS_CTE} SELECT {_DATA} FROM rows_by_load WHERE k <= 6"

READ_AS_OF_TIME_SQL = f"""
WITH {_LOADS_CTE}
SELECT {_DATA} FROM rows_by_load
WHERE k <= (SELECT max(snapshot_id) FROM history WHERE loaded_at <= TIMESTAMP '2026-01-01 00:00:00')
"""

RESTORE_SNAPSHOT_SQL = f"WITH {_LOADS_CTE} SELECT {_DATA} FROM rows_by_load WHERE k <= 3"

EXPIRE_SNAPSHOTS_SQL = f"""
WITH {_LOADS_CTE}
SELECT * FROM history
WHERE loaded_at >= TIMESTAMP '2027-06-05 00:00:00' - INTERVAL 168 HOUR
   OR snapshot_id = (SELECT max(snapshot_id) FROM history)
"""
