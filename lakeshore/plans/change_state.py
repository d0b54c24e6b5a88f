"""Change feeds applied to silver tables as their files arrive.

Every arrival goes into a change log first; the rows of the keys it touches are
then made anew from all their events. So late events find their place, and a
deleted key stays deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.lake import Lake
from lakeshore.operators.tables import save_table, table_exists
from lakeshore.plans.feeds import current_products, customer_history
from lakeshore.streaming.silver import BUCKET, apply_changes, key_bucket, read_state

FILE_COLUMNS = ["source_file", "file_modified_ts"]
#: Parts of log and state; an arrival rewrites those that hold its keys.
BUCKETS = 16
#: Files landed from this time on make up the second arrival.
SECOND_ARRIVAL = datetime(2026, 1, 1)


def _apply(lake: Lake, changes: DataFrame, name: str, key: str, compute: Callable[[DataFrame], DataFrame],
           buckets: int) -> str:
    state = lake.table("silver", name)
    events = changes.drop(*FILE_COLUMNS)
    applied = apply_changes(events, lake.table("silver", f"{name}_changes"), state, key, compute, buckets)
    if not applied and not table_exists(lake.spark, state):
        save_table(compute(events).withColumn(BUCKET, key_bucket(key, buckets)), state, partition_by=[BUCKET])
    return state


def apply_product_changes(lake: Lake, changes: DataFrame, buckets: int = BUCKETS) -> str:
    """Bring the silver products, one row each, up to date; returns the table."""
    return _apply(lake, changes, "products", "product_id", current_products, buckets)


def apply_customer_changes(lake: Lake, changes: DataFrame, buckets: int = BUCKETS) -> str:
    """Bring the silver history of customers, one row a version, up to date."""
    return _apply(lake, changes, "customers_history", "customer_id", customer_history, buckets)


def apply_in_arrivals(lake: Lake, changes: DataFrame, apply: Callable[[Lake, DataFrame], str],
                      second: datetime = SECOND_ARRIVAL) -> DataFrame:
    """Apply the feed's earlier files, then its later ones; returns the state."""
    late = F.col("file_modified_ts") >= F.lit(second).cast("timestamp_ntz")
    apply(lake, changes.where(~late))
    return read_state(lake.spark, apply(lake, changes.where(late)))
