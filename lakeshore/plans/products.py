"""Product jobs: the type 1 product master and upserts into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.lake import Lake
from lakeshore.operators.changes import is_delete
from lakeshore.operators.tables import merge_upsert, save_table
from lakeshore.plans.change_state import apply_in_arrivals, apply_product_changes
from lakeshore.plans.feeds import current_products, feed

# Files landed from this time on are the "new" changes merged into the master.
MERGE_CUTOFF = "2026-01-01 00:00:00"


def products_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's latest state by seqNum; deleted products absent. The silver
    table is brought up to date arrival by arrival."""
    lake = Lake.open(spark, "dev", isolated=True)
    return apply_in_arrivals(lake, feed(spark, folder, "product_feed"), apply_product_changes)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Latest non-delete event per product (replays collapsed)."""
    return current_products(changes.filter(~is_delete()))


def upsert_product_master(lake: Lake, changes: DataFrame, name: str = "products") -> str:
    """Merge the latest non-delete change per product into the master."""
    target = lake.table("silver", name)
    return merge_upsert(latest_changes(changes), target, ["product_id"])


def product_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Master built from files landed before the cut-off, then the later
    files' latest changes merged in by product_id."""
    changes = feed(spark, folder, "product_feed")
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    lake = Lake.open(spark, "dev", isolated=True)
    target = lake.table("silver", "products")
    save_table(current_products(changes.filter(F.col("file_modified_ts") < cutoff)), target, "overwrite")
    upsert_product_master(lake, changes.filter(F.col("file_modified_ts") >= cutoff))
    return spark.table(target)


# -- reference SQL (DuckDB, tables as views under their names) -------------

PRODUCT_COLUMNS_SQL = "product_id, sku, product_name, product_category, brand, unit_cost"

PRODUCTS_SCD1_SQL = f"""
WITH events AS (SELECT DISTINCT {PRODUCT_COLUMNS_SQL}, operation, seqNum FROM product_feed),
latest AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seqNum DESC) = 1)
SELECT {PRODUCT_COLUMNS_SQL} FROM latest WHERE operation IS DISTINCT FROM 'DELETE'
"""

PRODUCT_MASTER_MERGE_SQL = f"""
WITH old_events AS (SELECT DISTINCT {PRODUCT_COLUMNS_SQL}, operation, seqNum FROM product_feed
                    WHERE file_modified_ts < TIMESTAMP '2026-01-01 00:00:00'),
old_latest AS (SELECT * FROM old_events
               QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seqNum DESC) = 1),
target AS (SELECT {PRODUCT_COLUMNS_SQL} FROM old_latest WHERE operation IS DISTINCT FROM 'DELETE'),
new_events AS (SELECT DISTINCT {PRODUCT_COLUMNS_SQL}, seqNum FROM product_feed
               WHERE file_modified_ts >= TIMESTAMP '2026-01-01 00:00:00'
                 AND operation IS DISTINCT FROM 'DELETE'),
source AS (SELECT {PRODUCT_COLUMNS_SQL} FROM new_events
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seqNum DESC) = 1)
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.product_id = t.product_id)
UNION ALL SELECT * FROM source
"""
