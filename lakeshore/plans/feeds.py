"""Readers for the raw feed tables and the states derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators.changes import apply_scd1, apply_scd2
from lakeshore.sources.schemas import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES


def feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def current_customers(customer_feed: DataFrame,
                      attributes: list[str] | None = None) -> DataFrame:
    """Each customer's latest event unless it is a delete (type 1).

    ``attributes`` limits the carried columns (default: all twelve), so a
    consumer that needs a few columns shuffles only those.
    """
    return apply_scd1(customer_feed, "customer_id", "sequenceNum", attributes or CUSTOMER_ATTRIBUTES)


def customer_history(customer_feed: DataFrame) -> DataFrame:
    """Every non-delete customer event as a version (type 2)."""
    return apply_scd2(customer_feed, "customer_id", "sequenceNum", CUSTOMER_ATTRIBUTES)


def current_products(product_feed: DataFrame) -> DataFrame:
    """Each product's latest event unless it is a delete (type 1)."""
    return apply_scd1(product_feed, "product_id", "seqNum", PRODUCT_ATTRIBUTES)
