"""Retail star schema: four dimensions and three facts with declared keys.

Facts are built from the raw feeds with set operations only; every money
value is an exact decimal rounded half away from zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import (calendar_columns, date_key, parse_iso_date,
                                       utc_date_from_millis)
from lakeshore.operators.changes import first_seen
from lakeshore.operators.quality import unique_by_key
from lakeshore.sources.schemas import SALES_COLUMNS


# -- dimensions -----------------------------------------------------------

def date_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    return days.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()])


def date_dimension_ending(spark: SparkSession, end: date, days: int = 730) -> DataFrame:
    """``days + 1`` calendar rows ending at ``end`` (both ends included)."""
    from datetime import timedelta
    return date_dimension(spark, end - timedelta(days=days), end)


def date_dimension_covering(df: DataFrame, date_col: str) -> DataFrame:
    """Calendar rows spanning the smallest to the largest date of ``df``.

    The bounds come from one partial aggregate; the days are generated from
    that single row, so nothing passes through the driver.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()])


def product_dimension(current_products: DataFrame) -> DataFrame:
    return current_products.select(
        F.col("product_id").alias("product_key"), "sku", "product_name",
        F.col("product_category").alias("category"), "brand",
        F.col("unit_cost").cast("decimal(10,2)").alias("unit_cost"))


def customer_dimension(current_customers: DataFrame, changes: DataFrame,
                       key: str = "customer_id", seq: str = "sequenceNum") -> DataFrame:
    """Display name, segment, region and signup date (the UTC date of the
    customer's first change event)."""
    first = first_seen(changes, key, seq, "_first")
    return current_customers.join(first, key, "left").select(
        F.col(key).alias("customer_key"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "segment", F.col("continent").alias("region"),
        utc_date_from_millis("_first").alias("signup_date"))


def store_dimension(stores: DataFrame) -> DataFrame:
    return stores.select(F.col("store_id").alias("store_key"), "store_name", "region", "channel")


# -- facts ----------------------------------------------------------------

def sales_lines(sales_feed: DataFrame) -> DataFrame:
    """Usable order lines: keys and amount present, quantity above zero,
    order_date exactly ``yyyy-MM-dd`` and valid; one row per transaction.

    The date is carried as its ``yyyymmdd`` key: for valid text the two are
    one-to-one, so uniqueness of the nine data columns is unchanged, and
    the rows that are dealt out and sorted for the per-transaction check
    are narrow.
    """
    parsed = parse_iso_date("order_date")
    lines = sales_feed.select(*SALES_COLUMNS).filter(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull() & F.col("store_id").isNotNull()
        & F.col("total_amount").isNotNull() & (F.col("quantity") > 0)
        & parsed.isNotNull())
    keyed = lines.select(*[c for c in SALES_COLUMNS if c != "order_date"],
                         date_key(parsed).alias("date_key"))
    return unique_by_key(keyed, ["transaction_id"], what="sales lines")


def sales_fact(sales_feed: DataFrame) -> DataFrame:
    """Order-line grain, keyed to the four dimensions."""
    lines = sales_lines(sales_feed)
    revenue = F.round(F.col("total_amount"), 2).cast("decimal(12,2)")
    return lines.select(
        F.col("transaction_id").alias("line_id"), "order_id", "date_key",
        F.col("product_id").alias("product_key"), F.col("customer_id").alias("customer_key"),
        F.col("store_id").alias("store_key"), "quantity",
        F.round(revenue / F.col("quantity"), 2).cast("decimal(10,2)").alias("unit_price"),
        revenue.alias("revenue"))


def returns_fact(return_requests: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Requests matched to sales lines; quantity capped at the amount sold,
    refund at the line's unit price; the date is the sale's."""
    requests = unique_by_key(return_requests, ["return_id"], what="return requests")
    lines = fact_sales.select("line_id", "order_id", "date_key", "product_key",
                              "customer_key", F.col("quantity").alias("_sold"), "unit_price")
    joined = requests.join(lines, requests["transaction_id"] == lines["line_id"], "inner")
    qty = F.when(requests["quantity"].isNull(), F.lit(None).cast("int")).otherwise(
        F.least(requests["quantity"], F.col("_sold")))
    return joined.select(
        "return_id", "line_id", lines["order_id"], "date_key", "product_key", "customer_key",
        qty.alias("quantity"),
        F.round(qty * F.col("unit_price"), 2).cast("decimal(12,2)").alias("return_amount"),
        "return_reason")


def month_starts(last: date, months: int) -> list[date]:
    """``months`` consecutive month starts ending with ``last``'s month."""
    y, m = last.year, last.month
    out = []
    for _ in range(months):
        out.append(date(y, m, 1))
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return out[::-1]


def latest_snapshot_month(stock_counts: DataFrame, col: str = "snapshot_date") -> date:
    """The month start of the latest snapshot date (one scalar)."""
    value = stock_counts.agg(F.max(col)).collect()[0][0]
    if value is None:
        raise ValueError("no stock counts")
    return date(value.year, value.month, 1)


def inventory_fact(stock_counts: DataFrame, months: list[date]) -> DataFrame:
    """Grid of ``months`` x every stocked (product, store) pair; each cell
    takes the count with the latest ``counted_at`` (NULL when uncounted).

    One aggregate per (product, store) carries one ``max_by`` per month, so
    the grid is built in a single shuffle without a cross join, and a busy
    pair is reduced to one row per task before the shuffle.
    """
    aggs = []
    for i, m in enumerate(months):
        in_month = F.col("snapshot_date") == F.lit(m)
        aggs.append(F.max_by(F.when(in_month, F.struct("stock_on_hand", "stock_received")),
                             F.when(in_month, F.col("counted_at"))).alias(f"_m{i}"))
    per_pair = stock_counts.groupBy("product_id", "store_id").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(m.year * 10000 + m.month * 100 + m.day).alias("k"),
                               F.col(f"_m{i}").alias("v")) for i, m in enumerate(months)])
    return per_pair.select("product_id", "store_id", F.inline(cells)).select(
        F.col("k").cast("int").alias("snapshot_date_key"),
        F.col("product_id").alias("product_key"), F.col("store_id").alias("store_key"),
        F.col("v.stock_on_hand").alias("stock_on_hand"),
        F.col("v.stock_received").alias("stock_received"))


def star_join(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
              dim_customer: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Sales lines enriched along their foreign keys; a missing parent
    leaves its attributes NULL. Join strategies are left to the optimizer,
    which broadcasts a dimension only when its measured size allows."""
    d = dim_date.select("date_key", "calendar_date", "year", "month")
    p = dim_product.select("product_key", "product_name", "category", "brand")
    c = dim_customer.select("customer_key", "customer_name", "segment")
    s = dim_store.select("store_key", "store_name", "channel")
    return (fact.join(d, "date_key", "left").join(p, "product_key", "left")
            .join(c, "customer_key", "left").join(s, "store_key", "left")
            .select("line_id", "calendar_date", "year", "month", "product_name", "category",
                    "brand", "customer_name", "segment", "store_name", "channel",
                    "quantity", "revenue"))


# -- declarations ---------------------------------------------------------

@dataclass(frozen=True)
class TableDecl:
    name: str
    comment: str
    columns: list  # (name, type, comment)
    primary_key: list
    foreign_keys: list  # (column, parent table, parent column)

    @property
    def not_null(self) -> list[str]:
        return [c for c, t, _ in self.columns if t.upper().endswith("NOT NULL")]


STAR_SCHEMA = [
    TableDecl("dim_date", "Calendar dimension, one row per day", [
        ("date_key", "INT NOT NULL", "yyyymmdd"),
        ("calendar_date", "DATE NOT NULL", "the day"),
        ("year", "INT", "calendar year"),
        ("quarter", "INT", "quarter of the year, 1 to 4"),
        ("month", "INT", "month of the year, 1 to 12"),
        ("month_name", "STRING", "English name of the month"),
        ("day_of_week", "STRING", "English name of the weekday"),
        ("is_weekend", "BOOLEAN", "Saturday or Sunday")], ["date_key"], []),
    TableDecl("dim_product", "Current products", [
        ("product_key", "BIGINT NOT NULL", "product_id"),
        ("sku", "STRING NOT NULL", "stock keeping unit"),
        ("product_name", "STRING", "name as given in the feed"),
        ("category", "STRING", "product category"),
        ("brand", "STRING", "brand name"),
        ("unit_cost", "DECIMAL(10,2)", "purchase cost of one unit")], ["product_key"], []),
    TableDecl("dim_customer", "Current customers", [
        ("customer_key", "BIGINT NOT NULL", "customer_id"),
        ("customer_name", "STRING", "first and last name"),
        ("segment", "STRING", "marketing segment"),
        ("region", "STRING", "continent"),
        ("signup_date", "DATE", "UTC date of the first change event")], ["customer_key"], []),
    TableDecl("dim_store", "Stores", [
        ("store_key", "INT NOT NULL", "store_id"),
        ("store_name", "STRING", "name of the store"),
        ("region", "STRING", "sales region"),
        ("channel", "STRING", "In-Store or Online")], ["store_key"], []),
    TableDecl("fact_sales", "Sales at order-line grain", [
        ("line_id", "BIGINT NOT NULL", "transaction_id"),
        ("order_id", "BIGINT NOT NULL", "order that the line belongs to"),
        ("date_key", "INT NOT NULL", "day of the order"),
        ("product_key", "BIGINT NOT NULL", "product sold"),
        ("customer_key", "BIGINT NOT NULL", "buyer"),
        ("store_key", "INT NOT NULL", "selling store"),
        ("quantity", "INT", "units sold"),
        ("unit_price", "DECIMAL(10,2)", "revenue per unit"),
        ("revenue", "DECIMAL(12,2)", "line amount before discount")], ["line_id"],
        [("date_key", "dim_date", "date_key"), ("product_key", "dim_product", "product_key"),
         ("customer_key", "dim_customer", "customer_key"), ("store_key", "dim_store", "store_key")]),
    TableDecl("fact_returns", "Returns matched to sales lines", [
        ("return_id", "BIGINT NOT NULL", "return request"),
        ("line_id", "BIGINT NOT NULL", "sales line that is returned"),
        ("order_id", "BIGINT NOT NULL", "order of that line"),
        ("date_key", "INT NOT NULL", "date of the sale"),
        ("product_key", "BIGINT NOT NULL", "product returned"),
        ("customer_key", "BIGINT NOT NULL", "buyer"),
        ("quantity", "INT", "units returned, at most those sold"),
        ("return_amount", "DECIMAL(12,2)", "refund at the line's unit price"),
        ("return_reason", "STRING", "reason as given")], ["return_id"],
        [("line_id", "fact_sales", "line_id"), ("date_key", "dim_date", "date_key"),
         ("product_key", "dim_product", "product_key"),
         ("customer_key", "dim_customer", "customer_key")]),
    TableDecl("fact_inventory", "Month-start stock counts", [
        ("snapshot_date_key", "INT NOT NULL", "month start of the count"),
        ("product_key", "BIGINT NOT NULL", "product counted"),
        ("store_key", "INT NOT NULL", "store that stocks it"),
        ("stock_on_hand", "INT", "units counted"),
        ("stock_received", "INT", "units received since the last count")], ["snapshot_date_key", "product_key", "store_key"],
        [("snapshot_date_key", "dim_date", "date_key"), ("product_key", "dim_product", "product_key"),
         ("store_key", "dim_store", "store_key")]),
]
