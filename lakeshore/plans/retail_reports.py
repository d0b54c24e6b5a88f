"""More retail reports over the star schema and the raw feeds.

* brand_monthly_sales: revenue, units, lines and selling products per brand
  and calendar month;
* customer_cohort_revenue: buying customers and revenue per first-purchase
  month (cohort) and order month;
* stock_outs_by_store: per store and month start, stocked pairs, counted
  pairs, stock-outs (stock on hand at or below zero) and missing counts;
* return_reason_summary: return requests per normalised reason, with the
  units asked for and how many requests name an existing sales line;
* stock_coverage_report: days of stock on hand per store and product at the
  latest month start, against average daily units sold before it;
* lapsed_customers: current customers without a sales line in the last 90
  days before the latest order date.

Facts are reduced to one row per dimension key (and month) before any join,
so skewed keys cost one row per task in the shuffles.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import dimensional as dim
from lakeshore.plans.feeds import feed
from lakeshore.plans.star import (INVENTORY_MONTHS, dim_customer_of, dim_product_of,
                                  fact_inventory_of, fact_sales_of)


def _month_of_ym(ym: str) -> F.Column:
    return F.make_date((F.col(ym) / 100).cast("int"), (F.col(ym) % 100).cast("int"), F.lit(1))


def brand_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    per_product = (fact_sales_of(spark, folder)
                   .groupBy((F.col("date_key") / 100).cast("int").alias("_ym"), "product_key")
                   .agg(F.sum("revenue").alias("_rev"), F.sum("quantity").alias("_units"),
                        F.count(F.lit(1)).alias("_lines")))
    joined = per_product.join(dim_product_of(spark, folder).select("product_key", "brand"),
                              "product_key", "inner")
    return joined.groupBy(_month_of_ym("_ym").alias("month"), "brand").agg(
        F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("products"))


def customer_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort = month of a customer's first sales line. The window runs over
    one row per customer and month, so no customer's group grows with its
    number of lines."""
    per_month = (fact_sales_of(spark, folder)
                 .groupBy("customer_key", (F.col("date_key") / 100).cast("int").alias("_ym"))
                 .agg(F.sum("revenue").alias("_rev")))
    with_cohort = per_month.withColumn(
        "_cohort", F.min("_ym").over(Window.partitionBy("customer_key")))
    out = with_cohort.groupBy("_cohort", "_ym").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("_rev").cast("decimal(22,2)").alias("revenue"))
    since = ((F.col("_ym") / 100).cast("int") * 12 + F.col("_ym") % 100) - \
            ((F.col("_cohort") / 100).cast("int") * 12 + F.col("_cohort") % 100)
    return out.select(_month_of_ym("_cohort").alias("cohort_month"),
                      _month_of_ym("_ym").alias("order_month"),
                      since.cast("int").alias("months_since"), "customers", "revenue")


def stock_outs_by_store(spark: SparkSession, folder: str) -> DataFrame:
    inv = fact_inventory_of(spark, folder)
    return inv.groupBy("store_key", "snapshot_date_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count("stock_on_hand").cast("bigint").alias("counted"),
        F.count_if(F.col("stock_on_hand") <= 0).cast("bigint").alias("stock_outs"),
        F.count_if(F.col("stock_on_hand").isNull()).cast("bigint").alias("missing")).select(
        "store_key",
        F.make_date((F.col("snapshot_date_key") / 10000).cast("int"),
                    ((F.col("snapshot_date_key") / 100) % 100).cast("int"), F.lit(1)).alias("snapshot_date"),
        "pairs", "counted", "stock_outs", "missing")


def return_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct return requests grouped by lower-cased, trimmed reason (NULL
    its own group)."""
    requests = feed(spark, folder, "return_requests").distinct()
    lines = feed(spark, folder, "sales_feed").select(
        F.col("transaction_id").alias("_tid")).distinct().withColumn("_sold", F.lit(1))
    flagged = requests.join(lines, requests["transaction_id"] == lines["_tid"], "left")
    return flagged.groupBy(F.lower(F.trim("return_reason")).alias("reason_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("requested_units"),
        F.count("_sold").cast("bigint").alias("matched_requests"))


COVER_DAYS = 90


def stock_coverage_report(spark: SparkSession, folder: str, window_days: int = COVER_DAYS) -> DataFrame:
    """Days of cover per (store, product) at the latest month start.

    Stock on hand comes from the inventory fact at the latest snapshot;
    average daily units are the units sold in the ``window_days`` days
    before that date over ``window_days``; days_of_cover = stock / daily
    units (NULL without sales or without a count). The snapshot date is one
    scalar, so the sales window is a plain filter, and sales are reduced to
    one row per (store, product) before the join.
    """
    stock = feed(spark, folder, "stock_counts")
    last = dim.latest_snapshot_month(stock)
    last_key = last.year * 10000 + last.month * 100 + last.day
    snap = (dim.inventory_fact(stock, dim.month_starts(last, INVENTORY_MONTHS))
            .filter(F.col("snapshot_date_key") == last_key)
            .select("store_key", "product_key", F.lit(last).alias("snapshot_date"), "stock_on_hand"))
    first_key = int((last - timedelta(days=window_days)).strftime("%Y%m%d"))
    sold = (fact_sales_of(spark, folder)
            .filter((F.col("date_key") >= first_key) & (F.col("date_key") < last_key))
            .groupBy("store_key", "product_key").agg(F.sum("quantity").alias("_units")))
    joined = snap.join(sold, ["store_key", "product_key"], "left")
    daily = (F.coalesce(F.col("_units"), F.lit(0)) / F.lit(window_days)).cast("double")
    return joined.select(
        "store_key", "product_key", "snapshot_date", "stock_on_hand",
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
        daily.alias("avg_daily_units"),
        F.when(daily > 0, F.col("stock_on_hand") / daily).cast("double").alias("days_of_cover"))


LAPSE_DAYS = 90


def lapsed_customers(spark: SparkSession, folder: str, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Current customers with no sales line in the ``lapse_days`` days
    before the latest order date (or none at all): customer, segment, last
    order date and days since it. Sales are reduced to one row per customer
    before the join; the latest order date is one scalar."""
    fact = fact_sales_of(spark, folder)
    last = fact.groupBy("customer_key").agg(F.max("date_key").alias("_last"))
    # The reference day as a scalar subquery over the per-customer maxima:
    # one plan, so the fact is computed once and its exchange reused.
    latest = last.agg(F.max("_last")).scalar()
    customers = dim_customer_of(spark, folder).select("customer_key", "segment")
    joined = customers.join(last, "customer_key", "left")
    last_day = _day_of_key(F.col("_last"))
    since = F.datediff(_day_of_key(latest), last_day)
    return (joined.filter(F.col("_last").isNull() | (since > lapse_days))
            .select("customer_key", "segment", last_day.alias("last_order_date"),
                    since.alias("days_since_last_order")))


def _day_of_key(k: F.Column) -> F.Column:
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


# -- reference SQL (DuckDB, tables as views under their names) -------------

def _star(select: str) -> str:
    from lakeshore.plans.star import _with
    return _with(select)


BRAND_MONTHLY_SALES_SQL = _star("""
SELECT CAST(date_trunc('month', f.d) AS DATE) AS month, p.brand, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue,
       SUM(f.quantity) AS units, count(*) AS lines, count(DISTINCT f.product_key) AS products
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2
""")

CUSTOMER_COHORT_REVENUE_SQL = _star("""
, firsts AS (SELECT customer_key, min(date_trunc('month', d)) AS cohort FROM fact_sales GROUP BY 1)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_trunc('month', f.d) AS DATE) AS order_month,
       CAST(date_diff('month', c.cohort, date_trunc('month', f.d)) AS INTEGER) AS months_since,
       count(DISTINCT f.customer_key) AS customers, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN firsts c USING (customer_key) GROUP BY 1, 2, 3
""").replace("\n\n, firsts AS", ",\nfirsts AS")

STOCK_OUTS_BY_STORE_SQL = """
WITH inv AS ({inventory})
SELECT store_key, CAST(strptime(CAST(snapshot_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS snapshot_date,
       count(*) AS pairs, count(stock_on_hand) AS counted,
       count(*) FILTER (WHERE stock_on_hand <= 0) AS stock_outs,
       count(*) FILTER (WHERE stock_on_hand IS NULL) AS missing
FROM inv GROUP BY 1, 2
"""

RETURN_REASON_SUMMARY_SQL = """
WITH requests AS (SELECT DISTINCT * FROM return_requests),
sold AS (SELECT DISTINCT transaction_id FROM sales_feed)
SELECT lower(trim(r.return_reason)) AS reason_key, count(*) AS requests,
       coalesce(sum(r.quantity), 0) AS requested_units,
       count(s.transaction_id) AS matched_requests
FROM requests r LEFT JOIN sold s ON r.transaction_id = s.transaction_id GROUP BY 1
"""


def _inventory_sql() -> str:
    from lakeshore.plans.star import INVENTORY_FACT_SQL
    return STOCK_OUTS_BY_STORE_SQL.replace("{inventory}", INVENTORY_FACT_SQL)


STOCK_OUTS_BY_STORE_SQL = _inventory_sql()


def _coverage_sql() -> str:
    from lakeshore.plans.star import INVENTORY_FACT_SQL, _reference_ctes
    return f"""
WITH {_reference_ctes()},
inv AS ({INVENTORY_FACT_SQL}),
snap AS (SELECT *, CAST(strptime(CAST(snapshot_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS snapshot_date
         FROM inv WHERE snapshot_date_key = (SELECT max(snapshot_date_key) FROM inv)),
sold AS (SELECT f.store_key, f.product_key, SUM(f.quantity) AS units
         FROM fact_sales f, (SELECT DISTINCT snapshot_date FROM snap) b
         WHERE f.d < b.snapshot_date AND f.d >= b.snapshot_date - INTERVAL {COVER_DAYS} DAY
         GROUP BY 1, 2)
SELECT s.store_key, s.product_key, s.snapshot_date, s.stock_on_hand,
       CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
       coalesce(u.units, 0) / {COVER_DAYS}.0 AS avg_daily_units,
       CASE WHEN coalesce(u.units, 0) > 0 THEN s.stock_on_hand / (u.units / {COVER_DAYS}.0) END AS days_of_cover
FROM snap s LEFT JOIN sold u ON s.store_key = u.store_key AND s.product_key = u.product_key
"""


STOCK_COVERAGE_REPORT_SQL = _coverage_sql()

LAPSED_CUSTOMERS_SQL = _star(f"""
, last_line AS (SELECT customer_key, max(d) AS last_order_date FROM fact_sales GROUP BY 1),
ref_day AS (SELECT max(d) AS ref FROM fact_sales)
SELECT c.customer_key, c.segment, l.last_order_date,
       CAST(date_diff('day', l.last_order_date, ref_day.ref) AS INTEGER) AS days_since_last_order
FROM dim_customer c LEFT JOIN last_line l USING (customer_key), ref_day
WHERE l.last_order_date IS NULL OR date_diff('day', l.last_order_date, ref_day.ref) > {LAPSE_DAYS}
""").replace("\n\n, last_line AS", ",\nlast_line AS")
