"""Jobs over the raw sales feed: splits, previews, metrics, checks and
reports.

Every report is one or two distributed aggregates with map-side combining,
so a hot customer, product or store costs one row per task in the shuffle.
Money is summed as exact decimals and returned as DOUBLE.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import is_iso_date_text, month_index
from lakeshore.functions.money import money_sum, money_sum_double
from lakeshore.lake import Lake
from lakeshore.operators.export import export_json
from lakeshore.operators.quality import (QualityError, foreign_key_violations,
                                         primary_key_violations, require_not_null)
from lakeshore.operators.tables import insert_values, save_table
from lakeshore.operators.transforms import MetricView, flag_split, limit_rows
from lakeshore.plans.feeds import feed
from lakeshore.plans.prep_flow import PrepFlowConfig, run_prep_flow
from lakeshore.sources.rescue import strict_date_parser, type_with_rescue
from lakeshore.sources.schemas import SALES_COLUMNS, SALES_SCHEMA

SPLIT_CONDITION = "quantity > 0 AND total_amount >= discount_amount"
PREVIEW_ROWS = 1000
REQUIRED_SALES_COLUMNS = ["order_id", "customer_id", "product_id", "store_id", "order_date"]


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return feed(spark, folder, "sales_feed")


def sales_filter_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every line once with ``kept``: the condition is true (false/NULL: no)."""
    return flag_split(_sales(spark, folder), SPLIT_CONDITION)


def sales_preview_limit(spark: SparkSession, folder: str) -> DataFrame:
    return limit_rows(_sales(spark, folder), PREVIEW_ROWS)


def sales_metric_view(sales: DataFrame) -> MetricView:
    """Named dimensions and measures over sales lines."""
    return MetricView(
        source=sales,
        dimensions={
            "order_month": F.substring("order_date", 1, 7),
            "store_id": F.col("store_id"),
            "product_id": F.col("product_id"),
        },
        measures={
            "revenue": money_sum_double("total_amount"),
            "discounts": money_sum_double("discount_amount"),
            "line_count": F.count(F.lit(1)).cast("bigint"),
            "units": F.sum("quantity").cast("bigint"),
        })


def metric_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales_metric_view(_sales(spark, folder)).query(
        ["order_month", "store_id"], ["revenue", "line_count"])


def load_complete_sales(lake: Lake, sales: DataFrame) -> DataFrame:
    """Load the silver table of complete sales lines; returns the NULL counts of
    the columns that the sales fact declares NOT NULL. Any NULL stops the load
    with a QualityError and leaves the table as it was."""
    counts = require_not_null(sales, REQUIRED_SALES_COLUMNS)
    save_table(sales, lake.table("silver", "sales_complete"), "overwrite")
    return counts


def sales_not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """The NULL counts of a load of the sales feed, stopped or not."""
    try:
        return load_complete_sales(Lake.open(spark, "dev", isolated=True), _sales(spark, folder))
    except QualityError as stopped:
        return stopped.report


def stock_primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return primary_key_violations(feed(spark, folder, "stock_counts"),
                                  ["snapshot_date", "product_id", "store_id"]).select(
        "snapshot_date", "product_id", "store_id", F.col("row_count").cast("bigint"))


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Child key values with no parent, for four relations."""
    sales = _sales(spark, folder)
    checks = [
        foreign_key_violations(sales, "customer_id", feed(spark, folder, "customer_feed"),
                               "customer_id", "sales_customer"),
        foreign_key_violations(sales, "product_id", feed(spark, folder, "product_feed"),
                               "product_id", "sales_product"),
        foreign_key_violations(sales, "store_id", feed(spark, folder, "stores"),
                               "store_id", "sales_store"),
        foreign_key_violations(feed(spark, folder, "return_requests"), "transaction_id",
                               sales, "transaction_id", "return_line"),
    ]
    return reduce(DataFrame.unionByName, [
        c.select("fk_name", F.col("key_value").cast("bigint"), F.col("child_rows").cast("bigint"))
        for c in checks])


def net_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and net (missing discount as zero) per store, from distinct lines."""
    lines = _sales(spark, folder).select(*SALES_COLUMNS).distinct()
    per_store = lines.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        money_sum("total_amount").alias("_gross"),
        F.sum(F.col("total_amount").cast("decimal(18,2)")
              - F.coalesce(F.col("discount_amount"), F.lit(0)).cast("decimal(18,2)")).alias("_net"))
    stores = feed(spark, folder, "stores").select("store_id", "store_name")
    return per_store.join(stores, "store_id", "left").select(
        "store_id", "store_name", "lines", F.col("_gross").cast("double").alias("gross"),
        F.col("_net").cast("double").alias("net"))


def _well_formed(sales: DataFrame) -> DataFrame:
    return sales.filter(is_iso_date_text("order_date"))


def order_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return (_well_formed(_sales(spark, folder))
            .groupBy(F.substring("order_date", 1, 7).alias("month"))
            .agg(money_sum_double("total_amount", 2).alias("revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("lines")))


ARRIVAL_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})"


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing month: lines, lines for an earlier order month, and the
    largest lag in whole months."""
    sales = _well_formed(_sales(spark, folder))
    arrival = F.regexp_extract("source_file", ARRIVAL_MONTH_PATTERN, 1)
    order_month = F.substring("order_date", 1, 7)
    late = order_month < arrival
    lag = month_index(arrival) - month_index(order_month)
    return sales.groupBy(arrival.alias("arrival_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("int").alias("max_lag_months"))


def file_fingerprints(sales: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file: number of distinct rows and two 64-bit sums of their hashes.

    Equal sets of rows give equal fingerprints; a NULL mask is hashed
    with the values so that NULLs in different columns never look alike.
    """
    cols = [F.col(c) for c in SALES_COLUMNS]
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    rows = sales.select(file_col, F.xxhash64(F.lit(17), nulls, *cols).alias("_h1"),
                        F.xxhash64(F.lit(91), nulls, *cols).alias("_h2")).distinct()
    return rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"),
                                      *[F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("_h1", "_h2")])


def duplicate_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of landing files with equal sets of data rows, however often a row
    repeats in either.

    Files are reduced to one fingerprint row each, then matched by an equi
    join on the fingerprint; only the per-file rows cross the shuffle.
    """
    prints = file_fingerprints(_sales(spark, folder))
    a = prints.select(F.col("source_file").alias("file_a"), "rows", "_h1", "_h2")
    b = prints.select(F.col("source_file").alias("file_b"), "rows", "_h1", "_h2")
    return (a.join(b, ["rows", "_h1", "_h2"], "inner")
            .filter(F.col("file_a") < F.col("file_b"))
            .select("file_a", "file_b", F.col("rows").cast("bigint")))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per order month (HyperLogLog++, 1 % rsd)."""
    return (_well_formed(_sales(spark, folder)).filter(F.col("customer_id").isNotNull())
            .groupBy(F.substring("order_date", 1, 7).alias("month"))
            .agg(F.approx_count_distinct("customer_id", 0.01).cast("bigint").alias("customers")))


QUANTILE_ACCURACY = 10_000


def sales_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: exact line count and approximate p50/p90/p99 of amounts."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (_sales(spark, folder)
            .filter(F.col("store_id").isNotNull() & F.col("total_amount").isNotNull())
            .groupBy("store_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q"))
            .select("store_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def sales_rescued_data(spark: SparkSession, folder: str) -> DataFrame:
    """order_date typed as a strict ``yyyy-MM-dd`` DATE; other text rescued."""
    return type_with_rescue(_sales(spark, folder), {"order_date": strict_date_parser})


def sales_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines exported as JSON Lines and read back with their types."""
    lake = Lake.open(spark, "dev", isolated=True)
    path = lake.path("exports", "sales_json")
    export_json(_sales(spark, folder).select(*SALES_COLUMNS), path)
    return spark.read.schema(SALES_SCHEMA).json(path)


# Two literal stores appended to the store table.
NEW_STORES = [
    (9001, "Pop-up Harbour", "East", "In-Store", "2026-11-01"),
    (9002, "Web Shop 9002", None, "Online", "2026-12-01"),
]


def store_insert_values(spark: SparkSession, folder: str) -> DataFrame:
    from datetime import date
    lake = Lake.open(spark, "dev", isolated=True)
    name = lake.table("bronze", "stores")
    save_table(feed(spark, folder, "stores"), name, "overwrite")
    rows = [(i, n, r, c, date.fromisoformat(d)) for i, n, r, c, d in NEW_STORES]
    insert_values(spark, name, rows)
    return spark.table(name)


CENSUS_CONDITION = "age >= 0 AND workclass IS NOT NULL"


def census_prep_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Census table -> condition -> kept rows overwrite the target table."""
    feed(spark, folder, "census_income").createOrReplaceTempView("census_income")
    lake = Lake.open(spark, "dev", isolated=True)
    target = lake.table("silver", "census_prepared")
    run_prep_flow(spark, PrepFlowConfig(
        source={"tableName": "census_income"}, condition=CENSUS_CONDITION,
        output={"type": "table", "table": target, "write_mode": "overwrite"}))
    return spark.table(target)


STORE_LINES_SQL = "SELECT store_id, COUNT(*) AS line_count FROM sales_feed GROUP BY store_id"


def prep_flow_sql_source(spark: SparkSession, folder: str) -> DataFrame:
    """A flow whose source is SQL text; the result overwrites a table."""
    _sales(spark, folder).createOrReplaceTempView("sales_feed")
    lake = Lake.open(spark, "dev", isolated=True)
    target = lake.table("gold", "store_line_counts")
    run_prep_flow(spark, PrepFlowConfig(
        source={"tableName": STORE_LINES_SQL, "isExpression": True}, condition=None,
        output={"type": "table", "table": target, "write_mode": "overwrite"}))
    return spark.table(target)


# -- reference SQL (DuckDB, tables as views under their names) -------------

SALES_DATA_COLUMNS_SQL = ("order_id, customer_id, transaction_id, product_id, store_id, quantity, "
                          "discount_amount, total_amount, order_date")
ISO_DATE_SQL = "regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

SALES_FILTER_SPLIT_SQL = """
SELECT *, coalesce(quantity > 0 AND total_amount >= discount_amount, false) AS kept FROM sales_feed
"""

METRIC_QUERY_SQL = """
SELECT substring(order_date, 1, 7) AS order_month, store_id,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*) AS line_count
FROM sales_feed GROUP BY 1, 2
"""

SALES_NOT_NULL_SQL = """
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM sales_feed
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM sales_feed
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM sales_feed
UNION ALL SELECT 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM sales_feed
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM sales_feed
"""

STOCK_PRIMARY_KEY_SQL = """
SELECT snapshot_date, product_id, store_id, count(*) AS row_count FROM stock_counts
GROUP BY ALL HAVING count(*) > 1 OR snapshot_date IS NULL OR product_id IS NULL OR store_id IS NULL
"""

FOREIGN_KEY_SQL = """
SELECT 'sales_customer' AS fk_name, customer_id AS key_value, count(*) AS child_rows FROM sales_feed s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = s.customer_id)
GROUP BY 2
UNION ALL
SELECT 'sales_product', product_id, count(*) FROM sales_feed s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.product_id = s.product_id)
GROUP BY 2
UNION ALL
SELECT 'sales_store', CAST(store_id AS BIGINT), count(*) FROM sales_feed s
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores t WHERE t.store_id = s.store_id)
GROUP BY 2
UNION ALL
SELECT 'return_line', transaction_id, count(*) FROM return_requests r
WHERE transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_feed s WHERE s.transaction_id = r.transaction_id)
GROUP BY 2
"""

NET_SALES_BY_STORE_SQL = f"""
WITH lines AS (SELECT DISTINCT {SALES_DATA_COLUMNS_SQL} FROM sales_feed),
per AS (
  SELECT store_id, count(*) AS lines, SUM(CAST(total_amount AS DECIMAL(18,2))) AS gross,
         SUM(CAST(total_amount AS DECIMAL(18,2)) - CAST(coalesce(discount_amount, 0) AS DECIMAL(18,2))) AS net
  FROM lines GROUP BY store_id)
SELECT p.store_id, s.store_name, p.lines, CAST(p.gross AS DOUBLE) AS gross, CAST(p.net AS DOUBLE) AS net
FROM per p LEFT JOIN stores s ON p.store_id = s.store_id
"""

ORDER_MONTH_REVENUE_SQL = f"""
SELECT substring(order_date, 1, 7) AS month,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue, count(*) AS lines
FROM sales_feed WHERE {ISO_DATE_SQL} GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH s AS (
  SELECT regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) AS arrival_month,
         substring(order_date, 1, 7) AS order_month
  FROM sales_feed WHERE {ISO_DATE_SQL})
SELECT arrival_month, count(*) AS lines,
       count(*) FILTER (WHERE order_month < arrival_month) AS late_lines,
       CAST(coalesce(max(CASE WHEN order_month < arrival_month THEN
         (CAST(substring(arrival_month, 1, 4) AS INT) * 12 + CAST(substring(arrival_month, 6, 2) AS INT))
         - (CAST(substring(order_month, 1, 4) AS INT) * 12 + CAST(substring(order_month, 6, 2) AS INT))
       END), 0) AS INTEGER) AS max_lag_months
FROM s GROUP BY 1
"""

DUPLICATE_FILES_SQL = f"""
WITH r AS (SELECT DISTINCT source_file, {SALES_DATA_COLUMNS_SQL} FROM sales_feed),
f AS (SELECT source_file, count(*) AS n FROM r GROUP BY 1),
pairs AS (SELECT a.source_file AS file_a, b.source_file AS file_b, a.n
          FROM f a JOIN f b ON a.n = b.n AND a.source_file < b.source_file),
matched AS (
  SELECT p.file_a, p.file_b, p.n, count(*) AS m
  FROM pairs p JOIN r ra ON ra.source_file = p.file_a JOIN r rb ON rb.source_file = p.file_b
   AND ra.order_id IS NOT DISTINCT FROM rb.order_id AND ra.customer_id IS NOT DISTINCT FROM rb.customer_id
   AND ra.transaction_id IS NOT DISTINCT FROM rb.transaction_id AND ra.product_id IS NOT DISTINCT FROM rb.product_id
   AND ra.store_id IS NOT DISTINCT FROM rb.store_id AND ra.quantity IS NOT DISTINCT FROM rb.quantity
   AND ra.discount_amount IS NOT DISTINCT FROM rb.discount_amount
   AND ra.total_amount IS NOT DISTINCT FROM rb.total_amount AND ra.order_date IS NOT DISTINCT FROM rb.order_date
  GROUP BY 1, 2, 3)
SELECT file_a, file_b, CAST(n AS BIGINT) AS rows FROM matched WHERE m = n
"""

SALES_RESCUED_SQL = f"""
SELECT order_id, customer_id, transaction_id, product_id, store_id, quantity, discount_amount, total_amount,
       CASE WHEN {ISO_DATE_SQL} THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       source_file, file_modified_ts,
       CASE WHEN order_date IS NOT NULL
             AND (NOT {ISO_DATE_SQL} OR try_strptime(order_date, '%Y-%m-%d') IS NULL)
            THEN CAST(json_object('order_date', order_date) AS VARCHAR) END AS _rescued_data
FROM sales_feed
"""

SALES_JSON_EXPORT_SQL = f"SELECT {SALES_DATA_COLUMNS_SQL} FROM sales_feed"

STORE_INSERT_VALUES_SQL = """
SELECT store_id, store_name, region, channel, opened_on FROM stores
UNION ALL SELECT 9001, 'Pop-up Harbour', 'East', 'In-Store', DATE '2026-11-01'
UNION ALL SELECT 9002, 'Web Shop 9002', NULL, 'Online', DATE '2026-12-01'
"""

CENSUS_PREP_FLOW_SQL = "SELECT * FROM census_income WHERE age >= 0 AND workclass IS NOT NULL"

PREP_FLOW_SQL_SOURCE_SQL = STORE_LINES_SQL
