"""Star-schema jobs and the reports that read the star.

Each dimension and fact query declares its table (types, NOT NULL,
comments, key declarations as table properties), loads it by a validated
typed overwrite and returns the loaded table. The reports compute the facts
and dimensions they need on the fly and pre-aggregate facts on the
dimension key before joining, so only one row per key and group crosses the
join shuffle, however skewed the keys are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import date_from_key, parse_iso_date
from lakeshore.lake import Lake
from lakeshore.operators import dimensional as dim
from lakeshore.operators.quality import (QualityError, foreign_key_violations,
                                         primary_key_violations)
from lakeshore.operators.sampling import exact_sample
from lakeshore.operators.tables import create_table, publish_checked
from lakeshore.plans.feeds import current_customers, current_products, feed

SCHEMA_LAYER = "star"
INVENTORY_MONTHS = 6
SAMPLE_FRACTION = 0.08
SAMPLE_SEED = 42


# -- building blocks from the feeds --------------------------------------

def fact_sales_of(spark: SparkSession, folder: str) -> DataFrame:
    return dim.sales_fact(feed(spark, folder, "sales_feed"))


def dim_product_of(spark: SparkSession, folder: str) -> DataFrame:
    return dim.product_dimension(current_products(feed(spark, folder, "product_feed")))


def dim_customer_of(spark: SparkSession, folder: str) -> DataFrame:
    changes = feed(spark, folder, "customer_feed")
    current = current_customers(changes, ["first_name", "last_name", "segment", "continent"])
    return dim.customer_dimension(current, changes)


def dim_store_of(spark: SparkSession, folder: str) -> DataFrame:
    return dim.store_dimension(feed(spark, folder, "stores"))


def dim_date_of(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar covering every valid order date of the sales feed (a
    one-column scan and a partial aggregate; it spans every fact date)."""
    dates = feed(spark, folder, "sales_feed").select(parse_iso_date("order_date").alias("d"))
    return dim.date_dimension_covering(dates, "d")


def calendar_of(fact_sales: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """Every day from the first to the last that the two facts refer to."""
    keys = fact_sales.select("date_key").unionAll(fact_inventory.select("snapshot_date_key"))
    return dim.date_dimension_covering(keys.select(date_from_key("date_key").alias("d")), "d")


def fact_returns_of(spark: SparkSession, folder: str, fact: DataFrame | None = None) -> DataFrame:
    fact = fact if fact is not None else fact_sales_of(spark, folder)
    return dim.returns_fact(feed(spark, folder, "return_requests"), fact)


def fact_inventory_of(spark: SparkSession, folder: str) -> DataFrame:
    stock = feed(spark, folder, "stock_counts")
    months = dim.month_starts(dim.latest_snapshot_month(stock), INVENTORY_MONTHS)
    return dim.inventory_fact(stock, months)


# -- declared loads -------------------------------------------------------

def declare(lake: Lake, decl: dim.TableDecl) -> str:
    name = lake.table(SCHEMA_LAYER, decl.name)
    props = {"primary_key": ",".join(decl.primary_key)}
    if decl.foreign_keys:
        props["foreign_keys"] = ";".join(f"{c}->{t}.{p}" for c, t, p in decl.foreign_keys)
    create_table(lake.spark, name, decl.columns, comment=decl.comment, properties=props)
    return name


def load(lake: Lake, table: str, df: DataFrame, check_primary_key: bool = False) -> tuple[str, int]:
    """Declare ``table`` and load ``df`` into it; returns (name, rows)."""
    decl = next(d for d in dim.STAR_SCHEMA if d.name == table)
    name = declare(lake, decl)
    if check_primary_key and primary_key_violations(df, decl.primary_key).limit(1).count():
        raise QualityError(f"primary key ({', '.join(decl.primary_key)}) violated in {table}")
    return name, publish_checked(df, name, decl.not_null)


def _load_one(spark: SparkSession, table: str, df: DataFrame, check_pk: bool = False) -> DataFrame:
    lake = Lake.open(spark, "dev", isolated=True)
    name, _ = load(lake, table, df, check_pk)
    return spark.table(name)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """dim_date over the whole time that the sales and inventory facts cover."""
    return _load_one(spark, "dim_date", calendar_of(fact_sales_of(spark, folder), fact_inventory_of(spark, folder)))


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """dim_product from the current products, loaded by typed overwrite."""
    return _load_one(spark, "dim_product", dim_product_of(spark, folder))


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, "dim_customer", dim_customer_of(spark, folder))


def store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, "dim_store", dim_store_of(spark, folder), check_pk=True)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, "fact_sales", fact_sales_of(spark, folder))


def returns_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, "fact_returns", fact_returns_of(spark, folder))


def inventory_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, "fact_inventory", fact_inventory_of(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_sales_of(spark, folder)
    return dim.star_join(fact, dim_date_of(spark, folder), dim_product_of(spark, folder),
                         dim_customer_of(spark, folder), dim_store_of(spark, folder))


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly floor(n x 0.08) sales lines, repeatable for seed 42."""
    return exact_sample(fact_sales_of(spark, folder), ["line_id"], SAMPLE_FRACTION, SAMPLE_SEED)


def key_report(lake: Lake) -> DataFrame:
    """Per declared table: rows, primary-key violations (key values repeated
    or holding a NULL) and foreign-key violations (child rows whose non-NULL
    key has no parent, summed over the table's foreign keys)."""
    spark = lake.spark
    parts = []
    for decl in dim.STAR_SCHEMA:
        t = spark.table(lake.table(SCHEMA_LAYER, decl.name))
        label = F.lit(decl.name).alias("table_name")
        parts.append(t.agg(label, F.lit("rows").alias("m"), F.count(F.lit(1)).alias("v")))
        parts.append(primary_key_violations(t, decl.primary_key)
                     .agg(label, F.lit("pk").alias("m"), F.count(F.lit(1)).alias("v")))
        for col, parent, parent_col in decl.foreign_keys:
            p = spark.table(lake.table(SCHEMA_LAYER, parent))
            parts.append(foreign_key_violations(t, col, p, parent_col).agg(
                label, F.lit("fk").alias("m"), F.coalesce(F.sum("child_rows"), F.lit(0)).alias("v")))
    metrics = reduce(DataFrame.unionByName, parts)
    return metrics.groupBy("table_name").agg(
        F.sum(F.when(F.col("m") == "rows", F.col("v"))).cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("m") == "pk", F.col("v"))).cast("bigint").alias("pk_violations"),
        F.coalesce(F.sum(F.when(F.col("m") == "fk", F.col("v"))), F.lit(0)).cast("bigint")
        .alias("fk_violations"))


def build_star_schema(lake: Lake, folder: str) -> DataFrame:
    """Declare and load the seven tables, then report their key checks."""
    spark = lake.spark
    load(lake, "dim_product", dim_product_of(spark, folder))
    load(lake, "dim_customer", dim_customer_of(spark, folder))
    load(lake, "dim_store", dim_store_of(spark, folder), check_primary_key=True)
    sales_name, _ = load(lake, "fact_sales", fact_sales_of(spark, folder))
    load(lake, "fact_returns", fact_returns_of(spark, folder, spark.table(sales_name)))
    inventory_name, _ = load(lake, "fact_inventory", fact_inventory_of(spark, folder))
    load(lake, "dim_date", calendar_of(spark.table(sales_name), spark.table(inventory_name)))
    return key_report(lake)


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    return build_star_schema(Lake.open(spark, "dev", isolated=True), folder)


# -- reports over the star ------------------------------------------------

def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and lines per calendar month and product category."""
    per_product = (fact_sales_of(spark, folder)
                   .groupBy((F.col("date_key") / 100).cast("int").alias("_ym"), "product_key")
                   .agg(F.sum("revenue").alias("_rev"), F.sum("quantity").alias("_units"),
                        F.count(F.lit(1)).alias("_lines")))
    joined = per_product.join(dim_product_of(spark, folder).select("product_key", "category"),
                              "product_key", "inner")
    return joined.groupBy(
        F.make_date((F.col("_ym") / 100).cast("int"), (F.col("_ym") % 100).cast("int"),
                    F.lit(1)).alias("month"), "category").agg(
        F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_lines").cast("bigint").alias("lines"))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sold units returned per category (categories with sales)."""
    fact = fact_sales_of(spark, folder)
    sold = fact.groupBy("product_key").agg(
        F.sum("quantity").alias("_sold"), F.count(F.lit(1)).alias("_lines"),
        F.lit(None).cast("bigint").alias("_returned"))
    returned = fact_returns_of(spark, folder, fact).groupBy("product_key").agg(
        F.lit(None).cast("bigint").alias("_sold"), F.lit(0).cast("bigint").alias("_lines"),
        F.sum("quantity").alias("_returned"))
    both = sold.unionByName(returned).join(
        dim_product_of(spark, folder).select("product_key", "category"), "product_key", "inner")
    out = both.groupBy("category").agg(
        F.sum("_sold").cast("bigint").alias("sold_units"),
        F.coalesce(F.sum("_returned"), F.lit(0)).cast("bigint").alias("returned_units"),
        F.sum("_lines").alias("_lines"))
    return (out.filter(F.col("_lines") > 0)
            .select("category", "sold_units", "returned_units",
                    (F.col("returned_units") / F.col("sold_units")).cast("double").alias("return_rate")))


def store_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct orders and lines per channel, region, year, quarter."""
    fact = fact_sales_of(spark, folder)
    dates = dim_date_of(spark, folder).select("date_key", "year", "quarter")
    stores = dim_store_of(spark, folder).select("store_key", "channel", "region")
    lines = fact.join(stores, "store_key", "inner").join(dates, "date_key", "inner")
    return lines.groupBy("channel", "region", "year", "quarter").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def customer_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers, revenue and revenue per customer per segment."""
    per_customer = fact_sales_of(spark, folder).groupBy("customer_key").agg(
        F.sum("revenue").alias("_rev"))
    joined = per_customer.join(dim_customer_of(spark, folder).select("customer_key", "segment"),
                               "customer_key", "inner")
    out = joined.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("_rev").cast("decimal(22,2)").alias("revenue"))
    return out.withColumn("revenue_per_customer",
                          (F.col("revenue") / F.col("customers")).cast("double"))


# -- reference SQL (DuckDB, tables as views under their names) -------------

def _reference_ctes() -> str:
    from lakeshore.plans.customers import CUSTOMER_EVENTS_CTE
    from lakeshore.plans.products import PRODUCTS_SCD1_SQL
    return f"""
lines AS (
  SELECT DISTINCT order_id, customer_id, transaction_id, product_id, store_id, quantity, discount_amount,
                  total_amount, order_date
  FROM sales_feed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
    AND total_amount IS NOT NULL AND quantity > 0
    AND regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL),
fact_sales AS (
  SELECT transaction_id AS line_id, order_id,
         CAST(strftime(CAST(order_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         CAST(order_date AS DATE) AS d,
         product_id AS product_key, customer_id AS customer_key, store_id AS store_key, quantity,
         CAST(((CAST(round(total_amount * 100) AS BIGINT) * 2 + quantity) // (2 * quantity)) * 0.01
              AS DECIMAL(10,2)) AS unit_price,
         CAST(total_amount AS DECIMAL(12,2)) AS revenue
  FROM lines),
current_products AS ({PRODUCTS_SCD1_SQL}),
dim_product AS (SELECT product_id AS product_key, sku, product_name, product_category AS category, brand,
                       CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost FROM current_products),
{CUSTOMER_EVENTS_CTE},
first_seen AS (SELECT customer_id, min(sequenceNum) AS s FROM customer_feed GROUP BY 1),
dim_customer AS (
  SELECT c.customer_id AS customer_key, c.first_name || ' ' || c.last_name AS customer_name, c.segment,
         c.continent AS region, DATE '1970-01-01' + CAST(floor(f.s / 86400000) AS INTEGER) AS signup_date
  FROM current_customers c LEFT JOIN first_seen f USING (customer_id)),
dim_store AS (SELECT store_id AS store_key, store_name, region, channel FROM stores),
requests AS (SELECT DISTINCT * FROM return_requests),
fact_returns AS (
  SELECT r.return_id, l.line_id, l.order_id, l.date_key, l.product_key, l.customer_key,
         CASE WHEN r.quantity IS NULL THEN NULL ELSE least(r.quantity, l.quantity) END AS quantity,
         CAST((CASE WHEN r.quantity IS NULL THEN NULL ELSE least(r.quantity, l.quantity) END) * l.unit_price
              AS DECIMAL(12,2)) AS return_amount,
         r.return_reason
  FROM requests r JOIN fact_sales l ON r.transaction_id = l.line_id)"""


def _with(select: str) -> str:
    return f"WITH {_reference_ctes()}\n{select}"


SALES_FACT_SQL = _with("SELECT * EXCLUDE (d) FROM fact_sales")
PRODUCT_DIMENSION_SQL = _with("SELECT * FROM dim_product")
CUSTOMER_DIMENSION_SQL = _with("SELECT * FROM dim_customer")
STORE_DIMENSION_SQL = _with("SELECT * FROM dim_store")
RETURNS_FACT_SQL = _with("SELECT * FROM fact_returns")

INVENTORY_FACT_SQL = """
WITH last AS (SELECT date_trunc('month', max(snapshot_date)) AS m FROM stock_counts),
months AS (SELECT CAST(unnest(generate_series(m - INTERVAL 5 MONTH, m, INTERVAL 1 MONTH)) AS DATE) AS month
           FROM last),
pairs AS (SELECT DISTINCT product_id, store_id FROM stock_counts),
latest AS (SELECT * FROM stock_counts
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, product_id, store_id ORDER BY counted_at DESC) = 1)
SELECT CAST(strftime(months.month, '%Y%m%d') AS INTEGER) AS snapshot_date_key, p.product_id AS product_key,
       p.store_id AS store_key, l.stock_on_hand, l.stock_received
FROM pairs p CROSS JOIN months
LEFT JOIN latest l ON l.snapshot_date = months.month AND l.product_id = p.product_id AND l.store_id = p.store_id
"""

DATE_DIMENSION_SQL = _with(f"""
, keys AS (SELECT date_key FROM fact_sales UNION ALL SELECT snapshot_date_key FROM ({INVENTORY_FACT_SQL})),
ends AS (SELECT strptime(min(date_key)::VARCHAR, '%Y%m%d') AS lo, strptime(max(date_key)::VARCHAR, '%Y%m%d') AS hi FROM keys),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM ends)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date, year(d), quarter(d), month(d),
       strftime(d, '%B'), strftime(d, '%A'), isodow(d) >= 6 FROM days
""").replace("\n\n, keys AS", ",\nkeys AS")

STAR_JOIN_SQL = _with("""
SELECT f.line_id, f.d AS calendar_date, year(f.d) AS year, month(f.d) AS month, p.product_name, p.category,
       p.brand, c.customer_name, c.segment, s.store_name, s.channel, f.quantity, f.revenue
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN dim_store s ON f.store_key = s.store_key
""")

MONTHLY_REVENUE_BY_CATEGORY_SQL = _with("""
SELECT CAST(date_trunc('month', f.d) AS DATE) AS month, p.category, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue,
       SUM(f.quantity) AS units, count(*) AS lines
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2
""")

RETURN_RATE_BY_CATEGORY_SQL = _with("""
, sold AS (SELECT p.category, SUM(f.quantity) AS sold_units FROM fact_sales f
           JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1),
returned AS (SELECT p.category, SUM(r.quantity) AS returned_units FROM fact_returns r
             JOIN dim_product p ON r.product_key = p.product_key GROUP BY 1)
SELECT s.category, CAST(s.sold_units AS BIGINT) AS sold_units,
       CAST(coalesce(r.returned_units, 0) AS BIGINT) AS returned_units,
       CAST(coalesce(r.returned_units, 0) AS DOUBLE) / s.sold_units AS return_rate
FROM sold s LEFT JOIN returned r ON s.category IS NOT DISTINCT FROM r.category
""").replace("\n\n, sold AS", ",\nsold AS")

STORE_CHANNEL_SALES_SQL = _with("""
SELECT s.channel, s.region, year(f.d) AS year, quarter(f.d) AS quarter,
       CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue, count(DISTINCT f.order_id) AS orders, count(*) AS lines
FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key GROUP BY 1, 2, 3, 4
""")

CUSTOMER_SEGMENT_SALES_SQL = _with("""
, per AS (SELECT customer_key, SUM(revenue) AS rev FROM fact_sales GROUP BY 1)
SELECT c.segment, count(*) AS customers, CAST(SUM(per.rev) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(per.rev) AS DOUBLE) / count(*) AS revenue_per_customer
FROM per JOIN dim_customer c ON per.customer_key = c.customer_key GROUP BY 1
""").replace("\n\n, per AS", ",\nper AS")
