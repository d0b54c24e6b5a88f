"""Sales lines in their context: the customer as of the order, and the other
products of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import MS_PER_DAY, date_from_key
from lakeshore.operators.asof import as_of_join
from lakeshore.operators.skew import PART, ROWS_PER_TASK, hot_keys, in_every_part, in_one_part
from lakeshore.plans.customers import CUSTOMERS_SCD2_SQL
from lakeshore.plans.feeds import customer_history, feed
from lakeshore.plans.star import SALES_FACT_SQL, fact_sales_of
from lakeshore.session import work_root

COMPANIONS = 5
#: Products of one order that a task pairs with all the others of the order.
PRODUCTS_PER_TASK = 20_000


def customer_as_ordered(fact: DataFrame, history: DataFrame, rows_per_task: int = ROWS_PER_TASK,
                        measure_on: DataFrame | None = None) -> DataFrame:
    """Sales lines with segment and location that their customer had at the end
    of the order's day (UTC), by the type 2 ``history``."""
    order_date = date_from_key("date_key")
    lines = fact.select("line_id", F.col("customer_key").alias("customer_id"), order_date.alias("order_date"), "revenue",
                        ((F.unix_date(order_date).cast("long") + 1) * MS_PER_DAY - 1).alias("day_end"))
    found = as_of_join(lines, history, "customer_id", "day_end", ["segment", "country", "continent"],
                       rows_per_task=rows_per_task, measure_on=measure_on)
    return found.select("line_id", F.col("customer_id").alias("customer_key"), "order_date",
                        F.col("valid_from").alias("version_from"), "segment", "country", "continent", "revenue")


def sales_customer_as_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with its customer's segment and location as of the order."""
    return customer_as_ordered(fact_sales_of(spark, folder), customer_history(feed(spark, folder, "customer_feed")),
                               measure_on=feed(spark, folder, "sales_feed").select("customer_id"))


def bought_together(lines: DataFrame, companions: int = COMPANIONS,
                    products_per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """Per product its ``companions`` most frequent companions in one order.

    ``lines`` has order_id and product_key. Pairs are formed once, the smaller key
    first, and counted in the task that forms them before they are shuffled. The
    products of a huge order are paired in parts. Only each task's best companions
    of a product are shuffled for the final ranking.
    """
    work_root(lines.sparkSession)  # the shared checkpoint folder must be known
    baskets = lines.select("order_id", "product_key").distinct().checkpoint()
    huge = hot_keys(baskets, "order_id", products_per_task)
    left = in_one_part(baskets, "order_id", huge).withColumnRenamed("product_key", "a")
    right = in_every_part(baskets, "order_id", huge).withColumnRenamed("product_key", "b")
    pairs = (left.join(right, ["order_id", PART]).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders")))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_key"), F.col("b").alias("companion_key")),
                             F.struct(F.col("b").alias("product_key"), F.col("a").alias("companion_key"))))
    best = Window.partitionBy("product_key").orderBy(F.desc("shared_orders"), "companion_key")
    ranked = (pairs.select(both.alias("pair"), "shared_orders").select("pair.*", "shared_orders")
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= companions))
    orders = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    return ranked.join(orders, "product_key").select(
        "product_key", "place", "companion_key", "shared_orders",
        (F.col("shared_orders") / F.col("orders")).cast("double").alias("share"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought in one order with each product."""
    return bought_together(fact_sales_of(spark, folder))


# -- reference SQL (DuckDB, tables as views under their names) -------------

SALES_CUSTOMER_AS_ORDERED_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}), versions AS ({CUSTOMERS_SCD2_SQL}),
lines AS (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date FROM fact)
SELECT line_id, customer_key, order_date, v.valid_from AS version_from, v.segment, v.country, v.continent, revenue
FROM lines l LEFT JOIN versions v ON v.customer_id = l.customer_key
  AND v.valid_from < epoch_ms(CAST(order_date + 1 AS TIMESTAMP))
  AND (v.valid_to IS NULL OR v.valid_to >= epoch_ms(CAST(order_date + 1 AS TIMESTAMP)))
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}), baskets AS (SELECT DISTINCT order_id, product_key FROM fact),
pairs AS (SELECT a.product_key, b.product_key AS companion_key, count(*) AS shared_orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_key <> b.product_key GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY shared_orders DESC, companion_key) AS place
           FROM pairs),
orders AS (SELECT product_key, count(*) AS n FROM baskets GROUP BY 1)
SELECT product_key, place, companion_key, shared_orders, CAST(shared_orders AS DOUBLE) / n AS share
FROM ranked JOIN orders USING (product_key) WHERE place <= {COMPANIONS}
"""
