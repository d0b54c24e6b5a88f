"""Monthly revenue that is kept current as sales files land.

Each load adds the lines that no earlier load held to the months they were
ordered in, and logs the new figures of these months. Lines that were counted are
kept in a table of their own, partitioned by load and order month, so that a load
is compared only with the months it touches.

The log is written last. What a stopped load left behind belongs to a load that
the log does not know; the next load drops it and counts the lines anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import is_iso_date_text
from lakeshore.functions.money import money_sum
from lakeshore.lake import Lake
from lakeshore.operators.tables import create_table, insert_partitions, save_table, table_exists
from lakeshore.plans.feeds import feed
from lakeshore.sources.schemas import SALES_COLUMNS, SALES_SCHEMA, ddl_types

FIGURES = [("lines", "BIGINT", "sales lines ordered in the month"), ("revenue", "DECIMAL(28,2)", "their total amount")]


def _tables(lake: Lake) -> tuple[str, str, str]:
    """Counted lines, monthly revenue and its log, created when missing."""
    seen, revenue, log = (lake.table("silver", "counted_sales_lines"), lake.table("gold", "monthly_revenue"),
                          lake.table("gold", "monthly_revenue_log"))
    if not table_exists(lake.spark, log):
        types = ddl_types(SALES_SCHEMA)
        create_table(lake.spark, seen, [*((c, types[c], None) for c in SALES_COLUMNS), ("load", "INT", None),
                                        ("order_month", "STRING", None)], partitioned_by=["load", "order_month"])
        create_table(lake.spark, revenue, [*FIGURES, ("order_month", "STRING", None)], partitioned_by=["order_month"])
        create_table(lake.spark, log, [
            ("load", "INT", "number of the load"), ("order_month", "STRING", None), ("arrival_month", "STRING", None),
            ("new_lines", "BIGINT", "lines that no earlier load held"), *FIGURES,
            ("previous_revenue", "DECIMAL(28,2)", "the month's revenue before the load")])
    return seen, revenue, log


def add_sales(lake: Lake, sales: DataFrame, arrival_month: str) -> int:
    """Add one load of sales rows (the nine data columns); returns the number of
    order months that it changed. Rows without an order date written as
    ``yyyy-MM-dd`` are left out; a NULL amount adds nothing."""
    spark = lake.spark
    seen, revenue, log = _tables(lake)
    last = {}  # order month -> its last log row; one for each month
    for row in spark.table(log).groupBy("order_month").agg(
            F.max_by(F.struct("lines", "revenue"), "load").alias("now"), F.max("load").alias("load")).collect():
        last[row.order_month] = row
    number = max((row.load for row in last.values()), default=0) + 1
    spark.sql(f"ALTER TABLE {seen} DROP IF EXISTS PARTITION (`load` = {number})")
    lines = (sales.select(*SALES_COLUMNS).where(is_iso_date_text("order_date"))
             .withColumn("order_month", F.substring("order_date", 1, 7)))
    months = [row[0] for row in lines.select("order_month").distinct().collect()]  # a few for each load
    counted = spark.table(seen).where(F.col("order_month").isin(months)).select(*lines.columns)
    insert_partitions(lines.subtract(counted).withColumn("load", F.lit(number)), seen)
    new = (spark.table(seen).where(F.col("load") == number).groupBy("order_month")
           .agg(F.count(F.lit(1)).alias("n"), F.coalesce(money_sum("total_amount"), F.lit(0)).alias("amount")).collect())
    if not new:
        return 0
    rows = []
    for row in new:
        before = last.get(row.order_month)
        rows.append((number, row.order_month, arrival_month, row.n, row.n + (before.now.lines if before else 0),
                     row.amount + (before.now.revenue if before else 0), before.now.revenue if before else None))
    changed = spark.createDataFrame(rows, spark.table(log).schema).coalesce(1)
    insert_partitions(changed, revenue, overwrite=True)
    changed.write.insertInto(log)
    return len(rows)


def revenue_log(lake: Lake) -> DataFrame:
    """Every change of a month's revenue, by order month and month of arrival."""
    return lake.spark.table(_tables(lake)[2]).select(
        "order_month", "arrival_month", "new_lines", "lines", F.col("revenue").cast("double").alias("revenue"),
        F.col("previous_revenue").cast("double").alias("previous_revenue"))


def add_landed_sales(lake: Lake, sales: DataFrame) -> None:
    """One load for each month of arrival, which ``source_file`` names, in order.

    The rows are first dealt out by month, so that each load reads its own and not
    the whole feed. Rows without a ``source_file`` are left out."""
    arrived = F.regexp_extract("source_file", r"\d{4}-\d{2}", 0)
    landed = lake.table("silver", f"landed_sales_{uuid.uuid4().hex[:12]}")
    save_table(sales.where(F.col("source_file").isNotNull()).select(*SALES_COLUMNS, arrived.alias("arrival_month")), landed,
               partition_by=["arrival_month"])
    try:
        rows = lake.spark.table(landed)
        for (month,) in rows.select("arrival_month").distinct().orderBy("arrival_month").collect():  # one for each month
            # A name without a month is empty text, which a partition holds as NULL.
            add_sales(lake, rows.where(F.col("arrival_month").eqNullSafe(month)), month or "")
    finally:
        lake.spark.sql(f"DROP TABLE IF EXISTS {landed}")


def monthly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales feed month by month; every figure that changed on the way."""
    lake = Lake.open(spark, "dev", isolated=True)
    add_landed_sales(lake, feed(spark, folder, "sales_feed"))
    return revenue_log(lake)


# -- reference SQL (DuckDB, tables as views under their names) -------------

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH first AS (
  SELECT {", ".join(SALES_COLUMNS)}, min(regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}')) AS arrival_month
  FROM sales_feed WHERE regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY ALL),
loads AS (SELECT order_date[:7] AS order_month, arrival_month, count(*) AS new_lines,
                 coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS amount FROM first GROUP BY 1, 2),
totals AS (SELECT *, sum(new_lines) OVER w AS lines, sum(amount) OVER w AS revenue FROM loads
           WINDOW w AS (PARTITION BY order_month ORDER BY arrival_month))
SELECT order_month, arrival_month, new_lines, CAST(lines AS BIGINT) AS lines, CAST(revenue AS DOUBLE) AS revenue,
       CAST(lag(revenue) OVER (PARTITION BY order_month ORDER BY arrival_month) AS DOUBLE) AS previous_revenue
FROM totals
"""
