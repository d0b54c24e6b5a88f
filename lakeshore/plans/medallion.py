"""Batch medallion job: landing CSV -> bronze -> silver -> gold views.

* bronze: every landing file read with the declared sales layout, stamped
  with load time and file lineage, table overwritten (one scan, no shuffle);
* silver: exact repeats removed over all bronze columns (lineage included,
  so a line in two files keeps both copies), rows with any NULL dropped, then
  the lineage columns dropped (one shuffle);
* gold: two views, the five customers and the five products with the
  highest sales (partial aggregation, then a top-k that keeps five rows per
  task).

The environment (``Lake.catalog``) selects every namespace, so one
environment never reads another's objects. Tasks run in order and an
exception stops the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.money import money_sum_double
from lakeshore.lake import Lake
from lakeshore.operators.tables import save_table
from lakeshore.operators.transforms import distinct_rows, drop_nulls
from lakeshore.sources.files import read_csv, with_ingestion_metadata
from lakeshore.sources.schemas import BATCH_LINEAGE, SALES_SCHEMA

BRONZE_SALES = "sales"
SILVER_SALES = "sales_cleaned"
TOP_CUSTOMERS_VIEW = "top_5_customers"
TOP_PRODUCTS_VIEW = "top_5_products"


def read_sales_landing(lake: Lake, landing_dir: str, schema: str = SALES_SCHEMA) -> DataFrame:
    """Landing files with their header; names are checked against ``schema``."""
    return read_csv(lake.spark, landing_dir, schema=schema, enforceSchema=False)


def bronze_load(lake: Lake, landing_dir: str, table: str = BRONZE_SALES,
                schema: str = SALES_SCHEMA) -> str:
    """Load every landing file into the bronze table (overwrite)."""
    name = lake.table("bronze", table)
    save_table(with_ingestion_metadata(read_sales_landing(lake, landing_dir, schema), lake.now()),
               name, "overwrite")
    return name


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Repeats out (lineage included), NULL rows out, then lineage dropped."""
    return distinct_rows(drop_nulls(bronze)).drop(*BATCH_LINEAGE)


def silver_clean(lake: Lake, source: str = BRONZE_SALES, target: str = SILVER_SALES) -> str:
    name = lake.table("silver", target)
    save_table(clean_sales(lake.read("bronze", source)), name, "overwrite")
    return name


def top_customers(silver: DataFrame, n: int = 5) -> DataFrame:
    """Customers with the largest total sales; ties by customer_id."""
    return (silver.groupBy("customer_id")
            .agg(money_sum_double("total_amount").alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc("customer_id")).limit(n))


def top_products(silver: DataFrame, n: int = 5) -> DataFrame:
    """Products ranked on total sales rounded to a whole number."""
    return (silver.groupBy("product_id")
            .agg(money_sum_double("total_amount", 0).alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc("product_id")).limit(n))


def _top_view_sql(view: str, key: str, rounded: bool, silver: str) -> str:
    total = "CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)"
    if rounded:
        total = "CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(18,2))), 0) AS DOUBLE)"
    return (f"CREATE OR REPLACE VIEW {view} AS "
            f"SELECT {key}, {total} AS total_sales FROM {silver} "
            f"GROUP BY {key} ORDER BY total_sales DESC, {key} ASC LIMIT 5")


def gold_views(lake: Lake, silver: str = SILVER_SALES) -> tuple[str, str]:
    """Create or replace the two gold top-five views over silver sales."""
    silver_name = lake.table("silver", silver)
    customers = lake.table("gold", TOP_CUSTOMERS_VIEW)
    products = lake.table("gold", TOP_PRODUCTS_VIEW)
    lake.spark.sql(_top_view_sql(customers, "customer_id", False, silver_name))
    lake.spark.sql(_top_view_sql(products, "product_id", True, silver_name))
    return customers, products


def gold_rows(lake: Lake) -> DataFrame:
    """The ten gold rows: view name, id and total_sales."""
    spark = lake.spark
    c = spark.table(lake.table("gold", TOP_CUSTOMERS_VIEW))
    p = spark.table(lake.table("gold", TOP_PRODUCTS_VIEW))
    return (c.select(F.lit(TOP_CUSTOMERS_VIEW).alias("view"), F.col("customer_id").alias("id"), "total_sales")
            .unionByName(p.select(F.lit(TOP_PRODUCTS_VIEW).alias("view"),
                                  F.col("product_id").alias("id"), "total_sales")))


def run_medallion_batch(lake: Lake, landing_dir: str) -> DataFrame:
    """Bronze, then silver, then both gold views, for ``lake.catalog``."""
    bronze_load(lake, landing_dir)
    silver_clean(lake)
    gold_views(lake)
    return gold_rows(lake)
