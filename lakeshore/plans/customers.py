"""Customer jobs: change feed into current state and history, masks,
group-aware views, a parameterised query and exports.

"Current customers" are each customer's latest change event unless that
event is a delete (type 1); the history keeps every version (type 2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import text
from lakeshore.lake import Lake
from lakeshore.operators.changes import current_from_history
from lakeshore.operators.export import (export_append_checked, export_csv, export_sheet,
                                        read_export_csv)
from lakeshore.operators.policies import customer_views
from lakeshore.operators.tables import save_table
from lakeshore.plans.change_state import apply_customer_changes, apply_in_arrivals
from lakeshore.plans.feeds import current_customers, customer_history, feed
from lakeshore.sources.schemas import CUSTOMER_ATTRIBUTES

# The first eleven attributes (all but segment) are what the views show.
VIEW_COLUMNS = ["customer_id", *CUSTOMER_ATTRIBUTES[:11]]


def _customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed(spark, folder, "customer_feed")


def customers_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-delete event as a version valid until the next event. The silver
    history is brought up to date arrival by arrival."""
    lake = Lake.open(spark, "dev", isolated=True)
    return apply_in_arrivals(lake, _customer_feed(spark, folder), apply_customer_changes)


def customers_current_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """The open versions of the history: equals the current customers."""
    return current_from_history(customer_history(_customer_feed(spark, folder)))


def customer_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per country, ignoring case and surrounding spaces."""
    current = current_customers(_customer_feed(spark, folder), ["country"])
    return (current.groupBy(F.upper(F.trim(F.col("country"))).alias("country_key"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def _distinct_values(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return _customer_feed(spark, folder).select(column).filter(F.col(column).isNotNull()).distinct()


def mask_email(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "email_address").select(
        "email_address", text.mask_email("email_address").alias("masked_email"))


def mask_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "email_address").select(
        "email_address", text.mask_keep_last("email_address").alias("masked"))


def mask_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(spark, folder, "phone_number").select(
        "phone_number", text.mask_keep_first("phone_number").alias("masked"))


def silver_customers(lake: Lake, customer_feed: DataFrame) -> str:
    """Write the current customers as the silver customers table."""
    name = lake.table("silver", "customers")
    save_table(current_customers(customer_feed), name, "overwrite")
    return name


def _views(spark: SparkSession, folder: str, groups: set[str]) -> dict[str, str]:
    lake = Lake.open(spark, "dev", isolated=True)
    source = silver_customers(lake, _customer_feed(spark, folder))
    return customer_views(spark, source, VIEW_COLUMNS, groups)


def customers_redacted_view(spark: SparkSession, folder: str) -> DataFrame:
    """The redacted view as an analyst (group 'da') sees it."""
    return spark.table(_views(spark, folder, {"da"})["redacted"])


def customers_geo_view(spark: SparkSession, folder: str) -> DataFrame:
    """The row-filtered view for a reader in 'da' and 'account users'."""
    return spark.table(_views(spark, folder, {"da", "account users"})["geo"])


def customers_masked_view(spark: SparkSession, folder: str) -> DataFrame:
    """The masked view for a reader in no group."""
    return spark.table(_views(spark, folder, set())["masked"])


COUNTRY_QUERY = "SELECT * FROM IDENTIFIER(:table) WHERE country = :country"


def customers_in_country(lake: Lake, country: str) -> DataFrame:
    """Current customers of one country; table name and value are bound."""
    table = f"{lake.schema('silver')}.customers"
    return lake.spark.sql(COUNTRY_QUERY, args={"table": table, "country": country})


def customers_by_country_param(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake.open(spark, "dev", isolated=True)
    silver_customers(lake, _customer_feed(spark, folder))
    return customers_in_country(lake, "Japan")


def customers_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers exported as formula-safe CSV, read back as text."""
    lake = Lake.open(spark, "dev", isolated=True)
    path = lake.path("exports", "customers_csv")
    export_csv(current_customers(_customer_feed(spark, folder)), path)
    return read_export_csv(spark, path)


def export_append_japan(spark: SparkSession, folder: str) -> DataFrame:
    """Export current customers, then append the Japan rows presented with
    their columns reversed; the export is read back."""
    lake = Lake.open(spark, "dev", isolated=True)
    path = lake.path("exports", "customers_csv")
    current = current_customers(_customer_feed(spark, folder))
    export_csv(current, path)
    japan = current.filter(F.col("country") == "Japan")
    export_append_checked(japan.select(*reversed(japan.columns)), path)
    return read_export_csv(spark, path)


def customers_sheet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet-safe export of current customers; returns what was written."""
    lake = Lake.open(spark, "dev", isolated=True)
    path = lake.path("exports", "customers_sheet")
    return export_sheet(current_customers(_customer_feed(spark, folder)), path)


# -- reference SQL (DuckDB, tables as views under their names) -------------

CUSTOMER_ATTRIBUTES_SQL = ", ".join(CUSTOMER_ATTRIBUTES)
VIEW_COLUMNS_SQL = ", ".join(VIEW_COLUMNS)

CUSTOMER_EVENTS_CTE = f"""
events AS (SELECT DISTINCT customer_id, {CUSTOMER_ATTRIBUTES_SQL}, operation, sequenceNum FROM customer_feed),
latest AS (SELECT * FROM events
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sequenceNum DESC) = 1),
current_customers AS (SELECT customer_id, {CUSTOMER_ATTRIBUTES_SQL} FROM latest
                      WHERE operation IS DISTINCT FROM 'DELETE')"""

CURRENT_CUSTOMERS_SQL = f"WITH {CUSTOMER_EVENTS_CTE} SELECT * FROM current_customers"

CUSTOMERS_SCD2_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE},
versions AS (SELECT *, lead(sequenceNum) OVER (PARTITION BY customer_id ORDER BY sequenceNum) AS valid_to
             FROM events)
SELECT customer_id, {CUSTOMER_ATTRIBUTES_SQL}, sequenceNum AS valid_from, valid_to FROM versions
WHERE operation IS DISTINCT FROM 'DELETE'
"""

CUSTOMER_COUNTRY_COUNTS_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE}
SELECT upper(trim(country)) AS country_key, count(*) AS customers FROM current_customers GROUP BY 1
"""

MASK_EMAIL_SQL = """
SELECT DISTINCT email_address,
  left(email_address, 1) || repeat('*', greatest(instr(email_address, '@') - 2, 0)) ||
  CASE WHEN instr(email_address, '@') >= 2 THEN substring(email_address, instr(email_address, '@') - 1)
       WHEN instr(email_address, '@') = 1 THEN email_address ELSE right(email_address, 1) END AS masked_email
FROM customer_feed WHERE email_address IS NOT NULL
"""

MASK_KEEP_LAST_SQL = """
SELECT DISTINCT email_address,
  CASE WHEN length(email_address) <= 2 THEN email_address
       ELSE repeat('*', length(email_address) - 2) || right(email_address, 2) END AS masked
FROM customer_feed WHERE email_address IS NOT NULL
"""

MASK_KEEP_FIRST_SQL = """
SELECT DISTINCT phone_number,
  CASE WHEN length(phone_number) <= 2 THEN phone_number
       ELSE left(phone_number, 2) || repeat('*', length(phone_number) - 2) END AS masked
FROM customer_feed WHERE phone_number IS NOT NULL
"""

_VIEW_ATTRS_BEFORE_EMAIL = "customer_id, first_name, last_name"
_VIEW_ATTRS_AFTER_ADDRESS = "city, state, country, continent, postal_zip_code, gender"

CUSTOMERS_REDACTED_VIEW_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE}
SELECT {_VIEW_ATTRS_BEFORE_EMAIL}, 'REDACTED' AS email_address, phone_number, 'REDACTED' AS address,
       {_VIEW_ATTRS_AFTER_ADDRESS}
FROM current_customers
"""

CUSTOMERS_GEO_VIEW_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE}
SELECT {VIEW_COLUMNS_SQL} FROM current_customers WHERE country = 'Japan'
"""

CUSTOMERS_MASKED_VIEW_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE}
SELECT {_VIEW_ATTRS_BEFORE_EMAIL},
       CASE WHEN length(email_address) <= 2 THEN email_address
            ELSE repeat('*', length(email_address) - 2) || right(email_address, 2) END AS email_address,
       phone_number, address, {_VIEW_ATTRS_AFTER_ADDRESS}
FROM current_customers
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE} SELECT * FROM current_customers WHERE country = 'Japan'
"""


def _csv_cell(c: str) -> str:
    return (f"CASE WHEN left({c}, 1) IN ('=', '+', '-', '@', chr(9), chr(13)) "
            f"THEN '''' || {c} ELSE {c} END AS {c}")


CUSTOMERS_CSV_EXPORT_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE}
SELECT CAST(customer_id AS VARCHAR) AS customer_id, {", ".join(_csv_cell(c) for c in CUSTOMER_ATTRIBUTES)}
FROM current_customers
"""

EXPORT_APPEND_CHECKED_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE},
exported AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id,
             {", ".join(_csv_cell(c) for c in CUSTOMER_ATTRIBUTES)}, country AS raw_country
             FROM current_customers)
SELECT * EXCLUDE (raw_country) FROM exported
UNION ALL SELECT * EXCLUDE (raw_country) FROM exported WHERE raw_country = 'Japan'
"""


def _sheet_cell(c: str) -> str:
    clean = f"regexp_replace({c}, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]', '', 'g')"
    return (f"CASE WHEN left({clean}, 1) IN ('=', '+', '-', '@', chr(9), chr(13)) "
            f"THEN '''' || {clean} ELSE {clean} END AS {c}")


CUSTOMERS_SHEET_EXPORT_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE}
SELECT customer_id, {", ".join(_sheet_cell(c) for c in CUSTOMER_ATTRIBUTES)} FROM current_customers
"""
