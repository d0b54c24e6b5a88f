"""Customer views for every reader, and a report of what readers can see.

The views are permanent. Who is in which group stands in a table, so that a
reader's groups can change without a new view. Each policy is a permanent
function of a stored value and the reader's groups: the views call it with the
groups of the session's user, the report with those of any reader in question.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import MASK_FUNCTIONS_SQL, define_sql_function
from lakeshore.lake import Lake, quote_name, sql_string
from lakeshore.operators.policies import (GEO_ROW_POLICY, MASKED_POLICIES, REDACTED_POLICIES, ColumnPolicy,
                                          RowPolicy)
from lakeshore.operators.tables import create_table, create_view, table_exists
from lakeshore.plans.customers import CUSTOMER_EVENTS_CTE, VIEW_COLUMNS, silver_customers
from lakeshore.plans.feeds import feed

LAYER = "gold"
#: Column and row policies of each view.
VIEWS: dict[str, tuple[list[ColumnPolicy], RowPolicy]] = {
    "customers": (REDACTED_POLICIES, RowPolicy()),
    "customers_geo": ([], GEO_ROW_POLICY),
    "customers_m": (MASKED_POLICIES, RowPolicy()),
}
READERS = [(), ("account users",), ("da",), ("dataeng",), ("da", "dataeng")]
#: What the report counts, and the column behind it.
SENSITIVE = {"clear_emails": "email_address", "clear_addresses": "address"}


def _in_groups(group: str) -> str:
    return f"array_contains(reader_groups, {sql_string(group)})"


def _groups(names: tuple[str, ...]) -> str:
    return f"CAST(array({', '.join(map(sql_string, names))}) AS ARRAY<STRING>)"


def _function(lake: Lake, view: str, part: str) -> str:
    return lake.table(LAYER, f"{view}_{part}")


def publish_views(lake: Lake, source: str) -> dict[str, str]:
    """Create or replace the views over the table ``source``, with the masks and
    policies that they call; returns their names. Members of groups are the
    rows (member, group_name) of the table ``group_members``, which is kept."""
    spark, members = lake.spark, lake.table(LAYER, "group_members")
    if not table_exists(spark, members):
        create_table(spark, members, [("member", "STRING", "user name"), ("group_name", "STRING", None)])
    mask = define_sql_function(spark, lake.table(LAYER, "datamask"), *MASK_FUNCTIONS_SQL["datamask"], temporary=False)
    own = define_sql_function(
        spark, lake.table(LAYER, "own_groups"), "", "ARRAY<STRING>",
        f"(SELECT collect_set(group_name) FROM {members} WHERE member = current_user())", temporary=False)
    names = {}
    for view, (columns, rows) in VIEWS.items():
        shown = {c: quote_name(c) for c in VIEW_COLUMNS}
        for policy in columns:
            if policy.otherwise:
                policy = replace(policy, otherwise=policy.otherwise.replace("datamask", mask))
            name = define_sql_function(spark, _function(lake, view, policy.column),
                                       f"{policy.column} STRING, reader_groups ARRAY<STRING>", "STRING",
                                       policy.shown(_in_groups), temporary=False)
            shown[policy.column] = f"{name}({policy.column}, {own}()) AS {policy.column}"
        visible = define_sql_function(spark, _function(lake, view, "rows"), "country STRING, reader_groups ARRAY<STRING>",
                                      "BOOLEAN", rows.sql(_in_groups), temporary=False)
        names[view] = create_view(spark, lake.table(LAYER, view),
                                  f"SELECT {', '.join(shown.values())} FROM {source} WHERE {visible}(country, {own}())")
    return names


def access_report(lake: Lake, source: str, readers: list[tuple[str, ...]] = READERS) -> DataFrame:
    """One row per published view and reader, counted in one scan of ``source``.
    A value is clear if the reader gets it as it is stored."""
    counts, results = [], []
    for view, (columns, _) in VIEWS.items():
        hidden = {policy.column for policy in columns}
        for reader in readers:
            groups, at = _groups(reader), len(results)
            visible = F.expr(f"{_function(lake, view, 'rows')}(country, {groups})")
            counts.append(F.count_if(visible).alias(f"visible_rows_{at}"))
            for name, column in SENSITIVE.items():
                shown = (F.expr(f"{_function(lake, view, column)}({column}, {groups})") if column in hidden
                         else F.col(column))
                counts.append(F.count_if(visible & (shown == F.col(column))).alias(f"{name}_{at}"))
            results.append(F.struct(
                F.lit(view).alias("view_name"), F.lit(",".join(sorted(reader)) or "none").alias("reader"),
                *[F.col(f"{name}_{at}").alias(name) for name in ("visible_rows", *SENSITIVE)]))
    return lake.spark.table(source).agg(*counts).select(F.inline(F.array(*results)))


def customer_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the views over the current customers and report on every reader."""
    lake = Lake.open(spark, "dev", isolated=True)
    source = silver_customers(lake, feed(spark, folder, "customer_feed"))
    publish_views(lake, source)
    return access_report(lake, source)


# Reference SQL (DuckDB): what each view shows, reader by reader.
CUSTOMER_ACCESS_AUDIT_SQL = f"""
WITH {CUSTOMER_EVENTS_CTE},
readers AS (SELECT * FROM (VALUES ('none', false, false, NULL), ('account users', false, false, 'USA'),
    ('da', true, false, 'Japan'), ('dataeng', false, true, 'Australia'), ('da,dataeng', true, true, 'Australia'))
    AS r(reader, da, dataeng, only_country)),
shown AS (
    SELECT 'customers' AS view_name, reader, customer_id, CASE WHEN dataeng THEN email_address ELSE 'REDACTED' END AS email,
        CASE WHEN da THEN 'REDACTED' ELSE address END AS place FROM readers, current_customers
    UNION ALL
    SELECT 'customers_geo', reader, customer_id, email_address, address FROM readers, current_customers
    WHERE only_country IS NULL OR country = only_country
    UNION ALL
    SELECT 'customers_m', reader, customer_id,
        CASE WHEN dataeng OR length(email_address) <= 2 THEN email_address
             ELSE repeat('*', length(email_address) - 2) || right(email_address, 2) END,
        CASE WHEN da THEN 'REDACTED' ELSE address END FROM readers, current_customers)
SELECT v.view_name, r.reader, count(s.customer_id) AS visible_rows, count_if(s.email = c.email_address) AS clear_emails,
    count_if(s.place = c.address) AS clear_addresses
FROM (VALUES ('customers'), ('customers_geo'), ('customers_m')) AS v(view_name) CROSS JOIN readers r
LEFT JOIN shown s ON s.view_name = v.view_name AND s.reader = r.reader
LEFT JOIN current_customers c ON c.customer_id = s.customer_id
GROUP BY ALL
"""
