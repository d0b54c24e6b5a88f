"""Permanent customer views by reader groups, on hand-worked rows."""

import pytest

from lakeshore.operators.tables import save_table
from lakeshore.plans.access_audit import CUSTOMER_ACCESS_AUDIT_SQL, access_report, customer_access_audit, publish_views
from lakeshore.plans.customers import VIEW_COLUMNS
from tests.conftest import compare_with_sql, rows_of

ROWS = [(1, "ann@x.org", "1 Road", "Japan"), (2, "b@", "2 Road", "USA"), (3, None, None, "Australia"),
        (4, "REDACTED", "REDACTED", None)]  # made up for the test


def customers(spark, rows=ROWS):
    given = spark.createDataFrame(rows, "customer_id long, email_address string, address string, country string")
    return given.selectExpr(*[c if c in given.columns else f"CAST(NULL AS STRING) AS {c}" for c in VIEW_COLUMNS])


def test_report_of_every_reader(spark, lake):
    source = lake.table("silver", "customers")
    save_table(customers(spark), source, "overwrite")
    publish_views(lake, source)
    assert rows_of(access_report(lake, source)) == sorted([
        ("customers", "none", 4, 1, 3), ("customers", "account users", 4, 1, 3), ("customers", "da", 4, 1, 1),
        ("customers", "dataeng", 4, 3, 3), ("customers", "da,dataeng", 4, 3, 1),
        ("customers_geo", "none", 4, 3, 3), ("customers_geo", "account users", 1, 1, 1), ("customers_geo", "da", 1, 1, 1),
        ("customers_geo", "dataeng", 1, 0, 0), ("customers_geo", "da,dataeng", 1, 0, 0),
        ("customers_m", "none", 4, 1, 3), ("customers_m", "account users", 4, 1, 3), ("customers_m", "da", 4, 1, 1),
        ("customers_m", "dataeng", 4, 3, 3), ("customers_m", "da,dataeng", 4, 3, 1)], key=repr)


def test_another_session_reads_the_views_by_its_groups(spark, lake):
    source = lake.table("silver", "customers")
    save_table(customers(spark), source, "overwrite")
    views = publish_views(lake, source)
    assert publish_views(lake, source) == views
    other = spark.newSession()

    def emails(view):
        return [r.email_address for r in other.table(views[view]).orderBy("customer_id").collect()]

    assert emails("customers") == ["REDACTED"] * 4
    assert emails("customers_m") == ["*******rg", "b@", None, "******ED"]
    members = lake.table("gold", "group_members")
    spark.sql(f"INSERT INTO {members} SELECT current_user(), 'dataeng' UNION ALL SELECT 'someone else', 'da'")
    other.catalog.refreshTable(members)
    assert emails("customers") == ["ann@x.org", "b@", None, "REDACTED"]
    assert emails("customers_geo") == [None]
    save_table(customers(spark, [(9, "new@x.org", None, "Australia")]), source, "overwrite")
    other.catalog.refreshTable(source)
    assert emails("customers_geo") == ["new@x.org"]
    publish_views(lake, source)  # keeps the members
    assert emails("customers") == ["new@x.org"]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_report_equals_reference_sql(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    compare_with_sql(customer_access_audit(spark, folder), folder, CUSTOMER_ACCESS_AUDIT_SQL)


def test_no_customers(spark, lake):
    source = lake.table("silver", "customers")
    save_table(customers(spark).limit(0), source, "overwrite")
    publish_views(lake, source)
    report = access_report(lake, source).collect()
    assert len(report) == 15 and all(r[2:] == (0, 0, 0) for r in report)
