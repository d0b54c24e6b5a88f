"""Change feeds applied arrival by arrival, and a load that NULLs stop."""

from datetime import datetime

import pytest

from lakeshore.operators.quality import QualityError
from lakeshore.plans.change_state import apply_in_arrivals, apply_product_changes
from lakeshore.plans.sales import load_complete_sales
from lakeshore.sources.schemas import PRODUCT_ATTRIBUTES, SALES_COLUMNS, SALES_SCHEMA, ddl_types

DAY = datetime(2025, 5, 1)


def events(spark, rows, key, order, attributes):
    """(key, order, first attribute, operation) as a change feed, made up for the test."""
    given = spark.createDataFrame([(*r, "f", DAY) for r in rows], f"{key} long, {order} long, {attributes[0]} string, "
                                  "operation string, source_file string, file_modified_ts timestamp_ntz")
    kinds = {"unit_cost": "DOUBLE"}
    return given.selectExpr("*", *[f"CAST(NULL AS {kinds.get(c, 'STRING')}) AS {c}" for c in attributes[1:]])


def test_empty_feed_gives_an_empty_table(spark, lake):
    feed = events(spark, [(1, 1, "a", None)], "product_id", "seqNum", PRODUCT_ATTRIBUTES).limit(0)
    state = apply_in_arrivals(lake, feed, apply_product_changes)
    assert state.columns == ["product_id", *PRODUCT_ATTRIBUTES] and state.count() == 0


def test_nulls_stop_the_load_of_complete_sales(spark, lake):
    types = ddl_types(SALES_SCHEMA)
    full = spark.range(3).selectExpr(*[f"CAST('1' AS {types[c]}) AS {c}" for c in SALES_COLUMNS])
    table = lake.table("silver", "sales_complete")
    assert all(r.null_count == 0 for r in load_complete_sales(lake, full).collect())
    with pytest.raises(QualityError) as stopped:
        load_complete_sales(lake, full.unionByName(full.limit(1).selectExpr("* EXCEPT (store_id)", "CAST(NULL AS INT) store_id")))
    assert {r.column_name: r.null_count for r in stopped.value.report.collect()}["store_id"] == 1
    assert spark.table(table).count() == 3
