"""Two configured flows in a row: landed sales files into a stored view, then
monthly product metrics from that view into a table."""

from __future__ import annotations

from lakeshore.lake import Lake
from lakeshore.plans.prep_flow import PrepFlowConfig, run_prep_flow
from lakeshore.plans.sales import sales_metric_view
from lakeshore.sources.schemas import SALES_SCHEMA


def run_sales_metrics(lake: Lake, landing: str) -> dict[str, str]:
    """Refresh both from all files in ``landing``; returns their names as
    ``view`` and ``metrics``, and the rows left out as the temporary view
    ``excluded``."""
    view, metrics = lake.table("silver", "orders_by_store"), lake.table("gold", "product_month_metrics")
    first = run_prep_flow(lake.spark, PrepFlowConfig(
        source={"path": landing, "format": "csv", "schema": SALES_SCHEMA}, condition="order_id IS NOT NULL",
        output={"type": "materialized_view", "table": view, "cluster_by": "store_id"},
        comment="Landed sales lines of known orders, clustered by store"))
    run_prep_flow(lake.spark, PrepFlowConfig(
        source={"tableName": view, "metricView": sales_metric_view, "dimensions": ["order_month", "product_id"],
                "measures": ["revenue", "units", "line_count"]},
        output={"type": "table", "table": metrics, "write_mode": "overwrite"},
        comment="Sales per order month and product", options={"source_view": view.replace("`", "")}))
    excluded = "sales_without_order"
    first["excluded_data"].createOrReplaceTempView(excluded)
    return {"view": view, "metrics": metrics, "excluded": excluded}
