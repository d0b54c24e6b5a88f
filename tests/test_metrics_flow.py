"""Configured flows from landed files to metrics, and clustering of hot values."""

import os

import pytest

from lakeshore.operators import layout
from lakeshore.operators.tables import save_table, table_properties
from lakeshore.plans.metrics_flow import run_sales_metrics
from lakeshore.plans.prep_flow import PrepFlowConfig, run_prep_flow

HEADER = "order_id,customer_id,transaction_id,product_id,store_id,quantity,discount_amount,total_amount,order_date\n"


def test_files_to_metrics(spark, lake, tmp_path):
    first = ["1,5,1,7,3,2,0,10.5,2025-03-01", "1,5,1,7,3,2,0,10.5,2025-03-01", "2,5,2,7,4,,0,,", ",5,3,7,4,1,0,9,2025-03-02"]
    (tmp_path / "a.csv").write_text(HEADER + "\n".join(first))
    names = run_sales_metrics(lake, str(tmp_path))
    expected = [("2025-03", 7, 21.0, 4, 2), (None, 7, None, None, 1)]
    assert sorted(map(tuple, spark.table(names["metrics"]).collect()), key=str) == sorted(expected, key=str)
    assert [r.transaction_id for r in spark.table(names["excluded"]).collect()] == [3]
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {names['view']}").collect()}
    assert "clustered by store" in details["Comment"]
    assert table_properties(spark, names["metrics"])["source_view"] == names["view"].replace("`", "")
    # New files count after the next run, which computes everything anew.
    (tmp_path / "b.csv").write_text(HEADER + "9,5,9,8,3,1,0,1,2025-04-01")
    spark.table(run_sales_metrics(lake, str(tmp_path))["metrics"])
    assert lake.read("gold", "product_month_metrics").count() == 3


@pytest.mark.parametrize("source", [{}, {"path": ""}, {"tableName": "t", "metricView": None, "dimensions": []}])
def test_incomplete_sources_are_errors(spark, source):
    with pytest.raises(ValueError, match="source needs"):
        run_prep_flow(spark, PrepFlowConfig(source=source, output={"type": "table", "table": "t"}))


def test_frequent_value_spans_files(spark, lake):
    name = lake.table("silver", "hot")
    save_table(spark.range(40_000).selectExpr("id", "if(id % 10 = 0, if(id % 100 = 0, null, id % 7), 50) AS store"), name)
    layout.cluster_layout(spark, name, "store", files=8)
    files = spark.table(name).selectExpr("*", "_metadata.file_path AS file").groupBy("file").agg(
        {"*": "count", "store": "min"}).collect()
    assert sum(f["count(1)"] for f in files) == 40_000 and max(f["count(1)"] for f in files) <= 2 * 40_000 / 8
    nulls = spark.table(name).selectExpr("*", "_metadata.file_path AS file").where("store IS NULL")
    assert nulls.select("file").distinct().count() == 1


def test_compaction_does_not_shuffle(spark, lake):
    name = lake.table("silver", "small_files")
    save_table(spark.range(1000).repartition(20), name)
    folder = layout.compact_files(spark, name, 4).removeprefix("file:")
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) <= 4
    assert spark.table(name).distinct().count() == spark.table(name).count() == 1000
