import os

import pytest

from lakeshore.lake import Lake
from lakeshore.plans import medallion
from lakeshore.plans.prep_flow import PrepFlowConfig, run_prep_flow


def _census(spark):
    # Made-up census rows, with NULL age and NULL workclass.
    return spark.createDataFrame(
        [(30, "Private", 1), (None, "Private", 2), (-1, "?", 3), (40, None, 4), (30, "Private", 1)],
        "age int, workclass string, fnlwgt int")


def test_prep_flow_laws(spark, lake):
    _census(spark).createOrReplaceTempView("census_rows")
    target = lake.table("silver", "prepared")
    config = PrepFlowConfig(source={"tableName": "census_rows"},
                            condition="age >= 0 AND workclass IS NOT NULL",
                            output={"type": "table", "table": target, "write_mode": "overwrite"})
    out = run_prep_flow(spark, config)
    assert out["filtered_data"].count() + out["excluded_data"].count() == 5
    assert spark.table(target).count() == 2
    run_prep_flow(spark, config)
    assert spark.table(target).count() == 2
    config.output["write_mode"] = "append"
    run_prep_flow(spark, config)
    assert spark.table(target).count() == 4
    with pytest.raises(ValueError, match="merge_keys"):
        run_prep_flow(spark, PrepFlowConfig(source={"tableName": "census_rows"},
                                            output={"type": "table", "table": target,
                                                    "write_mode": "merge"}))
    with pytest.raises(ValueError, match="tableName"):
        run_prep_flow(spark, PrepFlowConfig(source={}, output={"type": "table", "table": target}))


def test_prep_flow_sql_source_and_merge(spark, lake):
    _census(spark).createOrReplaceTempView("census_rows")
    target = lake.table("silver", "by_fnlwgt")
    sql = "SELECT fnlwgt, max(age) AS age FROM census_rows GROUP BY fnlwgt"
    config = PrepFlowConfig(source={"tableName": sql, "isExpression": True},
                            output={"type": "table", "table": target, "write_mode": "merge",
                                    "merge_keys": ["fnlwgt"]})
    run_prep_flow(spark, config)
    run_prep_flow(spark, config)
    assert spark.table(target).count() == 4


def test_file_outputs(spark, lake):
    _census(spark).createOrReplaceTempView("census_rows")
    path = lake.path("exports", "census_csv")
    config = PrepFlowConfig(source={"tableName": "census_rows"}, condition="workclass = 'Private'",
                            output={"type": "csv", "path": path})
    run_prep_flow(spark, config)
    config.output["write_mode"] = "append"
    run_prep_flow(spark, config)
    assert spark.read.option("header", "true").csv(path).count() == 6


def test_failed_task_stops_later_tasks(spark):
    lake = Lake.open(spark, "dev", isolated=True)
    folder = lake.path("landing", "bad")
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    # Made-up file whose header does not match the sales layout.
    with open(os.path.join(folder.replace("file:", ""), "sales_2026-01_0000.csv"), "w") as fh:
        fh.write("id,amount\n1,2.0\n")
    with pytest.raises(Exception):
        medallion.run_medallion_batch(lake, folder).collect()
    assert not lake.exists("silver", "sales_cleaned")
    assert not spark.catalog.tableExists(f"{lake.schema('gold')}.top_5_customers")
