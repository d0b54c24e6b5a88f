import os
import re
from datetime import date
from decimal import Decimal

from lakeshore.operators.dimensional import STAR_SCHEMA
from lakeshore.operators.profile import column_counts
from lakeshore.plans.data_dictionary import describe_star_schema


def test_counts_of_all_columns(spark):
    rows = [(1, "a", None, date(2025, 1, 1), Decimal("1.50")), (1, "A", None, None, Decimal("1.5")), (None, "a ", None, None, None)]
    df = spark.createDataFrame(rows, "`a.b` int, s string, n int, d date, m decimal(5,2)")
    assert sorted(map(tuple, column_counts(df).collect())) == [(1, 3, 1, 1), (2, 3, 0, 3), (3, 3, 3, 0), (4, 3, 2, 1), (5, 3, 1, 1)]
    assert column_counts(df.limit(0)).count() == 0


def test_a_task_counts_one_column(spark, tmp_path, capsys):
    spark.range(10).selectExpr("id as a", "id % 3 as b", "'x' as c").write.parquet(f"{tmp_path}/t")
    column_counts(spark.read.parquet(f"{tmp_path}/t")).explain("formatted")
    read = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert sorted(read) == ["a:bigint", "b:bigint", "c:string"]


def test_star_schema_is_described(spark, data_dir):
    rows = describe_star_schema(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {(r.table_name, r.column_name, r.position) for r in rows} == {
        (t.name, column, place) for t in STAR_SCHEMA for place, (column, *_) in enumerate(t.columns, 1)}
    for r in rows:
        assert r.comment and r.row_count >= r.null_count + r.distinct_count
        assert r.required == (r.column_name.endswith(("_key", "_id")) or r.column_name in ("sku", "calendar_date"))
        assert not (r.required and r.null_count)
    keys = {t.name: t.primary_key for t in STAR_SCHEMA if len(t.primary_key) == 1}
    assert all(r.distinct_count == r.row_count > 0 for r in rows if keys.get(r.table_name) == [r.column_name])
    assert {r.data_type for r in rows if r.column_name == "revenue"} == {"decimal(12,2)"}
