from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.quality import QualityError
from lakeshore.operators.tables import (append_by_name, create_table, create_table_as, delete_rows,
                                        insert_values, merge_upsert, publish_checked, save_table,
                                        table_properties, typed_overwrite)
from lakeshore.sources.files import scan_path


def test_merge_upsert(spark, lake):
    name = lake.table("silver", "products")
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "null-key")], "id long, v string")
    save_table(target, name, "overwrite")
    source = spark.createDataFrame([(1, "new"), (3, "insert"), (None, "null-src")], "id long, v string")
    merge_upsert(source, name, ["id"])
    got = sorted((tuple(r) for r in spark.table(name).collect()), key=repr)
    assert got == sorted([(1, "new"), (2, "keep"), (3, "insert"), (None, "null-key"), (None, "null-src")], key=repr)


def test_merge_rejects_duplicate_keys_and_missing_keys(spark, lake):
    name = lake.table("silver", "m")
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string")
    with pytest.raises(ValueError, match="several rows"):
        merge_upsert(dup, name, ["id"])
    with pytest.raises(ValueError, match="merge_keys"):
        merge_upsert(dup, name, [])


def test_merge_creates_missing_target(spark, lake):
    name = lake.table("silver", "fresh")
    merge_upsert(spark.createDataFrame([(1, "a")], "id long, v string"), name, ["id"])
    assert spark.table(name).count() == 1


def test_delete_rows_keeps_false_and_null(spark, lake):
    name = lake.table("silver", "d")
    save_table(spark.createDataFrame([(1,), (-1,), (None,)], "q int"), name, "overwrite")
    delete_rows(spark, name, "q <= 0")
    assert sorted((r[0] for r in spark.table(name).collect()), key=repr) == [1, None]
    delete_rows(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).columns == ["q"]


def test_append_by_name(spark, lake):
    name = lake.table("silver", "a")
    first = spark.createDataFrame([(1, "x", 2.0)], "a long, b string, c double")
    append_by_name(first, name)
    append_by_name(spark.createDataFrame([(3.0, "y", 2)], "c double, b string, a long"), name)
    append_by_name(spark.createDataFrame([("z",)], "b string"), name)
    got = sorted((tuple(r) for r in spark.table(name).collect()), key=repr)
    assert got == sorted([(1, "x", 2.0), (2, "y", 3.0), (None, "z", None)], key=repr)
    with pytest.raises(ValueError, match="unknown"):
        append_by_name(spark.createDataFrame([(1,)], "nope int"), name)


def test_create_table_as_modes(spark, lake):
    name = lake.table("silver", "ctas")
    df = spark.createDataFrame([(1,)], "x int")
    create_table_as(df, name)
    with pytest.raises(Exception):
        create_table_as(df, name)
    create_table_as(spark.createDataFrame([(2,), (3,)], "x int"), name, if_not_exists=True)
    assert spark.table(name).count() == 1
    create_table_as(spark.createDataFrame([(2,), (3,)], "x int"), name, replace=True)
    assert spark.table(name).count() == 2


def test_typed_loads_keep_definition_and_refuse_nulls(spark, lake):
    name = lake.table("star", "dim")
    create_table(spark, name, [("k", "BIGINT NOT NULL", "the key"), ("v", "DECIMAL(10,2)", None)],
                 comment="a dimension", properties={"primary_key": "k"})
    assert typed_overwrite(spark.createDataFrame([("1", 2.345)], "k string, v double"), name) == 1
    assert spark.table(name).schema.simpleString() == "struct<k:bigint,v:decimal(10,2)>"
    assert publish_checked(spark.createDataFrame([(5, 1.0), (6, 2.0)], "k long, v double"), name, ["k"]) == 2
    with pytest.raises(QualityError):
        publish_checked(spark.createDataFrame([(None, 1.0)], "k long, v double"), name, ["k"])
    assert sorted(r.k for r in spark.table(name).collect()) == [5, 6]
    assert table_properties(spark, name)["primary_key"] == "k"
    comments = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert comments["k"] == "the key"


def test_insert_values(spark, lake):
    name = lake.table("bronze", "stores")
    save_table(spark.createDataFrame([(1, "A", date(2020, 1, 1))], "id int, n string, d date"), name, "overwrite")
    # Made-up store rows, one with a quote in its name.
    insert_values(spark, name, [(2, "O'Brien's", date(2026, 11, 1)), (3, None, date(2026, 12, 1))])
    insert_values(spark, name, [(2, "O'Brien's", date(2026, 11, 1))])
    rows = sorted((tuple(r) for r in spark.table(name).collect()), key=repr)
    assert rows == sorted([(1, "A", date(2020, 1, 1)), (2, "O'Brien's", date(2026, 11, 1)),
                           (2, "O'Brien's", date(2026, 11, 1)), (3, None, date(2026, 12, 1))], key=repr)


def test_external_table_survives_drop(spark, lake):
    path = lake.path("ext", "t")
    name = lake.table("silver", "ext")
    save_table(spark.createDataFrame([(1,), (1,)], "x int"), name, "overwrite", path=path)
    spark.sql(f"DROP TABLE {name}")
    assert scan_path(spark, "parquet", path).count() == 2
    managed = lake.table("silver", "managed")
    save_table(spark.createDataFrame([(1,)], "x int"), managed, "overwrite")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {managed}").filter(F.col("col_name") == "Location").collect()[0][1]
    spark.sql(f"DROP TABLE {managed}")
    import os
    assert not os.path.exists(location.replace("file:", ""))


def test_views_and_materialized_views(spark, lake):
    from lakeshore.operators.tables import create_view, refresh_materialized_view
    base = lake.table("silver", "base")
    save_table(spark.createDataFrame([(3, "c"), (1, "a"), (2, None)], "k int, v string"), base, "overwrite")
    view = lake.table("gold", "upper_v")
    create_view(spark, view, f"SELECT k, upper(v) AS v FROM {base}", comment="upper-cased")
    assert sorted((tuple(r) for r in spark.table(view).collect()), key=repr) == sorted(
        [(1, "A"), (2, None), (3, "C")], key=repr)
    mv = lake.table("gold", "mv")
    refresh_materialized_view(spark.table(base), mv, comment="copy", cluster_by="k", files=2)
    assert spark.table(mv).count() == 3
    assert spark.catalog.getTable(mv.replace("`", "")).description == "copy"


def test_labels_and_sql_functions(spark):
    from lakeshore.functions.text import define_sql_function, display_name, format_label
    df = spark.createDataFrame([(42, "Ann", "Lee"), (7, None, "X")], "i int, a string, b string")
    got = df.select(format_label("SKU-", "i", 4), display_name("a", "b")).collect()
    assert [tuple(r) for r in got] == [("SKU-0042", "Ann Lee"), ("SKU-0007", None)]
    define_sql_function(spark, "twice", "x INT", "INT", "x * 2")
    assert spark.sql("SELECT twice(21)").collect()[0][0] == 42


def test_merge_on_composite_keys_with_dotted_names(spark, lake):
    name = lake.table("silver", "stock")
    target = spark.createDataFrame([(1, 10, 5), (1, 11, 6), (2, 10, None)], "`p.id` long, store int, qty int")
    save_table(target, name, "overwrite")
    source = spark.createDataFrame([(1, 11, 60), (2, 11, 1)], "`p.id` long, store int, qty int")
    merge_upsert(source, name, ["p.id", "store"])
    got = sorted((tuple(r) for r in spark.table(name).collect()), key=repr)
    assert got == sorted([(1, 10, 5), (1, 11, 60), (2, 10, None), (2, 11, 1)], key=repr)


def test_rewrites_refuse_partitioned_tables(spark, lake):
    name = lake.table("silver", "parts")
    save_table(spark.createDataFrame([(1, 1), (2, 2)], "v int, p int"), name, "overwrite", partition_by=["p"])
    with pytest.raises(ValueError, match="partitioned"):
        delete_rows(spark, name, "v = 1")
    assert spark.table(name).count() == 2
