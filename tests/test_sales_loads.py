"""Quarantine of unusable sales lines, and revenue restated by load."""

import os

from pyspark.sql import functions as F

from lakeshore.plans import restatement, sales
from lakeshore.sources.schemas import SALES_SCHEMA
from tests.conftest import compare_with_sql

SCHEMA = f"{SALES_SCHEMA}, source_file STRING"


def line(number, quantity=1, amount=10.0, date="2025-03-01", file="sales_2025-03_0001.csv", order=1, discount=0.0):
    return (order, 5, number, 7, 3, quantity, discount, amount, date, file)


def log(lake):
    return sorted(tuple(r) for r in restatement.revenue_log(lake).collect())


def month_files(lake, month):
    folder = lake.spark.sql(f"DESCRIBE EXTENDED {lake.table('gold', 'monthly_revenue')}").where("col_name = 'Location'").first()[1]
    folder = os.path.join(folder.removeprefix("file:"), f"order_month={month}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_only_touched_months_are_restated(spark, lake):
    march = spark.createDataFrame([line(1), line(1), line(2, amount=None), line(3, date="2025-02-28", amount=1.5),
                                   line(4, date="28/02/2025"), line(5, date=None)], SCHEMA)
    april = spark.createDataFrame([line(1), line(6, amount=0.5), line(7, date="2025-04-02")], SCHEMA)
    assert restatement.add_sales(lake, march, "2025-03") == 2
    february = month_files(lake, "2025-02")
    assert restatement.add_sales(lake, april, "2025-04") == 2
    expected = [("2025-02", "2025-03", 1, 1, 1.5, None), ("2025-03", "2025-03", 2, 2, 10.0, None),
                ("2025-03", "2025-04", 1, 3, 10.5, 10.0), ("2025-04", "2025-04", 1, 1, 10.0, None)]
    assert log(lake) == expected
    assert restatement.add_sales(lake, march, "2025-03") == restatement.add_sales(lake, april, "2025-04") == 0
    assert log(lake) == expected and month_files(lake, "2025-02") == february
    table = {r.order_month: (r.lines, float(r.revenue)) for r in lake.read("gold", "monthly_revenue").collect()}
    assert table == {"2025-02": (1, 1.5), "2025-03": (3, 10.5), "2025-04": (1, 10.0)}


def test_a_stopped_load_is_counted_again(spark, lake, monkeypatch):
    rows = spark.createDataFrame([line(1), line(2)], SCHEMA)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    real = restatement.insert_partitions
    calls = []
    monkeypatch.setattr(restatement, "insert_partitions", lambda *a, **k: real(*a, **k) if not calls.append(1) and len(calls) < 2 else stop())
    try:
        restatement.add_sales(lake, rows, "2025-03")
    except RuntimeError:
        pass
    monkeypatch.setattr(restatement, "insert_partitions", real)
    assert restatement.add_sales(lake, rows, "2025-03") == 1
    assert log(lake) == [("2025-03", "2025-03", 2, 2, 20.0, None)]


def test_restatement_matches_its_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    compare_with_sql(restatement.monthly_revenue_restatement(spark, folder), folder,
                     restatement.MONTHLY_REVENUE_RESTATEMENT_SQL)


def test_copies_of_files_by_their_distinct_rows(spark, tmp_path):
    rows = [line(1, file="a"), line(1, file="a"), line(2, file="a"), line(2, file="b"), line(1, file="b"),
            line(1, file="part"), line(2, date="", file="c"), line(1, file="c"), line(2, date=None, file="d"), line(1, file="d")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "sales_feed.parquet"))
    assert [tuple(r) for r in sales.duplicate_file_report(spark, str(tmp_path)).collect()] == [("a", "b", 2)]


def test_the_feed_is_read_once_for_all_months(spark, lake):
    reads = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda number: reads.add(1) or number, "long").asNondeterministic()
    files = [line(n, file=f"sales_2025-0{n}_0001.csv") for n in range(1, 5)] + [line(5, file="late.csv")]
    sales = spark.createDataFrame(files, SCHEMA).withColumn("transaction_id", seen("transaction_id"))
    restatement.add_landed_sales(lake, sales)
    assert reads.value == len(files)
    assert [(row[1], row[2]) for row in log(lake)] == [("", 1), *((f"2025-0{n}", 1) for n in range(1, 5))]
