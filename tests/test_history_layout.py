from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout
from lakeshore.operators.history import SnapshotError, SnapshotTable
from lakeshore.operators.tables import save_table


def _loads(spark):
    rows = [(m, i, datetime(2026, m, 1, 3)) for m in (1, 2, 3, 4) for i in range(m)]
    return spark.createDataFrame(rows, "m int, v int, ts timestamp_ntz")


def test_snapshots(spark, lake):
    t = SnapshotTable(lake, "hist")
    ids = t.append_loads(_loads(spark), "m", loaded_at_col="ts")
    assert ids == [1, 2, 3, 4]
    hist = [tuple(r) for r in t.history().orderBy("snapshot_id").collect()]
    assert [(h[0], h[2], h[3]) for h in hist] == [(1, "APPEND", 1), (2, "APPEND", 3), (3, "APPEND", 6), (4, "APPEND", 10)]
    assert t.read_version(2).count() == 3
    assert t.read_as_of(datetime(2026, 3, 15)).count() == 6
    with pytest.raises(SnapshotError):
        t.read_as_of(datetime(2025, 1, 1))
    with pytest.raises(SnapshotError):
        t.read_version(9)
    new = t.restore(2, loaded_at=datetime(2026, 5, 1))
    assert new == 5 and t.read_current().count() == 3
    assert t.read_version(4).count() == 10
    t.append(spark.createDataFrame([(100,)], "v int"), datetime(2026, 6, 1))
    assert t.read_current().count() == 4
    removed = t.expire(datetime(2026, 6, 2), retention_hours=24 * 62)
    assert removed == [1, 2, 3]
    with pytest.raises(SnapshotError):
        t.read_version(1)
    assert t.read_version(4).count() == 10 and t.read_current().count() == 4


def test_expire_never_removes_latest(spark, lake):
    t = SnapshotTable(lake, "h2")
    t.append_loads(_loads(spark), "m", loaded_at_col="ts")
    t.expire(datetime(2030, 1, 1), retention_hours=0)
    assert [r.snapshot_id for r in t.history().collect()] == [4]
    assert t.read_current().count() == 10


def _table(spark, lake, n=2000, files=20):
    name = lake.table("silver", "lay")
    df = spark.range(n).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7 % 1013).alias("b"),
        F.when(F.col("id") % 50 == 0, None).otherwise(F.col("id") % 13).alias("c"))
    save_table(df.repartition(files), name, "overwrite")
    return name, df


def _files(spark, name, col):
    return spark.table(name).groupBy("_metadata.file_path").agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                                                                F.count(F.lit(1)).alias("n"))


def test_compaction_keeps_rows(spark, lake):
    name, df = _table(spark, lake)
    layout.compact_files(spark, name, 4)
    assert spark.table(name).exceptAll(df).count() == 0 and df.exceptAll(spark.table(name)).count() == 0
    assert layout.table_file_stats(spark, name).collect()[0].num_files <= 4


def test_cluster_ranges_do_not_overlap(spark, lake):
    name, df = _table(spark, lake)
    layout.cluster_layout(spark, name, "c", files=4)
    assert spark.table(name).exceptAll(df).count() == 0
    ranges = sorted((r.lo, r.hi) for r in _files(spark, name, "c").collect() if r.lo is not None)
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    null_files = spark.table(name).filter("c IS NULL").select("_metadata.file_path").distinct().count()
    assert null_files == 1


def test_zorder_files_hold_disjoint_ranges(spark, lake):
    name, df = _table(spark, lake)
    stats = lake.table("silver", "lay_files")
    layout.zorder_layout(spark, name, ["a", "b"], files=4, stats_table=stats)
    assert spark.table(name).exceptAll(df).count() == 0 and spark.table(name).columns == ["a", "b", "c"]
    ranges = sorted((r.min_z, r.max_z) for r in spark.table(stats).collect())
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2
    stat = layout.table_file_stats(spark, name).collect()[0]
    assert stat.num_files == len(ranges) and stat.size_in_bytes > 0


def test_rerun_after_unaudited_load_is_idempotent(spark, lake):
    t = SnapshotTable(lake, "h3")
    t.append(spark.createDataFrame([(1,), (2,)], "v int"), datetime(2026, 1, 1))
    # A load that wrote snapshot 2's data but died before its audit row.
    from lakeshore.operators.history import insert_overwrite_partitions
    insert_overwrite_partitions(spark.createDataFrame([(9, 2)], "v int, snapshot_id bigint"), t.data)
    assert t.read_current().count() == 2
    assert t.append(spark.createDataFrame([(3,)], "v int"), datetime(2026, 2, 1)) == 2
    assert sorted(r.v for r in t.read_current().collect()) == [1, 2, 3]


def test_medallion_uses_the_lake_clock(spark):
    import os
    from lakeshore.lake import Lake
    from lakeshore.plans import medallion
    lake = Lake.open(spark, "dev", isolated=True, clock=datetime(2026, 3, 4, 5, 6, 7))
    folder = lake.path("landing", "sales")
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    # Made-up sales lines: a repeat, a NULL cell and a padded date.
    with open(os.path.join(folder.replace("file:", ""), "sales_2026-01_0000.csv"), "w") as fh:
        fh.write("order_id,customer_id,transaction_id,product_id,store_id,quantity,discount_amount,"
                 "total_amount,order_date\n"
                 "1,10,100,7,101,2,0.0,5.5,2026-01-02\n1,10,100,7,101,2,0.0,5.5,2026-01-02\n"
                 "2,11,101,8,,1,0.0,3.0, 2026-01-03 \n3,12,102,7,102,1,,9.0,2026-01-04\n")
    gold = {(r.view, r.id): r.total_sales for r in medallion.run_medallion_batch(lake, folder).collect()}
    assert gold == {("top_5_customers", 10): 5.5, ("top_5_products", 7): 6.0}
    bronze = lake.read("bronze", "sales")
    assert bronze.count() == 4
    assert {r.ingestion_date for r in bronze.select("ingestion_date").collect()} == {datetime(2026, 3, 4, 5, 6, 7)}
    assert {r.order_date for r in bronze.collect()} == {"2026-01-02", " 2026-01-03 ", "2026-01-04"}


def test_zorder_lets_filters_skip_files(spark, lake):
    name, df = _table(spark, lake, n=20_000, files=16)

    def files_for(predicate):
        return spark.table(name).filter(predicate).select("_metadata.file_path").distinct().count()

    before = files_for("a = 5"), files_for("b = 77")
    layout.zorder_layout(spark, name, ["a", "b"], files=16)
    after = files_for("a = 5"), files_for("b = 77")
    assert after[0] < before[0] and after[1] < before[1]


def test_file_count_follows_table_size(spark, lake):
    name, df = _table(spark, lake, files=6)
    size = layout.table_bytes(spark, name)
    assert size > 0
    assert layout.file_count(spark, name, None, target_file_bytes=size) == 1
    assert layout.file_count(spark, name, None, target_file_bytes=max(1, size // 3)) >= 3
    layout.compact_files(spark, name, target_file_bytes=10 * size)
    assert layout.table_file_stats(spark, name).collect()[0].num_files == 1
    assert spark.table(name).exceptAll(df).count() == 0
