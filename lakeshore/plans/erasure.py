"""Customer tables that forget deleted customers.

Change events go to a bronze table, a change log and a type 2 history. Erasing
removes everything from before a customer's last DELETE event from all three; the
files that held it are replaced and removed. The DELETE event itself stays in the
log. It holds only the customer's key and its sequence number, and it keeps out
events from before it that arrive later or again.

All tables are partitioned by a hash bucket of the customer, and only buckets
with something new or something to erase are rewritten. Every step can be
repeated after a stop: files count as loaded once bronze, which is written last,
has their rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.lake import Lake
from lakeshore.operators.changes import is_delete
from lakeshore.operators.tables import insert_partitions, overwrite_partitions, save_table, table_exists
from lakeshore.plans.customers import CUSTOMERS_SCD2_SQL
from lakeshore.plans.feeds import customer_history, feed
from lakeshore.session import work_root
from lakeshore.sources.schemas import CUSTOMER_ATTRIBUTES

BUCKET = "bucket"
BUCKETS = 16
EVENT = ["customer_id", *CUSTOMER_ATTRIBUTES, "operation", "sequenceNum"]


def _names(lake: Lake) -> tuple[str, str, str]:
    return (lake.table("bronze", "customer_events"), lake.table("silver", "customer_change_log"),
            lake.table("silver", "customer_history"))


def _append(df: DataFrame, name: str) -> None:
    if table_exists(df.sparkSession, name):
        insert_partitions(df, name)
    else:
        save_table(df, name, partition_by=[BUCKET])


def last_deletes(log: DataFrame) -> DataFrame:
    """(deleted_id, deleted_at): each deleted customer's last DELETE event."""
    return (log.where(is_delete()).groupBy(F.col("customer_id").alias("deleted_id"))
            .agg(F.max("sequenceNum").alias("deleted_at")))


def before_delete(df: DataFrame, sequence: str, deletes: DataFrame) -> DataFrame:
    """Every row with ``erased``: whether it is from before its customer's DELETE."""
    return (df.join(deletes, df["customer_id"] == deletes["deleted_id"], "left")
            .withColumn("erased", F.coalesce(F.col(sequence) < F.col("deleted_at"), F.lit(False)))
            .drop("deleted_id", "deleted_at"))


def add_changes(lake: Lake, events: DataFrame, buckets: int = BUCKETS) -> None:
    """Take in the change events of files not loaded before, except for what an
    earlier DELETE event has erased. ``events`` has the event columns and
    ``source_file``."""
    spark = lake.spark
    bronze, log, history = _names(lake)
    new = (events.select(*EVENT, "source_file")
           .withColumn(BUCKET, F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")))
    if table_exists(spark, bronze):
        new = new.join(spark.table(bronze).select("source_file").distinct(), "source_file", "left_anti")
    if table_exists(spark, log):
        new = before_delete(new, "sequenceNum", last_deletes(spark.table(log))).where(~F.col("erased")).drop("erased")
    # A table that is dropped at the end: a checkpoint would keep the values.
    staged = f"{bronze.replace('`', '')}_new_{uuid.uuid4().hex[:12]}"
    save_table(new.select(*EVENT, "source_file", BUCKET).repartition(BUCKET), staged)
    try:
        _store(spark.table(staged), bronze, log, history, buckets)
    finally:
        spark.sql(f"DROP TABLE {staged}")


def _store(new: DataFrame, bronze: str, log: str, history: str, buckets: int) -> None:
    spark = new.sparkSession
    touched = [row[0] for row in new.select(BUCKET).distinct().collect()]  # at most ``buckets``
    if not touched:
        return
    changes = new.drop("source_file")
    known = [spark.table(log).where(F.col(BUCKET).isin(touched))] if table_exists(spark, log) else []
    versions = (customer_history(reduce(DataFrame.unionByName, known, changes))
                .withColumn(BUCKET, F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")))
    # The history comes first: it stops at conflicting events, before any is stored.
    if table_exists(spark, history):
        overwrite_partitions(versions, history, BUCKET, touched)
    else:
        save_table(versions.repartition(BUCKET), history, partition_by=[BUCKET])
    _append(changes, log)
    _append(new, bronze)


def erase_deleted(lake: Lake) -> int:
    """Remove what is stored from before each customer's last DELETE event;
    returns the number of partitions that were rewritten."""
    spark = lake.spark
    bronze, log, history = _names(lake)
    work_root(spark)  # the shared checkpoint folder must be known
    deletes = last_deletes(spark.table(log)).checkpoint()  # keys and numbers only
    rewritten = 0
    for name, sequence in ((bronze, "sequenceNum"), (history, "valid_from"), (log, "sequenceNum")):
        judged = before_delete(spark.table(name), sequence, deletes)
        touched = [row[0] for row in judged.where("erased").select(BUCKET).distinct().collect()]  # buckets
        if touched:
            kept = judged.where(F.col(BUCKET).isin(touched) & ~F.col("erased")).drop("erased")
            overwrite_partitions(kept, name, BUCKET, touched)
        rewritten += len(touched)
    return rewritten


def stored_history(lake: Lake) -> DataFrame:
    return lake.spark.table(_names(lake)[2]).drop(BUCKET)


def customer_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all customer changes, erase the deleted customers, and return the
    history that is left."""
    lake = Lake.open(spark, "dev", isolated=True)
    add_changes(lake, feed(spark, folder, "customer_feed"))
    erase_deleted(lake)
    return stored_history(lake)


# -- reference SQL (DuckDB, tables as views under their names) -------------

CUSTOMER_ERASURE_SQL = f"""
WITH versions AS ({CUSTOMERS_SCD2_SQL}),
deletes AS (SELECT customer_id, max(sequenceNum) AS deleted_at FROM customer_feed WHERE operation = 'DELETE' GROUP BY 1)
SELECT v.* FROM versions v LEFT JOIN deletes d ON v.customer_id = d.customer_id
WHERE d.deleted_at IS NULL OR v.valid_from > d.deleted_at
"""
