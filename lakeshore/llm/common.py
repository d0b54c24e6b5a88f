"""Helpers shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import work_root

#: Rows of (id, few numbers) that a broadcast may hold: some tens of MB.
BROADCAST_ROWS = 500_000

#: UTF-8 continuation bytes; a text has as many code points as other bytes.
CONTINUATION = bytes(range(0x80, 0xC0))


def cut(frame: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read back,
    so that later jobs neither recompute them nor depend on one executor."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def measured(small: DataFrame) -> DataFrame:
    """A side of a join that is usually small, written and counted: marked for
    broadcast up to BROADCAST_ROWS rows, left to a shuffle beyond. It must
    have only narrow columns."""
    small = cut(small)
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def small_batches(spark: SparkSession) -> None:
    """From now on, send rows to Python in batches of at most 500 rows or 4 MB in
    this session: for jobs that pass whole rows on beside their texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def code_points(data: bytes) -> int:
    return len(data.translate(None, CONTINUATION))
