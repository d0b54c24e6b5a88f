"""Spread the rows of hot keys over several tasks.

A key with more rows than one task should take gets a number of parts. Rows of
one side of a join or merge go to one part each, by their hash; rows of the
other side are copied to every part of their key. There are at most as many hot
keys as all rows divided by the rows of a task, so their list stays small enough
to broadcast, however the keys are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.lake import quote_name

ROWS_PER_TASK = 2_000_000
PART = "_part"


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(_hot, _parts) for every key, NULL included, with more than
    ``rows_per_task`` rows. Counts are combined before the shuffle."""
    return (df.groupBy(F.col(quote_name(key)).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > rows_per_task)
            .select("_hot", F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_parts")))


def _parts_of(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    return df.join(F.broadcast(hot), F.col(quote_name(key)).eqNullSafe(F.col("_hot")), "left")


def in_one_part(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Every row with the part of its key that it belongs to, chosen by the
    row's hash so that a repeated task chooses the same."""
    place = F.pmod(F.xxhash64(*[F.col(quote_name(c)) for c in df.columns]), F.coalesce("_parts", F.lit(1)))
    return _parts_of(df, key, hot).withColumn(PART, place.cast("int")).drop("_hot", "_parts")


def in_every_part(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Every row once for each part of its key."""
    places = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    return _parts_of(df, key, hot).withColumn(PART, F.explode(places)).drop("_hot", "_parts")
