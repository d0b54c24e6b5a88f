"""As-of join: each event with the version of its key that was valid then.

Events and versions are merged in the order of key and time, and the last
version is carried forward to the events behind it. So a key with many versions
costs a sort, where a join on the key alone would pair every event with every
version. The events of a hot key are spread over several tasks, each of which
gets the key's versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.lake import quote_name
from lakeshore.operators.skew import PART, ROWS_PER_TASK, hot_keys, in_every_part, in_one_part


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, columns: list[str],
               valid_from: str = "valid_from", valid_to: str = "valid_to",
               rows_per_task: int = ROWS_PER_TASK, measure_on: DataFrame | None = None) -> DataFrame:
    """``events`` with ``valid_from`` and ``columns`` of the version that holds
    at the event's time ``at`` (from included, to excluded, a NULL end is open).

    Exactly one row per event comes back. It has NULLs where no version holds or
    where its key or time is NULL. ``versions`` of one key must not overlap.
    Both sides name the key ``key``; no other event column may be named like a
    version's. ``measure_on`` is a cheaper frame with at least as many events per
    key, used to find the hot keys.
    """
    added = [valid_from, *columns]
    clash = {c.lower() for c in events.columns} & {c.lower() for c in added}
    if clash:
        raise ValueError(f"events have columns of the versions: {sorted(clash)}")
    hot = hot_keys(events if measure_on is None else measure_on, key, rows_per_task)
    event = F.struct(*[F.col(quote_name(c)) for c in events.columns])
    version = F.struct(*[F.col(quote_name(c)) for c in [*added, valid_to]])
    placed = in_one_part(events, key, hot).select(
        F.col(quote_name(key)).alias("_key"), PART, F.col(quote_name(at)).alias("_at"), event.alias("_event"))
    known = in_every_part(versions.where(F.col(quote_name(key)).isNotNull()), key, hot).select(
        F.col(quote_name(key)).alias("_key"), PART, F.col(quote_name(valid_from)).alias("_at"), version.alias("_version"))
    # At one time the version comes first, so that it holds for the event.
    order = (Window.partitionBy("_key", PART).orderBy(F.col("_at"), F.col("_event").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (placed.unionByName(known, allowMissingColumns=True)
              .withColumn("_version", F.last("_version", ignorenulls=True).over(order))
              .where(F.col("_event").isNotNull()))
    end = F.col(f"_version.{quote_name(valid_to)}")
    holds = end.isNull() | (end > F.col("_at"))
    return merged.select(
        *[F.col(f"_event.{quote_name(c)}").alias(c) for c in events.columns],
        *[F.when(holds, F.col(f"_version.{quote_name(c)}")).alias(c) for c in added])
