"""Change-data-capture: keyed, sequenced change events into type 1 and type 2
tables.

Semantics (Kimball type 1 and type 2 dimensions):

* Events are ordered by a sequence column per key, whatever order they
  arrive in. Exact replays collapse; two different rows at one
  ``(key, sequence)``, or a NULL key or sequence, is an error.
* Type 1 keeps each key's latest event; if that event is a delete the key is
  absent, so an event older than a delete never revives it.
* Type 2 turns every non-delete event into a version valid over the
  half-open interval ``[sequence, next sequence of the key)``; the open
  version has a NULL end, and a delete only closes the version before it.

Both are set-based, so any batching or order of the feed gives the same
table. Each aggregation is pre-combined in the map tasks: replays are
collapsed on ``(key, sequence)`` (which also spreads a hot key over many
tasks), and the latest event per key is a ``max_by`` that each task reduces
to one row per key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.lake import quote_name
from lakeshore.operators.quality import guard
from lakeshore.operators.sequence import DEFAULT_ROWS_PER_TASK, with_next_in_key


def _c(name: str) -> Column:
    return F.col(quote_name(name))


def is_delete(operation: str = "operation", value: str = "DELETE") -> Column:
    """Exactly ``value``; NULL or any other text is not a delete."""
    return F.coalesce(_c(operation) == F.lit(value), F.lit(False))


def collapse_events(df: DataFrame, key: str, seq: str, columns: list[str]) -> DataFrame:
    """One row per ``(key, seq)``: replays collapse, conflicts raise.

    The check rides along in the aggregate (min and max of the row must be
    equal), so it costs no extra pass; the error fires when the data runs,
    even if only rows are counted.
    """
    row = F.struct(*[_c(c) for c in columns])
    agg = df.groupBy(_c(key), _c(seq)).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    null_key = F.raise_error(F.concat(F.lit(f"NULL {key} or {seq} in change feed; {key}="),
                                      F.coalesce(_c(key).cast("string"), F.lit("NULL"))))
    conflict = F.raise_error(F.concat(
        F.lit(f"conflicting change events at ({key}, {seq}) = ("),
        _c(key).cast("string"), F.lit(", "), _c(seq).cast("string"), F.lit(")")))
    checked = (agg.filter(guard(_c(key).isNotNull() & _c(seq).isNotNull(), null_key))
               .filter(guard(F.col("_lo").eqNullSafe(F.col("_hi")), conflict)))
    return checked.select(_c(key), _c(seq), *[F.col(f"_lo.{quote_name(c)}").alias(c) for c in columns])


def latest_by_key(df: DataFrame, key: str, seq: str, columns: list[str]) -> DataFrame:
    """Each key's row with the greatest ``seq`` (``seq`` unique per key)."""
    row = F.struct(_c(seq).alias(seq), *[_c(c).alias(c) for c in columns])
    latest = df.groupBy(_c(key)).agg(F.max_by(row, _c(seq)).alias("_row"))
    return latest.select(_c(key), *[F.col(f"_row.{quote_name(c)}").alias(c) for c in [seq, *columns]])


def apply_scd1(changes: DataFrame, key: str, seq: str, columns: list[str],
               operation: str = "operation", delete_value: str = "DELETE") -> DataFrame:
    """Current state per key: latest event, absent when it is a delete.

    ``columns`` are the attribute columns kept in the output; ``operation``
    and ``seq`` are dropped.
    """
    carried = list(dict.fromkeys([*columns, operation]))
    events = collapse_events(changes.select(*[_c(c) for c in [key, seq, *carried]]), key, seq, carried)
    latest = latest_by_key(events, key, seq, carried)
    return (latest.filter(~is_delete(operation, delete_value))
            .select(*[_c(c) for c in [key, *columns]]))


def apply_scd2(changes: DataFrame, key: str, seq: str, columns: list[str],
               operation: str = "operation", delete_value: str = "DELETE",
               valid_from: str = "valid_from", valid_to: str = "valid_to",
               rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Version history: one row per non-delete event with its validity."""
    carried = list(dict.fromkeys([*columns, operation]))
    events = collapse_events(changes.select(*[_c(c) for c in [key, seq, *carried]]), key, seq, carried)
    versions = with_next_in_key(events, key, seq, valid_to, rows_per_task=rows_per_task,
                                measure_on=changes)
    return (versions.filter(~is_delete(operation, delete_value))
            .select(*[_c(c) for c in [key, *columns]], _c(seq).alias(valid_from), _c(valid_to)))


def current_from_history(history: DataFrame, valid_from: str = "valid_from",
                         valid_to: str = "valid_to") -> DataFrame:
    """The open versions of a type 2 history, without the validity columns."""
    return history.filter(_c(valid_to).isNull()).drop(valid_from, valid_to)


def first_seen(changes: DataFrame, key: str, seq: str, name: str = "first_seq") -> DataFrame:
    """Each key's smallest sequence value (any operation)."""
    return changes.groupBy(_c(key).alias(key)).agg(F.min(_c(seq)).alias(name))
