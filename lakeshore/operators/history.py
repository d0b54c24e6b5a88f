"""Numbered snapshots of a table: history, time travel, restore, expiry.

Storage is two ordinary tables: the data, partitioned by ``snapshot_id``,
and an audit table with one row per snapshot
``(snapshot_id, loaded_at, operation, row_count, parts)``. A snapshot's
partition holds only the rows its load added; ``parts`` lists the partitions
that together make up the snapshot's state, so

* an append writes only the new rows (no full copy per snapshot);
* reading a snapshot is a partition-pruned scan of its ``parts``;
* a restore writes one audit row whose ``parts`` are the restored
  snapshot's (metadata only, like a table format's restore);
* expiry trims the audit table and drops the partitions no remaining
  snapshot uses.

The audit row is written after the data, so an unfinished load is never
listed and readers only see audited snapshots. One writer at a time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from lakeshore.lake import Lake
from lakeshore.operators.tables import rewrite_table, table_exists

AUDIT_SCHEMA = StructType([
    StructField("snapshot_id", LongType(), False),
    StructField("loaded_at", TimestampNTZType(), True),
    StructField("operation", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("parts", ArrayType(LongType()), False),
])
DEFAULT_RETENTION_HOURS = 168


class SnapshotError(ValueError):
    pass


def insert_overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    ``insertInto`` takes the overwrite mode from the session, not from
    writer options, so the setting is switched for this write only.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


class SnapshotTable:
    """A table with numbered snapshots in ``layer`` of ``lake``."""

    def __init__(self, lake: Lake, name: str, layer: str = "silver"):
        self.lake = lake
        self.spark = lake.spark
        self.data = lake.table(layer, name)
        self.audit = lake.table(layer, f"{name}_snapshots")

    # -- audit ------------------------------------------------------------
    def _audit_rows(self) -> list[Row]:
        """The audit rows (one per snapshot: small, bounded by the loads)."""
        if not table_exists(self.spark, self.audit):
            return []
        return self.spark.table(self.audit).orderBy("snapshot_id").collect()

    def _write_audit(self, rows: list[tuple]) -> None:
        df = self.spark.createDataFrame(rows, AUDIT_SCHEMA)
        df.write.mode("append").format("parquet").saveAsTable(self.audit)

    def history(self) -> DataFrame:
        """One row per snapshot: snapshot_id, loaded_at, operation, row_count."""
        return self.spark.table(self.audit).select(
            "snapshot_id", "loaded_at", "operation", "row_count")

    def latest(self) -> Row | None:
        rows = self._audit_rows()
        return rows[-1] if rows else None

    # -- loads ------------------------------------------------------------
    def append(self, df: DataFrame, loaded_at: datetime) -> int:
        """Append ``df`` as one new snapshot; returns its id."""
        return self.append_loads(df.withColumn("_load", F.lit(0)), "_load",
                                 loaded_at=loaded_at)[0]

    def append_loads(self, df: DataFrame, load_col: str, loaded_at_col: str | None = None,
                     loaded_at: datetime | None = None) -> list[int]:
        """Record several loads at once, in ``load_col`` order.

        Load k (k-th value of ``load_col``) becomes snapshot latest + k and
        holds the state after it: all earlier rows plus that load's rows.
        Its ``loaded_at`` is the latest ``loaded_at_col`` of its rows (or the
        given time). ``load_col`` and ``loaded_at_col`` are not stored. All
        loads' rows are written by one distributed job.
        """
        aggs = [F.count(F.lit(1)).alias("n")]
        if loaded_at_col:
            aggs.append(F.max(loaded_at_col).cast("timestamp_ntz").alias("t"))
        loads = df.groupBy(load_col).agg(*aggs).orderBy(load_col).collect()  # one row per load
        prev = self.latest()
        base = prev["snapshot_id"] if prev else 0
        parts = list(prev["parts"]) if prev else []
        count = prev["row_count"] if prev else 0
        ids = {r[load_col]: base + i + 1 for i, r in enumerate(loads)}
        mapping = F.create_map(*[x for k, v in ids.items() for x in (F.lit(k), F.lit(v))])
        data = df.withColumn("snapshot_id", mapping[F.col(load_col)].cast("bigint")).drop(load_col)
        if loaded_at_col:
            data = data.drop(loaded_at_col)
        if table_exists(self.spark, self.data):
            # Partitions of unaudited snapshot ids are leftovers of a load that
            # died before its audit row; overwriting just those partitions
            # makes a rerun idempotent.
            insert_overwrite_partitions(data.select(*self.spark.table(self.data).columns), self.data)
        else:
            data.write.format("parquet").partitionBy("snapshot_id").saveAsTable(self.data)
        audit = []
        for r in loads:
            sid = ids[r[load_col]]
            parts = parts + [sid]
            count += r["n"]
            when = r["t"] if loaded_at_col else loaded_at
            audit.append((sid, when, "APPEND", count, list(parts)))
        self._write_audit(audit)
        return [ids[r[load_col]] for r in loads]

    # -- reads ------------------------------------------------------------
    def _snapshot(self, snapshot_id: int) -> Row:
        rows = {r["snapshot_id"]: r for r in self._audit_rows()}
        if snapshot_id not in rows:
            raise SnapshotError(f"snapshot {snapshot_id} does not exist or has expired")
        return rows[snapshot_id]

    def read_version(self, snapshot_id: int) -> DataFrame:
        """The table as it was at ``snapshot_id`` (partition-pruned scan)."""
        parts = list(self._snapshot(snapshot_id)["parts"])
        return (self.spark.table(self.data).filter(F.col("snapshot_id").isin(parts))
                .drop("snapshot_id"))

    def version_at(self, when: datetime) -> int:
        eligible = [r for r in self._audit_rows() if r["loaded_at"] is not None
                    and r["loaded_at"] <= when]
        if not eligible:
            raise SnapshotError(f"no snapshot loaded at or before {when}")
        return max(r["snapshot_id"] for r in eligible)

    def read_as_of(self, when: datetime) -> DataFrame:
        """The greatest snapshot whose loaded_at <= ``when``."""
        return self.read_version(self.version_at(when))

    def read_current(self) -> DataFrame:
        latest = self.latest()
        if latest is None:
            raise SnapshotError("no snapshots")
        return self.read_version(latest["snapshot_id"])

    # -- maintenance ------------------------------------------------------
    def restore(self, snapshot_id: int, loaded_at: datetime | None = None) -> int:
        """Make ``snapshot_id`` current again as a new RESTORE snapshot."""
        source = self._snapshot(snapshot_id)
        new_id = self.latest()["snapshot_id"] + 1
        when = loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
        self._write_audit([(new_id, when, "RESTORE", source["row_count"], list(source["parts"]))])
        return new_id

    def expire(self, now: datetime, retention_hours: float = DEFAULT_RETENTION_HOURS) -> list[int]:
        """Remove snapshots loaded before ``now - retention`` (never the
        latest); drop data partitions no remaining snapshot uses. Returns
        the removed snapshot ids."""
        if retention_hours < 0:
            raise ValueError("retention must not be negative")
        rows = self._audit_rows()
        if not rows:
            return []
        cutoff = now - timedelta(hours=retention_hours)
        latest_id = rows[-1]["snapshot_id"]
        keep = [r for r in rows if r["snapshot_id"] == latest_id
                or (r["loaded_at"] is not None and r["loaded_at"] >= cutoff)]
        removed = [r["snapshot_id"] for r in rows if r not in keep]
        if not removed:
            return []
        live = {p for r in keep for p in r["parts"]}
        dead = {p for r in rows for p in r["parts"]} - live
        kept_ids = [r["snapshot_id"] for r in keep]
        rewrite_table(self.spark.table(self.audit).filter(F.col("snapshot_id").isin(kept_ids)),
                      self.audit)
        for p in sorted(dead):
            self.spark.sql(f"ALTER TABLE {self.data} DROP IF EXISTS PARTITION (snapshot_id = {int(p)})")
        return removed
