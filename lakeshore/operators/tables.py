"""Table sinks: create, overwrite, append by name, upsert, delete, describe.

Parquet tables cannot be read and rewritten by the same job, so every
rewrite of a table from itself (merge, delete, layout changes) goes through
``rewrite_table``: the new content is written to a fresh folder, then the
table is pointed at it in one catalog update. A reader sees the old files or
the new ones, never a mix, and a failed write leaves the table untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.lake import quote_name, sql_string


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def save_table(df: DataFrame, name: str, mode: str = "errorifexists",
               path: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write a table: ``error`` if present, ``overwrite``, ``append`` or
    ``ignore``. A ``path`` makes it external (its files survive DROP)."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def create_table_as(df: DataFrame, name: str, replace: bool = False,
                    if_not_exists: bool = False) -> str:
    """CTAS: plain (error when present), IF NOT EXISTS, or OR REPLACE."""
    if replace and if_not_exists:
        raise ValueError("choose replace or if_not_exists, not both")
    mode = "overwrite" if replace else ("ignore" if if_not_exists else "errorifexists")
    return save_table(df, name, mode)


def create_table(spark: SparkSession, name: str, columns: list[tuple[str, str, str | None]],
                 comment: str | None = None, properties: dict[str, str] | None = None,
                 partitioned_by: list[str] | None = None, location: str | None = None) -> str:
    """Declare a typed table with column comments and properties.

    ``columns`` holds ``(name, type, comment)``; a ``NOT NULL`` suffix on the
    type is kept in the declaration (Parquet tables do not enforce it, see
    ``quality.require_not_null``).
    """
    cols = ", ".join(
        f"{quote_name(c)} {t}" + (f" COMMENT {sql_string(cm)}" if cm else "")
        for c, t, cm in columns)
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet"
    if partitioned_by:
        sql += " PARTITIONED BY (" + ", ".join(quote_name(c) for c in partitioned_by) + ")"
    if location:
        sql += f" LOCATION {sql_string(location)}"
    if comment:
        sql += f" COMMENT {sql_string(comment)}"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(
            f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(sql)
    return name


def conform(df: DataFrame, schema: StructType, by_name: bool = True) -> DataFrame:
    """Cast and order ``df`` to ``schema``.

    By name, a target column missing from ``df`` becomes NULL and a column
    unknown to the target is an error.
    """
    if not by_name:
        return df.select([F.col(quote_name(a)).cast(f.dataType).alias(f.name)
                          for a, f in zip(df.columns, schema.fields)])
    target = {f.name.lower() for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in target]
    if unknown:
        raise ValueError(f"columns unknown to the target: {unknown}")
    present = {c.lower(): c for c in df.columns}
    return df.select([
        (F.col(quote_name(present[f.name.lower()])) if f.name.lower() in present
         else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def typed_overwrite(df: DataFrame, name: str) -> int:
    """Replace a declared table's data, keeping its definition and comments.

    Values are cast and ordered to the declaration. Returns the loaded row
    count, gathered during the write.
    """
    spark = df.sparkSession
    schema = spark.table(name).schema
    from pyspark.sql import Observation
    obs = Observation("typed_overwrite")
    conform(df, schema).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(name, overwrite=True)
    return int(obs.get["rows"])


def append_by_name(df: DataFrame, name: str) -> str:
    """Append matching columns by name; create the table when missing."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        return save_table(df, name, "errorifexists")
    conform(df, spark.table(name).schema).write.insertInto(name)
    return name


def sql_literal(value) -> str:
    """A typed SQL literal for a Python value (strings escaped)."""
    import datetime as dt
    from decimal import Decimal
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L" if abs(value) > 2**31 - 1 else str(value)
    if isinstance(value, float):
        return f"CAST({value!r} AS DOUBLE)"
    if isinstance(value, Decimal):
        return f"{value}BD"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP {sql_string(value.isoformat(sep=' '))}"
    if isinstance(value, dt.date):
        return f"DATE {sql_string(value.isoformat())}"
    if isinstance(value, str):
        return sql_string(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def insert_values(spark: SparkSession, name: str, rows: list[tuple]) -> str:
    """Append literal rows (``INSERT INTO t VALUES ...``), typed to the
    table's columns; every value is rendered as an escaped SQL literal."""
    if not rows:
        return name
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in r) + ")" for r in rows)
    spark.sql(f"INSERT INTO {name} VALUES {values}")
    return name


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"no location for {name}")


def rewrite_table(df: DataFrame, name: str, writer=None) -> str:
    """Replace ``name``'s data with ``df`` through a fresh folder.

    ``df`` may read ``name`` itself. The new files are written beside the
    current ones; the table is then switched to them with one
    ``ALTER TABLE ... SET LOCATION`` and its cached listing refreshed.
    ``writer`` customises the write (layout jobs pass sort and partition
    steps); by default a plain Parquet write.
    """
    spark = df.sparkSession
    partitioned = [c.name for c in spark.catalog.listColumns(name.replace("`", "")) if c.isPartition]
    if partitioned:
        raise ValueError(f"{name} is partitioned by {partitioned}; rewrite its partitions instead")
    current = table_location(spark, name).rstrip("/")
    fresh = f"{current}__v{uuid.uuid4().hex[:12]}"
    if writer is None:
        df.write.mode("errorifexists").parquet(fresh)
    else:
        writer(df, fresh)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(fresh)}")
    spark.sql(f"REFRESH TABLE {name}")
    return fresh


def insert_partitions(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Write ``df`` to a partitioned table by column name. With ``overwrite``
    the partitions that ``df`` has rows for are replaced and their old files
    removed; others are not touched. ``df`` must not read the table."""
    spark = df.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*[quote_name(c) for c in spark.table(name).columns]).write.insertInto(name, overwrite=overwrite)
    finally:
        spark.conf.set(setting, before)
    spark.catalog.refreshTable(name.replace("`", ""))


def overwrite_partitions(df: DataFrame, name: str, column: str, values: list) -> None:
    """Make ``df`` the content of the partitions of ``name`` where ``column`` is
    one of ``values``. Their old files are removed from storage.

    ``df`` may read the table: its rows are staged in a table of their own, which
    is dropped at the end. A value without rows loses its partition.
    """
    spark = df.sparkSession
    staged = f"{name.replace('`', '')}_staged_{uuid.uuid4().hex[:12]}"
    save_table(df.repartition(F.col(quote_name(column))), staged)
    try:
        fresh = spark.table(staged)
        left = {row[0] for row in fresh.select(quote_name(column)).distinct().collect()}  # at most the values given
        insert_partitions(fresh, name, overwrite=True)
        for value in set(values) - left:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({quote_name(column)} = {sql_literal(value)})")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staged}")
    spark.catalog.refreshTable(name.replace("`", ""))


def merge_upsert(source: DataFrame, name: str, keys: list[str]) -> str:
    """Upsert ``source`` into ``name`` on ``keys``.

    A target row whose key matches a source row is replaced by it, other
    source rows are inserted and other target rows stay. NULL keys never
    match. Two source rows with one (non-NULL) key are an error. A missing
    target is created from the source.
    """
    if not keys:
        raise ValueError("merge needs merge_keys")
    spark = source.sparkSession
    key_cols = [F.col(quote_name(k)) for k in keys]
    non_null = F.lit(True)
    for c in key_cols:
        non_null = non_null & c.isNotNull()
    dup = (source.filter(non_null).groupBy(*key_cols).count()
           .filter(F.col("count") > 1).limit(1).collect())
    if dup:
        raise ValueError(f"merge source has several rows for key {dup[0].asDict()}")
    if not table_exists(spark, name):
        return save_table(source, name, "errorifexists")
    target = spark.table(name)
    src = conform(source, target.schema)
    incoming = src.select(*[F.col(quote_name(k)).alias(f"_k{i}") for i, k in enumerate(keys)])
    matches = [target[quote_name(k)] == incoming[f"_k{i}"] for i, k in enumerate(keys)]
    kept = target.join(incoming, matches, "left_anti")
    rewrite_table(kept.unionByName(src), name)
    return name


def delete_rows(spark: SparkSession, name: str, predicate: str | None = None) -> str:
    """Delete rows where ``predicate`` is true; false or NULL stay.

    With no predicate the table is emptied and keeps its columns.
    """
    table = spark.table(name)
    remaining = table.limit(0) if predicate is None else \
        table.filter(~F.coalesce(F.expr(predicate), F.lit(False)))
    rewrite_table(remaining, name)
    return name


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns, types and comments (``DESCRIBE TABLE``)."""
    return spark.sql(f"DESCRIBE TABLE {name}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def publish_checked(df: DataFrame, name: str, not_null: list[str] | None = None) -> int:
    """Typed overwrite that validates while it writes and publishes only a
    clean load.

    Rows are cast and ordered to the declared table, written to a fresh
    folder while an observation counts rows and NULLs in the ``not_null``
    columns, and the table is switched to the new folder only when every
    count is zero. A failing load leaves the table as it was (its folder,
    made by this call, is removed). Returns the loaded row count.
    """
    from pyspark.sql import Observation

    from lakeshore.operators.quality import QualityError

    spark = df.sparkSession
    conformed = conform(df, spark.table(name).schema)
    checks = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(quote_name(c)).isNull()).alias(c) for c in (not_null or [])]
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    current = table_location(spark, name).rstrip("/")
    fresh = f"{current}__v{uuid.uuid4().hex[:12]}"
    conformed.observe(obs, *checks).write.mode("errorifexists").parquet(fresh)
    metrics = obs.get
    bad = {c: metrics[c] for c in (not_null or []) if metrics[c]}
    if bad:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(fresh)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        raise QualityError(f"NOT NULL violated in {name}: {bad}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(fresh)}")
    spark.sql(f"REFRESH TABLE {name}")
    return int(metrics["_rows"])


def create_view(spark: SparkSession, name: str, query: DataFrame | str,
                temporary: bool = False, comment: str | None = None) -> str:
    """Name a query: SQL text makes a permanent (or temporary) view; a
    DataFrame makes a session view."""
    if isinstance(query, DataFrame):
        query.createOrReplaceTempView(name)
        return name
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    note = f" COMMENT {sql_string(comment)}" if comment and not temporary else ""
    spark.sql(f"CREATE OR REPLACE {kind} {name}{note} AS {query}")
    return name


def cluster_keys(df: DataFrame, column: str, *places) -> list:
    """Keys of a range shuffle that clusters ``df`` by ``column``. A frequent value
    may span several partitions, by the rows' hash and ``places``; NULLs stay in
    one. ``places`` must be the same when a task is repeated."""
    key = F.col(quote_name(column))
    return [key, F.when(key.isNotNull(), F.xxhash64(*[F.col(quote_name(c)) for c in df.columns], *places))]


def refresh_materialized_view(df: DataFrame, name: str, comment: str | None = None,
                              cluster_by: str | None = None, files: int | None = None) -> str:
    """Store a query's result as a table, recomputed in full on each refresh;
    optionally clustered by one column (range-partitioned, sorted files). Without
    ``files``, their number follows from the amount of data."""
    if cluster_by:
        keys = cluster_keys(df, cluster_by)
        df = df.repartitionByRange(*([files] if files else []), *keys).sortWithinPartitions(quote_name(cluster_by))
    save_table(df, name, "overwrite")
    describe(df.sparkSession, name, comment)
    return name


def describe(spark: SparkSession, name: str, comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Set a table's comment and properties."""
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS {sql_string(comment)}")
    if properties:
        pairs = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")
