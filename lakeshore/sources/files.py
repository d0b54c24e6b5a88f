"""File, table and SQL sources, and the lineage columns stamped at the scan.

Lineage comes from Spark's hidden ``_metadata`` column, which only exists
directly on a file scan; stamp it before any aggregate or join hides it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.lake import check_identifier

# File extensions the generic reader maps to a Spark source format.
EXTENSION_FORMATS = {
    ".csv": "csv", ".tsv": "csv", ".txt": "text", ".json": "json",
    ".jsonl": "json", ".ndjson": "json", ".parquet": "parquet", ".orc": "orc",
    ".avro": "avro", ".xml": "xml",
}


def read_csv(spark: SparkSession, path: str | list[str], header: bool = True,
             infer_schema: bool = True, schema: str | None = None,
             **options) -> DataFrame:
    """Read CSV files with a header; a declared schema skips inference.

    Whitespace is kept as written and an empty unquoted cell reads as NULL.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.options(**{k: str(v) for k, v in options.items()}).csv(path)


def read_json(spark: SparkSession, path: str | list[str], multiline: bool = False,
              schema: str | None = None, **options) -> DataFrame:
    """Read JSON Lines (or, with ``multiline``, whole JSON documents/arrays)."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**{k: str(v) for k, v in options.items()}).json(path)


def format_for_path(path: str) -> str:
    """Source format taken from a path's extension (folders: first file's)."""
    name = path.rstrip("/")
    ext = os.path.splitext(name)[1].lower()
    if ext in EXTENSION_FORMATS:
        return EXTENSION_FORMATS[ext]
    raise ValueError(f"cannot tell the file format of {path!r}; pass format=")


def _first_extension(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hpath).isDirectory():
        return format_for_path(path)
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            return format_for_path(name)
    raise ValueError(f"no data files under {path!r}")


def widen_integers(df: DataFrame) -> DataFrame:
    """INT columns as BIGINT, so ids inferred from one batch of files never
    overflow on the next."""
    from pyspark.sql.types import IntegerType
    return df.select(*[F.col(f"`{f.name}`").cast("bigint").alias(f.name)
                       if isinstance(f.dataType, IntegerType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def read_files(spark: SparkSession, path: str | None = None, format: str | None = None,
               **options) -> DataFrame:
    """Generic file read: format from the extension, options passed through.

    CSV defaults to a header row and inferred types, whole numbers read as
    BIGINT. ``path`` is required.
    """
    if not path:
        raise ValueError("read_files needs a path")
    fmt = (format or _first_extension(spark, path)).lower()
    opts = {k: str(v) for k, v in options.items()}
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("inferSchema", "true")
    df = spark.read.format(fmt).options(**opts).load(path)
    if fmt == "csv" and opts.get("inferSchema", "").lower() == "true":
        df = widen_integers(df)
    return df


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view by name."""
    return spark.table(name)


def scan_path(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """Query table files with no catalog entry (``SELECT * FROM fmt.`path```)."""
    check_identifier(fmt)
    return spark.sql(f"SELECT * FROM {fmt}.`{path.replace('`', '``')}`")


def scan_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """A SQL query as a source; values and names are bound, never spliced."""
    return spark.sql(text, args=args or None)


def ingestion_columns(load_time: Column | None = None) -> dict[str, Column]:
    """Batch lineage: load time and the source file's name, time and path.

    ``load_time`` defaults to the query's timestamp (one value per load).
    """
    return {
        "ingestion_date": load_time if load_time is not None else F.current_timestamp(),
        "file_name": F.col("_metadata.file_name"),
        "last_modified_ts": F.col("_metadata.file_modification_time"),
        "file_path": F.col("_metadata.file_path"),
    }


def with_ingestion_metadata(df: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Stamp each scanned row with ``ingestion_columns()``."""
    return df.withColumns(ingestion_columns(load_time))


def with_file_name(df: DataFrame, name: str = "file_name") -> DataFrame:
    return df.withColumn(name, F.col("_metadata.file_name"))
