"""File layout jobs: compaction, clustering, Z-ordering and file statistics.

Each rewrites the table through ``rewrite_table`` (fresh folder, then one
catalog switch), so readers see the old files or the new ones, never a mix,
and rows are never changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.lake import quote_name
from lakeshore.operators.tables import cluster_keys, rewrite_table, save_table

# Z-order: each column is cut into 2^ZORDER_BITS equal-rank buckets.
ZORDER_BITS = 8
QUANTILE_ACCURACY = 10_000
# Size of one output file when a job is not given a file count.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def table_bytes(spark: SparkSession, table: str) -> int:
    """Bytes stored under the table's location (file-system metadata only)."""
    from lakeshore.operators.tables import table_location
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_location(spark, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def file_count(spark: SparkSession, table: str, files: int | None,
               target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """``files`` when given, else the table's size over the target size."""
    if files:
        return int(files)
    return max(1, -(-table_bytes(spark, table) // int(target_file_bytes)))


def compact_files(spark: SparkSession, table: str, target_files: int | None = None,
                  target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite as at most ``target_files`` files (default: one per
    ``target_file_bytes`` of data), same rows and types.

    The scan packs small files into partitions by their size, and each task
    writes one or more of these as one file. So nothing is shuffled.
    """
    n = file_count(spark, table, target_files, target_file_bytes)
    return rewrite_table(spark.table(table).coalesce(n), table)


def cluster_layout(spark: SparkSession, table: str, column: str, files: int | None = None,
                   target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Range-partition by ``column`` and sort inside each file.

    Files have about the same size, however frequent a value is: it may span
    several files, so file [min, max] ranges overlap in at most a shared bound.
    NULLs (sorted first) sit together in one file.
    """
    n = file_count(spark, table, files, target_file_bytes)

    def write(df: DataFrame, path: str) -> None:
        keys = cluster_keys(df, column, F.monotonically_increasing_id())  # a row's place in its file
        (df.repartitionByRange(int(n), *keys).sortWithinPartitions(quote_name(column))
         .write.option("maxRecordsPerFile", 0).mode("errorifexists").parquet(path))

    return rewrite_table(spark.table(table), table, write)


def rank_buckets(df: DataFrame, columns: list[str], bits: int = ZORDER_BITS) -> dict[str, list]:
    """Equal-rank bucket boundaries per column, from one aggregate
    (2^bits - 1 approximate quantiles per column reach the driver)."""
    n = 2 ** bits
    probs = [i / n for i in range(1, n)]
    row = df.agg(*[F.percentile_approx(quote_name(c), probs, QUANTILE_ACCURACY).alias(f"_q{i}")
                   for i, c in enumerate(columns)]).collect()[0]
    return {c: list(row[f"_q{i}"] or []) for i, c in enumerate(columns)}


def with_rank_buckets(df: DataFrame, columns: list[str], bounds: dict[str, list]) -> DataFrame:
    """Add ``_b<i>`` = bucket number of each column (0 for NULL), found by a
    binary search over the boundaries in the JVM (Spark ML's Bucketizer)."""
    from pyspark.ml.feature import Bucketizer

    out = df
    for i, c in enumerate(columns):
        cuts = sorted({float(b) for b in bounds[c] if b is not None})
        name = f"_b{i}"
        if not cuts:
            out = out.withColumn(name, F.lit(0).cast("long"))
            continue
        splits = [float("-inf"), *cuts, float("inf")]
        out = out.withColumn(f"_v{i}", F.col(quote_name(c)).cast("double"))
        out = Bucketizer(splits=splits, inputCol=f"_v{i}", outputCol=name,
                         handleInvalid="keep").transform(out)
        # NULL and NaN land in the extra "invalid" bucket; put them first.
        out = out.withColumn(name, F.when(F.col(f"_v{i}").isNull() | F.isnan(f"_v{i}"), F.lit(0))
                             .otherwise(F.col(name) + 1).cast("long")).drop(f"_v{i}")
    return out


def zorder_value(columns: list[str], bounds: dict[str, list] | None = None,
                 bits: int = ZORDER_BITS) -> Column:
    """Interleave the bits of the bucket numbers ``_b<i>`` into one long."""
    k = len(columns)
    buckets = [F.col(f"_b{j}") for j in range(k)]
    terms = [F.shiftleft(F.shiftright(b, i).bitwiseAND(F.lit(1)), i * k + j)
             for i in range(bits + 1) for j, b in enumerate(buckets)]
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def zorder_layout(spark: SparkSession, table: str, columns: list[str], files: int | None = None,
                  stats_table: str | None = None,
                  target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Order rows by the Z-value of ``columns`` and cut files along it.

    Files hold disjoint Z-value ranges, so a filter on any of the columns
    skips most files. Per-file row counts and min/max of each column are
    written to ``stats_table`` when given.
    """
    df = spark.table(table)
    files = file_count(spark, table, files, target_file_bytes)
    bounds = rank_buckets(df, columns)
    z = zorder_value(columns)
    helpers = [f"_b{i}" for i in range(len(columns))]

    def write(d: DataFrame, path: str) -> None:
        (with_rank_buckets(d, columns, bounds).withColumn("_z", z)
         .repartitionByRange(int(files), F.col("_z")).sortWithinPartitions("_z")
         .drop("_z", *helpers)
         .write.option("maxRecordsPerFile", 0).mode("errorifexists").parquet(path))

    written = rewrite_table(df, table, write)
    if stats_table:
        stats = file_statistics(with_rank_buckets(spark.read.parquet(written), columns, bounds),
                                columns, z)
        save_table(stats, stats_table, "overwrite")
    return written


def file_statistics(df: DataFrame, columns: list[str], z: Column | None = None) -> DataFrame:
    """Per data file: path, rows, and min/max of ``columns`` (and Z-value)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(quote_name(c)).alias(f"min_{c}"), F.max(quote_name(c)).alias(f"max_{c}")]
    if z is not None:
        aggs += [F.min(z).alias("min_z"), F.max(z).alias("max_z")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)


def table_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Number of data files holding the table's rows and their total size.

    Files are counted from each row's ``_metadata``; every task reduces its
    rows to one per file before the shuffle.
    """
    per_file = spark.table(table).select(
        F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")
    ).groupBy("p").agg(F.max("s").alias("s"))
    return per_file.agg(F.count(F.lit(1)).cast("bigint").alias("num_files"),
                        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("size_in_bytes"))
