"""Repeatable sample of exactly ``floor(n x fraction)`` rows, without
replacement.

Every row gets a 64-bit hash of (seed, key), so selection depends only on
the key and the seed, never on a row's values. The sample is the ``k`` rows
with the smallest (hash, key). Rather than a global sort, the cut-off hash is
found by refining a histogram: each pass counts rows per 16-bit bucket of
the hash inside the bucket that still holds the cut (at most 65,536 small
counts reach the driver), until that bucket holds few enough rows to finish
with a bounded top-k. The input is checkpointed once so every pass reads the
same rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import work_root

BUCKET_BITS = 16
FINISH_ROWS = 200_000


def hash_column(keys: list[str], seed: int):
    """Unsigned 64-bit hash of (seed, keys) as a decimal in [0, 2^64)."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).cast("decimal(20,0)")
    return F.when(h < 0, h + F.lit(Decimal(2 ** 64))).otherwise(h)


def sample_size(n: int, fraction: float) -> int:
    return math.floor(Decimal(n) * Decimal(str(fraction)))


def exact_sample(df: DataFrame, keys: list[str], fraction: float, seed: int = 42,
                 checkpoint: bool = True) -> DataFrame:
    """The ``floor(n x fraction)`` rows with the smallest (hash, keys)."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be within [0, 1]")
    if checkpoint:
        work_root(df.sparkSession)  # the shared checkpoint folder must be known
    base = df.checkpoint(eager=True) if checkpoint else df
    hashed = base.withColumn("_h", hash_column(keys, seed))
    n = base.count()
    k = sample_size(n, fraction)
    if k == 0:
        return base.limit(0)
    if k >= n:
        return base
    lo, hi, bits = Decimal(0), Decimal(2 ** 64), 64
    taken = 0  # rows with hash below lo, all in the sample
    in_band = n
    while in_band > FINISH_ROWS and bits > 0:
        step = Decimal(2 ** (bits - BUCKET_BITS))
        band = hashed.filter((F.col("_h") >= F.lit(lo)) & (F.col("_h") < F.lit(hi)))
        counts = (band.groupBy(F.floor((F.col("_h") - F.lit(lo)) / F.lit(step)).alias("b"))
                  .count().orderBy("b").collect())  # at most 65,536 rows
        for row in counts:
            if taken + row["count"] >= k:
                b = Decimal(int(row["b"]))
                lo, hi, in_band = lo + step * b, lo + step * (b + 1), row["count"]
                break
            taken += row["count"]
        bits -= BUCKET_BITS
    below = hashed.filter(F.col("_h") < F.lit(lo))
    edge = (hashed.filter((F.col("_h") >= F.lit(lo)) & (F.col("_h") < F.lit(hi)))
            .orderBy("_h", *keys).limit(k - taken))
    return below.unionByName(edge).drop("_h")
