"""Near-duplicate texts by SimHash, found through covering-code anchors.

A text's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles. Two texts are linked when their fingerprints differ in at
most `most_bits` bits, and linked texts form groups.

Links are found without comparing all pairs. The 64 bits are cut into three
blocks; of `most_bits` differing bits, one block holds at most a third. In each
block the codewords of the binary Golay code are the anchors: every 23-bit
value lies within 3 bits of exactly one of them. A fingerprint is at home at
that anchor, and a guest at every anchor within 3 bits plus the block's share
of `most_bits`. Any two linked fingerprints then meet, one at home and one as
a guest, so each anchor compares homes with guests only. Equal fingerprints
are merged first, an anchor passes on one link per fingerprint and not all its
pairs, and crowded anchors are dealt over several tasks.

Odd input: NULL and word-less texts have fingerprint zero and are linked like
any other. A row with a NULL id gets the group of its fingerprint; the group's
id is the smallest id that is not NULL. Repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, measured, read_table
from lakeshore.llm.components import connected_components

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42

#: Bits of the three blocks; each fits into the 23 bits of the Golay code.
BLOCKS = (22, 21, 21)
CODE_BITS, CHECK_BITS, CODE_RADIUS = 23, 11, 3
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011

#: Fingerprints at one anchor beyond which its comparisons are dealt out.
ANCHOR_ROWS = 20_000


def fingerprint(data: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text; A-Z count as a-z."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprint(text: str | Column = "text", shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((fingerprint(data, shingle) for data in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def syndrome(values: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit polynomials divided by the generator."""
    rest = values.astype(np.int64)
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


@cache
def anchor_offsets(reach: int) -> np.ndarray:
    """Row s: what to flip in a value with syndrome s to get every anchor within
    `reach` bits, the nearest first, padded with -1."""
    flips = np.array([sum(1 << bit for bit in bits)
                      for weight in range(reach + 1) for bits in combinations(range(CODE_BITS), weight)])
    of = syndrome(flips)
    order = np.argsort(of, kind="stable")
    place = np.arange(len(flips)) - np.searchsorted(of[order], of[order])
    table = np.full((1 << CHECK_BITS, int(place.max()) + 1), -1)
    table[of[order], place] = flips[order]
    return table


def anchors(prints: np.ndarray, most_bits: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each (fingerprint, anchor) visit: the fingerprint's position, the
    anchor's number and whether it is the fingerprint's home there."""
    table = anchor_offsets(CODE_RADIUS + most_bits // len(BLOCKS))
    rows, cells, homes, shift = [], [], [], 0
    for block, bits in enumerate(BLOCKS):
        part = (prints >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64)
        shift += bits
        flips = table[syndrome(part)]
        row, place = np.nonzero(flips >= 0)
        rows.append(row)
        cells.append((part[row] ^ flips[row, place]) >> CHECK_BITS | block << (CODE_BITS - CHECK_BITS))
        homes.append(place == 0)
    return np.concatenate(rows), np.concatenate(cells), np.concatenate(homes)


def link_groups(homes: np.ndarray, guests: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what home-guest pairs within `most_bits` join: one from
    each value to its group's root, never all pairs."""
    values = np.unique(np.concatenate([homes, guests]))
    roots = np.arange(len(values))
    home_at, guest_at = np.searchsorted(values, homes), np.searchsorted(values, guests)
    step = max(1, 4_000_000 // max(1, len(guests)))
    for at in range(0, len(homes), step):
        near = np.bitwise_count(homes[at:at + step, None] ^ guests[None, :]) <= most_bits
        left, right = np.nonzero(near)
        left, right = home_at[at + left], guest_at[right]
        while True:
            a, b = roots[left], roots[right]
            apart = a != b
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
    moved = np.flatnonzero(roots != np.arange(len(values)))
    return values[moved], values[roots[moved]]


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """Distinct fingerprints (`print` long) -> links (a, b) that connect exactly
    the fingerprints connected by pairs within `most_bits` bits."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            row, cell, home = anchors(values, most_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[row].view(np.int64)), pa.array(cell.astype(np.int32)), pa.array(home)],
                ["print", "anchor", "home"])

    def compare(rows: pa.Table) -> pa.Table:
        values = rows["print"].to_numpy().view(np.uint64)
        home = rows["home"].to_numpy()
        a, b = link_groups(values[home], values[~home], most_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    visits = prints.select("print").mapInArrow(visit, "print long, anchor int, home boolean")
    # At most three times 4,096 anchors exist, so their sizes fit any broadcast.
    crowds = F.broadcast(visits.groupBy("anchor").agg(F.ceil(F.count("*") / anchor_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    both = F.when(F.col("home"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    dealt = (visits.join(crowds, "anchor")
             .select("print", "anchor", own.alias("own"), F.explode(both).alias("home"), "parts")
             .select("print", "anchor", "own", "home", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("anchor", "print", "home",
                     F.when(F.col("home"), F.col("own")).otherwise(F.col("other")).alias("home_part"),
                     F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("guest_part")))
    return dealt.groupBy("anchor", "home_part", "guest_part").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: `key`, `fingerprint` (16 hex digits) and
    `component_id`, the smallest `key` of its group."""
    prints = cut(docs.select(F.col(key), text_fingerprint(text, shingle).alias("print")))
    distinct = cut(prints.groupBy("print").agg(F.min(key).alias("first")))
    groups = connected_components(near_links(distinct, most_bits))
    grouped = (distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("component", F.coalesce("component", "print")))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id. Documents are told
    apart by id and text, so an id with several texts loses only the copies among
    them; of rows equal in both, one stays. A document without an id stays only
    where no copy has one."""
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"),
                   F.xxhash64("text").alias("text")).alias("own")
    groups = cut(group_near_duplicates(docs.select(own, "text"), key="own"))
    others = groups.where("own <> component_id").select("own").distinct()
    kept = docs.select(own, F.struct("*").alias("row")).join(measured(others), "own", "left_anti")
    repeated = cut(groups.where("own = component_id").groupBy("own").count().where("count > 1").select("own"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "own", "left_semi").groupBy("own").agg(F.first("row").alias("row"))
        kept = kept.join(repeated, "own", "left_anti").unionByName(once)
    return kept.select("row.*")
