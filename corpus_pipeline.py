"""Raw documents to token ids for training, stage by stage.

Documents of low quality go, one of each group of near-duplicates stays,
documents with benchmark items go, secrets are replaced in the text, and what
is left is encoded. Every stage's result is written to the shared folder, so a
lost executor costs at most the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm import decontamination, piece_encoding, quality_rules, secret_scan, simhash_dedup
from lakeshore.llm.common import read_table, small_batches
from lakeshore.session import work_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return simhash_dedup.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ids in `token_ids`."""
    small_batches(spark)
    return piece_encoding.encode_documents(docs, piece_encoding.read_model(piece_encoding.model_path()))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
