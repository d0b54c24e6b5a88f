"""Data dictionary of the star schema: what each column is and holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.lake import Lake
from lakeshore.operators.dimensional import STAR_SCHEMA, TableDecl
from lakeshore.operators.profile import column_counts
from lakeshore.plans.star import SCHEMA_LAYER, build_star_schema

DECLARED = "table_name string, column_name string, position int, data_type string, required boolean, comment string"


def describe_table(lake: Lake, declared: TableDecl) -> DataFrame:
    """One row per column of a loaded table: name, type and comment as the catalog
    has them, whether it is declared NOT NULL, and its counts."""
    table = lake.read(SCHEMA_LAYER, declared.name)
    columns = [(declared.name, f.name, place, f.dataType.simpleString(), f.name in declared.not_null, f.metadata.get("comment"))
               for place, f in enumerate(table.schema.fields, 1)]
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("row_count", "null_count", "distinct_count")]
    known = lake.spark.createDataFrame(columns, DECLARED)
    return known.join(column_counts(table), "position", "left").select(*known.columns, *counts)


def describe_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema and describe all columns of its seven tables."""
    lake = Lake.open(spark, "dev", isolated=True)
    build_star_schema(lake, folder)
    return reduce(DataFrame.unionByName, [describe_table(lake, declared) for declared in STAR_SCHEMA])
