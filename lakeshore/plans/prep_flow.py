"""Configured prep flow: source -> filter -> output, each step from config.

* source: ``{"tableName": name}`` reads a table or view; with
  ``"isExpression": True`` the text is a SQL query. ``{"path": folder}`` reads
  files, with optional ``format``, ``schema`` and ``options``. A table or view
  with ``metricView`` (a function that defines metrics on its rows) is asked for
  the named ``dimensions`` and ``measures``;
* filter: ``{"condition": sql}`` splits rows into kept (condition true) and
  excluded (false or NULL); an empty condition keeps everything;
* output: ``{"type": "table", "table": name, "write_mode": ...}`` with
  ``overwrite``, ``append`` (by name, creating the table when missing) or
  ``merge`` (needs ``merge_keys``); ``"materialized_view"`` overwrites a
  table from the query, clustered by ``cluster_by`` where given; ``"csv"``/
  ``"json"`` write files from the executors. The flow's comment and options are
  kept on the table as its comment and properties.

Configuration errors are raised before any data is read or written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators.export import export_append_checked, export_csv, export_json
from lakeshore.operators.tables import (append_by_name, describe, merge_upsert,
                                        refresh_materialized_view, save_table)
from lakeshore.operators.transforms import filter_split
from lakeshore.sources.files import read_csv, scan_sql, scan_table

WRITE_MODES = ("overwrite", "append", "merge")


@dataclass
class PrepFlowConfig:
    source: dict
    output: dict
    condition: str | None = None
    comment: str | None = None
    options: dict = field(default_factory=dict)

    def validate(self) -> None:
        if not self.source.get("tableName") and not self.source.get("path"):
            raise ValueError("a prep flow source needs tableName or path")
        if "metricView" in self.source and None in (self.source.get("dimensions"), self.source.get("measures")):
            raise ValueError("a metric source needs a dimensions list and a measures list")
        kind = self.output.get("type", "table")
        if kind in ("table", "materialized_view") and not self.output.get("table"):
            raise ValueError("a table output needs a table name")
        if kind in ("csv", "json") and not self.output.get("path"):
            raise ValueError("a file output needs a path")
        mode = self.output.get("write_mode", "overwrite")
        if kind == "table" and mode not in WRITE_MODES:
            raise ValueError(f"write_mode must be one of {WRITE_MODES}")
        if kind == "table" and mode == "merge" and not self.output.get("merge_keys"):
            raise ValueError("write_mode merge needs merge_keys")


def read_source(spark: SparkSession, source: dict) -> DataFrame:
    if source.get("path"):
        kind, options = source.get("format", "csv"), source.get("options", {})
        if kind == "csv":
            return read_csv(spark, source["path"], schema=source.get("schema"), **options)
        reader = spark.read.schema(source["schema"]) if source.get("schema") else spark.read
        return reader.format(kind).options(**options).load(source["path"])
    name = source["tableName"]
    if source.get("isExpression"):
        return scan_sql(spark, name, source.get("args"))
    rows = scan_table(spark, name)
    if "metricView" in source:
        return source["metricView"](rows).query(source["dimensions"], source["measures"])
    return rows


def write_output(df: DataFrame, output: dict) -> str:
    kind = output.get("type", "table")
    if kind == "csv":
        mode = output.get("write_mode", "overwrite")
        if mode == "append":
            return export_append_checked(df, output["path"])
        return export_csv(df, output["path"], mode)
    if kind == "json":
        return export_json(df, output["path"], output.get("write_mode", "overwrite"))
    name = output["table"]
    if kind == "materialized_view":
        return refresh_materialized_view(df, name, cluster_by=output.get("cluster_by"))
    mode = output.get("write_mode", "overwrite")
    if mode == "overwrite":
        return save_table(df, name, "overwrite")
    if mode == "append":
        return append_by_name(df, name)
    return merge_upsert(df, name, list(output["merge_keys"]))


def run_prep_flow(spark: SparkSession, config: PrepFlowConfig) -> dict[str, DataFrame | str]:
    """Run the flow; returns the kept and excluded frames and the target."""
    config.validate()
    data = read_source(spark, config.source)
    kept, excluded = filter_split(data, config.condition)
    target = write_output(kept, config.output)
    if config.output.get("type", "table") in ("table", "materialized_view"):
        describe(spark, target, config.comment, config.options)
    return {"filtered_data": kept, "excluded_data": excluded, "target": target}
