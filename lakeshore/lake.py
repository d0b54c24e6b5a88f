"""The environment a job runs in: namespaces, storage paths and a clock.

A lakehouse keeps one namespace per environment and layer, for example
``dev_bronze`` or ``prod_gold``; Spark's session catalog has a single
namespace level, so the environment becomes a prefix. Every schema is created
with an explicit location under the lake's storage root, which keeps managed
tables (dropped with their files) and external tables (files kept) on the
same shared storage.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import work_root

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    """Reject names that would need quoting tricks inside SQL text."""
    if not _IDENT.match(name or ""):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def quote_name(name: str) -> str:
    """Backtick-quote a (possibly dotted) column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Lake:
    """Namespaces and storage of one environment (``catalog``)."""

    spark: SparkSession
    root: str
    catalog: str = "dev"
    clock: datetime | None = None
    _made: set = field(default_factory=set, repr=False)

    def __post_init__(self) -> None:
        check_identifier(self.catalog)
        self.root = self.root.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, catalog: str = "dev", root: str | None = None,
             isolated: bool = False, clock: datetime | None = None) -> "Lake":
        """A lake on ``root`` (default: the session's shared folder).

        ``isolated`` gives the run its own storage folder and namespace
        suffix, so concurrent or repeated runs never touch each other's
        tables.
        """
        base = (root or work_root(spark)).rstrip("/")
        name = catalog
        if isolated:
            run = uuid.uuid4().hex[:10]
            base = f"{base}/runs/{run}"
            name = f"{catalog}_{run}"
        return cls(spark=spark, root=base, catalog=name, clock=clock)

    # -- names ------------------------------------------------------------
    def schema(self, layer: str) -> str:
        return f"{self.catalog}_{check_identifier(layer)}"

    def ensure_schema(self, layer: str) -> str:
        name = self.schema(layer)
        if name not in self._made:
            location = f"{self.root}/{self.catalog}/{layer}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {sql_string(location)}")
            self._made.add(name)
        return name

    def table(self, layer: str, name: str) -> str:
        """Qualified, quoted name of ``layer.name``; creates the schema."""
        return f"`{self.ensure_schema(layer)}`.`{check_identifier(name)}`"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def now(self):
        """The job's clock: fixed when given, else the query's timestamp."""
        from pyspark.sql import functions as F
        if self.clock is not None:
            return F.lit(self.clock).cast("timestamp")
        return F.current_timestamp()

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.ensure_schema(layer)}.{name}")
