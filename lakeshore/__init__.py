"""lakeshore: lakehouse data processing on stock Apache Spark.

Batch, incremental and streaming file ingestion with lineage and schema
evolution; bronze, silver and gold jobs; upserts and change-data-capture into
type 1 and type 2 tables; data-quality and key checks; group-aware masking and
row filters; a retail star schema with metric queries; and snapshot and
file-layout maintenance. Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that Catalyst plans the work.
"""

from lakeshore.lake import Lake
from lakeshore.session import build_session, work_root

__all__ = ["Lake", "build_session", "work_root"]
