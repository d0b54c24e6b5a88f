"""Census extract load: CSV with inferred types, lineage, renamed capital
columns, private-sector rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.lake import Lake
from lakeshore.operators.tables import save_table
from lakeshore.operators.transforms import rename_columns
from lakeshore.sources.files import read_csv

# Renames applied to the census columns; the gain column keeps the spelling
# downstream consumers already use ("captial_gain"). Missing names are ignored.
CENSUS_RENAMES = {
    "capital.gain": "captial_gain",
    "capital_gain": "captial_gain",
    "capital.loss": "capital_loss",
}


def prepare_census(raw: DataFrame, env: str) -> DataFrame:
    """Lineage (load time, environment, file path), renames, private rows."""
    stamped = raw.withColumns({
        "ingestion_ts": F.current_timestamp(),
        "env": F.lit(env),
        "file_path": F.col("_metadata.file_path"),
    })
    return rename_columns(stamped, CENSUS_RENAMES).filter(F.col("workclass") == "Private")


def load_census(lake: Lake, csv_path: str, env: str = "dev", table: str = "census_income") -> str:
    """Read the census CSV with inferred types and overwrite the table."""
    name = lake.table("bronze", table)
    save_table(prepare_census(read_csv(lake.spark, csv_path), env), name, "overwrite")
    return name
