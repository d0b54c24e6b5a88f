"""File exports written by the executors (never collected on the driver).

CSV exports keep text exactly as it is (Spark's CSV writer trims leading and
trailing spaces unless told not to) and neutralise formula-like text, so a
spreadsheet never runs a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions.text import formula_safe, sheet_safe

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',  # quotes are doubled, as every CSV reader expects
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading back: an empty unquoted cell is NULL and a quoted "" is the empty
# string; a nullValue that never occurs keeps Spark from folding "" to NULL.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "inferSchema": "false",
                    "nullValue": "\u0000<null>\u0000"}


def export_csv(df: DataFrame, path: str, mode: str = "overwrite", safe: bool = True) -> str:
    """CSV folder with a header; ``overwrite`` replaces it, ``append`` adds."""
    out = formula_safe(df) if safe else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def export_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON Lines, one object per row, NULL fields written as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def export_sheet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Spreadsheet-safe CSV: control characters stripped, formulas
    neutralised. Returns the rows as written."""
    clean = sheet_safe(df)
    clean.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return clean


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """An export read back with its header, every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def export_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of an existing CSV export (read from its header)."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns


def export_append_checked(df: DataFrame, path: str, safe: bool = True) -> str:
    """Append to an existing CSV export only when the column sets match;
    rows are reordered to the existing header. Another column set is an
    error and nothing is written."""
    spark = df.sparkSession
    header = export_header(spark, path)
    if set(header) != set(df.columns) or len(header) != len(df.columns):
        raise ValueError(f"column sets differ: export has {sorted(header)}, rows have {sorted(df.columns)}")
    out = df.select(*[f"`{c}`" for c in header])
    return export_csv(out, path, mode="append", safe=safe)
