"""String builders: masks, redaction and spreadsheet-safe text.

All are built-in Spark expressions, so they run inside whole-stage codegen
and can be registered as SQL functions for use in views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# First characters that make a spreadsheet treat text as a formula.
FORMULA_PREFIXES = ["=", "+", "-", "@", "\t", "\r"]
# Control characters removed for spreadsheets: U+0000-U+0008, U+000B,
# U+000C and U+000E-U+001F (tab, line feed and carriage return stay).
CONTROL_CHARS_PATTERN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"
REDACTED = "REDACTED"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(c: Column | str) -> Column:
    """First character, max(p - 2, 0) stars, then a tail.

    p is the 1-based position of the first '@' (0 when absent). The tail runs
    from p - 1 to the end when p >= 2, is the whole value when p = 1, and the
    last character when p = 0. A normal address comes out one character
    longer than it went in.
    """
    e = _col(c)
    p = F.instr(e, "@")
    tail = (F.when(p >= 2, e.substr(p - 1, F.length(e)))
            .when(p == 1, e)
            .otherwise(F.substring(e, -1, 1)))
    stars = F.repeat(F.lit("*"), F.greatest(p - 2, F.lit(0)))
    return F.when(e.isNull(), F.lit(None).cast(StringType())).otherwise(
        F.concat(F.substring(e, 1, 1), stars, tail))


def mask_keep_last(c: Column | str, keep: int = 2) -> Column:
    """Stars for all but the last ``keep`` characters; short values unchanged."""
    v = _col(c)
    n = F.length(v)
    return F.when(n <= keep, v).otherwise(
        F.concat(F.repeat(F.lit("*"), n - keep), F.substring(v, -keep, keep)))


def mask_keep_first(c: Column | str, keep: int = 2) -> Column:
    """The first ``keep`` characters, then stars; short values unchanged."""
    v = _col(c)
    n = F.length(v)
    return F.when(n <= keep, v).otherwise(
        F.concat(F.substring(v, 1, keep), F.repeat(F.lit("*"), n - keep)))


def neutralize_formula(c: Column | str) -> Column:
    """Prefix an apostrophe to text a spreadsheet would run as a formula."""
    v = _col(c)
    return F.when(F.substring(v, 1, 1).isin(FORMULA_PREFIXES),
                  F.concat(F.lit("'"), v)).otherwise(v)


def strip_control_chars(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), CONTROL_CHARS_PATTERN, "")


def redact(c: Column | str, visible: Column | bool) -> Column:
    """The value when ``visible``, else the text 'REDACTED' (even for NULL)."""
    shown = visible if isinstance(visible, Column) else F.lit(bool(visible))
    return F.when(shown, _col(c)).otherwise(F.lit(REDACTED))


def map_string_columns(df: DataFrame, fn) -> DataFrame:
    """Apply ``fn`` to every string column, leaving other columns as they are."""
    return df.select([
        fn(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def formula_safe(df: DataFrame) -> DataFrame:
    return map_string_columns(df, neutralize_formula)


def sheet_safe(df: DataFrame) -> DataFrame:
    """Strip control characters, then neutralise formula-like text."""
    return map_string_columns(df, lambda c: neutralize_formula(strip_control_chars(c)))


# SQL bodies of the same masks, for named functions that views can call.
MASK_FUNCTIONS_SQL = {
    "mask_email": (
        "email STRING", "STRING",
        "CASE WHEN email IS NULL THEN NULL ELSE concat(left(email, 1), "
        "repeat('*', greatest(instr(email, '@') - 2, 0)), "
        "CASE WHEN instr(email, '@') >= 2 THEN substring(email, instr(email, '@') - 1) "
        "WHEN instr(email, '@') = 1 THEN email ELSE right(email, 1) END) END"),
    "datamask": (
        "x STRING", "STRING",
        "CASE WHEN length(x) <= 2 THEN x "
        "ELSE concat(repeat('*', length(x) - 2), right(x, 2)) END"),
    "mask_keep_first": (
        "x STRING", "STRING",
        "CASE WHEN length(x) <= 2 THEN x "
        "ELSE concat(left(x, 2), repeat('*', length(x) - 2)) END"),
}


def register_mask_functions(spark, temporary: bool = True) -> list[str]:
    """Define the masks as named SQL functions (inlined by Catalyst)."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    for name, (params, returns, body) in MASK_FUNCTIONS_SQL.items():
        spark.sql(f"CREATE OR REPLACE {kind} {name}({params}) RETURNS {returns} RETURN {body}")
    return list(MASK_FUNCTIONS_SQL)


def format_label(prefix: str, number: Column | str, width: int) -> Column:
    """``prefix`` followed by ``number`` zero-padded to ``width`` digits
    (for example SKU-0042)."""
    return F.format_string(f"{prefix.replace('%', '%%')}%0{int(width)}d", _col(number))


def display_name(first: Column | str, last: Column | str) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def define_sql_function(spark, name: str, params: str, returns: str, body: str,
                        temporary: bool = True) -> str:
    """A named SQL scalar function (``CREATE FUNCTION ... RETURN body``);
    Catalyst inlines it, so no Python runs per row."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"CREATE OR REPLACE {kind} {name}({params}) RETURNS {returns} RETURN {body}")
    return name
