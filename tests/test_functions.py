from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import dates, text

# Made-up addresses and strings for the mask rules.
MASK_CASES = [
    ("alice@x.com", "a****e@x.com", "*********om"),
    ("ab@x.com", "a*b@x.com", "******om"),
    ("a@x.com", "aa@x.com", "*****om"),
    ("@x.com", "@@x.com", "****om"),
    ("abc", "ac", "*bc"),
    ("ab", "ab", "ab"),
    ("", "", ""),
    (None, None, None),
    ("é@ü.de", "éé@ü.de", "****de"),
]


def test_masks(spark):
    df = spark.createDataFrame([(c[0],) for c in MASK_CASES], "e string")
    got = df.select("e", text.mask_email("e").alias("m"), text.mask_keep_last("e").alias("k")).collect()
    assert [(r.e, r.m, r.k) for r in got] == MASK_CASES


def test_mask_sql_functions_match_columns(spark):
    text.register_mask_functions(spark)
    df = spark.createDataFrame([(c[0],) for c in MASK_CASES], "e string")
    df.createOrReplaceTempView("mask_cases")
    got = spark.sql("SELECT e, mask_email(e) m, datamask(e) k FROM mask_cases").collect()
    assert [(r.e, r.m, r.k) for r in got] == MASK_CASES


def test_mask_keep_first(spark):
    df = spark.createDataFrame([("+1 555 0100",), ("12",), ("",), (None,)], "p string")
    got = [r[0] for r in df.select(text.mask_keep_first("p")).collect()]
    assert got == ["+1*********", "12", "", None]


def test_neutralize_formula_and_control_chars(spark):
    # Made-up cell values that a spreadsheet would treat as formulas.
    df = spark.createDataFrame([("-5",), ("=SUM(A1)",), ("\tx",), ("a\x01b\x0bc\nd",), (" +k",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(text.neutralize_formula(text.strip_control_chars("s"))).collect()]
    assert got == ["'-5", "'=SUM(A1)", "'\tx", "abc\nd", " +k", None]


def test_formula_safe_leaves_numbers(spark):
    df = spark.createDataFrame([(-5, "-5")], "i int, s string")
    row = text.formula_safe(df).collect()[0]
    assert row.i == -5 and row.s == "'-5"


def test_redact(spark):
    df = spark.createDataFrame([("x",), (None,)], "v string")
    assert [r[0] for r in df.select(text.redact("v", False)).collect()] == ["REDACTED", "REDACTED"]
    assert [r[0] for r in df.select(text.redact("v", True)).collect()] == ["x", None]


@pytest.mark.parametrize("raw,parsed", [
    ("2025-01-31", date(2025, 1, 31)), ("2025-02-30", None), (" 2025-01-01", None),
    ("01/02/2025", None), ("", None), (None, None), ("2025-1-05", None)])
def test_strict_iso_dates(spark, raw, parsed):
    df = spark.createDataFrame([(raw,)], "d string")
    assert df.select(dates.parse_iso_date("d")).collect()[0][0] == parsed


def test_date_keys_and_epoch_days(spark):
    df = spark.createDataFrame([(date(2026, 7, 4), 1735689599999, 20260704)],
                               "d date, ms long, k int")
    row = df.select(dates.date_key("d"), dates.utc_date_from_millis("ms"),
                    dates.date_from_key("k"), dates.month_index(F.lit("2026-07"))).collect()[0]
    assert tuple(row) == (20260704, date(2024, 12, 31), date(2026, 7, 4), 2026 * 12 + 7)


def test_calendar_columns(spark):
    df = spark.createDataFrame([(date(2026, 1, 3),)], "d date")
    row = df.select(*[c.alias(n) for n, c in dates.calendar_columns(F.col("d")).items()]).collect()[0]
    assert row.asDict() == {"date_key": 20260103, "calendar_date": date(2026, 1, 3), "year": 2026,
                            "quarter": 1, "month": 1, "month_name": "January",
                            "day_of_week": "Saturday", "is_weekend": True}


def test_date_dimension(spark):
    from lakeshore.operators.dimensional import date_dimension_covering, date_dimension_ending
    dim = date_dimension_ending(spark, date(2026, 12, 31), 730)
    rows = dim.orderBy("date_key").collect()
    assert len(rows) == 731 and rows[0].date_key == 20241231 and rows[-1].date_key == 20261231
    assert dim.columns == ["date_key", "calendar_date", "year", "quarter", "month", "month_name",
                           "day_of_week", "is_weekend"]
    dates = spark.createDataFrame([(date(2025, 3, 1),), (None,), (date(2025, 2, 27),)], "d date")
    assert date_dimension_covering(dates, "d").count() == 3
    assert date_dimension_covering(dates.filter("d IS NULL"), "d").count() == 0
