"""Date parsing, date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date_text(c: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` in form (no padding)."""
    return F.coalesce(_col(c).rlike(ISO_DATE_PATTERN), F.lit(False))


def parse_iso_date(c: Column | str) -> Column:
    """The date written exactly as ``yyyy-MM-dd`` and valid, else NULL.

    The pattern guard fixes the form; the built-in cast (much cheaper than a
    formatter) then rejects impossible days such as 2025-02-30.
    """
    v = _col(c)
    return F.when(is_iso_date_text(v), v.try_cast("date"))


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` as an integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def month_start_from_key(k: Column | str) -> Column:
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), F.lit(1))


def utc_date_from_millis(ms: Column | str) -> Column:
    """The UTC calendar date of milliseconds since 1970-01-01 (any time zone)."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def month_index(yyyy_mm: Column | str) -> Column:
    """``yyyy-MM`` text -> year * 12 + month, for whole-month differences."""
    v = _col(yyyy_mm)
    return (F.substring(v, 1, 4).cast("int") * 12 + F.substring(v, 6, 2).cast("int"))


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The date dimension's attributes of a date."""
    d = _col(d)
    return {
        "date_key": date_key(d),
        "calendar_date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week": F.date_format(d, "EEEE"),
        # Saturday and Sunday (weekday(): Monday = 0 ... Sunday = 6).
        "is_weekend": F.weekday(d) >= 5,
    }
