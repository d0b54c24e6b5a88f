import csv
from decimal import Decimal
from pathlib import Path

import pytest

from lakeshore.operators.dimensional import product_dimension
from lakeshore.operators.export import (CSV_READ_OPTIONS, export_append_checked, export_csv, export_json,
                                        export_sheet, read_export_csv)
from lakeshore.operators.policies import customer_views
from lakeshore.operators.tables import save_table
from lakeshore.sources.schemas import CUSTOMER_ATTRIBUTES

COLUMNS = ["customer_id", *CUSTOMER_ATTRIBUTES]


def _customers(spark):
    # Made-up customers: addresses with spaces and formula-like text.
    base = {c: f"{c}-v" for c in CUSTOMER_ATTRIBUTES}
    rows = []
    for cid, country, email, phone in [(1, "Australia", "alice@x.com", "+1 555 0100"),
                                       (2, "Japan", "ab", "=cmd"), (3, "USA", None, " 12 "),
                                       (4, "usa", "d@e.f", "-3"), (5, None, "", "@x")]:
        r = dict(base, country=country, email_address=email, phone_number=phone, address=f"  {cid} Road ")
        rows.append(tuple([cid] + [r[c] for c in CUSTOMER_ATTRIBUTES]))
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'customer_id' else 'string'}"
                                                 for c in COLUMNS))


def test_csv_export_round_trip(spark, lake):
    df = _customers(spark)
    path = lake.path("exports", "c")
    export_csv(df, path)
    back = {r.customer_id: r for r in read_export_csv(spark, path).collect()}
    assert back["2"].phone_number == "'=cmd" and back["4"].phone_number == "'-3"
    assert back["3"].phone_number == " 12 " and back["1"].address == "  1 Road "
    assert back["3"].email_address is None and back["5"].country is None
    assert back["1"].phone_number == "'+1 555 0100"


def test_csv_cell_with_quotes_stays_one_cell(spark, tmp_path):
    value = 'x",=1+2,"y'
    path = export_csv(spark.createDataFrame([(1, value)], "a int, b string").coalesce(1), str(tmp_path / "out"))
    with next(Path(path).glob("*.csv")).open(newline="") as file:
        assert list(csv.reader(file)) == [["a", "b"], ["1", value]]
    assert spark.read.options(**CSV_READ_OPTIONS).csv(path).first().b == value


def test_unit_cost_is_rounded_once(spark):
    products = spark.createDataFrame([(1, 1.00499996), (2, 1.005)], "product_id int, unit_cost double").selectExpr(
        "*", "'s' as sku", "'n' as product_name", "'c' as product_category", "'b' as brand")
    assert [r.unit_cost for r in product_dimension(products).orderBy("product_key").collect()] == [
        Decimal("1.00"), Decimal("1.01")]


def test_append_checked(spark, lake):
    df = _customers(spark)
    path = lake.path("exports", "c")
    export_csv(df, path)
    export_append_checked(df.filter("country = 'Japan'").select(*reversed(df.columns)), path)
    back = read_export_csv(spark, path)
    assert back.columns == df.columns and back.count() == 6
    with pytest.raises(ValueError):
        export_append_checked(df.drop("segment"), path)
    assert read_export_csv(spark, path).count() == 6


def test_json_export_keeps_nulls(spark, lake):
    df = _customers(spark)
    path = lake.path("exports", "j")
    export_json(df, path)
    lines = spark.read.text(path).collect()
    assert all(line.value.count('":') == len(COLUMNS) for line in lines)
    assert any('"email_address":null' in line.value for line in lines)


def test_sheet_export(spark, lake):
    # Made-up value with control characters kept apart from tab and newline.
    df = spark.createDataFrame([(1, "a\x00b\x1f\tc\n", "\x01=x")], "id long, s string, t string")
    out = export_sheet(df, lake.path("exports", "s")).collect()[0]
    assert out.s == "ab\tc\n" and out.t == "'=x"


# Reader groups -> (email of customer 1 in redacted view, in masked view,
# address, countries seen in the geo view).
POLICY_CASES = [
    ({"dataeng"}, "alice@x.com", "alice@x.com", "  1 Road ", {"Australia"}),
    ({"da"}, "REDACTED", "*********om", "REDACTED", {"Japan"}),
    ({"dataeng", "da"}, "alice@x.com", "alice@x.com", "REDACTED", {"Australia"}),
    ({"account users"}, "REDACTED", "*********om", "  1 Road ", {"USA"}),
    (set(), "REDACTED", "*********om", "  1 Road ", {"Australia", "Japan", "USA", "usa", None}),
]


@pytest.mark.parametrize("groups,red_email,masked_email,address,countries", POLICY_CASES)
def test_policy_views(spark, lake, groups, red_email, masked_email, address, countries):
    name = lake.table("silver", "customers")
    save_table(_customers(spark), name, "overwrite")
    views = customer_views(spark, name, COLUMNS[:12], groups)
    red = {r.customer_id: r for r in spark.table(views["redacted"]).collect()}
    masked = {r.customer_id: r for r in spark.table(views["masked"]).collect()}
    assert red[1].email_address == red_email and red[1].address == address
    assert masked[1].email_address == masked_email and masked[1].address == address
    assert red[3].email_address == ("REDACTED" if "dataeng" not in groups else None)
    assert {r.country for r in spark.table(views["geo"]).collect()} == countries
    assert "segment" not in spark.table(views["geo"]).columns
