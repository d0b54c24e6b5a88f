import json
import os

import pytest

from lakeshore.lake import Lake, check_identifier, quote_name, sql_string
from lakeshore.operators.tables import save_table
from lakeshore.sources.files import (read_csv, read_json, scan_path, scan_sql, scan_table,
                                     with_ingestion_metadata)


def _write(folder, name, text):
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    with open(os.path.join(folder.replace("file:", ""), name), "w") as fh:
        fh.write(text)


def test_csv_with_dotted_header_and_lineage(spark, lake):
    folder = lake.path("landing", "census")
    # Made-up census rows with a dotted column name and an empty cell.
    _write(folder, "adult.csv", "age,capital.gain,workclass\n39,2174, State-gov \n50,,?\n")
    df = with_ingestion_metadata(read_csv(spark, folder))
    assert df.schema["age"].dataType.simpleString() == "int"
    rows = df.select("age", "`capital.gain`", "workclass", "file_name").collect()
    assert [tuple(r) for r in rows] == [(39, 2174, " State-gov ", "adult.csv"), (50, None, "?", "adult.csv")]


def test_json_lines_and_arrays_read_alike(spark, lake):
    objs = [{"customer_id": 1, "email": "a@b.c", "sequenceNum": 10}, {"customer_id": 2, "sequenceNum": 11}]
    lines = lake.path("landing", "jl")
    arrays = lake.path("landing", "arr")
    _write(lines, "c.json", "\n".join(json.dumps(o) for o in objs) + "\n")
    _write(arrays, "c.json", json.dumps(objs, indent=2))
    a = read_json(spark, lines)
    b = read_json(spark, arrays, multiline=True)
    assert sorted(map(tuple, a.select("customer_id", "email", "sequenceNum").collect()), key=repr) == \
        sorted(map(tuple, b.select("customer_id", "email", "sequenceNum").collect()), key=repr)
    assert a.schema["customer_id"].dataType.simpleString() == "bigint"


def test_table_path_and_parameterised_sql_sources(spark, lake):
    path = lake.path("ext", "people")
    name = lake.table("silver", "people")
    # Made-up names, one holding a quote, to show values are bound, not spliced.
    save_table(spark.createDataFrame([(1, "Japan"), (2, "O'Hara"), (3, "USA")], "id int, country string"),
               name, "overwrite", path=path)
    assert scan_table(spark, name).count() == 3
    assert scan_path(spark, "parquet", path).count() == 3
    got = scan_sql(spark, "SELECT id FROM IDENTIFIER(:t) WHERE country = :c",
                   {"t": name.replace("`", ""), "c": "O'Hara"}).collect()
    assert [r.id for r in got] == [2]
    assert scan_sql(spark, "SELECT id FROM IDENTIFIER(:t) WHERE country = :c",
                    {"t": name.replace("`", ""), "c": "x' OR '1'='1"}).count() == 0


def test_lake_namespaces(spark):
    a = Lake.open(spark, "dev", isolated=True)
    b = Lake.open(spark, "dev", isolated=True)
    assert a.schema("bronze") != b.schema("bronze") and a.schema("bronze").startswith("dev_")
    assert a.table("gold", "t").startswith("`dev_")
    with pytest.raises(ValueError):
        check_identifier("bad name; drop")
    assert quote_name("capital.gain") == "`capital.gain`"
    assert sql_string("O'Hara") == "'O\\'Hara'"
    plain = Lake.open(spark, "prod")
    assert plain.schema("silver") == "prod_silver"


def test_work_root_reads_the_session_checkpoint_folder(spark):
    from lakeshore.session import work_root
    root = work_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert work_root(spark) == root
    lake = Lake.open(spark, "dev", isolated=True)
    assert lake.root.startswith(root + "/runs/")
