"""Erasing deleted customers from every table."""

import os

import pytest

from lakeshore.plans import erasure
from lakeshore.sources.schemas import CUSTOMER_ATTRIBUTES
from tests.conftest import compare_with_sql

# Made-up change events: (customer, first name, operation, sequence, file).
FIRST = [(1, "Ada", "INSERT", 10, "a"), (1, "Adah", "UPDATE", 20, "a"), (2, "Bob", "INSERT", 10, "a"),
         (2, None, "DELETE", 30, "a"), (3, "Cy", "INSERT", 5, "a"), (4, "Dee", "INSERT", 7, "a"), (4, "Dee", "INSERT", 7, "a")]
LATER = [(2, "Bobby", "UPDATE", 25, "b"), (2, "Rob", "INSERT", 40, "b"), (3, None, "DELETE", 50, "b"),
         (4, "Di", None, 9, "b"), (5, None, "DELETE", 1, "b")]


def events(spark, rows):
    attributes = [f"'x' AS {c}" for c in CUSTOMER_ATTRIBUTES[1:]]
    return (spark.createDataFrame(rows, "customer_id long, first_name string, operation string, sequenceNum long, source_file string")
            .selectExpr("*", *attributes))


def history(lake):
    return sorted(((r.customer_id, r.first_name, r.valid_from, r.valid_to) for r in erasure.stored_history(lake).collect()),
                  key=repr)


def stored_text(lake):
    """Every string in every Parquet file under the lake, whether in use or not."""
    import glob

    import pyarrow.parquet as pq
    found = set()
    for path in glob.glob(f"{lake.root.removeprefix('file:')}/**/*.parquet", recursive=True):
        for column in pq.ParquetFile(path).read().columns:
            found |= {value for value in column.to_pylist() if isinstance(value, str)}
    return found


EXPECTED = [(1, "Ada", 10, 20), (1, "Adah", 20, None), (2, "Rob", 40, None), (4, "Dee", 7, 9), (4, "Di", 9, None)]


def test_deleted_customers_leave_no_trace(spark, lake):
    erasure.add_changes(lake, events(spark, FIRST), buckets=3)
    assert {"Bob", "Cy"} <= stored_text(lake)
    assert erasure.erase_deleted(lake) > 0
    assert "Bob" not in stored_text(lake)
    erasure.add_changes(lake, events(spark, LATER), buckets=3)
    assert "Bobby" not in stored_text(lake)  # from before the DELETE event, though it came later
    erasure.erase_deleted(lake)
    assert history(lake) == EXPECTED
    assert not {"Bob", "Bobby", "Cy"} & stored_text(lake)
    # Nothing to do twice, and an old file under a new name brings nothing back.
    assert erasure.erase_deleted(lake) == 0
    erasure.add_changes(lake, events(spark, LATER), buckets=3)
    erasure.add_changes(lake, events(spark, [(*row[:4], "again") for row in FIRST]), buckets=3)
    assert history(lake) == EXPECTED and not {"Bob", "Cy"} & stored_text(lake)


def test_order_of_files_does_not_matter(spark, lake):
    for rows in (LATER, FIRST):
        erasure.add_changes(lake, events(spark, rows), buckets=2)
    erasure.erase_deleted(lake)
    assert history(lake) == EXPECTED


def test_job_matches_its_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    compare_with_sql(erasure.customer_erasure_job(spark, folder), folder, erasure.CUSTOMER_ERASURE_SQL)


def test_conflicting_events_are_an_error(spark, lake):
    with pytest.raises(Exception, match="conflicting change events"):
        erasure.add_changes(lake, events(spark, [(1, "A", "INSERT", 1, "a"), (1, "B", "INSERT", 1, "a")]))
    assert not erasure.table_exists(spark, lake.table("silver", "customer_change_log"))
