"""The customer as of an order, and products bought together."""

import os
import random
from itertools import combinations

import pytest

from lakeshore.operators.asof import as_of_join
from lakeshore.plans import order_context as context
from tests.conftest import compare_with_sql

EVENTS = "k long, t long, name string"
VERSIONS = "k long, valid_from long, valid_to long, v string"


@pytest.mark.parametrize("rows_per_task", [3, 10**6])
def test_as_of_join_matches_a_plain_search(spark, rows_per_task):
    """Two keys hold most events, so that they are split at 3 rows per task."""
    rng = random.Random(1)
    versions = []
    for k in range(8):
        times = sorted(rng.sample(range(100), rng.randint(0, 6)))
        versions += [(k, a, b, f"v{k}-{a}") for a, b in zip(times, times[1:] + [None]) if rng.random() < 0.8]
    events = [(rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 9, None]), rng.choice([None, *range(100)]), f"e{i}")
              for i in range(300)]
    expected = []
    for k, t, name in events:
        valid = [(a, v) for kk, a, b, v in versions if kk == k and t is not None and a <= t and (b is None or b > t)]
        expected.append((k, t, name, *(valid[0] if valid else (None, None))))
    found = as_of_join(spark.createDataFrame(events, EVENTS), spark.createDataFrame(versions, VERSIONS), "k", "t", ["v"],
                       rows_per_task=rows_per_task)
    assert found.columns == ["k", "t", "name", "valid_from", "v"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_as_of_join_refuses_clashing_columns(spark):
    events = spark.createDataFrame([], "k long, t long, V string")
    with pytest.raises(ValueError, match="columns of the versions"):
        as_of_join(events, spark.createDataFrame([], VERSIONS), "k", "t", ["v"])


def test_order_day_decides_the_version(spark):
    day = 86_400_000
    fact = spark.createDataFrame([(1, 7, 19700103, 5.0), (2, 7, 19700102, 5.0), (3, 7, 19700101, 5.0), (4, 8, 19700103, 5.0)],
                                 "line_id long, customer_key long, date_key int, revenue double")
    history = spark.createDataFrame([(7, day, 3 * day - 1, "old", "A", "B"), (7, 3 * day - 1, None, "new", "A", "B")],
                                    "customer_id long, valid_from long, valid_to long, segment string, country string, continent string")
    # The version that begins in the last millisecond of 3 January holds for that day.
    rows = {r.line_id: (r.version_from, r.segment) for r in context.customer_as_ordered(fact, history).collect()}
    assert rows == {1: (3 * day - 1, "new"), 2: (day, "old"), 3: (None, None), 4: (None, None)}


@pytest.mark.parametrize("products_per_task", [2, 1000])
def test_pairs_match_a_plain_count(spark, products_per_task):
    """One order holds nearly all products; it is paired in parts."""
    rng = random.Random(2)
    orders = {0: set(range(25)), **{i: set(rng.choices(range(30), k=rng.randint(1, 5))) for i in range(1, 60)}}
    lines = [(order, product) for order, products in orders.items() for product in products for _ in range(rng.randint(1, 3))]
    shared = {}
    for products in orders.values():
        for a, b in combinations(sorted(products), 2):
            shared[a, b] = shared[b, a] = shared.get((a, b), 0) + 1
    expected = []
    for product in range(30):
        held = sum(product in products for products in orders.values())
        best = sorted((-n, b) for (a, b), n in shared.items() if a == product)[:5]
        expected += [(product, place, b, -n, -n / held) for place, (n, b) in enumerate(best, 1)]
    frame = spark.createDataFrame(lines, "order_id long, product_key long")
    found = context.bought_together(frame, products_per_task=products_per_task)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("job, sql", [
    (context.sales_customer_as_ordered, context.SALES_CUSTOMER_AS_ORDERED_SQL),
    (context.products_bought_together, context.PRODUCTS_BOUGHT_TOGETHER_SQL)])
def test_jobs_match_their_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    compare_with_sql(job(spark, folder), folder, sql)
