import random

import pytest

from lakeshore.operators.changes import apply_scd1, apply_scd2, current_from_history

SCHEMA = "k long, s long, v string, operation string"
# Events as (key, sequence, value, operation) in arrival order.
EVENTS = [
    (1, 1, "a", "INSERT"), (1, 3, "c", "UPDATE"), (1, 2, "b", "UPDATE"), (1, 2, "b", "UPDATE"),
    (2, 1, "x", "INSERT"), (2, 2, None, "DELETE"),
    (3, 1, "p", "INSERT"), (3, 2, None, "DELETE"), (3, 3, "q", "INSERT"),
    (4, 5, None, "DELETE"), (4, 4, "late", None),
    (5, 7, "only", "delete"),
]


def _scd1(spark, rows):
    return sorted(tuple(r) for r in apply_scd1(spark.createDataFrame(rows, SCHEMA), "k", "s", ["v"]).collect())


def _scd2(spark, rows, **kw):
    return sorted(tuple(r) for r in apply_scd2(spark.createDataFrame(rows, SCHEMA), "k", "s", ["v"], **kw).collect())


def test_type1_cases(spark):
    assert _scd1(spark, EVENTS) == [(1, "c"), (3, "q"), (5, "only")]


def test_type2_cases(spark):
    assert _scd2(spark, EVENTS) == [
        (1, "a", 1, 2), (1, "b", 2, 3), (1, "c", 3, None), (2, "x", 1, 2),
        (3, "p", 1, 2), (3, "q", 3, None), (4, "late", 4, 5), (5, "only", 7, None)]


def test_order_and_batching_do_not_matter(spark):
    rng = random.Random(7)
    expected1, expected2 = _scd1(spark, EVENTS), _scd2(spark, EVENTS)
    for _ in range(3):
        shuffled = EVENTS[:]
        rng.shuffle(shuffled)
        replayed = shuffled + shuffled[: rng.randint(1, len(shuffled))]
        assert _scd1(spark, replayed) == expected1
        assert _scd2(spark, replayed) == expected2


def test_history_open_versions_equal_current(spark):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    current = sorted(tuple(r) for r in current_from_history(apply_scd2(df, "k", "s", ["v"])).collect())
    assert current == _scd1(spark, EVENTS)


def test_conflicts_and_null_keys_raise(spark):
    with pytest.raises(Exception, match="conflicting change events"):
        _scd1(spark, [(1, 1, "a", "INSERT"), (1, 1, "b", "INSERT")])
    with pytest.raises(Exception, match="NULL"):
        _scd2(spark, [(None, 1, "a", "INSERT")])
    with pytest.raises(Exception, match="NULL"):
        _scd1(spark, [(1, None, "a", "INSERT")])


def test_conflicts_raise_even_when_only_counting(spark):
    from lakeshore.operators.quality import unique_by_key
    df = spark.createDataFrame([(1, 1, "a", "I"), (1, 1, "b", "I")], SCHEMA)
    with pytest.raises(Exception, match="conflicting change events"):
        apply_scd1(df, "k", "s", ["v"]).count()
    lines = spark.createDataFrame([(1, None, 2.0), (1, 0.0, 2.0)], "k long, d double, t double")
    with pytest.raises(Exception, match="two different"):
        unique_by_key(lines, ["k"]).count()


def test_dotted_column_names(spark):
    df = spark.createDataFrame([(1, 1, "a", "I"), (1, 2, None, "DELETE"), (2, 5, "x", "I"), (2, 5, "x", "I")],
                               "`c.id` long, `c.seq` long, `c.v` string, op string")
    assert sorted(tuple(r) for r in apply_scd1(df, "c.id", "c.seq", ["c.v"], operation="op").collect()) == [(2, "x")]
    hist = apply_scd2(df, "c.id", "c.seq", ["c.v"], operation="op")
    assert sorted((tuple(r) for r in hist.collect()), key=repr) == [(1, "a", 1, 2), (2, "x", 5, None)]
    split = apply_scd2(df, "c.id", "c.seq", ["c.v"], operation="op", rows_per_task=1)
    assert sorted((tuple(r) for r in split.collect()), key=repr) == [(1, "a", 1, 2), (2, "x", 5, None)]
