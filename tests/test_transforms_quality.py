import pytest
from pyspark.sql import functions as F

from lakeshore.operators.quality import (QualityError, expect_or_drop, foreign_key_violations,
                                         null_counts, primary_key_violations, require_not_null,
                                         unique_by_key)
from lakeshore.operators.transforms import (MetricView, distinct_rows, drop_nulls, filter_split,
                                            flag_split, limit_rows, rename_columns)


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(30, "Private", 1.0), (None, "Private", 2.0), (-1, None, 3.0), (40, None, None), (30, "Private", 1.0)],
        "age int, workclass string, `capital.gain` double")


def test_filter_split_partitions_rows(people):
    kept, excluded = filter_split(people, "age >= 0 AND workclass IS NOT NULL")
    assert kept.count() == 2 and excluded.count() == 3
    assert kept.unionAll(excluded).exceptAll(people).count() == 0
    flagged = flag_split(people, "age >= 0")
    assert flagged.filter("kept").count() == 3 and flagged.filter("NOT kept").count() == 2


def test_empty_condition_keeps_everything(people):
    kept, excluded = filter_split(people, "  ")
    assert kept.count() == 5 and excluded.count() == 0 and excluded.columns == people.columns


def test_kept_side_is_pushed_to_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/sales_feed.parquet")
    kept, _ = filter_split(df, "quantity > 0")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)]" in plan


def test_drop_nulls_with_dotted_names(people):
    assert drop_nulls(people).count() == 2
    assert drop_nulls(people, ["capital.gain"]).count() == 4


def test_limit_rows(people):
    assert limit_rows(people, 2).count() == 2
    disabled = limit_rows(people, 2, enabled=False)
    assert disabled.count() == 0 and disabled.columns == people.columns


def test_rename_ignores_missing(people):
    out = rename_columns(people, {"capital.gain": "gain", "nope": "x"})
    assert out.columns == ["age", "workclass", "gain"]


def test_metric_view_rules(people):
    view = MetricView(people, {"work": F.col("workclass")},
                      {"n": F.count(F.lit(1)), "gain": F.sum("`capital.gain`")})
    assert view.query(["work"], ["n"]).count() == 2
    assert view.query([], ["n"]).collect()[0].n == 5
    assert view.query(["work"], []).count() == 2
    assert view.query([], []).count() == 5
    with pytest.raises(ValueError):
        view.query(None, ["n"])


def test_expectation_counts_dropped_rows(people):
    kept, obs = expect_or_drop(people, "adult", "age >= 18")
    assert kept.count() == 3
    assert obs.get["adult"] == 2


def test_null_counts_and_required_columns(people):
    counts = {r.column_name: r.null_count for r in null_counts(people, ["age", "capital.gain"]).collect()}
    assert counts == {"age": 1, "capital.gain": 1}
    with pytest.raises(QualityError):
        require_not_null(people, ["age"])


def test_primary_key_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c"), (None, "d")], "k int, j string")
    got = sorted((tuple(r) for r in primary_key_violations(df, ["k", "j"]).collect()), key=repr)
    assert got == sorted([(None, "d", 1), (1, "a", 2), (2, None, 2)], key=repr)


def test_foreign_key_violations(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "p long")
    parent = spark.createDataFrame([(1,), (1,), (3,)], "id long")
    got = sorted(tuple(r) for r in foreign_key_violations(child, "p", parent, "id", "fk").collect())
    assert got == [("fk", 2, 2), ("fk", 9, 1)]


def test_unique_by_key(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 1.5)], "k int, v string, w double")
    assert sorted((tuple(r) for r in unique_by_key(df, ["k"]).collect()), key=repr) == [(1, "a", None), (2, "b", 1.5)]
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(Exception, match="two different"):
        unique_by_key(bad, ["k"]).collect()


def test_unique_by_key_with_nan_and_strings(spark):
    nan = float("nan")
    same = spark.createDataFrame([(1, nan, "a"), (1, nan, "a"), (2, 1.0, None)], "k int, x double, s string")
    assert unique_by_key(same, ["k"]).count() == 2
    same_num = spark.createDataFrame([(1, nan), (1, nan)], "k int, x double")
    assert unique_by_key(same_num, ["k"]).count() == 1
    differ = spark.createDataFrame([(1, nan), (1, 1.0)], "k int, x double")
    with pytest.raises(Exception, match="two different"):
        unique_by_key(differ, ["k"]).count()


def aggregates_after_one_shuffle(found) -> bool:
    plan = found._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_distinct_rows_hold_no_whole_split(spark):
    assert aggregates_after_one_shuffle(distinct_rows(spark.range(9).selectExpr("id % 3 as k", "cast(id % 3 as string) as v")))


def test_unique_by_key_holds_no_whole_split(spark):
    df = spark.range(9).selectExpr("id % 3 as k", "id % 3 as n", "cast(id % 3 as string) as v")
    assert aggregates_after_one_shuffle(unique_by_key(df.drop("v"), ["k"]))
    assert aggregates_after_one_shuffle(unique_by_key(df, ["k"]))


def test_unique_by_key_holds_rows_and_not_counts_of_every_column(spark):
    found = unique_by_key(spark.range(9).selectExpr("id % 3 as k", "id % 3 as n", "id % 3 / 2 as x"), ["k"])
    assert "HashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [(0, 0, 0.0), (1, 1, 0.5), (2, 2, 1.0)]
