from pyspark.sql import functions as F

from lakeshore.operators import sampling
from lakeshore.operators.sampling import exact_sample, sample_size


def _keys(df):
    return sorted(r[0] for r in df.select("k").collect())


def test_exact_size_repeatable_and_distinct(spark):
    df = spark.range(10_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    a = exact_sample(df, ["k"], 0.08, 42)
    b = exact_sample(df, ["k"], 0.08, 42)
    assert _keys(a) == _keys(b) and len(_keys(a)) == 800 == len(set(_keys(a)))
    assert _keys(exact_sample(df, ["k"], 0.08, 7)) != _keys(a)
    assert sample_size(1234, 0.08) == 98 and sample_size(5000, 0.08) == 400


def test_refinement_passes_give_same_sample(spark, monkeypatch):
    df = spark.range(20_000).select(F.col("id").alias("k"))
    direct = _keys(exact_sample(df, ["k"], 0.3, 5))
    monkeypatch.setattr(sampling, "FINISH_ROWS", 10)
    refined = _keys(exact_sample(df, ["k"], 0.3, 5))
    assert refined == direct and len(refined) == 6000


def test_edges(spark):
    df = spark.range(10).select(F.col("id").alias("k"))
    assert exact_sample(df, ["k"], 0.0).count() == 0
    assert exact_sample(df, ["k"], 1.0).count() == 10
    assert exact_sample(df, ["k"], 0.05).count() == 0
