"""Brute-force comparisons: change-data-capture and exact sampling."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshore.operators.changes import apply_scd1, apply_scd2
from lakeshore.operators.sampling import exact_sample, hash_column, sample_size

SCHEMA = "k long, s long, v string, operation string"

events = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 12),
              st.sampled_from(["INSERT", "UPDATE", "DELETE", None, "delete"])),
    min_size=0, max_size=30)


def model(rows):
    """Type 1 and type 2 state, computed event by event in plain Python."""
    by_key = {}
    for k, s, v, op in rows:
        by_key.setdefault(k, {})[s] = (v, op)
    scd1, scd2 = [], []
    for k, seqs in by_key.items():
        order = sorted(seqs)
        last_v, last_op = seqs[order[-1]]
        if last_op != "DELETE":
            scd1.append((k, last_v))
        for i, s in enumerate(order):
            v, op = seqs[s]
            if op != "DELETE":
                scd2.append((k, v, s, order[i + 1] if i + 1 < len(order) else None))
    return sorted(scd1, key=repr), sorted(scd2, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events, st.randoms())
def test_change_feeds_match_a_plain_model(spark, feed, rnd):
    # One value per (key, sequence) so that the feed has no conflicts.
    rows = [(k, s, f"v{k}-{s}", op) for k, s, op in feed]
    consistent = {}
    for k, s, v, op in rows:
        consistent.setdefault((k, s), (k, s, v, op))
    rows = list(consistent.values())
    replayed = rows + [rnd.choice(rows) for _ in range(len(rows) // 2)] if rows else rows
    rnd.shuffle(replayed)
    df = spark.createDataFrame(replayed, SCHEMA)
    want1, want2 = model(rows)
    got1 = sorted((tuple(r) for r in apply_scd1(df, "k", "s", ["v"]).collect()), key=repr)
    got2 = sorted((tuple(r) for r in apply_scd2(df, "k", "s", ["v"]).collect()), key=repr)
    assert got1 == want1 and got2 == want2


def test_exact_sample_matches_a_full_sort(spark):
    df = spark.range(5_000).select((F.col("id") * 7919 % 100_003).alias("k"))
    hashed = sorted((int(r.h), r.k) for r in df.select("k", hash_column(["k"], 11).alias("h")).collect())
    k = sample_size(5_000, 0.13)
    want = sorted(key for _, key in hashed[:k])
    got = sorted(r.k for r in exact_sample(df, ["k"], 0.13, 11).collect())
    assert got == want


def test_batch_job_rerun_gives_the_same_gold(spark):
    import os
    from lakeshore.lake import Lake
    from lakeshore.plans import medallion
    lake = Lake.open(spark, "dev", isolated=True)
    folder = lake.path("landing", "sales")
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    # Made-up sales lines for two customers and two products.
    with open(os.path.join(folder.replace("file:", ""), "sales_2026-02_0000.csv"), "w") as fh:
        fh.write("order_id,customer_id,transaction_id,product_id,store_id,quantity,discount_amount,"
                 "total_amount,order_date\n1,10,100,7,101,2,0.0,5.25,2026-02-02\n"
                 "2,11,101,8,102,1,0.5,9.75,2026-02-03\n")
    first = sorted(tuple(r) for r in medallion.run_medallion_batch(lake, folder).collect())
    second = sorted(tuple(r) for r in medallion.run_medallion_batch(lake, folder).collect())
    assert first == second and len(first) == 4


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 4), min_size=1, max_size=5), st.integers(0, 10), st.integers(0, 6))
def test_snapshot_laws(spark, sizes, restore_pick, expire_days):
    from datetime import datetime, timedelta

    from lakeshore.lake import Lake
    from lakeshore.operators.history import SnapshotTable
    lake = Lake.open(spark, "prop", isolated=True)
    t = SnapshotTable(lake, "h")
    start = datetime(2026, 1, 1)
    rows = [(load, load * 100 + i, start + timedelta(days=load)) for load, n in enumerate(sizes) for i in range(n)]
    loads_with_rows = sorted({r[0] for r in rows})
    if not loads_with_rows:
        return
    t.append_loads(spark.createDataFrame(rows, "m int, v int, ts timestamp_ntz"), "m", loaded_at_col="ts")
    state = {}
    acc = []
    for sid, load in enumerate(loads_with_rows, start=1):
        acc = acc + sorted(r[1] for r in rows if r[0] == load)
        state[sid] = sorted(acc)
    for sid, want in state.items():
        assert sorted(r.v for r in t.read_version(sid).collect()) == want
    pick = 1 + restore_pick % len(state)
    new = t.restore(pick, loaded_at=start + timedelta(days=20))
    state[new] = state[pick]
    assert sorted(r.v for r in t.read_current().collect()) == state[pick]
    removed = t.expire(start + timedelta(days=20), retention_hours=24 * expire_days)
    latest = max(state)
    assert latest not in removed
    for sid, want in state.items():
        if sid not in removed:
            assert sorted(r.v for r in t.read_version(sid).collect()) == want
