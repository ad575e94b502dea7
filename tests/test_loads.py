"""Mart loads: keys, reruns, batch-by-batch loads, crash recovery, rebuilds and the daily run."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventmart.operators.keys import assign_dense_keys
from eventmart.plans import mart_jobs as J
from eventmart.plans.loads import StopAfter, load_marts
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.tables import read_table

T0 = datetime(2025, 7, 3, 3, 0, 0)
NO_KEYS = ["user_id", "action_type", "event_timestamp", "device", "location", "batch_id"]


def _wh(spark, scratch, tables, **kw):
    return Warehouse(spark, f"{scratch}/wh", base_dir=tables, **kw)


def _multiset(df, cols=NO_KEYS):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_load_keys_and_rerun(spark, scratch, tables):
    wh = _wh(spark, scratch, tables)
    users0 = {tuple(r) for r in read_table(spark, tables, "dim_users").collect()}
    max_user = max(r[0] for r in users0)
    max_fact = read_table(spark, tables, "fact_user_actions").agg(F.max("fact_key")).first()[0]
    result = load_marts(wh, T0)
    facts = result.facts.collect()
    keys = sorted(r["fact_key"] for r in facts)
    assert keys == list(range(max_fact + 1, max_fact + 1 + len(keys)))
    new_users = result.new_users.collect()
    assert sorted(r["user_key"] for r in new_users) == list(range(max_user + 1, max_user + 1 + len(new_users)))
    # Existing members keep their keys; each user_id resolves to one key.
    users1 = {tuple(r) for r in wh.table("dim_users").collect()}
    assert users0 <= users1
    per_user = {}
    for r in facts:
        per_user.setdefault(r["user_id"], set()).add(r["user_key"])
    assert all(len(v) == 1 for v in per_user.values())
    # Exactly the pending rows that fit the marts were loaded, duplicates kept.
    pending = J.filter_pending(spark, tables)
    loadable = pending.filter(
        (F.length(F.rtrim("user_id")) <= 50) & (F.length(F.rtrim("action_type")) <= 50)
        & (F.coalesce(F.length(F.rtrim("device")), F.lit(0)) <= 100)
        & (F.coalesce(F.length(F.rtrim("location")), F.lit(0)) <= 100)
    ).select(*[c if c != "event_timestamp" else F.col("timestamp").alias(c) for c in NO_KEYS])
    assert _multiset(result.facts) == _multiset(loadable)
    # A second load finds nothing pending.
    again = load_marts(wh, T0)
    assert again.facts.count() == 0 and again.batches == []
    assert wh.table("fact_user_actions").count() == read_table(spark, tables, "fact_user_actions").count() + len(facts)


def test_batches_in_turn_equal_one_load(spark, tables):
    one = J.load_marts(spark, tables)
    turns = J.load_batches_in_turn(spark, tables)
    assert _multiset(one) == _multiset(turns)
    rows = turns.collect()
    assert len({r["fact_key"] for r in rows}) == len(rows)
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], set()).add(r["user_key"])
    assert all(len(v) == 1 for v in per_user.values())


@pytest.mark.parametrize("stop_after", ["dim_users", "dim_actions", "fact_user_actions", "loaded_batches"])
def test_recovery_after_crash(spark, scratch, tables, stop_after):
    clean = _multiset(J.load_marts(spark, tables))
    wh = _wh(spark, scratch, tables)
    before = {n: _multiset(wh.table(n), wh.table(n).columns) for n in ("dim_users", "dim_actions", "fact_user_actions")}
    with pytest.raises(StopAfter):
        load_marts(wh, T0, stop_after=stop_after)
    for n, rows in before.items():
        assert _multiset(wh.table(n), wh.table(n).columns) == rows, f"{n} changed before the commit"
    rerun = load_marts(wh, T0)
    assert _multiset(rerun.facts) == clean
    assert wh.table("fact_user_actions").count() == sum(before["fact_user_actions"].values()) + sum(clean.values())


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"u{i % 37}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "user_id string, batch_id long").distinct()
    a = {tuple(r) for r in assign_dense_keys(df.repartition(7), ["batch_id", "user_id"], "k", 10, 3).collect()}
    b = {tuple(r) for r in assign_dense_keys(df.coalesce(1), ["batch_id", "user_id"], "k", 10, 11).collect()}
    assert a == b
    assert sorted(r[2] for r in a) == list(range(11, 11 + len(a)))


def test_rebuild_is_a_bijection(spark, tables):
    facts = J.rebuild_marts_full(spark, tables).collect()
    u = {}
    k = {}
    for r in facts:
        u.setdefault(r["user_id"], set()).add(r["user_key"])
        k.setdefault(r["user_key"], set()).add(r["user_id"])
    assert all(len(v) == 1 for v in u.values()) and all(len(v) == 1 for v in k.values())
    assert len({r["fact_key"] for r in facts}) == len(facts)
    assert min(r["fact_key"] for r in facts) == 1


def test_daily_load_rerun_adds_nothing(spark, scratch, tables):
    wh = _wh(spark, scratch, tables)
    files = read_table(spark, tables, "log_files")
    first = J.daily_load(wh, files, T0)
    assert first.facts.count() > 0
    staged_before = wh.stg_logs().count()
    second = J.daily_load(wh, files, T0)
    assert second.facts.count() <= 80
    assert wh.stg_logs().count() == staged_before


def test_append_marts_retry_adds_nothing(spark, tables):
    out = J.append_marts(spark, tables)
    base = read_table(spark, tables, "fact_user_actions")
    new = J.load_marts(spark, tables)
    assert out.count() == base.count() + new.count()
    assert out.select("fact_key").distinct().count() == out.count()


def test_append_staging_retry(spark, tables):
    from eventmart.plans import staging_jobs as S
    table = S.append_staging(spark, tables)
    base = read_table(spark, tables, "stg_logs")
    staged = S.stage_json_lines(spark, tables)
    assert table.filter(F.col("batch_id") == 31).count() == staged.count()
    assert table.filter(F.col("batch_id") != 31).count() == base.count()


def test_mark_processed(spark, scratch, tables):
    wh = _wh(spark, scratch, tables)
    first = load_marts(wh, T0).recorded_batches.collect()
    recorded = {r[0] for r in read_table(spark, tables, "loaded_batches").collect()}
    pending_batches = {r[0] for r in J.filter_pending(spark, tables).select("batch_id").distinct().collect()}
    assert {r["batch_id"] for r in first} == pending_batches - recorded
    assert len({r["loaded_at"] for r in first}) <= 1
    assert load_marts(wh, T0).recorded_batches.count() <= 80


def test_members_of_held_back_rows_are_still_added(spark, scratch):
    """A user whose only pending row has a device too long for the marts is added; the row is held back."""
    from eventmart import schemas as S
    t = datetime(2025, 6, 1, 10)
    stg = spark.createDataFrame([
        ("u_new", t, "click", "d" * 101, None, False, t, 5),
        ("u_ok", t, "click", "mobile", None, False, t, 5),
        ("u" * 51, t, "view", None, None, False, t, 5),
    ], S.STG_LOGS)
    root = f"{scratch}/tables"
    stg.write.parquet(f"{root}/stg_logs.parquet")
    for name in ("dim_users", "dim_actions", "fact_user_actions", "loaded_batches"):
        spark.createDataFrame([], S.TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    result = load_marts(Warehouse(spark, f"{scratch}/wh", base_dir=root), T0)
    assert sorted(r["user_id"] for r in result.new_users.collect()) == ["u_new", "u_ok"]
    assert sorted(r["action_type"] for r in result.new_actions.collect()) == ["click", "view"]
    assert [r["user_id"] for r in result.facts.collect()] == ["u_ok"]
    assert result.held_back.count() == 2


def test_few_new_members_are_keyed_in_one_task(spark):
    keyed = assign_dense_keys(spark.range(20), ["id"], "k", 5)
    assert keyed.rdd.getNumPartitions() == 1
    assert sorted(tuple(r) for r in keyed.collect()) == [(i, i + 6) for i in range(20)]


def test_a_load_takes_few_jobs(spark, scratch, tables):
    """Each job has fixed costs, which decide how long a small load takes."""
    sc = spark.sparkContext
    sc.setJobGroup("one load", "counts the jobs of a load")
    try:
        result = load_marts(Warehouse(spark, f"{scratch}/wh", base_dir=tables), T0)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result.report["new_facts"] > 0
    assert len(sc.statusTracker().getJobIdsForGroup("one load")) <= 80
