"""Quality checks on planted faults, error bounds of the estimates, sampling, and plan properties."""

import math
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from eventmart import schemas as S
from eventmart.operators import quality as Q
from eventmart.plans import report_jobs as R
from eventmart.sources.tables import read_table

T = datetime(2025, 6, 1, 10, 0, 0)


def _facts(spark, rows):
    return spark.createDataFrame(rows, S.FACT_USER_ACTIONS)


def test_checks_find_planted_faults(spark):
    # Made-up members and facts, each fault planted once.
    users = spark.createDataFrame([(1, "u1", 1), (2, "u2", 1), (3, "u1", 2), (None, "u9", 2)], S.DIM_USERS)
    actions = spark.createDataFrame([(1, "click", 1), (1, "view", 1)], S.DIM_ACTIONS)
    facts = _facts(spark, [
        (10, 1, 1, T, "d", "l", 1), (11, 7, 1, T, None, None, 1), (11, 2, 5, None, None, None, 1),
        (12, None, None, T, None, None, 2),
    ])
    unique = {(r[0], r[1], r[2]): r[3] for r in Q.check_unique(
        {"dim_users": users, "dim_actions": actions, "fact_user_actions": facts}).collect()}
    assert unique == {("dim_users", "user_id", "u1"): 2, ("dim_actions", "action_key", "1"): 2,
                      ("fact_user_actions", "fact_key", "11"): 2}
    fk = {tuple(r) for r in Q.check_foreign_keys(facts, users, actions).collect()}
    assert fk == {(11, "user_key", 7), (11, "action_key", 5)}
    nulls = {(r[0], r[1]): r[2] for r in Q.check_not_null({"dim_users": users, "fact_user_actions": facts}).collect()}
    assert nulls[("dim_users", "user_key")] == 1 and nulls[("fact_user_actions", "user_key")] == 1
    assert nulls[("fact_user_actions", "event_timestamp")] == 1 and nulls[("fact_user_actions", "action_key")] == 1
    dq = Q.dq_null_fact_keys(facts).first()
    assert (dq["null_fact_rows"], dq["status"]) == (2, "warn")
    clean = Q.dq_null_fact_keys(facts.filter("user_key is not null and event_timestamp is not null")).first()
    assert (clean["null_fact_rows"], clean["status"]) == (0, "pass")


def test_check_lengths(spark):
    rows = [("u" * 51, T, "a", None, None, False, T, 1), ("u" * 50 + "  ", T, "a", "d" * 101, None, False, T, 1),
            ("u" * 51, T, "a", None, "l" * 100, None, T, 2)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in Q.check_lengths(spark.createDataFrame(rows, S.STG_LOGS)).collect()}
    assert got == {("user_id", "u" * 51): (51, 2), ("device", "d" * 101): (101, 1)}


def _valid_users(spark, d):
    return R._valid(spark, d).select("user_id", "event_date")


def test_approx_daily_active_users_within_bound(spark, data_dir):
    d = str(data_dir / "sf0.01")
    exact = {r[0]: r[1] for r in _valid_users(spark, d).groupBy("event_date").agg(F.count_distinct("user_id")).collect()}
    for r in R.approx_daily_active_users(spark, d).collect():
        assert r["approx_active_users"] > 0
        assert abs(r["approx_active_users"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]


def test_approx_heavy_users_bounds(spark, data_dir):
    d = str(data_dir / "sf0.01")
    counts = Counter(r[0] for r in _valid_users(spark, d).collect())
    n = sum(counts.values())
    got = {r["user_id"]: r["est_events"] for r in R.approx_heavy_users(spark, d).collect()}
    for user, f in counts.items():
        if f >= 0.01 * n:
            assert user in got
        if f < 0.009 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * n


def test_approx_lag_quantiles_rank_bound(spark, data_dir):
    d = str(data_dir / "sf0.01")
    stg = read_table(spark, d, "stg_logs").select(
        "batch_id", (F.timestamp_diff("MICROSECOND", "timestamp", "load_ts") / 1e6).alias("lag")
    ).collect()
    lags = {}
    for r in stg:
        lags.setdefault(r[0], []).append(r[1])
    for r in R.approx_event_lag_quantiles(spark, d).collect():
        values = sorted(lags[r["batch_id"]])
        n = len(values)
        assert r["n_rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks, (q, v)
            assert any((q - 0.01) * n <= rk <= (q + 0.01) * n + 1 for rk in ranks)


def test_sample_law(spark, data_dir):
    d = str(data_dir / "sf0.1")
    full = read_table(spark, d, "stg_logs")
    a = R.sample_staging_rows(spark, d)
    b = R.sample_staging_rows(spark, d)
    ra, rb = Counter(tuple(r) for r in a.collect()), Counter(tuple(r) for r in b.collect())
    assert ra == rb
    n = full.count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(sum(ra.values()) - 0.01 * n) <= 4.5 * sd
    whole = Counter(tuple(r) for r in full.collect())
    assert all(whole[k] >= v for k, v in ra.items())


def test_segments_are_a_fixed_point(spark, data_dir):
    d = str(data_dir / "sf0.01")
    from eventmart.operators import models as M
    actions = M.action_types(read_table(spark, d, "dim_actions"))
    mix = {r["user_id"]: [r[f"f{i}"] for i in range(len(actions))] for r in M.action_mix(R._valid(spark, d, True), actions).collect()}
    seg = {r[0]: r[1] for r in R.user_segments_kmeans(spark, d).collect()}
    assert set(seg) == set(mix) and set(seg.values()) == set(range(5))
    centres = {}
    for s in range(5):
        members = [mix[u] for u, g in seg.items() if g == s]
        centres[s] = [sum(col) / len(members) for col in zip(*members)]
    for u, g in seg.items():
        dist = {s: sum((a - b) ** 2 for a, b in zip(mix[u], c)) for s, c in centres.items()}
        assert dist[g] <= min(dist.values()) + 1e-9


def test_report_plans_stay_in_the_jvm(spark, tables):
    for name in ["daily_active_users", "user_summary", "top_users_by_action", "inter_event_gaps", "session_summary"]:
        plan = getattr(R, name)(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "SinglePartition" not in plan, name


def test_filters_reach_the_scan(spark, tables):
    from eventmart.plans import mart_jobs
    plan = mart_jobs.filter_pending(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "EqualNullSafe(is_processed,false)" in plan
    plan = R.late_event_profile(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp_ntz,load_ts:timestamp_ntz,batch_id:bigint>" in plan


def test_results_do_not_depend_on_partitioning(spark, tables):
    from eventmart.plans import mart_jobs
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = Counter(tuple(r) for r in mart_jobs.load_marts(spark, tables).collect())
        s1 = Counter(tuple(r) for r in R.sessionize_events(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == Counter(tuple(r) for r in mart_jobs.load_marts(spark, tables).collect())
    assert s1 == Counter(tuple(r) for r in R.sessionize_events(spark, tables).collect())


def test_propensity_scores_and_labels(spark, data_dir):
    from datetime import timedelta

    d = str(data_dir / "sf0.01")
    out = R.purchase_propensity_model(spark, d).collect()
    assert out and len({r["user_id"] for r in out}) == len(out)
    assert all(0.0 <= r["score"] <= 1.0 for r in out)
    cutoff = out[0]["cutoff"]
    valid = R._valid(spark, d, True).select("user_id", "action_type", "event_date").collect()
    history = {r["user_id"] for r in valid if cutoff - timedelta(days=28) <= r["event_date"] < cutoff}
    bought = {r["user_id"] for r in valid if r["action_type"] == "purchase" and cutoff <= r["event_date"] < cutoff + timedelta(days=7)}
    assert {r["user_id"] for r in out} == history
    assert {r["user_id"] for r in out if r["label"] == 1.0} == bought & history


def test_each_line_is_parsed_once(spark, tables):
    from eventmart.plans import staging_jobs

    plan = staging_jobs.tag_rejects(spark, tables)._jdf.queryExecution().executedPlan().toString()
    # The physical plan shows the parse by the method it runs.
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sample_does_not_depend_on_splits(spark, data_dir):
    d = str(data_dir / "sf0.01")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    drawn = []
    for split in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        drawn.append(sorted(map(str, R.sample_staging_rows(spark, d).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert drawn[0] == drawn[1]


def test_missing_members_are_noticed(spark):
    facts = spark.createDataFrame([(1, 7), (2, None)], "user_key long, action_key long")
    members = lambda name, *keys: spark.createDataFrame([(k,) for k in keys], f"{name} long")
    assert Q.all_keys_known(facts, members("user_key", 1, 2), members("action_key", 7))
    assert not Q.all_keys_known(facts, members("user_key", 1, 7), members("action_key", 7))
    assert not Q.all_keys_known(facts, members("user_key", 1, 2, 7), members("action_key", 1))
