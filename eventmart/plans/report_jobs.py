"""Report jobs over a tables folder: activity, sessions, audits and estimates.

Every function takes ``(spark, tables_dir)`` and reads the stored tables.  Where a report can be
stated exactly in SQL, the statement is kept beside it as ``<NAME>_SQL`` (DuckDB dialect, over
views named like the tables); the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import activity as A
from eventmart.operators import audit as U
from eventmart.operators import models as M
from eventmart.operators import sessions as SE
from eventmart.operators.sketches import heavy_hitters
from eventmart.runtime import reliable_checkpoint, sized_broadcast
from eventmart.sources.tables import read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _valid(spark: SparkSession, d: str, with_actions: bool = False) -> DataFrame:
    return A.valid_facts(
        _t(spark, d, "fact_user_actions"), _t(spark, d, "dim_users"), _t(spark, d, "dim_actions") if with_actions else None
    )


_VALID_USERS_SQL = """
    SELECT f.*, u.user_id, CAST(f.event_timestamp AS DATE) AS event_date
    FROM fact_user_actions f JOIN dim_users u ON f.user_key = u.user_key
    WHERE f.event_timestamp IS NOT NULL
"""
_VALID_BOTH_SQL = """
    SELECT f.*, u.user_id, a.action_type, CAST(f.event_timestamp AS DATE) AS event_date
    FROM fact_user_actions f
    JOIN dim_users u ON f.user_key = u.user_key
    JOIN dim_actions a ON f.action_key = a.action_key
    WHERE f.event_timestamp IS NOT NULL
"""

# -- activity ----------------------------------------------------------------------------------------

DAILY_ACTIVE_USERS_SQL = f"""
WITH v AS ({_VALID_USERS_SQL})
SELECT event_date, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS events FROM v GROUP BY event_date
"""


def daily_active_users(spark: SparkSession, d: str) -> DataFrame:
    """Distinct active users and events per day."""
    return A.daily_active_users(_valid(spark, d))


def approx_daily_active_users(spark: SparkSession, d: str) -> DataFrame:
    """Events per day and a HyperLogLog estimate of distinct active users."""
    return A.approx_daily_active_users(_valid(spark, d))


DAILY_ACTION_COUNTS_SQL = f"""
WITH v AS ({_VALID_BOTH_SQL})
SELECT event_date, action_type, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM v GROUP BY event_date, action_type
"""


def daily_action_counts(spark: SparkSession, d: str) -> DataFrame:
    """Events and distinct users per day and action type."""
    return A.daily_action_counts(_valid(spark, d, True))


DEVICE_LOCATION_ROLLUP_SQL = """
SELECT CASE GROUPING(device, location) WHEN 0 THEN 'device_location' WHEN 1 THEN 'device' ELSE 'total' END AS level,
       device, location, COUNT(*) AS events, COUNT(DISTINCT user_key) AS users
FROM fact_user_actions WHERE event_timestamp IS NOT NULL
GROUP BY ROLLUP (device, location)
"""


def device_location_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Event counts per (device, location), per device and overall."""
    return A.device_location_rollup(_t(spark, d, "fact_user_actions"))


HOURLY_ACTION_COUNTS_SQL = """
WITH v AS (SELECT event_timestamp, action_type FROM fact_user_actions JOIN dim_actions USING (action_key)
           WHERE event_timestamp IS NOT NULL),
c AS (SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day, action_type, COUNT(*) AS events
      FROM v GROUP BY 1, 2)
SELECT hour_of_day, action_type, events, events / SUM(events) OVER (PARTITION BY hour_of_day) AS share FROM c
"""


def hourly_action_counts(spark: SparkSession, d: str) -> DataFrame:
    """Events per hour of day and action type, with the action's share of the hour; users may be unknown."""
    timed = _t(spark, d, "fact_user_actions").where("event_timestamp is not null")
    return A.hourly_action_counts(timed.join(_t(spark, d, "dim_actions").select("action_key", "action_type"), "action_key"))


USER_SUMMARY_SQL = f"""
WITH v AS ({_VALID_BOTH_SQL}),
base AS (SELECT user_id, COUNT(*) AS events, COUNT(DISTINCT event_date) AS active_days,
                MIN(event_timestamp) AS first_event, MAX(event_timestamp) AS last_event,
                COUNT(DISTINCT device) AS devices
         FROM v GROUP BY user_id),
pa AS (SELECT user_id, action_type, COUNT(*) AS n FROM v GROUP BY 1, 2),
top AS (SELECT user_id, action_type AS top_action FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, action_type) AS r FROM pa) WHERE r = 1)
SELECT b.user_id, events, active_days, first_event, last_event, top_action, devices
FROM base b JOIN top t ON b.user_id = t.user_id
"""


def user_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per user: events, active days, first and last event, favourite action and devices used."""
    return A.user_summary(_valid(spark, d, True))


NEW_VS_RETURNING_DAILY_SQL = f"""
WITH v AS ({_VALID_USERS_SQL}),
a AS (SELECT DISTINCT user_id, event_date FROM v),
f AS (SELECT user_id, MIN(event_date) AS first_date FROM a GROUP BY user_id)
SELECT event_date, COUNT(*) FILTER (WHERE event_date = first_date) AS new_users,
       COUNT(*) FILTER (WHERE event_date > first_date) AS returning_users
FROM a JOIN f USING (user_id) GROUP BY event_date
"""


def new_vs_returning_daily(spark: SparkSession, d: str) -> DataFrame:
    """Each day's active users split into first-time and returning users."""
    return A.new_vs_returning_daily(_valid(spark, d))


TOP_USERS_BY_ACTION_SQL = f"""
WITH v AS ({_VALID_BOTH_SQL}),
c AS (SELECT action_type, user_id, COUNT(*) AS events FROM v GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY action_type ORDER BY events DESC, user_id) AS rank FROM c)
SELECT action_type, CAST(rank AS INTEGER) AS rank, user_id, events FROM r WHERE rank <= 10
"""


def top_users_by_action(spark: SparkSession, d: str) -> DataFrame:
    """The ten most active users of each action type."""
    return A.top_users_by_action(_valid(spark, d, True))


ACTION_SPELLING_VARIANTS_SQL = """
WITH n AS (SELECT action_key, action_type, lower(trim(action_type)) AS normalized FROM dim_actions
           WHERE action_type IS NOT NULL),
g AS (SELECT normalized, list_sort(list(DISTINCT action_type)) AS variants, COUNT(DISTINCT action_type) AS n_variants
      FROM n GROUP BY normalized HAVING COUNT(DISTINCT action_type) >= 2),
e AS (SELECT n.normalized, COUNT(f.action_key) AS events
      FROM (SELECT DISTINCT action_key, normalized FROM n) n LEFT JOIN fact_user_actions f ON f.action_key = n.action_key
      GROUP BY n.normalized)
SELECT g.normalized, variants, n_variants, events FROM g JOIN e USING (normalized)
"""


def action_spelling_variants(spark: SparkSession, d: str) -> DataFrame:
    """Action types differing only in case or surrounding spaces, with their events."""
    return A.action_spelling_variants(_t(spark, d, "dim_actions"), _t(spark, d, "fact_user_actions"))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH v AS ({_VALID_USERS_SQL}),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM v),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS active_users,
       ANY_VALUE(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2
"""


def weekly_retention_cohorts(spark: SparkSession, d: str) -> DataFrame:
    """Users grouped by the week of their first event, counted per following week."""
    return A.weekly_retention_cohorts(_valid(spark, d))


VIEW_CLICK_PURCHASE_FUNNEL_SQL = f"""
WITH v AS ({_VALID_BOTH_SQL}),
fv AS (SELECT user_id, event_date, MIN(event_timestamp) AS fv FROM v WHERE action_type = 'view' GROUP BY 1, 2),
fc AS (SELECT v.user_id, v.event_date, MIN(v.event_timestamp) AS fc FROM v JOIN fv USING (user_id, event_date)
       WHERE v.action_type = 'click' AND v.event_timestamp >= fv.fv GROUP BY 1, 2),
b AS (SELECT DISTINCT v.user_id, v.event_date FROM v JOIN fc USING (user_id, event_date)
      WHERE v.action_type = 'purchase' AND v.event_timestamp >= fc.fc)
SELECT fv.event_date, COUNT(*) AS viewers, COUNT(fc.fc) AS clickers, COUNT(b.user_id) AS buyers
FROM fv LEFT JOIN fc USING (user_id, event_date) LEFT JOIN b USING (user_id, event_date)
GROUP BY fv.event_date
"""


def view_click_purchase_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Per date: viewers, then clickers after their first view, then buyers after that click."""
    events = _valid(spark, d, True).filter(F.col("action_type").isin("view", "click", "purchase"))
    # The funnel steps read these events three times: materialize the narrow set once.
    events = reliable_checkpoint(events.select("user_id", "event_date", "action_type", "event_timestamp"))
    return A.view_click_purchase_funnel(events)


# -- order per user ----------------------------------------------------------------------------------

INTER_EVENT_GAPS_SQL = f"""
WITH v AS ({_VALID_USERS_SQL}),
g AS (SELECT user_id, (epoch_us(event_timestamp) - epoch_us(LAG(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp))) / 1e6 AS gap FROM v)
SELECT user_id, COUNT(gap) AS n_gaps, COUNT(*) FILTER (WHERE gap = 0) AS zero_gaps,
       AVG(gap) AS avg_gap_seconds, MAX(gap) AS max_gap_seconds
FROM g GROUP BY user_id HAVING COUNT(gap) >= 1
"""


def inter_event_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Per user with two or more events: the gaps between consecutive events."""
    events = reliable_checkpoint(_valid(spark, d).select("user_id", "event_timestamp"))
    v = SE.with_previous_time(events, "user_id", "event_timestamp")
    gaps = v.filter(F.col("prev_ts").isNotNull()).withColumn(
        "gap", SE.seconds_between(F.col("prev_ts"), F.col("event_timestamp"))
    )
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.count_if(F.col("gap") == 0).alias("zero_gaps"),
        F.avg("gap").alias("avg_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
    )


SESSIONIZE_EVENTS_SQL = f"""
WITH v AS ({_VALID_USERS_SQL}),
p AS (SELECT fact_key, user_id, event_timestamp,
             LAG(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev FROM v),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st FROM p),
n AS (SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY event_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no,
             MAX(CASE WHEN st = 1 THEN event_timestamp END) OVER (PARTITION BY user_id ORDER BY event_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
      FROM s)
SELECT fact_key, user_id, CAST(session_no AS INTEGER) AS session_no, session_start FROM n
"""


def _sessionized(spark: SparkSession, d: str) -> DataFrame:
    # The ordering passes read the events more than once: materialize the narrow set once.
    v = reliable_checkpoint(_valid(spark, d).select("fact_key", "user_id", "action_key", "event_timestamp"))
    return SE.sessionize(v, "user_id", "event_timestamp")


def sessionize_events(spark: SparkSession, d: str) -> DataFrame:
    """Each valid fact with its session number and session start (30 minutes of inactivity)."""
    return _sessionized(spark, d).select("fact_key", "user_id", "session_no", "session_start")


SESSION_SUMMARY_SQL = f"""
WITH s AS ({SESSIONIZE_EVENTS_SQL}),
j AS (SELECT s.*, f.event_timestamp, a.action_type FROM s JOIN fact_user_actions f USING (fact_key)
      LEFT JOIN dim_actions a ON f.action_key = a.action_key)
SELECT user_id, session_no, MIN(event_timestamp) AS session_start, MAX(event_timestamp) AS session_end,
       COUNT(*) AS events, (epoch_us(MAX(event_timestamp)) - epoch_us(MIN(event_timestamp))) / 1e6 AS duration_seconds,
       COUNT(DISTINCT action_type) AS distinct_actions
FROM j GROUP BY user_id, session_no
"""


def session_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per user session: start, end, duration, events and distinct actions."""
    s = _sessionized(spark, d)
    actions = A._members(_t(spark, d, "dim_actions"), "action_key", "action_type")
    s = s.join(sized_broadcast(actions), "action_key", "left")
    summary = s.groupBy("user_id", "session_no").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("action_type").alias("distinct_actions"),
    )
    return summary.select(
        "user_id", "session_no", "session_start", "session_end", "events",
        SE.seconds_between(F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
        "distinct_actions",
    )


# -- estimates ---------------------------------------------------------------------------------------


def approx_heavy_users(spark: SparkSession, d: str) -> DataFrame:
    """Users holding at least 1% of valid facts, from one bounded-memory pass."""
    hits = heavy_hitters(_valid(spark, d).select("user_id"), "user_id", share=0.01)
    return hits.select(F.col("item").alias("user_id"), F.col("est").alias("est_events"))


def approx_event_lag_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Per staging batch: median, 90th and 99th percentile of staging delay."""
    return U.approx_event_lag_quantiles(_t(spark, d, "stg_logs"))


def sample_staging_rows(spark: SparkSession, d: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible 1% Bernoulli sample of staging rows."""
    return U.sample_rows(_t(spark, d, "stg_logs"), fraction, seed)


ACTION_TRANSITIONS_SQL = f"""
WITH v AS ({_VALID_BOTH_SQL}),
steps AS (SELECT DISTINCT user_id, event_timestamp AS t, action_type AS a FROM v),
pairs AS (SELECT user_id, a AS from_action, LEAD(a) OVER w AS to_action, epoch_us(LEAD(t) OVER w) - epoch_us(t) AS us
          FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY t, a)),
counts AS (SELECT from_action, to_action, COUNT(*) AS transitions, COUNT(DISTINCT user_id) AS users, AVG(us) / 1e6 AS avg_seconds
           FROM pairs WHERE us <= 1800000000 GROUP BY from_action, to_action)
SELECT from_action, to_action, transitions, users,
       transitions / SUM(transitions) OVER (PARTITION BY from_action) AS share, avg_seconds FROM counts
"""


def action_transitions(spark: SparkSession, d: str) -> DataFrame:
    """Which action users take next within a session, how often and how soon."""
    return A.action_transitions(_valid(spark, d, with_actions=True))


# -- audits ------------------------------------------------------------------------------------------

BATCH_AUDIT_SQL = """
WITH s AS (SELECT batch_id, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE is_processed = false) AS n_pending,
                  COUNT(*) FILTER (WHERE is_processed IS NULL) AS n_unflagged, COUNT(DISTINCT user_id) AS n_users,
                  MIN(timestamp) AS min_event, MAX(timestamp) AS max_event,
                  MIN(load_ts) AS min_load_ts, MAX(load_ts) AS max_load_ts
           FROM stg_logs GROUP BY batch_id),
r AS (SELECT batch_id, COUNT(*) AS times_recorded FROM loaded_batches GROUP BY batch_id)
SELECT s.*, COALESCE(r.times_recorded, 0) AS times_recorded FROM s LEFT JOIN r USING (batch_id)
"""


def batch_audit(spark: SparkSession, d: str) -> DataFrame:
    """Per staging batch: size, pending and unflagged rows, users, time range, load record."""
    return U.batch_audit(_t(spark, d, "stg_logs"), _t(spark, d, "loaded_batches"))


STAGING_BACKLOG_AGE_SQL = """
SELECT batch_id, COUNT(*) AS n_pending, MIN(load_ts) AS staged_since,
       (epoch_us(TIMESTAMP '2025-07-03 02:00:00') - epoch_us(MIN(load_ts))) / 1e6 AS wait_seconds,
       batch_id IN (SELECT batch_id FROM loaded_batches) AS recorded
FROM stg_logs WHERE is_processed = false GROUP BY batch_id
"""


def staging_backlog_age(spark: SparkSession, d: str, as_of: datetime = datetime(2025, 7, 3, 2)) -> DataFrame:
    """How long each pending staging batch has waited, and whether its load was recorded."""
    return U.backlog_age(_t(spark, d, "stg_logs"), _t(spark, d, "loaded_batches"), as_of)


RECONCILE_STAGING_FACTS_SQL = """
WITH s AS (SELECT batch_id, COUNT(*) FILTER (WHERE is_processed) AS staged_processed,
                  COUNT(*) FILTER (WHERE is_processed = false) AS staged_pending,
                  COUNT(*) FILTER (WHERE is_processed IS NULL) AS staged_unflagged FROM stg_logs GROUP BY batch_id),
f AS (SELECT batch_id, COUNT(*) AS fact_rows FROM fact_user_actions GROUP BY batch_id)
SELECT COALESCE(s.batch_id, f.batch_id) AS batch_id, COALESCE(staged_processed, 0) AS staged_processed,
       COALESCE(staged_pending, 0) AS staged_pending, COALESCE(staged_unflagged, 0) AS staged_unflagged,
       COALESCE(fact_rows, 0) AS fact_rows, COALESCE(fact_rows, 0) - COALESCE(staged_processed, 0) AS difference
FROM s FULL OUTER JOIN f ON s.batch_id = f.batch_id
"""


def reconcile_staging_facts(spark: SparkSession, d: str) -> DataFrame:
    """Per batch: processed, pending and unflagged staging rows against loaded facts."""
    return U.reconcile_staging_facts(_t(spark, d, "stg_logs"), _t(spark, d, "fact_user_actions"))


LATE_EVENT_PROFILE_SQL = """
WITH l AS (SELECT batch_id, (epoch_us(load_ts) - epoch_us(timestamp)) / 1e6 AS lag FROM stg_logs)
SELECT batch_id, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag > 86400) AS n_late,
       COUNT(*) FILTER (WHERE lag < 0) AS n_future, MAX(lag) AS max_lag_seconds, AVG(lag) AS avg_lag_seconds
FROM l GROUP BY batch_id
"""


def late_event_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per batch: how late events were staged relative to their event time."""
    return U.late_event_profile(_t(spark, d, "stg_logs"))


BATCH_VOLUME_ANOMALIES_SQL = """
WITH s AS (SELECT batch_id, COUNT(*) AS n_rows FROM stg_logs GROUP BY batch_id),
m AS (SELECT AVG(n_rows) AS mean, STDDEV_POP(n_rows) AS sd FROM s)
SELECT batch_id, n_rows, CASE WHEN sd > 0 THEN (n_rows - mean) / sd ELSE 0 END AS z,
       CASE WHEN sd > 0 THEN abs((n_rows - mean) / sd) > 3 ELSE false END AS anomalous
FROM s, m
"""


def batch_volume_anomalies(spark: SparkSession, d: str) -> DataFrame:
    """Staging batches whose size is more than three standard deviations from the mean."""
    return U.batch_volume_anomalies(_t(spark, d, "stg_logs"))


DUPLICATE_FACT_GROUPS_SQL = """
SELECT user_key, action_key, event_timestamp, device, location, batch_id, COUNT(*) AS n_rows,
       list_sort(list(fact_key)) AS fact_keys
FROM fact_user_actions GROUP BY ALL HAVING COUNT(*) > 1
"""


def duplicate_fact_groups(spark: SparkSession, d: str) -> DataFrame:
    """Facts repeating an identical event, with all their keys."""
    return U.duplicate_fact_groups(_t(spark, d, "fact_user_actions"))


# -- models ------------------------------------------------------------------------------------------


def user_segments_kmeans(spark: SparkSession, d: str) -> DataFrame:
    """Users with at least five valid facts in five segments by the mix of actions they perform."""
    actions = M.action_types(_t(spark, d, "dim_actions"))
    mix = M.action_mix(_valid(spark, d, True), actions)
    return M.kmeans_segments(mix, k=5)


def purchase_propensity_model(spark: SparkSession, d: str) -> DataFrame:
    """Train on every weekly cutoff but the last, score each user at the last one.

    Output per user active in the four weeks before the last cutoff: ``score`` (probability of a
    purchase in the following week), ``label`` (whether one happened, for held-out evaluation),
    and the cutoff.
    """
    valid = _valid(spark, d, True)
    actions = M.action_types(_t(spark, d, "dim_actions"))
    span = valid.agg(F.min("event_date"), F.max("event_date")).first()
    cutoffs = M.weekly_cutoffs(span[0], span[1])
    if len(cutoffs) < 2:
        raise ValueError("the facts span fewer than two weekly cutoffs, too few to train on")
    rows = M.weekly_features(valid, actions, cutoffs)
    train = rows.filter(F.col("cutoff") < F.lit(cutoffs[-1]))
    model = M.train_propensity(train, actions)
    return M.score(model, rows.filter(F.col("cutoff") == F.lit(cutoffs[-1])))
