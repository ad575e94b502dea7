"""Activity reports over the star schema: daily and hourly counts, users, funnels and cohorts.

"Valid facts" are fact rows with an event time and a user key that matches a user member (and, for
reports by action, an action key that matches an action member).  A user is its ``user_id``: two
keys carrying the same ``user_id`` are one user.  Dates and hours are those of the stored zone-less
time, with no time-zone shift.

Distinct counts are grouped aggregates, which Spark plans with partial (map-side) aggregation, so a
busy user adds one row per partition to the shuffle, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.sessions import SESSION_GAP_SECONDS, hour_bucket
from eventmart.runtime import sized_broadcast


def _members(dim: DataFrame, key: str, business: str) -> DataFrame:
    return dim.select(key, business).filter(F.col(key).isNotNull()).dropDuplicates([key])


def valid_facts(
    facts: DataFrame, dim_users: DataFrame, dim_actions: DataFrame | None = None
) -> DataFrame:
    """Facts with a time and a known user (and a known action when ``dim_actions`` is given),
    carrying ``user_id`` (and ``action_type``) and ``event_date``."""
    rows = facts.filter(F.col("event_timestamp").isNotNull() & F.col("user_key").isNotNull())
    # The user dimension grows with the data: no broadcast hint, the optimizer and adaptive
    # execution choose (and split a very busy user's key).
    rows = rows.join(_members(dim_users, "user_key", "user_id"), "user_key")
    if dim_actions is not None:
        actions = _members(dim_actions, "action_key", "action_type")
        rows = rows.filter(F.col("action_key").isNotNull()).join(sized_broadcast(actions), "action_key")
    return rows.withColumn("event_date", F.to_date("event_timestamp"))


def daily_active_users(valid: DataFrame) -> DataFrame:
    return valid.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events")
    )


def approx_daily_active_users(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day.  At ``rsd`` 0.01 the standard error is
    1%, so the 5% bound holds at five standard errors; sketches merge across partitions."""
    return valid.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("approx_active_users"),
    )


def daily_action_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("event_date", "action_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def device_location_rollup(facts: DataFrame) -> DataFrame:
    """Counts per (device, location), per device and overall, from one ``ROLLUP``."""
    rows = facts.filter(F.col("event_timestamp").isNotNull())
    agg = rows.rollup("device", "location").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_key").alias("users"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "device_location").when(F.col("_g") == 1, "device").otherwise("total")
    return agg.select(level.alias("level"), "device", "location", "events", "users")


def hourly_action_counts(valid: DataFrame) -> DataFrame:
    per = valid.groupBy(F.hour("event_timestamp").alias("hour_of_day"), "action_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    # One row per (hour, action): a small table, so the per-hour window is cheap.
    hour_total = F.sum("events").over(Window.partitionBy("hour_of_day"))
    return per.select("hour_of_day", "action_type", "events", (F.col("events") / hour_total).alias("share"))


def user_summary(valid: DataFrame) -> DataFrame:
    """Per user, in one aggregation: the favourite action is the statistical mode (ties to the
    smallest action type), which keeps one counter per action type per group."""
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.mode("action_type", deterministic=True).alias("top_action"),
        F.count_distinct("device").alias("devices"),
    )


def new_vs_returning_daily(valid: DataFrame) -> DataFrame:
    active = valid.select("user_id", "event_date").distinct()
    first = active.groupBy("user_id").agg(F.min("event_date").alias("_first"))
    flagged = active.join(first, "user_id")
    return flagged.groupBy("event_date").agg(
        F.count_if(F.col("event_date") == F.col("_first")).alias("new_users"),
        F.count_if(F.col("event_date") > F.col("_first")).alias("returning_users"),
    )


def top_users_by_action(valid: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` busiest users per action type, ranked by events then user_id.

    Ranking all users of an action in one window would put every user of that action in one task.
    Users are first ranked within ``salt_buckets`` hash buckets per action; the global top ``k`` is
    among the per-bucket top ``k`` (the order is total), so the final window sees at most
    ``k * salt_buckets`` rows per action.
    """
    counts = valid.groupBy("action_type", "user_id").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("user_id").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("user_id"), F.lit(salt_buckets)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("action_type", "_salt").orderBy(*order)))
    candidates = local.filter(F.col("_r") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("action_type").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("action_type", F.col("rank").cast("int"), "user_id", "events")


def action_spelling_variants(dim_actions: DataFrame, facts: DataFrame) -> DataFrame:
    """Action types equal after trimming spaces and lower-casing, with the events of all spellings."""
    norm = dim_actions.filter(F.col("action_type").isNotNull()).select(
        "action_key", "action_type", F.lower(F.trim("action_type")).alias("normalized")
    )
    groups = norm.groupBy("normalized").agg(
        F.array_sort(F.collect_set("action_type")).alias("variants"),
        F.count_distinct("action_type").alias("n_variants"),
    ).filter(F.col("n_variants") >= 2)
    keys = norm.join(groups.select("normalized"), "normalized").select("action_key", "normalized").distinct()
    events = facts.filter(F.col("action_key").isNotNull()).groupBy("action_key").agg(F.count(F.lit(1)).alias("_n"))
    per_norm = keys.join(events, "action_key", "left").groupBy("normalized").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("events")
    )
    return groups.join(per_norm, "normalized").select("normalized", "variants", "n_variants", "events")


def week_start(date_col) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(date_col, F.pmod(F.dayofweek(date_col) + 5, F.lit(7)).cast("int"))


def weekly_retention_cohorts(valid: DataFrame) -> DataFrame:
    weeks = valid.select("user_id", week_start(F.col("event_date")).alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = weeks.join(cohort, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counts = activity.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def view_click_purchase_funnel(valid: DataFrame) -> DataFrame:
    """Per date: viewers, viewers who clicked at or after their first view, and clickers who
    purchased at or after that click."""
    ev = valid.filter(F.col("action_type").isin("view", "click", "purchase")).select(
        "user_id", "event_date", "action_type", "event_timestamp"
    )
    views = ev.filter(F.col("action_type") == "view").groupBy("user_id", "event_date").agg(
        F.min("event_timestamp").alias("_fv")
    )
    clicks = (
        ev.filter(F.col("action_type") == "click")
        .join(views, ["user_id", "event_date"])
        .filter(F.col("event_timestamp") >= F.col("_fv"))
        .groupBy("user_id", "event_date")
        .agg(F.min("event_timestamp").alias("_fc"))
    )
    buys = (
        ev.filter(F.col("action_type") == "purchase")
        .join(clicks, ["user_id", "event_date"])
        .filter(F.col("event_timestamp") >= F.col("_fc"))
        .select("user_id", "event_date")
        .distinct()
    )
    per = views.select("user_id", "event_date", F.lit(1).alias("v")).join(
        clicks.select("user_id", "event_date", F.lit(1).alias("c")), ["user_id", "event_date"], "left"
    ).join(buys.select("user_id", "event_date", F.lit(1).alias("b")), ["user_id", "event_date"], "left")
    return per.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("c").alias("clickers"),
        F.count("b").alias("buyers"),
    )


def action_transitions(valid: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Which action a user takes after which within a session: how often, by how many users and how soon.

    Repeated facts are one step.  A user's steps are ordered by time and action within each hour, and only the last step of an
    hour is carried over to the next one, so a busy user's events are spread over many tasks.
    """
    steps = valid.select("user_id", F.struct("event_timestamp", "action_type").alias("step")).distinct()
    steps = steps.withColumn("bucket", hour_bucket(F.col("step.event_timestamp")))
    before = F.lag("step").over(Window.partitionBy("user_id", "bucket").orderBy("step"))
    hours = steps.groupBy("user_id", "bucket").agg(F.max("step").alias("last"))
    hours = hours.select("user_id", "bucket", F.lag("last").over(Window.partitionBy("user_id").orderBy("bucket")).alias("carried"))
    same_hour = F.col("h.user_id").eqNullSafe(F.col("s.user_id")) & (F.col("h.bucket") == F.col("s.bucket"))
    pairs = steps.withColumn("before", before).alias("s").join(hours.alias("h"), same_hour)
    pairs = pairs.select("s.user_id", "step", F.coalesce("before", "carried").alias("before"))
    pairs = pairs.withColumn("micros", F.timestamp_diff("MICROSECOND", F.col("before.event_timestamp"), F.col("step.event_timestamp")))
    pairs = pairs.where(F.col("micros") <= gap_seconds * 1_000_000)
    found = pairs.groupBy(F.col("before.action_type").alias("from_action"), F.col("step.action_type").alias("to_action")).agg(
        F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users"), (F.avg("micros") / 1_000_000).alias("avg_seconds")
    )
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_action"))
    return found.select("from_action", "to_action", "transitions", "users", share.alias("share"), "avg_seconds")
