"""Per-user event order without putting a busy user in one task.

A window ``partitionBy(user).orderBy(ts)`` sends all of one user's events to one task; a user with a
third of all events would then hold a third of the data in a single task.  Instead events are split
by (user, hour bucket): ordering work runs per bucket, and what crosses bucket borders (the last time
of the previous bucket, session counts before a bucket) comes from a per-(user, bucket) summary,
which has at most one row per active hour of a user.

All times are ``timestamp_ntz``; bucket and gap arithmetic never goes through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800


def hour_bucket(ts: Column) -> Column:
    """Hours since 1970-01-01 of a zone-less timestamp."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond fraction."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1_000_000


def with_previous_time(events: DataFrame, user: str, ts: str, out: str = "prev_ts") -> DataFrame:
    """Add the user's previous event time (NULL for its first event); ties are 0 apart."""
    df = events.withColumn("_bucket", hour_bucket(F.col(ts)))
    in_bucket = Window.partitionBy(user, "_bucket").orderBy(ts)
    df = df.withColumn("_prev_in", F.lag(ts).over(in_bucket))
    buckets = df.groupBy(user, "_bucket").agg(F.max(ts).alias("_bmax"))
    by_bucket = Window.partitionBy(user).orderBy("_bucket")
    buckets = buckets.select(user, "_bucket", F.lag("_bmax").over(by_bucket).alias("_prev_bucket_max"))
    df = df.join(buckets, [user, "_bucket"])
    return df.withColumn(out, F.coalesce("_prev_in", "_prev_bucket_max")).drop("_prev_in", "_prev_bucket_max")


def sessionize(events: DataFrame, user: str, ts: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``session_no`` (1, 2, ... per user in time order) and ``session_start``.

    A session starts at a user's first event or at an event more than ``gap_seconds`` after the
    previous one; events with equal times share a session.
    """
    df = with_previous_time(events, user, ts)
    start = F.col("prev_ts").isNull() | (seconds_between(F.col("prev_ts"), F.col(ts)) > gap_seconds)
    df = df.withColumn("_start", start.cast("int"))
    # RANGE frames include every tie of the current time, so tied events agree on their session.
    upto = Window.partitionBy(user, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_starts_in", F.sum("_start").over(upto)).withColumn(
        "_start_in", F.max(F.when(F.col("_start") == 1, F.col(ts))).over(upto)
    )
    per_bucket = df.groupBy(user, "_bucket").agg(
        F.sum("_start").alias("_bstarts"), F.max(F.when(F.col("_start") == 1, F.col(ts))).alias("_blast")
    )
    before = Window.partitionBy(user).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        user,
        "_bucket",
        F.coalesce(F.sum("_bstarts").over(before), F.lit(0)).alias("_starts_before"),
        F.max("_blast").over(before).alias("_start_before"),
    )
    df = df.join(per_bucket, [user, "_bucket"])
    return df.withColumn("session_no", (F.col("_starts_before") + F.col("_starts_in")).cast("int")).withColumn(
        "session_start", F.coalesce("_start_in", "_start_before")
    ).drop("_bucket", "_start", "_starts_in", "_start_in", "_starts_before", "_start_before", "prev_ts")


def summarize_sessions(sessionized: DataFrame, user: str, ts: str) -> DataFrame:
    """One row per (user, session_no): start, end, events and duration in seconds."""
    return sessionized.groupBy(user, "session_no").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("events")
    ).withColumn("duration_seconds", seconds_between(F.col("session_start"), F.col("session_end")))
