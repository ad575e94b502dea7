"""Audits of staging batches and the fact table: sizes, flags, lateness, duplicates, reconciliation.

Everything is one grouped aggregate per batch (or per duplicate group), so the shuffles carry
partial aggregates, not rows.  Lags are ``load_ts - timestamp`` in seconds with microsecond fraction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.sessions import seconds_between
from eventmart.runtime import lit_ntz, reliable_checkpoint, sized_broadcast


def lag_seconds() -> F.Column:
    return seconds_between(F.col("timestamp"), F.col("load_ts"))


def batch_audit(stg_logs: DataFrame, loaded_batches: DataFrame) -> DataFrame:
    per = stg_logs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_processed").eqNullSafe(False)).alias("n_pending"),
        F.count_if(F.col("is_processed").isNull()).alias("n_unflagged"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("timestamp").alias("min_event"),
        F.max("timestamp").alias("max_event"),
        F.min("load_ts").alias("min_load_ts"),
        F.max("load_ts").alias("max_load_ts"),
    )
    recorded = loaded_batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("times_recorded"))
    return per.join(recorded, "batch_id", "left").withColumn(
        "times_recorded", F.coalesce("times_recorded", F.lit(0)).cast("long")
    )


def backlog_age(stg_logs: DataFrame, loaded_batches: DataFrame, as_of: datetime) -> DataFrame:
    """Batches with pending rows: how many, since when, and the seconds that they have waited at ``as_of``.

    ``recorded`` tells rows that a load left behind from a batch that no load has taken.
    """
    waiting = stg_logs.filter(F.col("is_processed").eqNullSafe(False)).groupBy("batch_id")
    waiting = waiting.agg(F.count("*").alias("n_pending"), F.min("load_ts").alias("staged_since"))
    known = loaded_batches.select("batch_id", F.lit(True).alias("recorded")).distinct()
    waited = seconds_between(F.col("staged_since"), lit_ntz(as_of)).alias("wait_seconds")
    return waiting.join(known, "batch_id", "left").select("batch_id", "n_pending", "staged_since", waited, F.coalesce("recorded", F.lit(False)).alias("recorded"))


def reconcile_staging_facts(stg_logs: DataFrame, facts: DataFrame) -> DataFrame:
    staged = stg_logs.groupBy("batch_id").agg(
        F.count_if(F.col("is_processed").eqNullSafe(True)).alias("staged_processed"),
        F.count_if(F.col("is_processed").eqNullSafe(False)).alias("staged_pending"),
        F.count_if(F.col("is_processed").isNull()).alias("staged_unflagged"),
    )
    loaded = facts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = staged.join(loaded, "batch_id", "full")
    counts = ["staged_processed", "staged_pending", "staged_unflagged", "fact_rows"]
    out = out.select("batch_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return out.withColumn("difference", F.col("fact_rows") - F.col("staged_processed"))


def late_event_profile(stg_logs: DataFrame) -> DataFrame:
    rows = stg_logs.withColumn("_lag", lag_seconds())
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_lag") > 86400).alias("n_late"),
        F.count_if(F.col("_lag") < 0).alias("n_future"),
        F.max("_lag").alias("max_lag_seconds"),
        F.avg("_lag").alias("avg_lag_seconds"),
    )


def approx_event_lag_quantiles(stg_logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per batch the 50th, 90th and 99th percentile of lag from a mergeable quantile sketch.

    ``percentile_approx`` returns an actual lag whose rank is within ``n / accuracy`` of the exact
    one, far inside the one-percent rank tolerance asked for.
    """
    rows = stg_logs.withColumn("_lag", lag_seconds())
    agg = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("batch_id", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def batch_volume_anomalies(stg_logs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per batch its size and z-score against all batches (population standard deviation).

    The per-batch sizes are one small table; their mean and deviation are two numbers, taken to
    the driver and used as literals.
    """
    sizes = stg_logs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    stats = sizes.agg(F.avg("n_rows"), F.stddev_pop("n_rows")).first()
    mean, sd = float(stats[0] or 0.0), float(stats[1] or 0.0)
    z = (F.col("n_rows") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
    return sizes.select("batch_id", "n_rows", z.alias("z"), (F.abs(z) > threshold).alias("anomalous"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    ``df`` is read from files.  A row is drawn by a hash of the seed and its place (file name and row
    number), so the sample stays the same however the files are split among tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000)))


DUPLICATE_COLUMNS = ["user_key", "action_key", "event_timestamp", "device", "location", "batch_id"]


def duplicate_fact_groups(facts: DataFrame) -> DataFrame:
    """Facts equal in every column but the key (NULL equal to NULL), two or more per group.

    Two passes: groups are first counted with partial aggregation, and only the repeated groups
    (usually few, broadcast when their count allows) are joined back, null-safe, to collect their
    keys, so no key list is built for the many groups of one.
    """
    counts = facts.groupBy(*DUPLICATE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    repeated = reliable_checkpoint(counts.filter(F.col("n_rows") > 1))
    r = sized_broadcast(repeated).alias("r")
    f = facts.alias("f")
    cond = [F.col(f"f.{c}").eqNullSafe(F.col(f"r.{c}")) for c in DUPLICATE_COLUMNS]
    keys = f.join(r, cond).select(*[F.col(f"r.{c}").alias(c) for c in DUPLICATE_COLUMNS], "r.n_rows", "f.fact_key")
    grouped = keys.groupBy(*DUPLICATE_COLUMNS, "n_rows").agg(F.array_sort(F.collect_list("fact_key")).alias("fact_keys"))
    return grouped.select(*DUPLICATE_COLUMNS, "n_rows", "fact_keys")
