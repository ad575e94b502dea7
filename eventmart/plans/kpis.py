"""The dashboard's table of daily key figures, renewed only where a mart load changed it.

The table is partitioned by date.  A fact dated D counts towards the active users of D and the 27 dates after it, so a load
touches those dates and no others; late events touch dates long past.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.operators.activity import valid_facts
from eventmart.plans.mart_jobs import LOAD_TS, new_warehouse
from eventmart.plans.loads import load_marts
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import path_exists

WEEK, MONTH = 7, 28
KPIS = "event_date date, events long, active_users long, active_users_7d long, active_users_28d long"

REFRESH_KPI_TABLE_SQL = """
WITH old AS (SELECT u.user_id, CAST(f.event_timestamp AS DATE) AS d, false AS added
             FROM fact_user_actions f JOIN dim_users u USING (user_key) WHERE f.event_timestamp IS NOT NULL),
     new AS (SELECT user_id, CAST("timestamp" AS DATE) AS d, true AS added FROM stg_logs
             WHERE is_processed = false AND length(rtrim(user_id, ' ')) <= 50 AND length(rtrim(action_type, ' ')) <= 50
               AND COALESCE(length(rtrim(device, ' ')), 0) <= 100 AND COALESCE(length(rtrim(location, ' ')), 0) <= 100),
     facts AS (SELECT * FROM old UNION ALL SELECT * FROM new),
     days AS (SELECT user_id, d, COUNT(*) AS n, bool_or(added) AS added FROM facts GROUP BY user_id, d)
SELECT a.d AS event_date,
       CAST(SUM(b.n) FILTER (b.d = a.d) AS BIGINT) AS events,
       COUNT(DISTINCT b.user_id) FILTER (b.d = a.d) AS active_users,
       COUNT(DISTINCT b.user_id) FILTER (b.d > a.d - 7) AS active_users_7d,
       COUNT(DISTINCT b.user_id) AS active_users_28d,
       bool_or(b.added) AS touched
FROM (SELECT DISTINCT d FROM days) a JOIN days b ON b.d BETWEEN a.d - 27 AND a.d GROUP BY a.d
"""


def daily_kpis(valid: DataFrame) -> DataFrame:
    """Events and distinct users per date, and users of the 7 and 28 dates that end with it.

    A user counts from each active date until the span ends or the next active date takes over.  Adding up where these
    stretches begin and end gives exact distinct counts from three rows per user and active date.
    """
    days = valid.groupBy("event_date", "user_id").agg(F.count("*").alias("events"))
    totals = days.groupBy("event_date").agg(F.sum("events").alias("events"), F.count("user_id").alias("active_users"))
    active = days.where("user_id is not null")
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    ends = [F.least(F.date_add("event_date", n), F.col("following")) for n in (WEEK, MONTH)]  # least() passes over null
    steps = [(F.col("event_date"), 1, 1), (ends[0], -1, 0), (ends[1], 0, -1)]
    steps = F.array(*[F.struct(d.alias("event_date"), F.lit(week).alias("week"), F.lit(month).alias("month")) for d, week, month in steps])
    changes = active.withColumn("following", following).select(F.inline(steps)).groupBy("event_date").agg(F.sum("week").alias("week"), F.sum("month").alias("month"))
    so_far = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a calendar date
    spans = changes.select("event_date", F.sum("week").over(so_far).alias("active_users_7d"), F.sum("month").over(so_far).alias("active_users_28d"))
    return totals.join(spans, "event_date", "left").na.fill(0)


def refresh_kpis(wh: Warehouse, path: str, added: DataFrame | None = None) -> DataFrame:
    """Write the key figures of all dates to ``path``, or renew those that the facts ``added`` touch.

    Returns the table with ``touched``: whether an added fact counts towards the date.
    """
    spark = wh.spark
    valid = valid_facts(wh.table("fact_user_actions"), wh.table("dim_users"))
    if added is None or not path_exists(spark, path):
        daily_kpis(valid).coalesce(1).write.partitionBy("event_date").parquet(path)
        touched = []
    else:
        dates = [r[0] for r in added.select(F.to_date("event_timestamp").alias("d")).where("d is not null").distinct().collect()]  # calendar dates
        touched = sorted({d + timedelta(days=n) for d in dates for n in range(MONTH)})
    if touched:
        first = touched[0] - timedelta(days=MONTH - 1)
        seen = valid.where(F.col("event_timestamp") >= F.lit(str(first)).cast("timestamp_ntz"))
        seen = seen.where(F.col("event_timestamp") < F.lit(str(touched[-1] + timedelta(days=1))).cast("timestamp_ntz"))
        renewed = daily_kpis(seen).where(F.col("event_date").isin(touched)).coalesce(1)
        renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    columns = [c.split()[0] for c in KPIS.split(", ")]
    hit = F.col("event_date").isin(touched) if touched else F.lit(False)
    return spark.read.schema(KPIS).parquet(path).select(*columns, hit.alias("touched"))


def refresh_kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key figures after a mart load, renewed where the load touched them."""
    wh = new_warehouse(spark, tables_dir)
    path = wh.path("kpis")
    refresh_kpis(wh, path)
    result = load_marts(wh, LOAD_TS)
    return refresh_kpis(wh, path, wh.own_rows("fact_user_actions", [result.load_id]))
