"""Mart jobs over a tables folder: pending rows, members, key lookups, checks and loads.

Every function takes ``(spark, tables_dir)``.  Read-only jobs work on the stored tables directly;
loads write into a fresh warehouse folder layered over ``tables_dir`` (whose tables are never
changed) and return what they added.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart import schemas as S
from eventmart.operators import quality as Q
from eventmart.operators import star
from eventmart.plans.loads import LoadResult, StopAfter, load_marts as run_load
from eventmart.plans.staging import stage_files
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import scratch_dir
from eventmart.sources import jdbc
from eventmart.sources.tables import read_table

# The time a load records, unless told otherwise.
LOAD_TS = datetime(2025, 7, 3, 3, 0, 0)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.pending_rows(_t(spark, tables_dir, "stg_logs"))


def new_warehouse(spark: SparkSession, tables_dir: str, base_marts: bool = True) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, "warehouse"), base_dir=tables_dir, base_marts=base_marts)


def run_marts_load(spark: SparkSession, tables_dir: str, loaded_at: datetime = LOAD_TS) -> tuple[Warehouse, LoadResult]:
    wh = new_warehouse(spark, tables_dir)
    return wh, run_load(wh, loaded_at)


# -- read-only steps -----------------------------------------------------------------------------


FILTER_PENDING_SQL = "SELECT * FROM stg_logs WHERE is_processed = false"


def filter_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows not yet loaded (flag false), all columns unchanged."""
    return _pending(spark, tables_dir)


DISTINCT_USERS_SQL = """
SELECT user_id, MIN(batch_id) AS first_batch_id FROM stg_logs WHERE is_processed = false GROUP BY user_id
"""


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pending users with the first batch each appears in."""
    return star.distinct_members(_pending(spark, tables_dir), star.USERS)


DISTINCT_ACTIONS_SQL = """
SELECT action_type, MIN(batch_id) AS first_batch_id FROM stg_logs WHERE is_processed = false GROUP BY action_type
"""


def distinct_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pending action types with the first batch each appears in."""
    return star.distinct_members(_pending(spark, tables_dir), star.ACTIONS)


LOOKUP_USER_KEY_SQL = """
SELECT s.user_id, u.user_key, s.timestamp, s.action_type, s.batch_id
FROM stg_logs s JOIN (SELECT user_id, MIN(user_key) AS user_key FROM dim_users GROUP BY user_id) u USING (user_id)
WHERE s.is_processed = false
"""


def lookup_user_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows with the user key their user_id resolves to (smallest key of the user)."""
    members = star.resolve_members(_t(spark, tables_dir, "dim_users"), star.USERS)
    return star.lookup_key(_pending(spark, tables_dir), members, star.USERS).select(
        "user_id", "user_key", "timestamp", "action_type", "batch_id"
    )


LOOKUP_ACTION_KEY_SQL = """
SELECT s.user_id, s.action_type, a.action_key, s.timestamp, s.batch_id
FROM stg_logs s JOIN (SELECT action_type, MIN(action_key) AS action_key FROM dim_actions GROUP BY action_type) a
  USING (action_type)
WHERE s.is_processed = false
"""


def lookup_action_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows with the action key of their exact action type."""
    members = star.resolve_members(_t(spark, tables_dir, "dim_actions"), star.ACTIONS)
    return star.lookup_key(_pending(spark, tables_dir), members, star.ACTIONS).select(
        "user_id", "action_type", "action_key", "timestamp", "batch_id"
    )


PROJECT_FACT_SQL = """
SELECT u.user_key, a.action_key, s.timestamp AS event_timestamp, s.device, s.location, s.batch_id
FROM stg_logs s
JOIN (SELECT user_id, MIN(user_key) AS user_key FROM dim_users GROUP BY user_id) u USING (user_id)
JOIN (SELECT action_type, MIN(action_key) AS action_key FROM dim_actions GROUP BY action_type) a USING (action_type)
WHERE s.is_processed = false
"""


def project_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of pending rows whose user and action both exist; identical events kept apart."""
    users = star.resolve_members(_t(spark, tables_dir, "dim_users"), star.USERS)
    actions = star.resolve_members(_t(spark, tables_dir, "dim_actions"), star.ACTIONS)
    rows = star.lookup_key(star.lookup_key(_pending(spark, tables_dir), users, star.USERS), actions, star.ACTIONS)
    return star.fact_rows(rows)


DQ_NULL_FACT_KEYS_SQL = """
SELECT COUNT(*) FILTER (WHERE event_timestamp IS NULL OR user_key IS NULL OR action_key IS NULL) AS null_fact_rows,
       CASE WHEN COUNT(*) FILTER (WHERE event_timestamp IS NULL OR user_key IS NULL OR action_key IS NULL) > 0
            THEN 'warn' ELSE 'pass' END AS status
FROM fact_user_actions
"""


HELD_BACK_ROWS_SQL = """
SELECT * FROM stg_logs WHERE is_processed = false AND (
  length(rtrim(user_id, ' ')) > 50 OR length(rtrim(action_type, ' ')) > 50
  OR length(rtrim(device, ' ')) > 100 OR length(rtrim(location, ' ')) > 100)
"""


def held_back_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending staging rows a load holds back because a value is too long for the marts."""
    return star.split_loadable(_pending(spark, tables_dir))[1]


def dq_null_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a missing time or key over the whole fact table: a warning, never an error."""
    return Q.dq_null_fact_keys(_t(spark, tables_dir, "fact_user_actions"))


READ_RECORDED_MARTS_SQL = """
SELECT * FROM fact_user_actions WHERE batch_id IN (SELECT batch_id FROM loaded_batches)
"""


def read_recorded_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of batches whose load was recorded (each fact once, however often its batch was)."""
    recorded = _t(spark, tables_dir, "loaded_batches").select("batch_id").distinct()
    return _t(spark, tables_dir, "fact_user_actions").join(recorded, "batch_id", "left_semi").select(
        *S.FACT_USER_ACTIONS.fieldNames()
    )


def _marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: _t(spark, tables_dir, n) for n in ("stg_logs", "dim_users", "dim_actions", "fact_user_actions")}


CHECK_NOT_NULL_SQL = """
SELECT 'stg_logs' AS table_name, c AS column_name, n AS null_rows FROM (
  SELECT UNNEST(['user_id', 'timestamp', 'action_type', 'load_ts', 'batch_id']) AS c,
         UNNEST([COUNT(*) FILTER (WHERE user_id IS NULL), COUNT(*) FILTER (WHERE timestamp IS NULL),
                 COUNT(*) FILTER (WHERE action_type IS NULL), COUNT(*) FILTER (WHERE load_ts IS NULL),
                 COUNT(*) FILTER (WHERE batch_id IS NULL)]) AS n FROM stg_logs)
UNION ALL
SELECT 'dim_users', c, n FROM (
  SELECT UNNEST(['user_key', 'user_id', 'batch_id']) AS c,
         UNNEST([COUNT(*) FILTER (WHERE user_key IS NULL), COUNT(*) FILTER (WHERE user_id IS NULL),
                 COUNT(*) FILTER (WHERE batch_id IS NULL)]) AS n FROM dim_users)
UNION ALL
SELECT 'dim_actions', c, n FROM (
  SELECT UNNEST(['action_key', 'action_type', 'batch_id']) AS c,
         UNNEST([COUNT(*) FILTER (WHERE action_key IS NULL), COUNT(*) FILTER (WHERE action_type IS NULL),
                 COUNT(*) FILTER (WHERE batch_id IS NULL)]) AS n FROM dim_actions)
UNION ALL
SELECT 'fact_user_actions', c, n FROM (
  SELECT UNNEST(['fact_key', 'user_key', 'action_key', 'event_timestamp', 'batch_id']) AS c,
         UNNEST([COUNT(*) FILTER (WHERE fact_key IS NULL), COUNT(*) FILTER (WHERE user_key IS NULL),
                 COUNT(*) FILTER (WHERE action_key IS NULL), COUNT(*) FILTER (WHERE event_timestamp IS NULL),
                 COUNT(*) FILTER (WHERE batch_id IS NULL)]) AS n FROM fact_user_actions)
"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column, per table and column."""
    return Q.check_not_null(_marts(spark, tables_dir))


CHECK_UNIQUE_SQL = """
SELECT 'dim_users' AS table_name, 'user_key' AS column_name, CAST(user_key AS VARCHAR) AS value, COUNT(*) AS n_rows
FROM dim_users WHERE user_key IS NOT NULL GROUP BY user_key HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_users', 'user_id', user_id, COUNT(*) FROM dim_users
WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_actions', 'action_key', CAST(action_key AS VARCHAR), COUNT(*) FROM dim_actions
WHERE action_key IS NOT NULL GROUP BY action_key HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_actions', 'action_type', action_type, COUNT(*) FROM dim_actions
WHERE action_type IS NOT NULL GROUP BY action_type HAVING COUNT(*) > 1
UNION ALL SELECT 'fact_user_actions', 'fact_key', CAST(fact_key AS VARCHAR), COUNT(*) FROM fact_user_actions
WHERE fact_key IS NOT NULL GROUP BY fact_key HAVING COUNT(*) > 1
"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in the dimensions and the fact table."""
    return Q.check_unique(_marts(spark, tables_dir))


CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT fact_key, 'user_key' AS column_name, user_key AS missing_key FROM fact_user_actions
WHERE user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM dim_users WHERE user_key IS NOT NULL)
UNION
SELECT DISTINCT fact_key, 'action_key', action_key FROM fact_user_actions
WHERE action_key IS NOT NULL AND action_key NOT IN (SELECT action_key FROM dim_actions WHERE action_key IS NOT NULL)
"""


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts pointing at a user or action member that does not exist."""
    m = _marts(spark, tables_dir)
    return Q.check_foreign_keys(m["fact_user_actions"], m["dim_users"], m["dim_actions"])


# -- loads -----------------------------------------------------------------------------------------


def load_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every pending staging row into the marts; the facts added."""
    _, result = run_marts_load(spark, tables_dir)
    return result.facts


def insert_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user members a load adds: pending users absent from the dimension."""
    _, result = run_marts_load(spark, tables_dir)
    return result.new_users


def insert_new_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action members a load adds: pending action types absent from the dimension."""
    _, result = run_marts_load(spark, tables_dir)
    return result.new_actions


def assign_dim_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys given to new users: exactly max+1 .. max+n."""
    _, result = run_marts_load(spark, tables_dir)
    return result.new_users.select("user_id", "user_key")


def assign_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys given to new facts, duplicates included: exactly max+1 .. max+n."""
    _, result = run_marts_load(spark, tables_dir)
    return result.facts.select("fact_key", "user_id", "action_type", "event_timestamp", "device", "location", "batch_id")


def mark_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batches a load records as loaded (those not recorded before)."""
    _, result = run_marts_load(spark, tables_dir)
    return result.recorded_batches


def append_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a load's facts, write the same append again, and read the fact table back."""
    wh, result = run_marts_load(spark, tables_dir)
    wh.write_load_part(result.load_id, "fact_user_actions", result.facts)
    wh.write_load_part(result.load_id, "dim_users", result.new_users)
    wh.write_load_part(result.load_id, "dim_actions", result.new_actions)
    return wh.table("fact_user_actions")


def recover_interrupted_load(spark: SparkSession, tables_dir: str, stop_after: str = "fact_user_actions") -> DataFrame:
    """Stop a load after some mart writes, check readers still see the old marts, then rerun it.

    Returns the facts the rerun added.
    """
    wh = new_warehouse(spark, tables_dir)
    before = {n: wh.table(n).count() for n in ("dim_users", "dim_actions", "fact_user_actions")}
    try:
        run_load(wh, LOAD_TS, stop_after=stop_after)
    except StopAfter:
        pass
    after = {n: wh.table(n).count() for n in before}
    if after != before:
        raise RuntimeError(f"an unfinished load is visible to readers: {before} -> {after}")
    return run_load(wh, LOAD_TS).facts


def load_batches_in_turn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pending batches one at a time in batch order, each on the marts the previous left."""
    wh = new_warehouse(spark, tables_dir)
    batches = sorted(int(r[0]) for r in wh.unloaded_pending().select("batch_id").distinct().collect())
    out = None
    for b in batches:
        facts = run_load(wh, LOAD_TS, batches=[b]).facts
        out = facts if out is None else out.unionByName(facts)
    if out is None:
        out = spark.createDataFrame([], LOAD_SCHEMA)
    return out


LOAD_SCHEMA = (
    "fact_key bigint, user_key bigint, action_key bigint, user_id string, action_type string, "
    "event_timestamp timestamp_ntz, device string, location string, batch_id bigint"
)


def rebuild_marts_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both dimensions and the facts from every staged row, ignoring flags and current marts."""
    wh = new_warehouse(spark, tables_dir, base_marts=False)
    rows = wh.stg_logs()
    batches = sorted(int(r[0]) for r in rows.select("batch_id").distinct().collect())
    return run_load(wh, LOAD_TS, batches=batches, rows=rows).facts


def run_daily_load(spark: SparkSession, tables_dir: str, run_ts: datetime = LOAD_TS) -> DataFrame:
    """Stage every delivery not yet taken as one new batch, then load everything pending."""
    wh = new_warehouse(spark, tables_dir)
    return daily_load(wh, read_table(spark, tables_dir, "log_files"), run_ts).facts


def daily_load(wh: Warehouse, deliveries: DataFrame, run_ts: datetime) -> LoadResult:
    """The daily entry point on a warehouse: stage what arrived, then load what is pending.

    Deliveries are identified by ``file_id``; those already taken by a committed batch are skipped,
    so a rerun with no new deliveries stages nothing.  The load runs even when nothing arrived,
    which clears any backlog.  A staging failure raises before the load starts.
    """
    taken = wh.taken_deliveries()
    fresh = deliveries.join(taken, deliveries["file_id"].cast("string") == taken["delivery"], "left_anti")
    if fresh.limit(1).count():
        stage_files(wh, fresh, wh.next_batch_id(), run_ts)
    return run_load(wh, run_ts)


def jdbc_table_io(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Append the user dimension to a relational table and read it back unchanged.

    Without ``url`` the table lives in an in-memory Derby database inside this JVM, which only a
    local session can share between its tasks; on a cluster pass the URL of a real database.
    """
    import uuid

    dim = read_table(spark, tables_dir, "dim_users")
    table = f"DIM_USERS_{uuid.uuid4().hex[:8].upper()}"
    url = url or jdbc.derby_memory_url("eventmart")
    return jdbc.round_trip(dim, url, table, "user_key", "user_key BIGINT, user_id STRING, batch_id BIGINT")
