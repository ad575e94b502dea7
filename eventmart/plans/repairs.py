"""Repairs of stored marts: duplicate users, and facts that no longer agree with staging.

A repair writes the whole fact table as a new version, so readers see the old facts or the repaired ones.  It leaves
correct facts and their keys alone, and running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.operators import star
from eventmart.operators.keys import assign_dense_keys, max_key
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import reliable_checkpoint, scratch_dir, sized_broadcast

FACTS = "fact_user_actions"
EVENT = ["user_id", "action_type", "event_timestamp", "device", "location", "batch_id"]

REPAIR_DUPLICATE_USERS_SQL = """
WITH kept AS (SELECT *, MIN(user_key) OVER (PARTITION BY user_id) AS kept_key FROM merged_users WHERE user_id IS NOT NULL),
     moved AS (SELECT user_key, COUNT(*) AS n FROM merged_facts GROUP BY user_key)
SELECT k.user_key AS retired_key, k.kept_key, k.user_id, COALESCE(m.n, 0) AS facts_moved
FROM kept k LEFT JOIN moved m USING (user_key) WHERE k.user_key > k.kept_key
"""


def merge_duplicate_users(wh: Warehouse) -> DataFrame:
    """Give the facts of a user with several keys its smallest one; returns the keys to retire.

    One row per retired key: ``retired_key``, ``kept_key``, ``user_id``, ``facts_moved``.  User ids are compared exactly.
    Facts without a user, or with an unknown one, stay as they are.
    """
    users, facts = wh.table("dim_users"), wh.table(FACTS)
    kept = star.resolve_members(users, star.USERS).withColumnRenamed("user_key", "kept_key")
    retired = users.join(kept, "user_id").where("user_key > kept_key").select(F.col("user_key").alias("retired_key"), "kept_key", "user_id")
    retired = reliable_checkpoint(retired)
    keys = sized_broadcast(retired.select("retired_key", "kept_key"))
    of_user = F.col("user_key") == F.col("retired_key")
    moved = reliable_checkpoint(facts.join(keys, of_user).groupBy("retired_key").agg(F.count("*").alias("facts_moved")))
    if not moved.isEmpty():
        wh.replace_table(FACTS, facts.join(keys, of_user, "left").withColumn("user_key", F.coalesce("kept_key", "user_key")))
    return retired.join(moved, "retired_key", "left").select("retired_key", "kept_key", "user_id", F.coalesce("facts_moved", F.lit(0)).alias("facts_moved"))


def repair_facts(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Bring the facts back in line with ``staged``, the staging rows that should be loaded.

    Both are compared as multisets of events (:data:`EVENT`; null equals null).  Missing facts are added under keys above
    all others, and of facts that are too many those with the largest keys go.  Returns one row per fact added or removed:
    ``change``, ``fact_key`` and the event.  Users and actions of missing facts must be members already.
    """
    facts = wh.table(FACTS)
    members = {s.key: star.resolve_members(wh.table(s.name), s) for s in (star.USERS, star.ACTIONS)}
    named = facts
    for spec in (star.USERS, star.ACTIONS):
        named = named.join(wh.table(spec.name).select(spec.key, spec.business), spec.key, "left")
    wanted = star.split_loadable(staged)[0].withColumnRenamed("timestamp", "event_timestamp")
    both = named.select(*EVENT, F.lit(1).alias("n")).union(wanted.select(*EVENT, F.lit(-1).alias("n")))
    differ = reliable_checkpoint(both.groupBy(*EVENT).agg(F.sum("n").alias("surplus")).where("surplus <> 0"))

    doubled = differ.where("surplus > 0").select(*[F.col(c).alias(f"_{c}") for c in EVENT], "surplus")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT]
    rank = F.row_number().over(Window.partitionBy(*EVENT).orderBy(F.desc("fact_key")))
    removed = named.join(doubled, same).withColumn("rank", rank).where("rank <= surplus").select("fact_key", *EVENT)
    removed = reliable_checkpoint(removed)

    lost = differ.where("surplus < 0").withColumn("copy", F.explode(F.sequence(F.lit(1), -F.col("surplus"))))
    for spec in (star.USERS, star.ACTIONS):
        lost = lost.join(members[spec.key], spec.business, "left")
    order = [F.col(c).asc_nulls_first() for c in EVENT]
    added = reliable_checkpoint(assign_dense_keys(lost, order, "fact_key", max_key(facts, "fact_key")))
    if not added.where("user_key is null or action_key is null").isEmpty():
        raise ValueError("missing facts of users or actions that are no members; load them first")
    if not (added.isEmpty() and removed.isEmpty()):
        stay = facts.join(sized_broadcast(removed.select("fact_key")), "fact_key", "left_anti")
        wh.replace_table(FACTS, stay.unionByName(added.select(*facts.columns)))
    shown = [rows.select(F.lit(name).alias("change"), "fact_key", *EVENT) for name, rows in (("added", added), ("removed", removed))]
    return shown[0].union(shown[1])


def repair_duplicate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the facts of two merged warehouses whose users were not matched."""
    names = {"dim_users": "merged_users", FACTS: "merged_facts"}
    return merge_duplicate_users(Warehouse(spark, scratch_dir(spark, "warehouse"), base_dir=tables_dir, base_names=names))
