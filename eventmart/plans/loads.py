"""Mart loads: pending staging rows into the star schema, all or nothing.

A load:

1. fixes the list of pending batches once (rows staged while it runs are not part of it);
2. holds back rows with a value too long for the marts, and reports them;
3. adds each unseen user and action (whose own name fits the marts) as a new member with a key
   above every existing key;
4. resolves both keys of every pending row and appends one fact per row, duplicates kept;
5. checks the written rows (unique keys, resolvable references) and blocks the load on a violation;
6. counts fact rows with a NULL key or time over the whole fact table, as a warning;
7. records the loaded batches, and commits last.

Until the commit, readers see the marts as they were; a rerun after a crash reuses the same load id
and replaces whatever the stopped attempt wrote.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventmart.operators import quality as Q
from eventmart.operators import star
from eventmart.operators.keys import max_key
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import lit_ntz, reliable_checkpoint, sized_broadcast

LOAD_OUTPUT = [
    "fact_key", "user_key", "action_key", "user_id", "action_type", "event_timestamp", "device", "location",
    "batch_id",
]


class LoadBlocked(RuntimeError):
    """A quality check found violations in the rows a load was about to publish."""


@dataclass
class LoadResult:
    load_id: int | None
    batches: list[int]
    facts: DataFrame  # LOAD_OUTPUT columns
    new_users: DataFrame  # dim_users rows added
    new_actions: DataFrame  # dim_actions rows added
    held_back: DataFrame
    recorded_batches: DataFrame
    report: dict = field(default_factory=dict)


class StopAfter(RuntimeError):
    """Raised by a load told to stop after a given step (used to rehearse crash recovery)."""


def load_marts(
    wh: Warehouse,
    loaded_at: datetime,
    batches: list[int] | None = None,
    stop_after: str | None = None,
    rows: DataFrame | None = None,
) -> LoadResult:
    """Load pending staging rows of ``wh`` (optionally only ``batches``) into its marts.

    ``rows`` replaces the pending rows (a rebuild loads every staged row); ``stop_after`` names a
    mart after whose write the load stops, as a crash would.
    """
    spark = wh.spark
    pending_all = wh.unloaded_pending() if rows is None else rows
    if batches is None:
        batches = sorted(int(r[0]) for r in pending_all.select("batch_id").distinct().collect())
    pending = pending_all.filter(F.col("batch_id").isin(batches)) if batches else pending_all.limit(0)
    load_id = wh.next_load_id()

    pending = reliable_checkpoint(pending)
    loadable, held_back = star.split_loadable(pending)

    dim_users, dim_actions, facts_now = wh.table("dim_users"), wh.table("dim_actions"), wh.table("fact_user_actions")
    last = wh.last_load_commit()
    if last is not None:
        # Every key so far is at most the maxima the last load recorded: no scan of the marts.
        starts = {"user_key": last["max_user_key"], "action_key": last["max_action_key"]}
        fact_start, base_nulls = last["max_fact_key"], last["null_fact_rows"]
    else:
        starts = {"user_key": max_key(dim_users, "user_key"), "action_key": max_key(dim_actions, "action_key")}
        fact_start = max_key(facts_now, "fact_key")
        base_nulls = Q.dq_null_fact_keys(facts_now).first()["null_fact_rows"]
    # Per dimension: the members this load uses (one row per distinct business key), the keys the
    # dimension already holds for them (one streamed scan of the dimension against a broadcast of
    # the used keys), and keys for the rest.  The pending rows then join a table with one row per
    # member they use, broadcast when its row count allows, instead of the whole dimension.
    resolved = loadable
    added = {}
    for spec, dim in ((star.USERS, dim_users), (star.ACTIONS, dim_actions)):
        # A member is new when its own business key fits, even if other values hold its rows back.
        used = reliable_checkpoint(star.distinct_members(star.fitting(pending, spec), spec))
        n_used = used.count()  # an upper bound for each table of members below
        existing = reliable_checkpoint(star.existing_keys(dim, used, spec, n_used))
        added[spec.name] = star.key_new_members(star.new_members(used, existing, spec, n_used), dim, spec, starts[spec.key])
        keys = existing.unionByName(added[spec.name].select(spec.business, spec.key))
        resolved = star.lookup_key(resolved, sized_broadcast(keys, known_rows=n_used), spec)
    new_users, new_actions = added["dim_users"], added["dim_actions"]
    keyed = star.key_new_facts(
        resolved.select(
            "user_key", "action_key", "user_id", "action_type", F.col("timestamp").alias("event_timestamp"),
            "device", "location", "batch_id",
        ),
        fact_start,
    )
    facts = keyed.select(*LOAD_OUTPUT)

    held_back_rows = wh.write_held_back(load_id, held_back)
    wh.write_load_part(load_id, "dim_users", new_users)
    if stop_after == "dim_users":
        raise StopAfter("dim_users")
    wh.write_load_part(load_id, "dim_actions", new_actions)
    if stop_after == "dim_actions":
        raise StopAfter("dim_actions")
    wh.write_load_part(load_id, "fact_user_actions", facts)
    if stop_after == "fact_user_actions":
        raise StopAfter("fact_user_actions")

    written_users = wh.own_rows("dim_users", [load_id])
    written_actions = wh.own_rows("dim_actions", [load_id])
    written_facts = wh.own_rows("fact_user_actions", [load_id])
    starts["fact_key"] = fact_start
    written = _block_on_violations(starts, dim_users, dim_actions, written_users, written_actions, written_facts)

    # Rows with a NULL time or key over the whole fact table: those before this load plus the new ones.
    null_fact_rows = base_nulls + written["fact_user_actions"]["null_rows"]

    known = wh.table("loaded_batches").select("batch_id")
    recorded = (
        spark.createDataFrame([(b,) for b in batches], "batch_id bigint")
        .join(known, "batch_id", "left_anti")
        .select("batch_id", lit_ntz(loaded_at).alias("loaded_at"))
    )
    wh.write_load_part(load_id, "loaded_batches", recorded)
    if stop_after == "loaded_batches":
        raise StopAfter("loaded_batches")

    counts = {
        "new_users": written["dim_users"]["n"],
        "new_actions": written["dim_actions"]["n"],
        "new_facts": written["fact_user_actions"]["n"],
        "max_user_key": max(starts["user_key"], written["dim_users"]["hi"] or 0),
        "max_action_key": max(starts["action_key"], written["dim_actions"]["hi"] or 0),
        "max_fact_key": max(fact_start, written["fact_user_actions"]["hi"] or 0),
        "null_fact_rows": null_fact_rows,
        "held_back_rows": held_back_rows,
    }
    wh.commit_load(load_id, loaded_at, batches, counts)
    report = dict(counts, load_id=load_id, batches=batches, dq_status="warn" if null_fact_rows else "pass")
    return LoadResult(
        load_id=load_id,
        batches=batches,
        facts=facts,
        new_users=new_users,
        new_actions=new_actions,
        held_back=held_back,
        recorded_batches=wh.own_rows("loaded_batches", [load_id]),
        report=report,
    )


def _block_on_violations(starts: dict, dim_users, dim_actions, new_users, new_actions, new_facts) -> dict[str, Row]:
    """Uniqueness and reference checks on the rows a load wrote.

    Returns per mart their number ``n``, their largest key ``hi`` and, of facts, ``null_rows`` without a time or key.

    Every existing key is at most ``starts[key]``, so new keys are unique overall when they are
    unique among themselves and all above it: one aggregate over the new rows, with no scan of the
    existing keys.  References are checked on the distinct keys of the new facts.
    """
    problems, written = [], {}
    for name, dim, rows, key, business in (
        ("dim_users", dim_users, new_users, "user_key", "user_id"),
        ("dim_actions", dim_actions, new_actions, "action_key", "action_type"),
        ("fact_user_actions", None, new_facts, "fact_key", None),
    ):
        repeated = F.count(business) - F.count_distinct(business) if business else F.lit(0)
        null_rows = F.lit(0) if business else Q.count_null_facts()
        r = written[name] = rows.agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"), F.min(key).alias("lo"), F.max(key).alias("hi"),
            F.count_if(F.col(key).isNull()).alias("nulls"), repeated.alias("repeated"), null_rows.alias("null_rows"),
        ).first()
        if r["n"] and (r["d"] + r["nulls"] != r["n"] or r["nulls"] or r["lo"] <= starts[key]):
            problems.append(f"{name}.{key} is not unique or not above the existing keys")
        if r["repeated"]:
            problems.append(f"{name}.{business} added twice")
        # The dimension is streamed past a broadcast of the (usually few) new members.
        if business and r["n"]:
            added = sized_broadcast(rows.select(business), known_rows=r["n"])
            if not dim.select(business).join(added, business, "left_semi").isEmpty():
                problems.append(f"{name}.{business} already present")
    if written["fact_user_actions"]["n"]:
        users = dim_users.select("user_key").unionByName(new_users.select("user_key"))
        actions = dim_actions.select("action_key").unionByName(new_actions.select("action_key"))
        if not Q.all_keys_known(new_facts, users, actions):
            problems.append("fact_user_actions references a missing member")
    if problems:
        raise LoadBlocked("; ".join(problems))
    return written
