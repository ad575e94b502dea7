"""Star-schema building blocks: pending rows, new members, key lookups and fact rows.

Dimensions map a business key to a surrogate key.  They are insert-only: a member keeps its key
forever, and a new member gets a key above every existing one.  A business key that appears under
several keys (left by an earlier failed insert-if-absent) resolves to its smallest key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart import schemas as S
from eventmart.operators.keys import assign_dense_keys, max_key
from eventmart.operators.records import exceeds, too_long_any
from eventmart.runtime import sized_broadcast


@dataclass(frozen=True)
class DimSpec:
    """How one dimension is keyed: its surrogate key and business key columns."""

    name: str
    key: str
    business: str
    limit: int


USERS = DimSpec("dim_users", "user_key", "user_id", S.KEY_LIMIT)
ACTIONS = DimSpec("dim_actions", "action_key", "action_type", S.KEY_LIMIT)


def pending_rows(stg_logs: DataFrame) -> DataFrame:
    """Staging rows not yet loaded: ``is_processed`` is false (NULL and true are not pending)."""
    return stg_logs.filter(F.col("is_processed").eqNullSafe(False))


def row_too_long() -> Column:
    return too_long_any(F.col("user_id"), F.col("action_type"), F.col("device"), F.col("location"))


def split_loadable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose values fit the marts, and the rows held back because one is too long."""
    too_long = row_too_long()
    return rows.filter(~too_long), rows.filter(too_long)


def fitting(rows: DataFrame, spec: DimSpec) -> DataFrame:
    """Rows whose business key of ``spec`` fits its length limit (trailing spaces not counting)."""
    return rows.filter(~exceeds(F.col(spec.business), spec.limit))


def distinct_members(rows: DataFrame, spec: DimSpec) -> DataFrame:
    """Distinct business keys of ``rows`` with the first batch each appears in.

    A grouped aggregate: partial aggregation collapses repeats on the map side, so a busy member
    costs one row per partition in the shuffle.
    """
    return rows.groupBy(spec.business).agg(F.min("batch_id").alias("first_batch_id"))


def resolve_members(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """One row per business key of a dimension with its smallest surrogate key."""
    return dim.filter(F.col(spec.business).isNotNull()).groupBy(spec.business).agg(
        F.min(spec.key).alias(spec.key)
    )


def members_present(dim: DataFrame, wanted: DataFrame, spec: DimSpec, n_wanted: int | None = None) -> DataFrame:
    """Rows of ``dim`` whose business key is among ``wanted`` (one column, distinct keys).

    ``wanted`` holds the keys one load touches, usually far fewer than the dimension; when its row
    count allows, it is broadcast and the dimension is streamed past it once, with no shuffle of
    the dimension.  ``n_wanted`` is their number, if the caller knows it.
    """
    return dim.filter(F.col(spec.business).isNotNull()).join(sized_broadcast(wanted, known_rows=n_wanted), spec.business, "left_semi")


def existing_keys(dim: DataFrame, used: DataFrame, spec: DimSpec, n_used: int | None = None) -> DataFrame:
    """The smallest existing key of each business key in ``used`` that the dimension holds."""
    return resolve_members(members_present(dim.select(spec.key, spec.business), used.select(spec.business), spec, n_used), spec)


def new_members(used: DataFrame, existing: DataFrame, spec: DimSpec, n_used: int | None = None) -> DataFrame:
    """Members of ``used`` (business key, first batch) absent from ``existing`` (exact comparison)."""
    return used.join(sized_broadcast(existing.select(spec.business), known_rows=n_used), spec.business, "left_anti")


def key_new_members(new: DataFrame, dim: DataFrame, spec: DimSpec, start: int | None = None) -> DataFrame:
    """Give new members keys ``max(existing)+1 ..`` in (first batch, business key) order.

    Output columns follow the dimension table: key, business key, batch_id.
    """
    start = max_key(dim, spec.key) if start is None else start
    keyed = assign_dense_keys(new, ["first_batch_id", spec.business], spec.key, start)
    return keyed.select(spec.key, spec.business, F.col("first_batch_id").alias("batch_id"))


def lookup_key(rows: DataFrame, members: DataFrame, spec: DimSpec) -> DataFrame:
    """Inner-join ``rows`` to resolved ``members`` (business key -> key) on the business key.

    ``members`` has one row per business key, so each row matches at most once.  Callers broadcast
    ``members`` only behind a row-count check (``sized_broadcast``); otherwise the join strategy is
    left to the optimizer and adaptive execution, which also splits skewed keys such as a busy user.
    """
    return rows.join(members, spec.business, "inner")


def fact_rows(rows: DataFrame) -> DataFrame:
    """Fact columns of rows that carry both keys; identical events stay separate rows."""
    return rows.select(
        "user_key",
        "action_key",
        F.col("timestamp").alias("event_timestamp"),
        "device",
        "location",
        "batch_id",
    )


FACT_ORDER = ["batch_id", "user_key", "action_key", "event_timestamp", "device", "location"]


def key_new_facts(facts: DataFrame, start: int) -> DataFrame:
    """Give every new fact, duplicates included, a key ``start+1 ..`` in a fixed column order."""
    order = [F.col(c).asc_nulls_first() for c in FACT_ORDER]
    return assign_dense_keys(facts, order, "fact_key", start)
