"""Data-quality checks on staging and the marts; each returns its violations as rows.

Parquet tables do not enforce ``NOT NULL``, ``UNIQUE``, ``PRIMARY KEY``, ``FOREIGN KEY`` or
``varchar(n)``, so these checks do it after the fact.  All are single aggregations or anti joins
over the columns involved (the scans read only those columns).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart import schemas as S
from eventmart.operators.records import char_len_trimmed
from eventmart.runtime import reliable_checkpoint, sized_broadcast


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: ``table_name``, ``column_name``, ``null_rows``; one scan of ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)"),
    ).select("table_name", "column_name", F.col("null_rows").cast("long"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column of the given tables, zeros included."""
    parts = [null_counts(tables[t], t, cols) for t, cols in S.REQUIRED_COLUMNS.items() if t in tables]
    return reduce(DataFrame.unionByName, parts)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


UNIQUE_COLUMNS = [
    ("dim_users", "user_key"),
    ("dim_users", "user_id"),
    ("dim_actions", "action_key"),
    ("dim_actions", "action_type"),
    ("fact_user_actions", "fact_key"),
]


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that repeat: ``table_name``, ``column_name``, ``value`` (as text), ``n_rows``."""
    parts = [
        duplicate_values(tables[t], c).select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
            F.col("n_rows").cast("long"),
        )
        for t, c in UNIQUE_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


def dangling_keys(facts: DataFrame, user_keys: DataFrame, action_keys: DataFrame) -> DataFrame:
    """Facts whose non-NULL ``user_key`` or ``action_key`` matches no member.

    Output: ``fact_key``, ``column_name``, ``missing_key``.  Work is done on the distinct keys the
    facts use: they are matched against the members (streamed past a broadcast of the used keys
    when their count allows, else a shuffle join), and only missing keys are joined back to facts.
    """
    out = []
    for col, members in (("user_key", user_keys), ("action_key", action_keys)):
        used = reliable_checkpoint(facts.select(col).filter(F.col(col).isNotNull()).distinct())
        found = members.select(col).join(sized_broadcast(used), col, "left_semi").distinct()
        missing = reliable_checkpoint(used.join(found, col, "left_anti"))
        out.append(
            facts.join(sized_broadcast(missing), col, "left_semi").select(
                "fact_key", F.lit(col).alias("column_name"), F.col(col).cast("long").alias("missing_key")
            )
        )
    return out[0].unionByName(out[1])


def all_keys_known(facts: DataFrame, user_keys: DataFrame, action_keys: DataFrame) -> bool:
    """Whether every non-NULL ``user_key`` and ``action_key`` of ``facts`` matches a member, found in one query.

    ``dangling_keys`` also names the facts, which takes many more jobs; a check of each small load need not pay for them.
    """
    used, members = (
        a.select(F.lit("user_key").alias("c"), F.col("user_key").cast("long").alias("k")).unionByName(
            b.select(F.lit("action_key").alias("c"), F.col("action_key").cast("long").alias("k"))
        )
        for a, b in ((facts, facts), (user_keys, action_keys))
    )
    return used.filter(F.col("k").isNotNull()).distinct().join(members, ["c", "k"], "left_anti").isEmpty()


def check_foreign_keys(facts: DataFrame, dim_users: DataFrame, dim_actions: DataFrame) -> DataFrame:
    """One row per fact and failing column; repeated facts appear once per fact key."""
    return dangling_keys(facts, dim_users, dim_actions).distinct()


def count_null_facts() -> Column:
    """Number of fact rows with a NULL time or key."""
    return F.count_if(F.col("event_timestamp").isNull() | F.col("user_key").isNull() | F.col("action_key").isNull()).cast("long")


def dq_null_fact_keys(facts: DataFrame) -> DataFrame:
    """Fact rows with a NULL time or key, counted once each; ``warn`` above 0, else ``pass``."""
    return facts.agg(count_null_facts().alias("null_fact_rows")).select(
        "null_fact_rows", F.when(F.col("null_fact_rows") > 0, F.lit("warn")).otherwise(F.lit("pass")).alias("status")
    )


def check_lengths(stg_logs: DataFrame) -> DataFrame:
    """Distinct staged values too long for the marts, per column, with how many rows hold them.

    Length counts characters after removing trailing spaces; values over a limit only through
    trailing spaces fit (the marts cut them), so they are not listed.
    """
    stack = ", ".join(f"'{c}', `{c}`" for c in S.LENGTH_LIMITS)
    limits = F.create_map(*[x for c, n in S.LENGTH_LIMITS.items() for x in (F.lit(c), F.lit(n))])
    # Keep only rows holding some value over its limit before unpivoting: almost none do.
    any_long = reduce(lambda a, b: a | b, [char_len_trimmed(F.col(c)) > n for c, n in S.LENGTH_LIMITS.items()])
    suspects = stg_logs.filter(F.coalesce(any_long, F.lit(False)))
    cells = suspects.select(F.expr(f"stack({len(S.LENGTH_LIMITS)}, {stack}) as (column_name, value)"))
    long_cells = cells.filter(
        F.col("value").isNotNull() & (char_len_trimmed(F.col("value")) > F.element_at(limits, F.col("column_name")))
    )
    return long_cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "column_name", "value", char_len_trimmed(F.col("value")).cast("int").alias("char_length"), "n_rows"
    )
