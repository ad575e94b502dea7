"""Classify raw records: required fields, metadata, value types, schema drift and lengths.

``classify_records`` adds, to a DataFrame holding one parsed record per row (a variant column and
its type name), every column the staging rules need.  It is a chain of narrow projections with no
shuffle, so it runs where the data is read; each value is extracted and typed once.  The checks
apply in this order, and the first that fails gives the record its code:

1. ``malformed_record``: not valid JSON, not an object, or ``metadata`` neither an object nor null;
2. ``missing_field``: ``user_id``, ``action_type`` or ``timestamp`` absent or falsy;
3. ``bad_timestamp``: the timestamp does not parse;
4. ``malformed_record``: ``user_id``, ``action_type`` or a metadata ``device``/``location`` holds an
   object or an array;
5. ``unknown_field``: a top-level key the staging table does not know;
6. ``too_long``: a business key over 50 characters or device/location over 100, trailing spaces
   not counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart import schemas as S
from eventmart.functions import json_values as jv
from eventmart.runtime import fence
from eventmart.functions.timestamps import iso_text, normalize_timestamp

def empty_strings() -> Column:
    return F.array().cast("array<string>")


def char_len_trimmed(c: Column) -> Column:
    """Length in characters after removing trailing spaces only (how varchar compares)."""
    return F.char_length(F.rtrim(c))


def exceeds(c: Column, limit: int) -> Column:
    return F.coalesce(char_len_trimmed(c) > limit, F.lit(False))


def fit_to_limit(c: Column, limit: int) -> Column:
    """Cut a value that is over ``limit`` only through trailing spaces; leave others unchanged."""
    return F.when(F.char_length(c) > limit, F.substring(c, 1, limit)).otherwise(c)


def too_long_any(user_id: Column, action_type: Column, device: Column, location: Column) -> Column:
    return (
        exceeds(user_id, S.KEY_LIMIT)
        | exceeds(action_type, S.KEY_LIMIT)
        | exceeds(device, S.TEXT_LIMIT)
        | exceeds(location, S.TEXT_LIMIT)
    )


def unknown_keys_expr(members: Column) -> Column:
    known = F.array(*[F.lit(k) for k in S.KNOWN_KEYS])
    keys = F.coalesce(F.map_keys(members), empty_strings())
    return F.sort_array(F.array_except(keys, known))


_FIELDS = ["uid", "act", "ts", "dev", "loc"]


def classify_records(df: DataFrame, rec_col: str = "rec") -> DataFrame:
    """Add the classification columns for the parsed record in ``rec_col`` (its JSON kind in
    ``rec_col + '_kind'``).

    Added: ``rec_kind``, ``user_id``, ``action_type``, ``device``, ``location`` (text, as delivered),
    ``raw_timestamp``, ``timestamp_kind``, ``timestamp`` (parsed), ``missing_required`` (falsy required fields),
    ``missing_fields`` (the same, for missing_field rejects only), ``type_error``, ``unknown_keys``,
    ``md_ok``, ``reject_code`` (NULL for a record that stages) and ``error_reason``.
    """
    if rec_col != "rec":
        df = df.withColumnRenamed(f"{rec_col}_kind", "rec_kind")
    # 1. Pull each value out once.
    df = df.select("*", jv.members(F.col(rec_col)).alias("_members"))
    fields = {"user_id": "_uid", "action_type": "_act", "timestamp": "_ts", "metadata": "_md"}
    df = df.select(
        "*", *[F.element_at("_members", k).alias(c) for k, c in fields.items()], unknown_keys_expr(F.col("_members")).alias("unknown_keys")
    ).drop("_members")
    df = df.select("*", jv.field(F.col("_md"), "device").alias("_dev"), jv.field(F.col("_md"), "location").alias("_loc"))
    # 2. Type each value once, then derive its kind and string form once.
    df = df.select("*", jv.type_name(F.col("_md")).alias("_md_t"), *[jv.type_name(F.col(f"_{f}")).alias(f"_{f}_t") for f in _FIELDS])
    df = df.select(
        "*",
        jv.kind(F.col("_md_t")).alias("_md_k"),
        *[jv.kind(F.col(f"_{f}_t")).alias(f"_{f}_k") for f in _FIELDS],
        *[jv.get(F.col(f"_{f}"), "string").alias(f"_{f}_s") for f in _FIELDS],
    )
    # Java compiles only methods of up to 8,000 bytes of code; without fences, all steps would share a longer one.
    df = fence(df)
    v = {f: (F.col(f"_{f}"), F.col(f"_{f}_t"), F.col(f"_{f}_k"), F.col(f"_{f}_s")) for f in _FIELDS}
    flags = [
        F.when(~jv.is_truthy(*v[key]), F.lit(name))
        for key, name in zip(["uid", "act", "ts"], S.REQUIRED_FIELDS)
    ]
    # 3. Derive the record's columns.
    df = df.select(
        "*",
        (F.col("_md").isNull() | F.col("_md_k").isin(jv.OBJECT, jv.NULL)).alias("md_ok"),
        jv.as_text(v["uid"][2], v["uid"][3]).alias("user_id"),
        jv.as_text(v["act"][2], v["act"][3]).alias("action_type"),
        jv.as_text(v["dev"][2], v["dev"][3]).alias("device"),
        jv.as_text(v["loc"][2], v["loc"][3]).alias("location"),
        jv.as_text(v["ts"][2], v["ts"][3]).alias("raw_timestamp"),
        F.col("_ts_k").alias("timestamp_kind"),
        F.array_except(F.array(*flags), F.array(F.lit(None).cast("string"))).alias("missing_required"),
        (
            jv.is_container(v["uid"][2])
            | jv.is_container(v["act"][2])
            | jv.is_container(v["dev"][2])
            | jv.is_container(v["loc"][2])
        ).alias("type_error"),
    )
    df = fence(df)
    # Timestamp parsing gets a projection of its own to keep each generated method small.
    df = df.withColumn("_ts_parsed", F.when(F.col("_ts_k") == jv.STRING, iso_text(F.col("_ts_s")).try_cast("timestamp_ntz")))
    df = df.withColumn("timestamp", normalize_timestamp(F.col("_ts"), F.col("_ts_t"), F.col("_ts_parsed")))
    is_obj = F.coalesce(F.col("rec_kind") == jv.OBJECT, F.lit(False))
    code = (
        F.when(~is_obj | ~F.col("md_ok"), F.lit(S.MALFORMED_RECORD))
        .when(F.size("missing_required") > 0, F.lit(S.MISSING_FIELD))
        .when(F.col("timestamp").isNull(), F.lit(S.BAD_TIMESTAMP))
        .when(F.col("type_error"), F.lit(S.MALFORMED_RECORD))
        .when(F.size("unknown_keys") > 0, F.lit(S.UNKNOWN_FIELD))
        .when(
            too_long_any(F.col("user_id"), F.col("action_type"), F.col("device"), F.col("location")),
            F.lit(S.TOO_LONG),
        )
    )
    df = df.withColumn("reject_code", code)
    reasons = F.create_map(*[x for k, r in S.REJECT_REASONS.items() for x in (F.lit(k), F.lit(r))])
    df = df.select(
        "*",
        F.element_at(reasons, F.col("reject_code")).alias("error_reason"),
        # A reject lists the failing required fields only when that is why it was rejected.
        F.when(F.col("reject_code") == S.MISSING_FIELD, F.col("missing_required"))
        .otherwise(empty_strings())
        .alias("missing_fields"),
    )
    return fence(df.drop(*[c for c in df.columns if c.startswith("_")]))


def staged_columns() -> list[Column]:
    """Staging columns of classified records: text cut to the mart limits where only trailing
    spaces make it too long (records over a limit otherwise were rejected as too_long)."""
    return [
        fit_to_limit(F.col("user_id"), S.KEY_LIMIT).alias("user_id"),
        F.col("timestamp"),
        fit_to_limit(F.col("action_type"), S.KEY_LIMIT).alias("action_type"),
        fit_to_limit(F.col("device"), S.TEXT_LIMIT).alias("device"),
        fit_to_limit(F.col("location"), S.TEXT_LIMIT).alias("location"),
    ]
