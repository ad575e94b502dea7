"""Table schemas, length limits and the vocabulary of reject codes."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Stored tables.  Keys are 64-bit on purpose: a 32-bit fact key runs out at 2.1 billion events.
STG_LOGS = _struct(
    ("user_id", STRING), ("timestamp", TS), ("action_type", STRING), ("device", STRING),
    ("location", STRING), ("is_processed", BOOL), ("load_ts", TS), ("batch_id", LONG),
)
DIM_USERS = _struct(("user_key", LONG), ("user_id", STRING), ("batch_id", LONG))
DIM_ACTIONS = _struct(("action_key", LONG), ("action_type", STRING), ("batch_id", LONG))
FACT_USER_ACTIONS = _struct(
    ("fact_key", LONG), ("user_key", LONG), ("action_key", LONG), ("event_timestamp", TS),
    ("device", STRING), ("location", STRING), ("batch_id", LONG),
)
LOADED_BATCHES = _struct(("batch_id", LONG), ("loaded_at", TS))

# Raw inputs as delivered.
LOG_LINES = _struct(("file_path", STRING), ("line_no", LONG), ("arrived_at", TS), ("line", STRING))
LOG_FILES = _struct(("file_id", LONG), ("file_path", STRING), ("arrived_at", TS), ("content", STRING))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "stg_logs": STG_LOGS,
    "dim_users": DIM_USERS,
    "dim_actions": DIM_ACTIONS,
    "fact_user_actions": FACT_USER_ACTIONS,
    "loaded_batches": LOADED_BATCHES,
    "merged_users": DIM_USERS,
    "merged_facts": FACT_USER_ACTIONS,
    "log_lines": LOG_LINES,
    "log_files": LOG_FILES,
}

# Columns the warehouse declares NOT NULL, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "stg_logs": ["user_id", "timestamp", "action_type", "load_ts", "batch_id"],
    "dim_users": ["user_key", "user_id", "batch_id"],
    "dim_actions": ["action_key", "action_type", "batch_id"],
    "fact_user_actions": ["fact_key", "user_key", "action_key", "event_timestamp", "batch_id"],
}

# varchar limits of the marts: business keys 50 characters, degenerate dimensions 100.
KEY_LIMIT = 50
TEXT_LIMIT = 100
LENGTH_LIMITS: dict[str, int] = {
    "user_id": KEY_LIMIT,
    "action_type": KEY_LIMIT,
    "device": TEXT_LIMIT,
    "location": TEXT_LIMIT,
}

# Required fields of a raw record, in the order they are reported when missing.
REQUIRED_FIELDS = ["user_id", "action_type", "timestamp"]

# Top-level keys a raw record may carry; any other key is schema drift.
KNOWN_KEYS = ["user_id", "action_type", "timestamp", "metadata", "device", "location", "load_ts"]

# Reject codes, in the order they are tested.
MALFORMED_FILE = "malformed_file"
MALFORMED_RECORD = "malformed_record"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
UNKNOWN_FIELD = "unknown_field"
TOO_LONG = "too_long"
REJECT_CODES = [MALFORMED_FILE, MALFORMED_RECORD, MISSING_FIELD, BAD_TIMESTAMP, UNKNOWN_FIELD, TOO_LONG]

# Reason text kept for compatibility with the existing reject files: it is the same for every
# record missing a required field, whichever field it is.
MISSING_FIELD_REASON = "Missing user_id or action_type"
REJECT_REASONS: dict[str, str] = {
    MALFORMED_FILE: "Delivery is not one JSON array",
    MALFORMED_RECORD: "Record is not a JSON object with the expected value types",
    MISSING_FIELD: MISSING_FIELD_REASON,
    BAD_TIMESTAMP: "Timestamp cannot be parsed",
    UNKNOWN_FIELD: "Record has a top-level key the staging table does not know",
    TOO_LONG: "Value exceeds the length limit of the marts",
}

# Fact columns that identify an event, used to order facts for key assignment.
FACT_EVENT_COLUMNS = ["user_key", "action_key", "event_timestamp", "device", "location"]
