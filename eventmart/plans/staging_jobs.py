"""Staging jobs over a tables folder: classification reports and staging runs.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw deliveries
(``log_lines.parquet``: one row per JSON Lines line; ``log_files.parquet``: one row per JSON-array
delivery) and the stored tables.  Jobs that write (the staging runs) write into a fresh warehouse
folder under the cluster's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart import schemas as S
from eventmart.functions import json_values as jv
from eventmart.operators import quality as Q
from eventmart.operators import staging as st
from eventmart.plans.staging import StagingRun, stage_files, stage_lines
from eventmart.plans.warehouse import Warehouse
from eventmart.runtime import scratch_dir
from eventmart.sources import deliveries as D
from eventmart.sources.tables import read_table

# The run time and batch id a staging run over the whole inbox uses unless told otherwise.
RUN_TS = datetime(2025, 7, 3, 2, 0, 0)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.classify_lines(_lines(spark, tables_dir))


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_lines(spark, tables_dir).filter(F.col("rec_kind") == jv.OBJECT)


# -- classification reports ----------------------------------------------------------------------


def scan_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every delivery that is one JSON array: position, JSON kind, key count."""
    status = D.file_status(_files(spark, tables_dir)).filter(F.col("file_status") == D.RECORDS)
    records = D.explode_records(status, ["file_id"])
    return records.select(
        "file_id",
        F.col("record_pos").cast("int"),
        F.col("rec_kind").alias("element_type"),
        F.when(F.col("rec_kind") == jv.OBJECT, F.size(jv.object_keys(F.col("rec")))).cast("int").alias("n_keys"),
    )


def skip_empty_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: records, empty or malformed_file, with its array length."""
    return D.file_status(_files(spark, tables_dir)).select("file_id", "file_status", "n_elements")


def split_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON-object line: whether all three required fields are present and truthy."""
    return _objects(spark, tables_dir).select(
        "file_path",
        "line_no",
        (F.size("missing_required") == 0).alias("ok"),
        F.col("missing_required").alias("missing_fields"),
    )


def tag_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with its first applicable reject code."""
    return classified_lines(spark, tables_dir).filter(F.col("reject_code").isNotNull()).select(
        "file_path", "line_no", "reject_code", "error_reason", "missing_fields"
    )


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON-object line whose timestamp is a string or number: the raw text and the parsed time."""
    return _objects(spark, tables_dir).filter(F.col("timestamp_kind").isin(jv.STRING, jv.NUMBER)).select(
        "file_path", "line_no", F.col("raw_timestamp").alias("raw"), F.col("timestamp").alias("ts")
    )


def drop_bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with every required field present but a timestamp that does not parse."""
    return _objects(spark, tables_dir).filter(
        (F.size("missing_required") == 0) & F.col("timestamp").isNull()
    ).select("file_path", "line_no", "raw_timestamp")


def flatten_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device and location lifted out of metadata, for lines whose metadata is absent, null or an object."""
    return _objects(spark, tables_dir).filter(F.col("md_ok")).select("file_path", "line_no", "device", "location")


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys as text, the type-error flag and unknown top-level keys, per JSON-object line."""
    return _objects(spark, tables_dir).select(
        "file_path", "line_no", "user_id", "action_type", "type_error", "unknown_keys"
    )


CHECK_LENGTHS_SQL = """
WITH cells AS (
  SELECT 'user_id' AS column_name, user_id AS value, 50 AS lim FROM stg_logs
  UNION ALL SELECT 'action_type', action_type, 50 FROM stg_logs
  UNION ALL SELECT 'device', device, 100 FROM stg_logs
  UNION ALL SELECT 'location', location, 100 FROM stg_logs)
SELECT column_name, value, CAST(length(rtrim(value, ' ')) AS INTEGER) AS char_length, COUNT(*) AS n_rows
FROM cells WHERE value IS NOT NULL AND length(rtrim(value, ' ')) > lim GROUP BY column_name, value
"""


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged values too long for the marts."""
    return Q.check_lengths(read_table(spark, tables_dir, "stg_logs"))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and outcome, the records staged or rejected by code in one staging run."""
    return st.file_run_counts(_files(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per arrival date and code, with their share of the day's non-blank lines.

    One pass: lines are counted per (date, code), accepted lines under a NULL code, and the day's
    total comes from a window over that small result.
    """
    c = classified_lines(spark, tables_dir).withColumn("arrival_date", F.to_date("arrived_at"))
    per = c.groupBy("arrival_date", "reject_code").agg(
        F.count(F.lit(1)).alias("n_rejects"), F.count_distinct("file_path").alias("n_files")
    )
    day = F.sum("n_rejects").over(Window.partitionBy("arrival_date"))
    return per.select("*", (F.col("n_rejects") / day).alias("share")).filter(F.col("reject_code").isNotNull())


def unknown_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys the staging table does not know, with how often and since when they appear."""
    keys = _objects(spark, tables_dir).select(
        "file_path", "arrived_at", F.explode("unknown_keys").alias("field_name")
    )
    return keys.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_path").alias("n_files"),
        F.min("arrived_at").alias("first_arrival"),
    )


DUPLICATE_DELIVERIES_SQL = """
WITH f AS (SELECT * FROM log_files WHERE trim(content, ' \t\r\n') <> '' AND content <> '[]'
           AND NOT regexp_full_match(content, '\\s*\\[\\s*\\]\\s*'))
SELECT arg_min(file_id, (arrived_at, file_id)) AS first_file_id, list_sort(list(file_id)) AS file_ids,
       COUNT(*) AS n_deliveries, COUNT(DISTINCT file_path) AS n_paths
FROM f GROUP BY content HAVING COUNT(*) > 1
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose content repeats another byte for byte.

    Content is grouped by its SHA-256 digest and length rather than by the text itself, so the
    shuffle moves 40 bytes per delivery instead of whole files.
    """
    files = D.file_status(_files(spark, tables_dir)).filter(F.col("file_status") != D.EMPTY)
    digest = files.select(
        "file_id", "file_path", "arrived_at", F.sha2(F.col("content"), 256).alias("_h"), F.length("content").alias("_n")
    )
    groups = digest.groupBy("_h", "_n").agg(
        F.min(F.struct("arrived_at", "file_id")).getField("file_id").alias("first_file_id"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("file_path").alias("n_paths"),
    )
    return groups.filter(F.col("n_deliveries") > 1).select("first_file_id", "file_ids", "n_deliveries", "n_paths")


# -- staging runs ----------------------------------------------------------------------------------


def run_line_staging(spark: SparkSession, tables_dir: str, batch_id: int | None = None, load_ts: datetime = RUN_TS) -> tuple[Warehouse, StagingRun]:
    """Stage all of ``log_lines`` as one new batch of a fresh warehouse over ``tables_dir``."""
    wh = Warehouse(spark, scratch_dir(spark, "warehouse"), base_dir=tables_dir)
    batch = batch_id if batch_id is not None else wh.next_batch_id()
    return wh, stage_lines(wh, _lines(spark, tables_dir), batch, load_ts)


def run_file_staging(spark: SparkSession, tables_dir: str, batch_id: int | None = None, load_ts: datetime = RUN_TS) -> tuple[Warehouse, StagingRun]:
    """Stage all of ``log_files`` as one new batch of a fresh warehouse over ``tables_dir``."""
    wh = Warehouse(spark, scratch_dir(spark, "warehouse"), base_dir=tables_dir)
    batch = batch_id if batch_id is not None else wh.next_batch_id()
    return wh, stage_files(wh, _files(spark, tables_dir), batch, load_ts)


def stage_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every JSON Lines delivery; the staged rows keyed by file path and line number."""
    _, run = run_line_staging(spark, tables_dir)
    return run.staged.select(
        F.col("source").alias("file_path"), F.col("position").alias("line_no"),
        "user_id", "timestamp", "action_type", "device", "location",
    )


def stamp_load_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load time each row of one staging run carries: the run's single time."""
    _, run = run_line_staging(spark, tables_dir, load_ts=RUN_TS)
    return run.staged.select(F.col("source").alias("file_path"), F.col("position").alias("line_no"), "load_ts")


def default_unprocessed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed flag each newly staged row starts with: false."""
    _, run = run_line_staging(spark, tables_dir)
    return run.staged.select(F.col("source").alias("file_path"), F.col("position").alias("line_no"), "is_processed")


def stage_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every JSON-array delivery; the staged rows keyed by delivery id and array position."""
    _, run = run_file_staging(spark, tables_dir)
    return run.staged.select(
        F.col("source").cast("long").alias("file_id"), F.col("position").cast("int").alias("record_pos"),
        "user_id", "timestamp", "action_type", "device", "location",
    )


def write_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every JSON-array delivery and read back the rejects written for the batch."""
    _, run = run_file_staging(spark, tables_dir)
    return run.rejects.select(
        F.col("source").cast("long").alias("file_id"),
        F.col("position").cast("int").alias("record_pos"),
        "reject_code",
        "error_reason",
        "missing_fields",
        "raw",
    )


def append_staging(spark: SparkSession, tables_dir: str, batch_id: int = 31, load_ts: datetime = RUN_TS) -> DataFrame:
    """Append one staging run to ``stg_logs`` as ``batch_id``, run the same append again, and read
    the table back: the retry must replace the batch, not add to it."""
    wh, _ = run_line_staging(spark, tables_dir, batch_id=batch_id, load_ts=load_ts)
    stage_lines(wh, _lines(spark, tables_dir), batch_id, load_ts)
    return wh.stg_logs().select(*S.STG_LOGS.fieldNames())
