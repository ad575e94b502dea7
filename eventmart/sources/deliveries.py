"""Raw deliveries: JSON Lines files and JSON-array files, as DataFrames of parsed records.

Two shapes of input reach the loader:

* JSON Lines: one record per line, identified by ``(file_path, line_no)``.  Lines are independent,
  so the work splits by line and scales with the input.
* JSON arrays: one delivery holds one array of records, identified by ``(file_id, record_pos)``.
  A delivery is parsed as a whole (one task per delivery), then exploded into records.

Both can be read from tables (``log_lines``/``log_files``) or from files in an inbox folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import json_values as jv
from eventmart.runtime import empty_files, fence, path_exists, spread

EMPTY, MALFORMED, RECORDS = "empty", "malformed_file", "records"

_BLANK = r"^[ \t\r\n\f\u000B]*$"


def is_blank(text_col) -> F.Column:
    return F.coalesce(text_col.rlike(_BLANK), F.lit(True))


def parse_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Non-blank lines of a JSON Lines input, each with its parsed record in ``rec``
    and its JSON kind in ``rec_kind`` (both NULL when the line is not exactly one JSON value)."""
    return jv.with_parsed(spread(lines).filter(~is_blank(F.col(text_col))), text_col, "rec")


def file_status(files: DataFrame) -> DataFrame:
    """Per delivery: ``file_status`` (records, empty or malformed_file), ``n_elements`` (array
    length; NULL for a malformed delivery) and ``elements``, the parsed array of variants."""
    parsed = jv.with_parsed(spread(files).withColumn("_blank", is_blank(F.col("content"))), "content", "_doc")
    parsed = parsed.withColumn("elements", F.when(~F.col("_blank"), jv.as_array(F.col("_doc"))))
    elements = F.col("elements")
    blank = F.col("_blank")
    status = (
        F.when(blank, F.lit(EMPTY))
        .when(elements.isNull(), F.lit(MALFORMED))
        .when(F.size(elements) == 0, F.lit(EMPTY))
        .otherwise(F.lit(RECORDS))
    )
    n = F.when(blank, F.lit(0)).otherwise(F.when(elements.isNotNull(), F.size(elements)))
    return fence(parsed.select(*files.columns, status.alias("file_status"), n.cast("int").alias("n_elements"), "elements"))


def explode_records(files_with_status: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element: the ``keep`` columns, ``record_pos`` (0-based), ``rec`` and its
    JSON kind ``rec_kind``."""
    exploded = files_with_status.select(*keep, F.posexplode("elements").alias("record_pos", "rec"))
    return exploded.withColumn("rec_kind", jv.kind(jv.type_name(F.col("rec"))))


def split_lines(files: DataFrame) -> DataFrame:
    """Whole files (``file_path``, ``value`` ...) to one row per line, numbered from 1.

    A final line break does not start an extra line; a ``\\r`` before a line break is dropped.
    """
    keep = [c for c in files.columns if c != "value"]
    body = F.regexp_replace("value", r"\n$", "")
    exploded = files.select(*keep, F.posexplode(F.split(body, "\n")).alias("_pos", "_line"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("long").alias("line_no"),
        F.regexp_replace("_line", "\r$", "").alias("line"),
    )


def read_inbox_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files under ``path`` as ``(file_path, line_no, line)`` rows.

    Each file is read whole and split into lines so that line numbers are exact; a file is one task,
    so very large inputs should arrive as many files.
    """
    raw = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return split_lines(raw)


def read_inbox_arrays(spark: SparkSession, path: str) -> DataFrame:
    """JSON-array files under ``path`` as deliveries: ``file_id``, ``file_path``, ``arrived_at``, ``content``.

    The id names the file and its modification time, so a new file at an old path is a new delivery.  Files without
    content count; a folder that doesn't exist has none.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_id string, file_path string, arrived_at timestamp_ntz, content string")
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = raw.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("written"), F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
    blank = spark.createDataFrame(empty_files(spark, path), "path string, written timestamp_ntz").withColumn("content", F.lit(""))
    named = F.concat("path", F.lit("@"), F.col("written").cast("string")).alias("file_id")
    return files.union(blank).select(named, F.col("path").alias("file_path"), F.col("written").alias("arrived_at"), "content")
