"""Staging: raw records to staging rows and quarantined rejects.

Everything here is a narrow projection over the parsed input (no shuffle): a record's fate depends
only on itself.  The run's load time and batch id are literals passed in, so a retried run gives the
same rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart import schemas as S
from eventmart.functions import json_values as jv
from eventmart.operators.records import classify_records, staged_columns
from eventmart.sources import deliveries as D


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify non-blank JSON Lines rows (``file_path``, ``line_no``, ``line`` ...)."""
    return classify_records(D.parse_lines(lines))


def classify_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify JSON-array deliveries.

    Returns ``(records, status)``: one classified row per array element (``file_id``,
    ``file_path``, ``arrived_at``, ``record_pos``, ...) and one status row per delivery.
    """
    status = D.file_status(files)
    records = D.explode_records(
        status.filter(F.col("file_status") == D.RECORDS), ["file_id", "file_path", "arrived_at"]
    )
    return classify_records(records), status.drop("elements")


def staged_rows(classified: DataFrame, id_cols: list[str]) -> DataFrame:
    """Records with no reject code, in staging columns, keyed by ``id_cols``."""
    return classified.filter(F.col("reject_code").isNull()).select(*id_cols, *staged_columns())


def malformed_file_rejects(status: DataFrame) -> DataFrame:
    """One reject per delivery that is not one JSON array, keeping its whole content."""
    return status.filter(F.col("file_status") == D.MALFORMED).select(
        "file_id",
        F.lit(None).cast("int").alias("record_pos"),
        F.lit(S.MALFORMED_FILE).alias("reject_code"),
        F.lit(S.REJECT_REASONS[S.MALFORMED_FILE]).alias("error_reason"),
        F.array().cast("array<string>").alias("missing_fields"),
        F.col("content").alias("raw"),
    )


def file_run_counts(files: DataFrame) -> DataFrame:
    """Per delivery and outcome (``staged`` or a reject code), the number of records.

    Empty deliveries give one ``empty`` row with 0 records, malformed ones one ``malformed_file``
    row with 1.  The counts of an array delivery sum to its length.  One pass over the deliveries:
    each is parsed once and exploded with ``posexplode_outer``, so a delivery without records still
    yields its one status row.
    """
    status = D.file_status(files)
    rows = status.select("file_id", "file_status", F.posexplode_outer("elements").alias("record_pos", "rec"))
    rows = rows.withColumn("rec_kind", F.when(F.col("rec").isNotNull(), jv.kind(jv.type_name(F.col("rec")))))
    classified = classify_records(rows)
    outcome = (
        F.when(F.col("file_status") == D.RECORDS, F.coalesce("reject_code", F.lit("staged")))
        .when(F.col("file_status") == D.EMPTY, F.lit("empty"))
        .otherwise(F.lit(S.MALFORMED_FILE))
    )
    counts = classified.groupBy("file_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(
        "file_id", "outcome", F.when(F.col("outcome") == "empty", F.lit(0)).otherwise(F.col("_n")).cast("long").alias("n_records")
    )
