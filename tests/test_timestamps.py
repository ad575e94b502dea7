"""Timestamp normalization: every accepted format, the rejects, and time-zone independence."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventmart.functions import json_values as jv
from eventmart.functions.timestamps import normalize_timestamp, parse_timestamp_text

CASES = [
    ('"2024-03-01T10:00:00"', datetime(2024, 3, 1, 10)),
    ('"2024-03-01T10:00:00Z"', datetime(2024, 3, 1, 10)),
    ('"2024-03-01T10:00:00+05:30"', datetime(2024, 3, 1, 10)),
    ('"2024-03-01T10:00:00-07:00"', datetime(2024, 3, 1, 10)),
    ('"2024-03-01 10:00"', datetime(2024, 3, 1, 10)),
    ('"2024-03-01"', datetime(2024, 3, 1)),
    ('"2024/03/01"', datetime(2024, 3, 1)),
    ('"20240301"', datetime(2024, 3, 1)),
    ('"March 1, 2024"', datetime(2024, 3, 1)),
    ('"Mar 1, 2024"', datetime(2024, 3, 1)),
    ('"June 28, 2025"', datetime(2025, 6, 28)),
    ('"03/04/2024 10:00:00"', datetime(2024, 3, 4, 10)),
    ('"13/04/2024"', datetime(2024, 4, 13)),
    ('"03/10/2024 02:30:00"', datetime(2024, 3, 10, 2, 30)),
    ("1709287200000000000", datetime(2024, 3, 1, 10)),
    ("1709287200", datetime(1970, 1, 1, 0, 0, 1, 709287)),
    ('"2024-03-01T10:00:00.123456789"', datetime(2024, 3, 1, 10, 0, 0, 123456)),
    ('"2024-03-01T10:00:00.5"', datetime(2024, 3, 1, 10, 0, 0, 500000)),
    ('"2025/06/01 10:00"', None),
    ('"2025-6-1"', None),
    ('" 2025-06-01 "', None),
    ('"2262-04-11 23:47:17"', None),
    ('"not-a-date"', None),
    ('"2024-02-30"', None),
    ('"9999-01-01"', None),
    ('"now"', None),
    ('"10:00:00"', None),
    ('"NaT"', None),
    ('"31/31/2025"', None),
    ('""', None),
    ("true", None),
    ("1.5", None),
    ('{"a": 1}', None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_formats(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, text string")
        df = jv.with_parsed(df, "text", "v")
        got = dict(df.select("i", normalize_timestamp(F.col("v"), jv.type_name(F.col("v"))).alias("ts")).collect())
        for i, (text, want) in enumerate(CASES):
            assert got[i] == want, f"{text}: {got[i]} != {want}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text", ["2025-06-01\n", "2025-06-01 10:00:00\n", "June. 5 2025", "06/01/2025 10:00", "20250601\n", "June 5, 2025\n"])
def test_text_that_only_looks_like_a_time(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_timestamp_text(F.col("t"))).first()[0] is None
