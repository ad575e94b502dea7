"""Record classification on hand-written records (all made up for the test)."""

import re

import pytest
from pyspark.sql import functions as F

from eventmart.functions import json_values as jv
from eventmart.operators import staging as st

GOOD = '{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01T10:00:00", "metadata": {"device": "mobile", "location": "loc_1"}}'

CASES = [
    (GOOD, None, []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01"}', None, []),
    ('{"action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": null, "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": "", "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": 0, "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": 0.0, "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": false, "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": [], "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": {}, "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"user_id": "0", "action_type": "click", "timestamp": "2024-03-01"}', None, []),
    ('{"user_id": " ", "action_type": "click", "timestamp": "2024-03-01"}', None, []),
    ('{"user_id": 12, "action_type": "click", "timestamp": "2024-03-01"}', None, []),
    ('{"User_ID": "u1", "action_type": "click", "timestamp": "2024-03-01"}', "missing_field", ["user_id"]),
    ('{"action_type": "click", "timestamp": "bad"}', "missing_field", ["user_id"]),
    ('{"user_id": "u1", "action_type": "", "timestamp": 0}', "missing_field", ["action_type", "timestamp"]),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "not-a-date"}', "bad_timestamp", []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "metadata": null}', None, []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "metadata": "x"}', "malformed_record", []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "metadata": "x", "user": 1}', "malformed_record", []),
    ("5", "malformed_record", []),
    ("null", "malformed_record", []),
    ('"x"', "malformed_record", []),
    ("[1, 2]", "malformed_record", []),
    ('{"user_id": "u1", "action_type": "click"', "malformed_record", []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01"} trailing', "malformed_record", []),
    ('{"user_id": {"id": 1}, "action_type": "click", "timestamp": "2024-03-01"}', "malformed_record", []),
    ('{"user_id": "u1", "action_type": ["click"], "timestamp": "2024-03-01"}', "malformed_record", []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "metadata": {"device": [1]}}', "malformed_record", []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "session": "s"}', "unknown_field", []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "is_processed": true}', "unknown_field", []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "device": "tv", "load_ts": 1}', None, []),
    ('{"user_id": "' + "u" * 50 + '", "action_type": "click", "timestamp": "2024-03-01"}', None, []),
    ('{"user_id": "' + "u" * 51 + '", "action_type": "click", "timestamp": "2024-03-01"}', "too_long", []),
    ('{"user_id": "' + "u" * 50 + '   ", "action_type": "click", "timestamp": "2024-03-01"}', None, []),
    ('{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "metadata": {"device": "' + "d" * 101 + '"}}', "too_long", []),
]


def _classify(spark, lines):
    df = spark.createDataFrame([("f", i + 1, None, line) for i, line in enumerate(lines)],
                               "file_path string, line_no long, arrived_at timestamp_ntz, line string")
    return {r["line_no"]: r for r in st.classify_lines(df).collect()}


def test_codes(spark):
    got = _classify(spark, [c for c, _, _ in CASES])
    for i, (line, code, missing) in enumerate(CASES):
        r = got[i + 1]
        assert r["reject_code"] == code, line
        assert list(r["missing_fields"]) == missing, line


def test_values(spark):
    lines = [
        GOOD,
        '{"user_id": 12, "action_type": "Click", "timestamp": "2024-03-01", "metadata": {"device": null, "x": 1}}',
        '{"user_id": "u1", "action_type": "click", "timestamp": "2024-03-01", "device": "tv"}',
        '{"user_id": "' + "u" * 50 + '   ", "action_type": "click ", "timestamp": "2024-03-01", "metadata": {"location": "Varøy"}}',
    ]
    got = _classify(spark, lines)
    assert (got[1]["user_id"], got[1]["device"], got[1]["location"]) == ("u1", "mobile", "loc_1")
    assert (got[2]["user_id"], got[2]["action_type"], got[2]["device"]) == ("12", "Click", None)
    assert got[3]["device"] is None
    assert got[4]["location"] == "Varøy" and got[4]["action_type"] == "click "
    staged = {r[0]: r for r in st.staged_rows(spark.createDataFrame(
        [("f", 1, None, lines[3])], "file_path string, line_no long, arrived_at timestamp_ntz, line string"
    ).transform(st.classify_lines), ["line_no"]).collect()}
    assert staged[1]["user_id"] == "u" * 50


def test_generated_methods_are_short_enough_to_compile(spark, capsys):
    """Java interprets methods of over 8,000 bytes, which makes each record several times as slow."""
    lines = spark.range(8).select(F.lit("f").alias("file_path"), F.col("id").alias("line_no"), F.to_json(F.struct("id")).alias("line"))
    st.classify_lines(lines).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_blank_lines_are_skipped(spark):
    got = _classify(spark, ["", "   ", "\t", GOOD])
    assert list(got) == [4]


@pytest.mark.parametrize("content,status,n", [
    ("", "empty", 0), ("  \n", "empty", 0), ("[]", "empty", 0), ("[ ]", "empty", 0),
    ('[{"a": 1}, 5]', "records", 2), ('[\n  {"a": 1}\n]', "records", 1),
    ('{"a": 1}', "malformed_file", None), ('[{"a": 1}', "malformed_file", None),
    ('{"a": 1}\n{"a": 2}', "malformed_file", None), ("null", "malformed_file", None),
])
def test_file_status(spark, content, status, n):
    from eventmart.sources.deliveries import file_status
    df = spark.createDataFrame([(1, "p", None, content)], "file_id long, file_path string, arrived_at timestamp_ntz, content string")
    r = file_status(df).first()
    assert (r["file_status"], r["n_elements"]) == (status, n)


# Deliberately corrupted text, made up for this test.
@pytest.mark.parametrize(
    "text, kind",
    [
        ('{"a": 1}{"a": 2}', None), ('{"a": 1}}', None), ('{"a": 1},{"a": 2}', None), ("[1][2]", None), ('1,"x":2', None),
        (' {"a": 1} ', "object"), ("[1, 2]", "array"), ("null", "null"), ("5", "number"), ('"}"', "string"),
    ],
)
def test_text_is_one_json_value(spark, text, kind):
    row = jv.with_parsed(spark.createDataFrame([(text,)], "t string"), "t", "v").select("v_kind").first()
    assert row[0] == kind


def test_classification_is_compiled(spark, capsys):
    """Spark interprets functions that take a lambda, and Java generated methods of more than 8,000 bytes of code."""
    lines = spark.range(1).selectExpr("'f' file_path", "id line_no", "string(id) line")
    classified = st.classify_lines(lines)
    classified.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    classified.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
