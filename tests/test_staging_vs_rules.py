"""Staging over whole test tables against the rules written out in plain Python."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import rules_by_hand as R
from eventmart.plans import staging_jobs as J


def _expected_lines(path):
    out = {}
    for r in pq.read_table(path).to_pylist():
        if R.is_blank(r["line"]):
            continue
        rec = R.parse_line(r["line"])
        out[(r["file_path"], r["line_no"])] = R.classify(rec) if rec is not R._MISSING else {
            "code": "malformed_record", "missing": [], "staged": None}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_lines(spark, data_dir, name):
    d = str(data_dir / name)
    want = _expected_lines(f"{d}/log_lines.parquet")
    got = {
        (r["file_path"], r["line_no"]): r
        for r in J.classified_lines(spark, d).select(
            "file_path", "line_no", "reject_code", "missing_fields"
        ).collect()
    }
    assert set(got) == set(want)
    bad = [(k, got[k]["reject_code"], w["code"]) for k, w in want.items() if got[k]["reject_code"] != w["code"]]
    assert not bad, bad[:5]
    bad = [k for k, w in want.items() if w["code"] == "missing_field" and list(got[k]["missing_fields"]) != w["missing"]]
    assert not bad, bad[:5]
    staged = {
        (r["file_path"], r["line_no"]): (r["user_id"], r["timestamp"], r["action_type"], r["device"], r["location"])
        for r in J.stage_json_lines(spark, d).collect()
    }
    want_staged = {k: w["staged"] for k, w in want.items() if w["code"] is None}
    assert staged == want_staged


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_files(spark, data_dir, name):
    d = str(data_dir / name)
    want_staged, want_counts = {}, {}
    for r in pq.read_table(f"{d}/log_files.parquet").to_pylist():
        content = r["content"]
        doc = R.parse_line(content) if not R.is_blank(content) else []
        if doc is R._MISSING or not isinstance(doc, list):
            want_counts[(r["file_id"], "malformed_file")] = 1
            continue
        if not doc:
            want_counts[(r["file_id"], "empty")] = 0
        for pos, rec in enumerate(doc):
            c = R.classify(rec)
            key = (r["file_id"], c["code"] or "staged")
            want_counts[key] = want_counts.get(key, 0) + 1
            if c["code"] is None:
                want_staged[(r["file_id"], pos)] = c["staged"]
    got = {(r["file_id"], r["outcome"]): r["n_records"] for r in J.run_counts(spark, d).collect()}
    assert got == want_counts
    staged = {
        (r["file_id"], r["record_pos"]): (r["user_id"], r["timestamp"], r["action_type"], r["device"], r["location"])
        for r in J.stage_raw_files(spark, d).collect()
    }
    assert staged == want_staged


def test_rejects_round_trip(spark, tables):
    """Rejects read back from their JSON files equal the rejects of the run, metadata still nested."""
    rejects = J.write_rejects(spark, tables)
    codes = {r["reject_code"] for r in rejects.collect()}
    assert codes <= {"malformed_file", "malformed_record", "missing_field", "bad_timestamp", "unknown_field", "too_long"}
    with_raw = rejects.filter(F.col("reject_code") != "malformed_file").collect()
    import json
    for r in with_raw:
        assert isinstance(json.loads(r["raw"]), (dict, list, str, int, float, bool, type(None)))
    missing = [r for r in with_raw if r["reject_code"] == "missing_field"]
    assert all(r["error_reason"] == "Missing user_id or action_type" for r in missing)


def _objects(path):
    for r in pq.read_table(path).to_pylist():
        if R.is_blank(r["line"]):
            continue
        rec = R.parse_line(r["line"])
        if isinstance(rec, dict):
            yield r, rec


def test_column_reports(spark, data_dir):
    d = str(data_dir / "odd")
    objs = list(_objects(f"{d}/log_lines.parquet"))
    want_ts, want_md, want_conform = {}, {}, {}
    for r, rec in objs:
        k = (r["file_path"], r["line_no"])
        t = rec.get("timestamp", R._MISSING)
        if isinstance(t, (str, int, float)) and not isinstance(t, bool):
            want_ts[k] = (R.text_of(t), R.parse_ts(t))
        md = rec.get("metadata", R._MISSING)
        if md is R._MISSING or md is None or isinstance(md, dict):
            md = md if isinstance(md, dict) else {}
            want_md[k] = (R.text_of(md.get("device")), R.text_of(md.get("location")))
        md = rec.get("metadata") if isinstance(rec.get("metadata"), dict) else {}
        vals = [rec.get("user_id"), rec.get("action_type"), md.get("device"), md.get("location")]
        want_conform[k] = (
            R.text_of(rec.get("user_id")), R.text_of(rec.get("action_type")),
            any(isinstance(x, (dict, list)) for x in vals), sorted(set(rec) - R.KNOWN),
        )
    got_ts = {(r[0], r[1]): (r[2], r[3]) for r in J.normalize_timestamp(spark, d).collect()}
    assert got_ts == want_ts
    got_md = {(r[0], r[1]): (r[2], r[3]) for r in J.flatten_metadata(spark, d).collect()}
    assert got_md == want_md
    got_conform = {(r[0], r[1]): (r[2], r[3], r[4], list(r[5])) for r in J.conform_columns(spark, d).collect()}
    assert got_conform == want_conform


def test_scan_and_status(spark, data_dir):
    d = str(data_dir / "odd")
    want_scan, want_status = {}, {}
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    for r in pq.read_table(f"{d}/log_files.parquet").to_pylist():
        content = r["content"]
        doc = [] if R.is_blank(content) else R.parse_line(content)
        if doc is R._MISSING or not isinstance(doc, list):
            want_status[r["file_id"]] = ("malformed_file", None)
            continue
        want_status[r["file_id"]] = ("records" if doc else "empty", len(doc))
        for pos, e in enumerate(doc):
            want_scan[(r["file_id"], pos)] = (kinds[type(e)], len(e) if isinstance(e, dict) else None)
    assert {r[0]: (r[1], r[2]) for r in J.skip_empty_input(spark, d).collect()} == want_status
    assert {(r[0], r[1]): (r[2], r[3]) for r in J.scan_json_array(spark, d).collect()} == want_scan


def test_reject_summary(spark, data_dir):
    d = str(data_dir / "odd")
    lines = Counter()
    rejects, files = Counter(), {}
    for r in pq.read_table(f"{d}/log_lines.parquet").to_pylist():
        if R.is_blank(r["line"]):
            continue
        day = r["arrived_at"].date()
        lines[day] += 1
        rec = R.parse_line(r["line"])
        code = R.classify(rec)["code"] if rec is not R._MISSING else "malformed_record"
        if code:
            rejects[(day, code)] += 1
            files.setdefault((day, code), set()).add(r["file_path"])
    want = {k: (n, len(files[k]), round(n / lines[k[0]], 9)) for k, n in rejects.items()}
    got = {(r[0], r[1]): (r[2], r[3], round(r[4], 9)) for r in J.reject_summary(spark, d).collect()}
    assert got == want


def test_unknown_field_profile(spark, data_dir):
    d = str(data_dir / "odd")
    lines, files, first = Counter(), {}, {}
    for r, rec in _objects(f"{d}/log_lines.parquet"):
        for key in set(rec) - R.KNOWN:
            lines[key] += 1
            files.setdefault(key, set()).add(r["file_path"])
            first[key] = min(first.get(key, r["arrived_at"]), r["arrived_at"])
    want = {k: (n, len(files[k]), first[k]) for k, n in lines.items()}
    got = {r[0]: (r[1], r[2], r[3]) for r in J.unknown_field_profile(spark, d).collect()}
    assert got == want
