"""Streaming jobs on a small inbox written by the test (all records made up for the test)."""

import os
from datetime import datetime

from eventmart.plans.mart_jobs import daily_load

GOOD = '{"user_id": "u%d", "action_type": "click", "timestamp": "2025-06-01T10:%02d:00"}'


def _write(path, lines, when):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (when, when))


def test_batch_inbox_readers(spark, scratch):
    from eventmart.sources.deliveries import read_inbox_arrays, read_inbox_lines
    _write(f"{scratch}/lines/x.jsonl", [GOOD % (1, 1), "", GOOD % (2, 2)], 0)
    got = sorted((r["file_path"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in read_inbox_lines(spark, f"{scratch}/lines").collect())
    assert got == [("x.jsonl", 1, GOOD % (1, 1)), ("x.jsonl", 2, ""), ("x.jsonl", 3, GOOD % (2, 2))]
    _write(f"{scratch}/arrays/d.json", ["[", GOOD % (3, 3), "]"], 0)
    content = read_inbox_arrays(spark, f"{scratch}/arrays").first()["content"]
    assert content.startswith("[") and "u3" in content
