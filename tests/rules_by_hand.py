"""The staging rules written out in plain Python, record by record, as a test oracle.

Independent of the Spark code: it uses ``json`` and ``datetime`` and the rules as stated in prose, so
agreement between the two is evidence that the column expressions say what the rules say.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta

KNOWN = {"user_id", "action_type", "timestamp", "metadata", "device", "location", "load_ts"}
MONTHS = {
    m: i + 1
    for i, m in enumerate(
        ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
         "november", "december"]
    )
}
MONTHS.update({k[:3]: v for k, v in list(MONTHS.items()) if k != "may"})
LO = datetime(1677, 9, 21, 0, 12, 43, 145224)
HI = datetime(2262, 4, 11, 23, 47, 16, 854775)
_MISSING = object()


def parse_line(text: str):
    """The JSON value of a line, or ``_MISSING`` when it is not exactly one JSON value."""
    try:
        return json.loads(text)
    except ValueError:
        return _MISSING


def truthy(v) -> bool:
    if v is _MISSING or v is None:
        return False
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    return len(v) > 0


def text_of(v):
    """Scalar JSON value as text; numbers as written, booleans lower case."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return None


def _mk(y, mo, d, h=0, mi=0, s=0, frac=""):
    try:
        us = int((frac + "000000")[:6]) if frac else 0
        if h >= 24 or mi >= 60 or s >= 60:
            return None
        t = datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None
    return t if LO <= t <= HI else None


def parse_ts(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        t = datetime(1970, 1, 1) + timedelta(microseconds=v // 1000)
        return t if LO <= t <= HI else None
    if not isinstance(v, str):
        return None
    s = v.strip()
    time_part = r"(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?"
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?", s)
    if not m:
        m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})" + time_part, s) or re.fullmatch(r"(\d{4})(\d{2})(\d{2})" + time_part, s)
    if m:
        y, mo, d, h, mi, sec, fr = m.groups()
        return _mk(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0), fr or "")
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?", s)
    if m:
        a, b, y, h, mi, sec, fr = m.groups()
        a, b = int(a), int(b)
        mo, d = (a, b) if a <= 12 else (b, a)
        return _mk(int(y), mo, d, int(h or 0), int(mi or 0), int(sec or 0), fr or "")
    m = re.fullmatch(r"([A-Za-z]+)\.? (\d{1,2}),? (\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?", s)
    if m and m.group(1).lower() in MONTHS:
        name, d, y, h, mi, sec, fr = m.groups()
        return _mk(int(y), MONTHS[name.lower()], int(d), int(h or 0), int(mi or 0), int(sec or 0), fr or "")
    return None


def classify(rec) -> dict:
    """The staging outcome of one parsed record."""
    out = {"code": None, "missing": [], "staged": None}
    if not isinstance(rec, dict):
        out["code"] = "malformed_record"
        return out
    md = rec.get("metadata", _MISSING)
    if md is not _MISSING and md is not None and not isinstance(md, dict):
        out["code"] = "malformed_record"
        return out
    missing = [f for f in ("user_id", "action_type", "timestamp") if not truthy(rec.get(f, _MISSING))]
    out["missing"] = missing
    if missing:
        out["code"] = "missing_field"
        return out
    ts = parse_ts(rec["timestamp"])
    if ts is None:
        out["code"] = "bad_timestamp"
        return out
    md = md if isinstance(md, dict) else {}
    dev, loc = md.get("device"), md.get("location")
    if any(isinstance(x, (dict, list)) for x in (rec["user_id"], rec["action_type"], dev, loc)):
        out["code"] = "malformed_record"
        return out
    if set(rec) - KNOWN:
        out["code"] = "unknown_field"
        return out
    vals = [text_of(rec["user_id"]), text_of(rec["action_type"]), text_of(dev), text_of(loc)]
    limits = [50, 50, 100, 100]
    if any(v is not None and len(v.rstrip(" ")) > n for v, n in zip(vals, limits)):
        out["code"] = "too_long"
        return out
    cut = [v[:n] if v is not None and len(v) > n else v for v, n in zip(vals, limits)]
    out["staged"] = (cut[0], ts, cut[1], cut[2], cut[3])
    return out


def is_blank(line: str) -> bool:
    return line.strip(" \t\r\n\f\v") == ""
