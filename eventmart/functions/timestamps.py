"""Parse raw timestamps in mixed formats into one zone-less microsecond timestamp.

Every format is recognised with a regular expression, rewritten as ISO text without an offset and
cast once, so the result never depends on the session time zone and an impossible date gives NULL
instead of an error.  The expressions stay short on purpose: Java interprets a generated method that
grows too long, instead of compiling it, and every record then takes several times as long.  Accepted:

* ISO 8601 date or date-time, ``T`` or a space between, seconds optional, any fraction truncated
  to microseconds, a trailing ``Z`` or UTC offset ignored (``10:00+05:30`` is 10:00);
* ``yyyy/MM/dd`` and ``yyyyMMdd``, optionally followed by a time;
* ``MM/dd/yyyy`` with an optional time, read as ``dd/MM/yyyy`` only when the first number exceeds 12;
* English month names, full or three letters: ``June 5, 2025``;
* a JSON integer: nanoseconds since 1970-01-01 00:00, truncated to microseconds.

A date alone means midnight.  Anything else is NULL, as are times outside the range a nanosecond
timestamp can hold (1677-09-21 .. 2262-04-11).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions import json_values as jv

_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)?"
# Accepted formats with digits only, and how their groups make ISO text.
_FORMATS = [
    (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)" + _OFFSET + r")?\z", "$1 $2"),
    (r"^(\d{4})([/]?)(\d{2})\2(\d{2})\z", "$1-$3-$4"),
    # A first number that cannot be a month is the day.
    (r"^(0\d|1[0-2])/(\d{2})/(\d{4})(?: (\d{2}:\d{2}:\d{2}))?\z", "$3-$1-$2 $4"),
    (r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}:\d{2}:\d{2}))?\z", "$3-$2-$1 $4"),
]
_NAMED = r"^([A-Za-z]+) (\d{1,2}),? (\d{4})(?: (\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?))?\z"

# English month names, full and three-letter, lower case, with their month numbers.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# The range of a signed 64-bit nanosecond timestamp, in whole microseconds.
MIN_TS = "1677-09-21 00:12:43.145224"
MAX_TS = "2262-04-11 23:47:16.854775"
EPOCH = "1970-01-01 00:00:00"


def iso_text(text: Column) -> Column:
    """The text as ``yyyy-MM-dd``, with its time if it has one; NULL when no format matches."""
    months = F.create_map(*[F.lit(x) for k, v in MONTHS.items() for x in (k, f"-{v}-")])
    year, name, day, time = (F.regexp_extract(text, _NAMED, i) for i in (3, 1, 2, 4))
    named = F.concat(year, F.element_at(months, F.lower(name)), day, F.lit(" "), time)
    iso = F
    for pattern, template in _FORMATS:
        iso = iso.when(text.rlike(pattern), F.regexp_replace(text, pattern, template))
    return F.translate(iso.when(text.rlike(_NAMED), named), ",", ".")


def parse_timestamp_text(text: Column) -> Column:
    """Parse timestamp text in any accepted format; NULL when it is none of them."""
    return in_range(iso_text(text).try_cast("timestamp_ntz"))


def from_epoch_nanos(nanos: Column) -> Column:
    """Nanoseconds since the epoch to a timestamp, truncated (floored) to microseconds."""
    # Integral division: a double quotient would lose digits of 19-digit nanosecond values.
    micros = F.call_function("div", nanos - F.pmod(nanos, F.lit(1000)), F.lit(1000))
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))


def in_range(ts: Column) -> Column:
    lo = F.lit(MIN_TS).cast("timestamp_ntz")
    hi = F.lit(MAX_TS).cast("timestamp_ntz")
    return F.when((ts >= lo) & (ts <= hi), ts)


def normalize_timestamp(v: Column, t: Column, parsed: Column | None = None) -> Column:
    """Normalize a raw JSON timestamp value (variant ``v`` of type name ``t``) to
    ``timestamp_ntz``; NULL when unparseable.

    Strings are parsed as text; JSON integers are epoch nanoseconds; every other kind is NULL.
    ``parsed`` may carry the ``iso_text`` of a string, cast, when the caller computed it already.
    """
    if parsed is None:
        parsed = iso_text(jv.get(v, "string")).try_cast("timestamp_ntz")
    return F.when(t == "STRING", in_range(parsed)).when(t == "BIGINT", in_range(from_epoch_nanos(jv.get(v, "bigint"))))
