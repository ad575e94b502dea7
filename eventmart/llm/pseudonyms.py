"""Format-preserving pseudonyms for personal data.

A recognised value is mapped to another value of its own format by a keyed permutation: card numbers
stay card numbers with a valid check digit, addresses stay addresses, dates stay dates.  The mapping
depends only on key, kind and value, so equal values stay linked across documents, and no table of
pseudonyms is needed.  The permutation is a Feistel network over the next even number of bits, applied
again while its result lies outside the format ("cycle walking").  Long values are permuted in blocks that
depend on each other, so the work grows with their length only.
"""

from __future__ import annotations

import os
import re
import warnings
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address
from unicodedata import category

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sources.tables import read_table

ROUNDS = 8
#: Used unless a key is given; anyone who has the key can reverse the pseudonyms.
SAMPLE_KEY = "replace this key"

BLOCK = 64  # characters that are permuted as one number
REMEMBERED = 64  # longer values are not kept for their next occurrence

_HEX = "0123456789abcdef"
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers from 0 to ``size - 1``; it differs for each ``kind``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    n_bytes = half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            said = b"%s|%d|%d|" % (kind.encode(), size, i) + right.to_bytes(n_bytes, "big")
            shift = int.from_bytes(blake2b(said, key=key, digest_size=min(64, n_bytes)).digest(), "big")
            left, right = right, left ^ (shift & mask)
        value = left << half | right
        if value < size:
            return value


@lru_cache(maxsize=10_000)
def _alphabet(c: str) -> str:
    """The characters that can stand for ``c``: digits or letters of its case, from its 128 code points of Unicode."""
    kind, first = category(c), ord(c) & ~127
    return "".join(x for x in map(chr, range(first, first + 128)) if category(x) == kind) if kind[0] == "L" or kind == "Nd" else ""


def _permute_block(out: list[str], places: list[tuple[int, str]], key: bytes, kind: str) -> None:
    value, size = 0, 1
    for i, alphabet in places:
        value, size = value * len(alphabet) + alphabet.index(out[i]), size * len(alphabet)
    value = permute(value, size, key, kind)
    for i, alphabet in reversed(places):
        value, at = divmod(value, len(alphabet))
        out[i] = alphabet[at]


def permute_characters(text: str, key: bytes, kind: str, alphabet: Callable[[str], str] = _alphabet) -> str:
    """Exchange digits for digits and letters for letters of the same case; the rest stays.

    More than :data:`BLOCK` characters are permuted block by block, forwards and then backwards, each block
    under a key made from those before it.  So every block depends on the whole text.
    """
    places = [(i, letters) for i, c in enumerate(text) if (letters := alphabet(c))]
    n, out = -(-len(places) // BLOCK), list(text)
    blocks = [places[k * len(places) // n : (k + 1) * len(places) // n] for k in range(n)]
    if n == 1:
        _permute_block(out, places, key, kind)
        return "".join(out)
    for way in (1, -1):
        before = blake2b(key=key)
        for block in blocks[::way]:
            _permute_block(out, block, key, f"{kind}|{way}|{before.hexdigest()}")
            before.update("".join(out[i] for i, _ in block).encode())
    return "".join(out)


def _luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _into(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    each = iter(digits)
    return re.sub(r"\d", lambda _: next(each), shape)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 12 <= len(digits) <= 19:
        return None
    if digits[-1] == _luhn_digit(digits[:-1]):
        body = permute_characters(digits[:-1], key, "card")
        return _into(text, body + _luhn_digit(body))
    return _into(text, permute_characters(digits, key, "number"))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _long_address(text: str, key: bytes) -> str | None:
    """An IPv6 address of three groups or more; shorter ones look like names in program code."""
    if sum(map(bool, text.split(":"))) < 3 or not re.search(r"\d", text):
        return None
    try:
        value = int(IPv6Address(text))
    except ValueError:
        return None
    return str(IPv6Address(permute(value, 2**128, key, "long address")))


def _date(text: str, key: bytes) -> str | None:
    a, b, c = map(int, re.split(r"[-./]", text))
    year_first = a > 31
    year, month, day = (a, b, c) if year_first else (c, b, a)
    month_first = not year_first and month > 12
    if month_first:
        month, day = day, month
    try:
        at = date(year, month, day).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    new = date.fromordinal(_FIRST_DAY + permute(at, _DAYS, key, "date"))
    mark = re.search(r"[-./]", text)[0]
    if year_first:
        return f"{new.year:04}{mark}{new.month:02}{mark}{new.day:02}"
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    return f"{first:02}{mark}{second:02}{mark}{new.year:04}"


def _phone(text: str, key: bytes) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ (.-])", text)
    head = country[0] if country else ""
    rest = text[len(head) :]
    digits = re.sub(r"\D", "", rest)
    return head + _into(rest, permute_characters(digits, key, "phone")) if 7 <= len(digits) <= 14 else None


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_characters(plain[4:], key, "iban")
    each = iter(f"{plain[:2]}{98 - number(f'{body}{plain[:2]}00') % 97:02}{body}")
    return "".join(c if c == " " else next(each) for c in text)


def _secret(text: str, key: bytes) -> str:
    """Hexadecimal keys stay hexadecimal, and a prefix that names the kind of key stays."""
    for said, digits in ((str.lower, _HEX), (str.upper, _HEX.upper())):
        if text == said(text) and not text.isdigit() and set(text) <= set(digits):
            return permute_characters(text, key, "hex", lambda _: digits)
    prefix = re.match(r"AKIA(?=[0-9A-Z]{16}$)|(?:sk|pk|rk|gh[opsu])[-_](?=.{16})|", text)[0]
    return prefix + permute_characters(text[len(prefix) :], key, "secret")


def _whole(kind: str) -> Callable[[str, bytes], str]:
    return lambda text, key: permute_characters(text, key, kind)


def _email(text: str, key: bytes) -> str:
    name, host = text.rsplit("@", 1)
    return f"{permute_characters(name, key, 'email')}@{host}"


# Pattern and replacement of each kind; where two match from the same place, the first one counts.
# A group named "value" is the part to replace.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    # after "=", or after ":" if there is a digit; quoted ones may hold spaces
    "password": (
        r"(?ai:password|passwd|passphrase|pwd)(?:=|[\"']?[ \t]*:[ \t]*(?=[\"']?[^\s:]*\d))[\"']?"
        r"(?P<value>(?<=\")[^\s\"][^\"\n]*|(?<=')[^\s'][^'\n]*|[^\s\"']+)",
        _secret,
    ),
    "token": (
        r"(?ai:api[_-]?key|access[_-]?key|token|secret)[\"']?[ \t]*[=:][ \t]*[\"']?(?P<value>(?=[\w.+/-]*\d)[\w.+/-]{16,}=*)",
        _secret,
    ),
    "secret": (
        r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|[0-9A-Fa-f]{32,})(?![0-9A-Za-z])"
        r"|(?<![\w-])(?:sk|pk|rk|gh[opsu])[-_](?=[\w-]*\d)[\w-]{16,}",
        _secret,
    ),
    "email": (r"(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+", _email),
    "iban": (r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])", _iban),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "long address": (r"(?<![\w:.])[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:]{2,36}[0-9A-Fa-f](?!\w|:\w|\.\d)", _long_address),
    "date": (r"(?<![\d./-])(?:\d{4}([-./])\d{1,2}\1\d{1,2}|\d{1,2}([-./])\d{1,2}\2\d{4})(?![\d/-]|\.\d)", _date),
    "phone": (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)", _phone),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _whole("social")),
    "card": (r"(?<!\d)(?:\d{12,19}|\d{4}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,3})?)(?!\d)", _card),
}
_PATTERNS = [(kind, re.compile(pattern), "value" if "<value>" in pattern else 0) for kind, (pattern, _) in KINDS.items()]


# Every address, date or number to replace holds such a run.
_NUMBER = re.compile(r"\d[\d ().+/-]{5}")


def _possible_kinds(text: str) -> set[str]:
    """The kinds that a text may hold, from marks that each of their values has; this saves most searches."""
    lower, kinds = text.lower(), {"secret", "iban"}
    if "pass" in lower or "pwd" in lower:
        kinds.add("password")
    if "key" in lower or "token" in lower or "secret" in lower:
        kinds.add("token")
    if "@" in text:
        kinds.add("email")
    if text.count(":") > 1:
        kinds.add("long address")
    if _NUMBER.search(text):
        kinds |= {"address", "date", "phone", "social", "card"}
    return kinds


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with every recognised value replaced, and how many there were."""
    possible = _possible_kinds(text)
    found = [
        (match.start(part), rank, match.end(part), new)
        for rank, (kind, pattern, part) in enumerate(_PATTERNS)
        if kind in possible
        for match in pattern.finditer(text)
        if (new := _replacement(kind, match[part], key)) is not None
    ]
    out, at, n = [], 0, 0
    for begin, _, end, new in sorted(found):
        if begin >= at:
            out += text[at:begin], new
            at, n = end, n + 1
    return "".join([*out, text[at:]]), n


def _replacement(kind: str, text: str, key: bytes) -> str | None:
    return (_remembered if len(text) <= REMEMBERED else _replace)(kind, text, key)


def _replace(kind: str, text: str, key: bytes) -> str | None:
    return KINDS[kind][1](text, key)


_remembered = lru_cache(maxsize=50_000)(_replace)


def configured_key() -> str:
    """The key in the environment variable ``PSEUDONYM_KEY``; without it the sample key, with a warning."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can reverse pseudonyms made with the sample key", stacklevel=2)
    return key or SAMPLE_KEY


def pseudonymise_documents(docs: DataFrame, key: str = SAMPLE_KEY, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal data in its text column replaced; null texts stay null, empty ones empty.

    Equal values get equal pseudonyms in all rows, so repeated rows stay equal.  An empty table stays empty.
    ``count`` names a further column for the number of replaced values.
    """
    secret = blake2b(key.encode()).digest()

    @F.pandas_udf("text string, replaced int")
    def changed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(None, 0) if t is None else pseudonymise(t, secret) for t in batch], columns=["text", "replaced"]
            )

    names = docs.columns
    made = docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("row"), changed(docs[text]).alias("new"))
    kept = [F.col("new.text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in names]
    return made.select(*kept, *([F.col("new.replaced").alias(count)] if count else []))


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of values replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise_documents(docs, configured_key(), count="n_replaced")
