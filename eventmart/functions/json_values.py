"""Column expressions over parsed JSON values (Spark ``VARIANT``).

Raw records are parsed once with ``try_parse_json`` and every later rule reads the variant.  This
keeps the JSON type of each value, which a string schema would lose (``0`` and ``"0"`` must be told
apart), and a bad value in one record cannot spoil its neighbours.

Most helpers take a value ``v`` together with its type name, kind and string form, which callers
compute once each in their own columns: the rules test them many times, and separate columns keep
both the work per record and the size of the generated plan small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON kinds as reported to users.
OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL = "object", "array", "string", "number", "boolean", "null"

# Members of the object that a text is parsed in; its own text must not add or repeat any.
_VALUE, _END = "~value~", "~end~"
_JSON_WS = " \t\r\n"


def type_name(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def kind(t: Column) -> Column:
    """object, array, string, number, boolean or null from a type name; NULL when absent."""
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit(OBJECT))
        .when(t.startswith("ARRAY"), F.lit(ARRAY))
        .when(t == "STRING", F.lit(STRING))
        .when(t == "BOOLEAN", F.lit(BOOLEAN))
        .when(t == "VOID", F.lit(NULL))
        .otherwise(F.lit(NUMBER))
    )


def kind_from_text(t: Column) -> Column:
    """The kind of a valid JSON text from its first character (``t`` trimmed of blanks)."""
    first = F.substring(t, 1, 1)
    return (
        F.when(first == "{", F.lit(OBJECT))
        .when(first == "[", F.lit(ARRAY))
        .when(first == '"', F.lit(STRING))
        .when(first.isin("t", "f"), F.lit(BOOLEAN))
        .when(first == "n", F.lit(NULL))
        .otherwise(F.lit(NUMBER))
    )


def with_parsed(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out`` (the parsed variant) and ``out + '_kind'`` (its JSON kind) for JSON text.

    Both are NULL unless the whole text is one JSON value.  ``try_parse_json`` stops after the first
    complete value, so the text is parsed as a member of an object with a closing mark: text that ends early
    leaves out the mark, and text that goes on adds members.  The kind comes from the first character, which is
    much cheaper than typing the whole parsed record.  A key that an object repeats keeps its last value, which is a
    setting of the session (``spark.sql.variant.allowDuplicateKeys``).
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tmp_v = f"__{out}_v"
    wrapped = F.concat(F.lit(f'{{"{_VALUE}":'), F.col(text_col), F.lit(f',"{_END}":1}}'))
    df = df.select("*", members(F.call_function("try_parse_json", wrapped)).alias(tmp_v))
    whole = F.coalesce(F.sort_array(F.map_keys(tmp_v)) == F.array(F.lit(_END), F.lit(_VALUE)), F.lit(False))
    keep = [c for c in df.columns if c != tmp_v]
    df = df.select("*", whole.alias("__whole"))
    first = kind_from_text(F.trim(F.col(text_col), F.lit(_JSON_WS)))
    return df.select(
        *keep,
        F.when(F.col("__whole"), F.element_at(tmp_v, _VALUE)).alias(out),
        F.when(F.col("__whole"), first).alias(f"{out}_kind"),
    )


def field(v: Column, name: str) -> Column:
    """The value under top-level key ``name`` as a variant; SQL NULL when absent or ``v`` is not an object."""
    return F.call_function("try_variant_get", v, F.lit(f"$.{name}"), F.lit("variant"))


def as_array(v: Column) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))


def members(v: Column) -> Column:
    """The top-level keys of an object variant with their values, as a map (NULL for other kinds)."""
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("map<string,variant>"))


def object_keys(v: Column) -> Column:
    """Top-level keys of an object variant (NULL for other kinds)."""
    return F.map_keys(members(v))


def get(v: Column, type_name_: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(type_name_))


def is_truthy(v: Column, t: Column, k: Column, text: Column) -> Column:
    """Python truthiness of a JSON value; never NULL (an absent value is falsy).

    ``t``, ``k`` and ``text`` are the value's type name, kind and string form, each computed once
    by the caller.  Falsy: absent, null, "", any zero number, false, [] and {}; the strings "0"
    and " " are truthy.
    """
    truthy = (
        F.when(k == STRING, text != "")
        .when(k == NUMBER, get(v, "double") != 0)
        .when(k == BOOLEAN, text == "true")
        .when(k == ARRAY, F.call_function("to_json", v) != "[]")
        .when(k == OBJECT, t != "OBJECT<>")
        .otherwise(F.lit(False))
    )
    return F.coalesce(truthy, F.lit(False))


def is_container(k: Column) -> Column:
    """True when the value (of kind ``k``) is an object or an array; never NULL."""
    return F.coalesce(k.isin(OBJECT, ARRAY), F.lit(False))


def as_text(k: Column, text: Column) -> Column:
    """A scalar JSON value as text: strings unchanged, numbers in JSON notation, booleans as
    ``true``/``false``; NULL for absent, null, objects and arrays.  ``text`` is ``get(v, "string")``."""
    return F.when(k.isin(STRING, NUMBER, BOOLEAN), text)


def to_json_text(v: Column) -> Column:
    return F.call_function("to_json", v)
