"""Column helpers over JSON payloads held as Spark VARIANT values.

Every response body is parsed once with ``try_parse_json`` into a VARIANT;
fields, key sets and JSON kinds are then read from that binary form with
built-in expressions, so the work stays inside whole-stage codegen and no
Python runs per row.

A VARIANT keeps the distinction between an absent key (SQL NULL) and an
explicit JSON null (a variant null), which the backfill rules depend on.
It normalises ``185.0`` to a decimal of scale 0, so integer-versus-fraction
is judged from the stored type, not from the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def path(key: str) -> str:
    """A variant path that selects one top-level key, dots and quotes included."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def parse(body: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed or empty text gives NULL."""
    return F.try_parse_json(_c(body))


def field(v: Column | str, key: str) -> Column:
    """The raw variant value of a key: NULL when absent, a variant null when null."""
    return F.try_variant_get(_c(v), path(key), "variant")


def has_key(v: Column | str, key: str) -> Column:
    """True when the object has the key, even if it holds null."""
    return field(v, key).isNotNull()


def text(v: Column | str, key: str) -> Column:
    """The key's value as text: strings as they are, other values as JSON text."""
    return F.try_variant_get(_c(v), path(key), "string")


def string_value(v: Column | str, key: str) -> Column:
    """The key's value only when it is a JSON string, else NULL."""
    val = field(v, key)
    return F.when(F.schema_of_variant(val) == "STRING", F.try_variant_get(val, "$", "string"))


def elements(v: Column | str, key: str = "data") -> Column:
    """The key's array as ARRAY<VARIANT>; NULL when absent or not an array."""
    return F.try_variant_get(_c(v), path(key), "array<variant>")


def element_texts(body: Column | str) -> Column:
    """JSON text of each element of the body's ``data`` array, as a JSON reader keeps it."""
    return F.from_json(_c(body), "data array<string>")["data"]


def keys(v: Column | str) -> Column:
    """Top-level keys of an object in exact case; NULL when not an object."""
    return F.map_keys(F.try_variant_get(_c(v), "$", "map<string,variant>"))


def entries(v: Column | str) -> Column:
    """Top-level (key, value) pairs of an object as MAP<STRING, VARIANT>."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def is_object(v: Column | str) -> Column:
    return F.coalesce(F.schema_of_variant(_c(v)).startswith("OBJECT"), F.lit(False))


def kind(v: Column | str) -> Column:
    """JSON kind of a variant value.

    One of string, integer, fraction, boolean, object, array, null; NULL for
    a missing value. A number is an integer only when written without a
    fraction or exponent; VARIANT stores those as BIGINT, or as DECIMAL(p,0)
    with p >= 19 beyond the 64-bit range. Numbers written with a fraction or
    an exponent come back as DECIMAL or DOUBLE.
    """
    s = F.schema_of_variant(_c(v))
    scale0 = F.regexp_extract(s, r"^DECIMAL\((\d+),0\)$", 1)
    return (
        F.when(_c(v).isNull(), F.lit(None))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when((scale0 != "") & (scale0.cast("int") >= 19), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "fraction")
        .otherwise("string")
    )


def json_text(v: Column | str) -> Column:
    """JSON text of a scalar as a JSON reader keeps it: strings unquoted.

    A float written as ``185.0`` is stored by VARIANT as decimal 185, so the
    ``.0`` is restored to keep its text.
    """
    s = F.schema_of_variant(_c(v))
    raw = F.try_variant_get(_c(v), "$", "string")
    return (
        F.when(_c(v).isNull() | F.is_variant_null(_c(v)), F.lit(None))
        .when(s.rlike(r"^DECIMAL\((\d|1[0-8]),0\)$"), F.concat(raw, F.lit(".0")))
        .otherwise(raw)
    )


def whole_number(v: Column | str) -> Column:
    """A JSON integer, a number with zero fraction, or text of digits only, as BIGINT."""
    k = kind(v)
    as_dec = F.try_variant_get(_c(v), "$", "decimal(38,6)")
    txt = F.try_variant_get(_c(v), "$", "string")
    return (
        F.when(k == "integer", F.try_variant_get(_c(v), "$", "bigint"))
        .when((k == "fraction") & (as_dec == F.floor(as_dec)), as_dec.try_cast("bigint"))
        .when((k == "string") & txt.rlike(r"^[0-9]+$"), txt.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )
