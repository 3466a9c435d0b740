"""Reading values out of JSON text without failing on dirty input.

Documents arrive with numbers written as numbers, as quoted strings, or as
junk ("n/a", "<0.5", ""). Fields are parsed to their raw JSON text first and
typed afterwards, so one bad value nulls only itself and never the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain JSON: no single quotes, no NaN or Infinity.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def raw_struct(fields: list[str]) -> T.StructType:
    """A struct of string fields: each receives the raw JSON text of its value."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def parse_only(text: Column, kind: str) -> Column:
    """A list with the one JSON object that the text is, in the given type; else an empty or NULL list.

    The text is read as the only element of a list, so text after the object
    or a second object is noticed. Text that closes this list itself is read
    again as the value of an object, which that bracket then breaks.
    """
    inner = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", STRICT)["value"]
    alone = ~text.rlike(r"\}\s*\]") | inner.isNotNull()
    closed = F.when(F.btrim(text, F.lit(" \t\r\n")).endswith("}") & alone, F.concat(F.lit("["), text, F.lit("]")))
    # Bound by a lambda, the parsed list is computed once however often it is used.
    parsed = F.array(F.from_json(closed, f"array<{kind}>", STRICT))
    only = F.transform(parsed, lambda items: F.when(F.size(items) == 1, F.get(items, F.lit(0))))
    return F.filter(only, lambda item: item.isNotNull())


def parse_objects(text: Column, schema: T.StructType) -> Column:
    """A list with the one JSON object that the text is, in ``schema``; else an empty or NULL list.

    Put into a generator such as ``inline``, it is computed once per row: a
    filter on a column would have it computed again. Every field is read as raw text first and lists are parsed on their own,
    so a field of another type nulls only itself.
    """
    names = ", ".join(f"`{field.name}`: string" for field in schema.fields)

    def typed(item: Column) -> Column:
        return F.struct(*[
            (item[f.name] if isinstance(f.dataType, T.StringType)
             else F.from_json(item[f.name], f.dataType, STRICT)).alias(f.name)
            for f in schema.fields])

    return F.transform(parse_only(text, f"struct<{names}>"), typed)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The same as one value: NULL when the text is not exactly one object."""
    return F.get(parse_objects(text, schema), 0)


def is_object(parsed: Column) -> Column:
    """True when :func:`parse_object` read a JSON object."""
    return parsed.isNotNull()


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def decimal_or_null(raw: Column) -> Column:
    """A double from JSON text holding a number or a quoted decimal number.

    Anything else (absent, null, text, NaN, infinity, objects) gives NULL.
    Negative and very large values are kept as given.
    """
    text = strip_ws(raw)
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def integer_or_null(raw: Column) -> Column:
    """A bigint from JSON text holding an integer (quoted or not), else NULL."""
    return strip_ws(raw).try_cast("bigint")


def has_key(text: Column, key: str) -> Column:
    """True when the JSON object ``text`` has the top-level key (even if null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False))
