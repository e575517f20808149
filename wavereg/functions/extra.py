"""Reading the ``extra`` JSON text that holds a record's other fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_kind(text: Column | str) -> Column:
    """First significant character of JSON text: ``{`` object, ``[`` array,
    ``n`` null, ``f``/``t`` boolean, ``"`` string, else a number."""
    return F.regexp_extract(_col(text), r"^[ \t\n\r]*(.)", 1)


def parse_object(text: Column | str) -> Column:
    """The text as a variant when it is a JSON object, else null."""
    t = _col(text)
    return F.when(json_kind(t) == "{", F.try_parse_json(t))


def object_fields(text: Column | str) -> Column:
    """Top-level fields of a JSON object as ``map<string, variant>``; null for
    anything that is not an object.  A repeated key counts once."""
    return F.from_json(F.to_json(parse_object(text)), "map<string,variant>")


def is_nested(value: Column | str) -> Column:
    """True when a variant holds an object or an array."""
    kind = F.schema_of_variant(_col(value))
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def number(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON number; text of digits is none."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.try_variant_get(v, path, "double"))


def grid_lat(v: Column) -> Column:
    return number(v, "$.gridRef.lat")


def grid_lon(v: Column) -> Column:
    return number(v, "$.gridRef.lon")


def licence_type(v: Column) -> Column:
    return F.try_variant_get(v, "$.licenceType", "string")


def power_watts(v: Column) -> Column:
    """``power.value`` when ``power.unit`` is ``W``, else null."""
    unit = F.try_variant_get(v, "$.power.unit", "string")
    return F.when(unit == "W", F.try_variant_get(v, "$.power.value", "double"))


def remarks_chars(v: Column) -> Column:
    return F.char_length(F.try_variant_get(v, "$.remarks", "string")).cast("int")


def tags_text(v: Column) -> Column:
    return F.array_join(F.try_variant_get(v, "$.tags", "array<string>"), ",")
