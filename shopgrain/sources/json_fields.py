"""Typed access to members of JSON lines parsed as Spark VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace

_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


#: What a string must look like to count as a number; casts also take "NaN", "Infinity" or "5d".
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_line(line: Column) -> Column:
    """VARIANT of a line without surrounding whitespace; null when it is not valid JSON."""
    return F.try_parse_json(strip_whitespace(line))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def has_member(v: Column, name: str) -> Column:
    """True when the object has the key, even with a JSON null value."""
    return is_object(v) & member(v, name).isNotNull()


def member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(member(v, name))


def string_member(v: Column, name: str) -> Column:
    """The member when it is a JSON string, else null."""
    return F.when(member_type(v, name) == F.lit("STRING"),
                  F.try_variant_get(v, f"$.{name}", "string"))


def number_member(v: Column, name: str) -> Column:
    """The member as a double when it is a JSON number or a string holding a number, else null."""
    t = member_type(v, name)
    numeric = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        numeric = numeric | t.startswith(prefix)
    as_text = F.try_variant_get(v, f"$.{name}", "string")
    return (F.when(numeric, F.try_variant_get(v, f"$.{name}", "double"))
            .when((t == F.lit("STRING")) & as_text.rlike(DECIMAL), as_text.try_cast("double")))
