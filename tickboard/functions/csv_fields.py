"""Strict parsing of CSV fields.

Spark's CSV reader accepts ``+1``, ``1e3`` and ``"1,000"`` as numbers, treats empty fields as null,
and does not report which field is malformed. The loader needs these distinctions to give a reason
for every rejected line, so lines are read as text and parsed with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

NULL_MARKER = "\\N"

_QUOTED = r'"(?:[^"]++|"")*+"'
_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line on commas outside quoted fields, preserving the quotes."""
    field_pattern = F.lit(rf"\G({_QUOTED}|[^,]*+),")
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), field_pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", -1)
    )


def unquote_field(field: Column) -> Column:
    """Unquote a field, preserving whitespace. Return null for the null marker."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin(NULL_MARKER, f'"{NULL_MARKER}"'), None)
        .when(field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"), unquoted)
        .otherwise(field)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``. Numbers become null unless in plain notation and in range."""
    if isinstance(data_type, StringType):
        return text
    pattern = _DECIMAL if isinstance(data_type, DecimalType) else _INTEGER
    return F.when(text.rlike(pattern), text.try_cast(data_type))
