"""Strict parsing of JSON payloads with string and numeric fields.

``from_json`` alone is too permissive: it coerces numbers to strings, accepts an array in place of
an object, and ignores trailing text after the first value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"


def has_canonical_layout(text: Column, schema: StructType) -> Column:
    """Check that ``text`` is an object with exactly the schema's fields, in order, with no escapes.

    Nearly all payloads have this layout, and splitting them is much cheaper than a full parse.
    """
    field_patterns = [
        f'"{re.escape(field.name)}": ?'
        + (_UNESCAPED_STRING if isinstance(field.dataType, StringType) else _NUMBER)
        for field in schema
    ]
    return text.rlike(r"\A\{" + ", ?".join(field_patterns) + r"\}\z")


def extract_canonical_fields(tokens: Column, schema: StructType) -> Iterator[Column]:
    """Yield the field values from ``tokens``, a canonical payload split on double quotes."""
    key_index = 1
    for field in schema:
        if isinstance(field.dataType, StringType):
            yield F.get(tokens, key_index + 2)
            key_index += 4
        else:
            yield F.btrim(F.get(tokens, key_index + 1), F.lit(": ,}")).try_cast(
                field.dataType
            )
            key_index += 2


def parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse JSON in any layout; pass the result to :func:`extract_single_object`.

    To detect trailing text, the payload is wrapped in an array whose second element is a sentinel
    containing the payload's hash.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in [*schema.names, "_seal"])
    return F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, corrupt string",
        _STANDARD_JSON,
    )


def extract_single_object(parsed: Column, text: Column) -> Column:
    """Return the fields as variants, or null unless ``text`` is exactly one JSON object."""
    sentinel = F.try_variant_get(F.get(parsed["items"], 1)["_seal"], "$", "long")
    is_valid = parsed["corrupt"].isNull() & (sentinel == F.xxhash64(text))
    return F.when(is_valid, F.get(parsed["items"], 0))


def cast_variant(field: Column, data_type: DataType) -> Column:
    """Cast a variant to a string or number. Mismatched JSON types return null without coercion."""
    variant_type = F.schema_of_variant(field)
    if isinstance(data_type, StringType):
        type_matches = variant_type == "STRING"
    else:
        type_matches = F.substring_index(variant_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    return F.when(type_matches, F.try_variant_get(field, "$", data_type.simpleString()))
