"""Serialize rows to JSON messages and deserialize them."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tickboard.functions import json_fields
from tickboard.functions.rows import pushdown_barrier
from tickboard.schemas import RATE_MESSAGE, TOPIC_RECORD
from tickboard.session import reliable_checkpoint

VALID_SCHEMA = "msg_offset bigint, sent_at timestamp, ccy_couple string, rate double, change string"
INVALID_SCHEMA = "msg_offset bigint, sent_at timestamp, payload binary, outcome string"


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the only numeric type most JSON parsers support."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def encode(df: DataFrame, key: str) -> DataFrame:
    """Serialize each row to a message with its ``key`` and a UTF-8 JSON ``payload`` of all columns."""
    payload = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return decimals_to_doubles(df).select(
        F.col(key).cast("string").alias("key"), payload.cast("binary").alias("payload")
    )


def decode_trusted(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse payloads written by :func:`encode` into columns, and cast ``payload`` to string."""
    text_records = records.withColumn("payload", F.col("payload").cast("string"))
    return text_records.withColumn("fields", F.from_json("payload", schema)).select(
        *records.columns, "fields.*"
    )


def decode(records: DataFrame) -> DataFrame:
    """Decode topic records from any publisher, deduplicating redelivered records.

    Adds ``outcome`` and the rate message fields, which are null unless the outcome is ``ok``. The
    outcome is ``bad_json`` if the payload is not a single JSON object, and ``bad_fields`` if a
    field is missing, null or of the wrong type.
    """
    text = F.col("text")
    is_canonical = F.col("is_plain")
    parse_exprs = {
        "pieces": F.when(is_canonical, F.split(text, '"')),
        "parsed": F.when(
            ~is_canonical, json_fields.parse_with_sentinel(text, RATE_MESSAGE)
        ),
    }
    canonical_values = json_fields.extract_canonical_fields(
        F.col("pieces"), RATE_MESSAGE
    )
    values = [
        F.when(is_canonical, canonical_value)
        .otherwise(
            json_fields.cast_variant(F.col("object")[field.name], field.dataType)
        )
        .alias(field.name)
        for field, canonical_value in zip(RATE_MESSAGE, canonical_values)
    ]
    is_valid = reduce(
        operator.and_, [F.col(name).isNotNull() for name in RATE_MESSAGE.names]
    )
    outcome = (
        F.when(is_valid, "ok")
        .when(F.col("object").isNull(), "bad_json")
        .otherwise("bad_fields")
    )
    fields = [F.when(is_valid, F.col(name)).alias(name) for name in RATE_MESSAGE.names]
    return (
        records.select(*TOPIC_RECORD.names)
        .distinct()
        .withColumn("text", F.try_validate_utf8(F.col("payload").cast("string")))
        .withColumn("is_plain", json_fields.has_canonical_layout(text, RATE_MESSAGE))
        .withColumns(parse_exprs)
        .withColumn("object", json_fields.extract_single_object(F.col("parsed"), text))
        .select("*", *values)
        .select(
            *TOPIC_RECORD.names, pushdown_barrier(outcome.alias("outcome"), *fields)
        )
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that decoded successfully."""
    return decoded.filter("outcome = 'ok'").select(
        "msg_offset", "sent_at", *RATE_MESSAGE.names
    )


def decode_valid(records: DataFrame) -> DataFrame:
    """Decode records and return the valid messages, checkpointed to avoid re-parsing."""
    return reliable_checkpoint(filter_valid_messages(decode(records)))


def invalid(decoded: DataFrame) -> DataFrame:
    """Return the records that failed decoding, with their original payload and ``outcome``."""
    return decoded.filter("outcome != 'ok'").select(*TOPIC_RECORD.names, "outcome")
