"""Explicit schemas for the inputs and shared tables. Schemas are never inferred from data.

Timestamps in ``bigint`` columns are epoch milliseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Maximum length, in characters, of a currency pair code and of a board's change label.
PAIR_WIDTH = 10
CHANGE_WIDTH = 10

TICK = _build_schema(
    event_id=LongType(),
    event_time=LongType(),
    currency_pair=StringType(),
    rate=DecimalType(20, 10),
)
CSV_LINE = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
BOARD = _build_schema(
    ccy_couple=StringType(), rate=DecimalType(10, 5), change=StringType()
)
REPORT = _build_schema(
    ccy_couple=StringType(), rate=DecimalType(16, 5), change=StringType()
)
TOPIC_RECORD = _build_schema(
    msg_offset=LongType(), sent_at=TimestampType(), payload=BinaryType()
)
RATE_MESSAGE = _build_schema(
    ccy_couple=StringType(), rate=DoubleType(), change=StringType()
)
TICK_MESSAGE = _build_schema(
    event_id=LongType(),
    event_time=LongType(),
    currency_pair=StringType(),
    rate=DoubleType(),
)
LOOKUP = _build_schema(
    lookup_id=LongType(),
    lookup_time=LongType(),
    currency_pair=StringType(),
    amount=DecimalType(15, 2),
)
REVIEW = _build_schema(event_id=LongType(), is_bad=BooleanType())

# A tick nested in another table's row. The parent row provides the currency pair.
QUOTE = "struct<event_time: bigint, event_id: bigint, rate: decimal(20,10)>"


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order, names and types in ``schema``."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
