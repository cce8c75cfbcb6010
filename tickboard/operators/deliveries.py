"""Parse delivered CSV lines into ticks, validate constraints and classify corrections.

A *valid* line is one that parses to a valid tick in isolation. Lines are ordered by file name and
then by line number; the first line of each file is treated as a header and always skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions.csv_fields import unquote_field, split_fields, cast_field
from tickboard.functions.rows import violated_rules, pushdown_barrier
from tickboard.operators.joins import lookup_join, sparse_join
from tickboard.schemas import CSV_LINE, PAIR_WIDTH, TICK
from tickboard.session import reliable_checkpoint

REJECTED_SCHEMA = (
    "file_name string, line_no bigint, line_text string, rules array<string>"
)
LOAD_SUMMARY_SCHEMA = (
    "file_name string, n_lines bigint, n_loaded bigint, n_repeated bigint, n_bad bigint"
)
DUPLICATE_ID_RULE = "repeated_id"
_VALUE_COLUMNS = ["event_time", "currency_pair", "rate"]


def _is_data_line() -> Column:
    return F.col("line_no") != 1


def _is_valid_line() -> Column:
    return _is_data_line() & (F.size("rules") == 0)


def _is_invalid_line() -> Column:
    return _is_data_line() & (F.size("rules") > 0)


def _line_position() -> Column:
    return F.struct("file_name", "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into tick columns by position and list any violations in ``rules``."""
    fields = F.col("fields")
    raw_cols = [
        unquote_field(F.get(fields, i)).alias(name) for i, name in enumerate(TICK.names)
    ]
    typed_cols = [
        cast_field(F.col(f"text.{f.name}"), f.dataType).alias(f.name) for f in TICK
    ]

    def cast_failed(name: str) -> Column:
        return F.col(f"text.{name}").isNotNull() & F.col(name).isNull()

    field_rules = {
        "null_id": F.col("text.event_id").isNull(),
        "bad_id": cast_failed("event_id"),
        "bad_time": cast_failed("event_time"),
        "long_pair": F.length("currency_pair") > PAIR_WIDTH,
        "bad_rate": cast_failed("rate"),
    }
    rules = F.when(F.size(fields) == len(TICK), violated_rules(field_rules)).otherwise(
        F.array(F.lit("field_count"))
    )
    return (
        lines.select("*", split_fields(F.col("line_text")).alias("fields"))
        .select("*", F.struct(*raw_cols).alias("text"))
        .select("*", *typed_cols)
        .select(*lines.columns, pushdown_barrier(*TICK.names, rules.alias("rules")))
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Keep ``line_text`` only on rejected lines. It is redundant once a valid line is parsed."""
    return parsed.withColumn(
        "line_text", F.when(_is_invalid_line(), F.col("line_text"))
    )


def mark_duplicates(
    parsed: DataFrame, stored_ticks: DataFrame | None = None
) -> DataFrame:
    """Flag valid lines whose id already appears on an earlier valid line or in ``stored_ticks``.

    Only ids and line positions are shuffled to find the duplicate ids, which are then joined back
    to the lines.
    """
    ids = (
        parsed.filter(_is_valid_line())
        .groupBy("event_id")
        .agg(
            F.min(_line_position()).alias("winner"),
            (F.count("*") > 1).alias("is_contested"),
        )
    )
    if stored_ticks is not None:
        existing_ticks = filter_stored_by_ids(stored_ticks, ids)
        existing_ids = existing_ticks.select("event_id", F.lit(True).alias("is_taken"))
        ids = ids.join(existing_ids, "event_id", "left").select(
            "event_id",
            F.when(F.col("is_taken").isNull(), F.col("winner")).alias("winner"),
            F.coalesce("is_taken", "is_contested").alias("is_contested"),
        )
    is_duplicate = (
        _is_valid_line()
        & F.col("is_contested")
        & ~_line_position().eqNullSafe(F.col("winner"))
    )
    return (
        lookup_join(
            parsed, reliable_checkpoint(ids.filter("is_contested")), ["event_id"]
        )
        .withColumn(
            "rules",
            F.when(is_duplicate, F.array(F.lit(DUPLICATE_ID_RULE))).otherwise(
                F.col("rules")
            ),
        )
        .select(*parsed.columns)
    )


def get_accepted_ticks(parsed: DataFrame) -> DataFrame:
    """Return the ticks from lines that pass all validation rules."""
    return parsed.filter(_is_valid_line()).select(*TICK.names)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and the ``rules`` they violate."""
    return parsed.filter(_is_invalid_line()).select(*CSV_LINE.names, "rules")


def find_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and violated tick table constraint (``rule_name``)."""
    parsed = reliable_checkpoint(
        parse_lines(lines).select("file_name", "line_no", "event_id", "rules")
    )
    invalid_lines = mark_duplicates(parsed).filter(_is_invalid_line())
    return invalid_lines.select(
        "file_name", "line_no", F.explode("rules").alias("rule_name")
    )


def build_load_summary(validated: DataFrame) -> DataFrame:
    """Count the loaded, duplicate and malformed lines in each file."""
    is_duplicate = F.array_contains("rules", DUPLICATE_ID_RULE)
    return validated.groupBy("file_name").agg(
        F.count_if(_is_data_line()).alias("n_lines"),
        F.count_if(_is_valid_line()).alias("n_loaded"),
        F.count_if(is_duplicate).alias("n_repeated"),
        F.count_if(_is_invalid_line() & ~is_duplicate).alias("n_bad"),
    )


def filter_stored_by_ids(stored_ticks: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored ticks whose id is in ``incoming``, which must be cheap to recompute.

    Ids increase over time, so filtering on their range skips most stored files before the scan.
    """
    ids = incoming.select("event_id")
    in_range = F.col("event_id").between(
        *ids.agg(F.min("event_id"), F.max("event_id")).first()
    )
    return sparse_join(stored_ticks.filter(in_range), ids, "event_id", "left_semi")


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the tick from each id's last valid line, so later deliveries override earlier ones."""
    latest = F.max(F.struct("file_name", "line_no", *_VALUE_COLUMNS)).alias("last")
    return (
        parsed.filter(_is_valid_line())
        .groupBy("event_id")
        .agg(latest)
        .select("event_id", *[f"last.{name}" for name in _VALUE_COLUMNS])
    )


def classify_corrections(stored_ticks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Classify each row of :func:`get_latest_versions` as inserted, updated or unchanged.

    Adds ``outcome`` and ``stored_time``, the event time of the tick being replaced. The join to
    the stored ticks reuses the shuffle by id that finds the latest versions.
    """
    incoming = get_latest_versions(parsed)
    existing = filter_stored_by_ids(stored_ticks, get_accepted_ticks(parsed))
    old_values = existing.select("event_id", F.struct(*_VALUE_COLUMNS).alias("before"))
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(F.struct(*_VALUE_COLUMNS)), "unchanged")
        .otherwise("updated")
    )
    return incoming.join(old_values, "event_id", "left").select(
        *TICK.names,
        outcome.alias("outcome"),
        F.col("before.event_time").alias("stored_time"),
    )
