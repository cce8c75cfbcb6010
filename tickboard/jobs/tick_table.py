"""Load, correct and downsample the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.errors import ConstraintViolation
from tickboard.functions import clock
from tickboard.operators import deliveries
from tickboard.operators.joins import sparse_join
from tickboard.operators.ticks import get_anchor_time, downsample_before
from tickboard.schemas import TICK
from tickboard.session import reliable_checkpoint
from tickboard.sources.csv_lines import CsvFolder
from tickboard.sources.spans import TimeRanges
from tickboard.sources.table import Table
from tickboard.sources.ticks import read_ticks, open_tick_table


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Open the table of rejected lines, each with its file, line number and violated ``rules``."""
    return Table(spark, path, deliveries.REJECTED_SCHEMA)


def load_ticks(
    spark: SparkSession,
    input_dir: str,
    ticks_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Sync the tick table with the CSV files in ``input_dir`` and return its contents.

    Valid lines are deduplicated by id, keeping the first. Invalid and duplicate lines are
    quarantined or, if ``strict``, fail the load before anything is written. The load is idempotent,
    and loading additional files only appends, so streams can continue reading the table.
    """
    table = open_tick_table(spark, ticks_path)
    csv_source = CsvFolder(spark, input_dir)
    parsed_lines = deliveries.mark_duplicates(
        csv_source.numbered(deliveries.parse_lines(csv_source.scan()))
    )
    rejected_lines = deliveries.get_rejected_lines(parsed_lines)
    if strict and (line := rejected_lines.first()):
        raise ConstraintViolation(
            f"{line.file_name}, line {line.line_no}: {', '.join(line.rules)}"
        )
    quarantine_table(spark, quarantine_path).replace(rejected_lines)
    ticks = deliveries.get_accepted_ticks(parsed_lines)
    if not table.exists or not table.read().exceptAll(ticks).isEmpty():
        table.replace(ticks)
    elif ticks.count() > table.read().count():
        table.append(ticks.join(table.read(), "event_id", "left_anti"))
    return table.read()


def merge_corrections(
    lines: DataFrame, ticks_path: str, quarantine_path: str
) -> DataFrame:
    """Atomically upsert CSV ``lines`` into the tick table by event id.

    Only the affected days are rewritten, and their unchanged ticks are copied from the existing
    files. Returns each input id with its ``outcome``: ``inserted``, ``updated`` or
    ``unchanged``.
    """
    spark = lines.sparkSession
    table = open_tick_table(spark, ticks_path)
    parsed_lines = reliable_checkpoint(
        deliveries.clear_valid_line_text(deliveries.parse_lines(lines))
    )
    rejected_lines = deliveries.get_rejected_lines(parsed_lines)
    quarantine_table(spark, quarantine_path).upsert(
        rejected_lines, ["file_name", "line_no"]
    )
    outcomes = reliable_checkpoint(
        deliveries.classify_corrections(table.read(), parsed_lines)
    )

    upserts = outcomes.filter("outcome != 'unchanged'")
    previous_time = F.when(F.col("outcome") == "updated", F.col("stored_time"))
    affected_times = F.explode(
        F.array("event_time", previous_time.otherwise(F.col("event_time")))
    )
    affected_ranges = TimeRanges.of(
        upserts.select(affected_times.alias("time")), "time"
    )
    if affected_ranges:
        updated_ids = outcomes.filter("outcome = 'updated'").select("event_id")
        unchanged_ticks = sparse_join(
            table.read(affected_ranges), updated_ids, "event_id", "left_anti"
        )
        table.replace(
            upserts.select(*TICK.names), affected_ranges, copied=unchanged_ticks
        )
    return outcomes.select("event_id", "outcome")


def thin_ticks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    retention_ms: int = clock.WEEK_MS,
) -> DataFrame:
    """Downsample ticks more than ``retention_ms`` older than the latest, and return the table.

    Without a ``target``, the tick table at ``source`` is downsampled in place and its recent days
    are not rewritten. The new version is committed atomically.
    """
    ticks = read_ticks(spark, source)
    table = open_tick_table(spark, target or source)
    if target is None and not table.exists:
        raise ValueError(f"{source} is not a tick table, so it needs a separate target")
    latest_time = get_anchor_time(ticks).first()[0]
    cutoff = (
        clock.EARLIEST_MS
        if latest_time is None
        else max(latest_time - retention_ms, clock.EARLIEST_MS)
    )
    if target is None:
        affected_ranges = TimeRanges(((clock.EARLIEST_MS, cutoff),))
        table.replace(
            downsample_before(table.read(affected_ranges), cutoff), affected_ranges
        )
    else:
        table.replace(downsample_before(ticks, cutoff))
    return table.read()
