"""Tables derived from ticks or from the topic. Each job returns the persisted table.

A run overwrites only the periods covered by its input, so a table can be updated incrementally
from recent ticks. The input must contain all ticks for those periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators import bars, closes, history, messages, sketches
from tickboard.session import reliable_checkpoint
from tickboard.settings import NEW_YORK, Market, ReportSpec
from tickboard.sources.table import Table


def _table_for(df: DataFrame, path: str, time_column: str | None = None) -> Table:
    return Table(df.sparkSession, path, df.schema, time_column)


def write_closes(ticks: DataFrame, path: str, market: Market = NEW_YORK) -> DataFrame:
    """Write daily closing rates per pair, recomputing changes across existing and new dates."""
    ticks = closes.prefilter_close_windows(ticks, market)
    new_closes = closes.get_close_rates(ticks, market)
    table = _table_for(closes.with_previous_close(new_closes), path)
    retained_closes = table.read().join(
        closes.get_close_dates(ticks, market), "close_date", "left_anti"
    )
    table.replace(
        closes.with_previous_close(
            retained_closes.select(*new_closes.columns).union(new_closes)
        )
    )
    return table.read()


def write_hourly_reports(
    ticks: DataFrame, path: str, market: Market = NEW_YORK
) -> DataFrame:
    """Upsert a report for each hour. ``ticks`` must cover the close before the first hour."""
    ticks = reliable_checkpoint(history.select_report_ticks(ticks, market))
    reports = history.hourly_reports(ticks, market)
    table = _table_for(reports, path, "run_time")
    table.upsert(
        reports, ["run_time"], scope=history.get_periodic_runs(ticks, clock.HOUR_MS)
    )
    return table.read()


def write_board_history(
    ticks: DataFrame, path: str, spec: ReportSpec = ReportSpec()
) -> DataFrame:
    """Overwrite the per-minute board's full row history, since versions depend on each other."""
    versions = history.build_board_history(ticks, spec)
    table = _table_for(versions, path)
    table.replace(versions)
    return table.read()


def write_bars(ticks: DataFrame, path: str, market: Market = NEW_YORK) -> DataFrame:
    """Upsert hourly and trading-day bars."""
    new_bars = bars.build_hourly_and_daily_bars(ticks, market)
    table = _table_for(new_bars, path, "bar_end")
    table.upsert(new_bars, ["grain", "bar_end"])
    return table.read()


def write_daily_summaries(ticks: DataFrame, path: str) -> DataFrame:
    """Upsert daily sketches, which give distinct counts for any period without rescanning ticks."""
    summaries = sketches.build_daily_summaries(ticks)
    table = _table_for(summaries, path)
    table.upsert(summaries, ["event_date"])
    return table.read()


def write_decoded_topic(records: DataFrame, path: str) -> DataFrame:
    """Decode a full topic into typed ``<path>/messages`` and raw ``<path>/rejects`` tables."""
    spark = records.sparkSession
    messages_table = Table(spark, f"{path}/messages", messages.VALID_SCHEMA)
    rejects_table = Table(spark, f"{path}/rejects", messages.INVALID_SCHEMA)
    decoded = reliable_checkpoint(messages.decode(records))
    rejects_table.replace(messages.invalid(decoded))
    messages_table.replace(messages.filter_valid_messages(decoded))
    valid_messages = messages_table.read().withColumn("outcome", F.lit("ok"))
    return (
        rejects_table.read()
        .drop("payload")
        .unionByName(valid_messages, allowMissingColumns=True)
    )
