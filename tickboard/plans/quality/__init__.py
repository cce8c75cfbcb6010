"""Plans for data quality audits and tick table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.jobs.tick_table import merge_corrections, thin_ticks
from tickboard.operators import audits, deliveries, screening
from tickboard.operators.joins import sparse_join
from tickboard.session import scratch_folder
from tickboard.sources.dataset import read_table, get_table_path
from tickboard.sources.ticks import read_ticks, open_tick_table


def tick_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tick table constraint violations in the incoming CSV lines."""
    return deliveries.find_violations(read_table(spark, data_dir, "tick_lines"))


def tick_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into a copy of the tick table and return each tick with its outcome."""
    work_dir = scratch_folder(spark, "corrections")
    path = f"{work_dir}/ticks"
    lines = read_table(spark, data_dir, "tick_lines")
    open_tick_table(spark, path).copy_from(read_table(spark, data_dir, "ticks"))
    outcomes = merge_corrections(lines, path, f"{work_dir}/quarantine")
    return sparse_join(read_ticks(spark, path), outcomes, "event_id").fillna(
        {"outcome": "kept"}
    )


def tick_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ticks older than a week to one per pair and minute; return all retained ticks."""
    return thin_ticks(
        spark, get_table_path(data_dir, "ticks"), scratch_folder(spark, "thinned")
    )


def report_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each known pair is included in or excluded from the report."""
    board = read_table(spark, data_dir, "minute_board")
    return audits.audit_report_coverage(read_table(spark, data_dir, "ticks"), board)


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, unusable rates, duplicate quotes and the longest gap per pair and date."""
    return audits.compute_daily_quality(read_table(spark, data_dir, "ticks"))


def zero_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive zero rates for each pair."""
    return audits.find_zero_runs(read_table(spark, data_dir, "ticks"))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late ticks that were already stale on arrival."""
    return audits.find_late_ticks(read_table(spark, data_dir, "ticks"))


def tied_quote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event times at which a pair has conflicting rates."""
    return audits.find_conflicting_quotes(read_table(spark, data_dir, "ticks"))


def pair_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a pair code, which split its quotes across report rows."""
    return screening.find_pair_spelling_variants(read_table(spark, data_dir, "ticks"))


def rate_spike_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that deviate by more than 1% from neighbouring quotes."""
    return screening.find_rate_spikes(read_table(spark, data_dir, "ticks"))


def screened_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report with and without rate spikes to identify affected rows."""
    return screening.build_screened_report(read_table(spark, data_dir, "ticks"))


def merged_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with all spelling variants of each pair code merged."""
    return screening.build_merged_spelling_report(read_table(spark, data_dir, "ticks"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-wide outages, during which reports keep showing stale rates as current."""
    return audits.feed_outages(read_table(spark, data_dir, "ticks"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the topic's redeliveries, clock jumps and publisher pauses per hour."""
    return audits.audit_topic_deliveries(read_table(spark, data_dir, "rate_messages"))
