"""Plans for upserting reports into boards and validating both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.jobs.reports import deliver_report
from tickboard.operators import board, report
from tickboard.session import scratch_folder
from tickboard.sources.boards import Board, read_board
from tickboard.sources.dataset import read_table, stream_table, get_table_path
from tickboard.streaming.refresh import start_refresh


def _copy_board(spark: SparkSession, data_dir: str, name: str) -> Board:
    return Board(spark, scratch_folder(spark, name)).seed(
        read_table(spark, data_dir, name)
    )


def hourly_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job once on a copy of the hourly board and return the result."""
    target = _copy_board(spark, data_dir, "hourly_board")
    deliver_report(spark, get_table_path(data_dir, "ticks"), target)
    return target.read()


def minute_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks into a copy of the per-minute board and return its deterministic rows.

    If a pair has a baseline but is missing from the final refresh, its row depends on earlier
    micro-batch boundaries. Such rows remain on the board but are excluded from the result.
    """
    target = _copy_board(spark, data_dir, "minute_board")
    tick_stream = stream_table(spark, data_dir, "ticks")
    start_refresh(
        tick_stream, target, f"{target.path}/state", every=None
    ).awaitTermination()

    ticks = read_table(spark, data_dir, "ticks")
    last_upserted = board.filter_valid_rows(report.rate_change_report(ticks))
    baselines = report.get_baseline_rates(ticks).withColumnRenamed(
        "currency_pair", "ccy_couple"
    )
    nondeterministic_pairs = baselines.join(last_upserted, "ccy_couple", "left_anti")
    return target.read().join(nondeterministic_pairs, "ccy_couple", "left_anti")


def board_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows that violate the board's column constraints, with the reasons."""
    return board.find_violations(
        report.rate_change_report(read_table(spark, data_dir, "ticks"))
    )


def board_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the next upsert would affect each row of the per-minute board."""
    updates = report.rate_change_report(read_table(spark, data_dir, "ticks"))
    return board.preview_upsert(read_table(spark, data_dir, "minute_board"), updates)


def board_snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare snapshots of the hourly and per-minute boards."""
    hourly = read_board(spark, get_table_path(data_dir, "hourly_board"))
    return board.compare_boards(
        hourly, read_board(spark, get_table_path(data_dir, "minute_board"))
    )
