"""Boards: tables with one row per pair that reports are upserted into."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions.rows import violated_rules
from tickboard.schemas import BOARD, CHANGE_WIDTH, PAIR_WIDTH


def _row_rules() -> dict[str, Column]:
    rate = F.col("rate")
    return {
        "null_field": reduce(
            operator.or_, [F.col(name).isNull() for name in BOARD.names]
        ),
        "pair_too_long": F.length("ccy_couple") > PAIR_WIDTH,
        "rate_too_large": rate.isNotNull()
        & rate.try_cast(BOARD["rate"].dataType).isNull(),
        "change_too_long": F.length("change") > CHANGE_WIDTH,
    }


def _is_valid_row() -> Column:
    return F.size(violated_rules(_row_rules())) == 0


def _prefix_value_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {"rate": f"{prefix}_rate", "change": f"{prefix}_change"}
    )


def find_violations(report: DataFrame) -> DataFrame:
    """Return one row per report row and violated ``rule_name``.

    A duplicated pair produces a single ``repeated_pair`` row with a null rate and change.
    """
    rule = F.explode(violated_rules(_row_rules())).alias("rule_name")
    duplicate_pairs = (
        report.groupBy("ccy_couple")
        .count()
        .filter(F.col("ccy_couple").isNotNull() & (F.col("count") > 1))
        .select("ccy_couple", F.lit("repeated_pair").alias("rule_name"))
    )
    row_violations = report.select("ccy_couple", rule, "rate", "change")
    return row_violations.unionByName(duplicate_pairs, allowMissingColumns=True)


def filter_valid_rows(report: DataFrame) -> DataFrame:
    """Return the report rows that pass every validation rule, cast to the board schema."""
    unique_rows = (
        report.groupBy("ccy_couple")
        .agg(
            F.count("*").alias("n"),
            F.max("rate").alias("rate"),
            F.max("change").alias("change"),
        )
        .filter("n = 1")
    )
    return unique_rows.filter(_is_valid_row()).select(
        [F.col(field.name).try_cast(field.dataType) for field in BOARD]
    )


def upsert(board: DataFrame, report: DataFrame) -> DataFrame:
    """Upsert the report's valid rows into the board. Pairs without an update are retained."""
    valid_rows = filter_valid_rows(report)
    return board.join(valid_rows, "ccy_couple", "left_anti").unionByName(valid_rows)


def preview_upsert(board: DataFrame, report: DataFrame) -> DataFrame:
    """Preview the outcome of :func:`upsert` for each pair, with its old and new values."""
    incoming = _prefix_value_columns(report.withColumn("fits", _is_valid_row()), "new")
    is_same = (F.col("old_rate") == F.col("new_rate")) & (
        F.col("old_change") == F.col("new_change")
    )
    outcome = (
        F.when(F.col("fits").isNull(), "retained")
        .when(~F.col("fits"), "refused")
        .when(F.col("old_rate").isNull(), "inserted")
        .when(is_same, "unchanged")
        .otherwise("updated")
    )
    joined = _prefix_value_columns(board, "old").join(incoming, "ccy_couple", "full")
    return joined.select(
        "ccy_couple",
        outcome.alias("outcome"),
        "old_rate",
        "old_change",
        "new_rate",
        "new_change",
    )


def compare_boards(hourly: DataFrame, minute: DataFrame) -> DataFrame:
    """Join the hourly and per-minute boards and add an ``agreement`` status for each pair."""
    is_same = (F.col("hourly_rate") == F.col("minute_rate")) & (
        F.col("hourly_change") == F.col("minute_change")
    )
    agreement = (
        F.when(F.col("minute_rate").isNull(), "hourly_only")
        .when(F.col("hourly_rate").isNull(), "minute_only")
        .when(is_same, "same")
        .otherwise("different")
    )
    joined = _prefix_value_columns(hourly, "hourly").join(
        _prefix_value_columns(minute, "minute"), "ccy_couple", "full"
    )
    return joined.withColumn("agreement", agreement)
