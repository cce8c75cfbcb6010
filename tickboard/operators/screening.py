"""Detect rate outliers and inconsistent pair spellings, and build reports that correct for them.

The standard report accepts any non-zero rate and treats each spelling as a separate pair.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions.rates import format_change, quote_struct, round_rate
from tickboard.functions.rows import pushdown_barrier
from tickboard.operators.joins import lookup_join
from tickboard.operators.report import report_columns, filter_report_windows
from tickboard.operators.series import compute_lower_medians
from tickboard.operators.ticks import series_by_pair, get_latest_per_pair, filter_usable
from tickboard.schemas import TICK
from tickboard.session import reliable_checkpoint
from tickboard.settings import ReportSpec

SPIKE_PERCENT = 1


def _is_far_from(reference_rate: Column, threshold_percent: int) -> Column:
    return (
        F.abs(F.col("rate") - reference_rate) * 100
        > F.abs(reference_rate) * threshold_percent
    )


def with_neighbour_rates(ticks: DataFrame, radius: int = 5) -> DataFrame:
    """Add the rates of up to ``radius`` ticks of the same pair on either side of each tick.

    ``neighbours`` lists them in time order, padded with nulls at the ends of the pair's history.
    ``ranked`` sorts them descending with nulls last, and ``n_neighbours`` is the non-null count.
    """
    series = series_by_pair(ticks)
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    rates = {
        f"_{i}": F.lead("rate", offset).over(series.window())
        for i, offset in enumerate(offsets)
    }
    return series.with_neighbours(rates, before=radius, after=radius).select(
        *ticks.columns,
        F.array(*rates).alias("neighbours"),
        F.sort_array(F.array(*rates), asc=False).alias("ranked"),
        sum(F.isnotnull(name).cast("int") for name in rates).alias("n_neighbours"),
    )


def neighbour_quantile(quantile: float) -> Column:
    """Return the ``ceil(quantile * n)``-th smallest of a tick's ``n`` neighbouring rates."""
    n = F.col("n_neighbours")
    return F.get("ranked", n - F.ceil(n * quantile).cast("int"))


def find_rate_spikes(
    ticks: DataFrame,
    threshold_percent: int = SPIKE_PERCENT,
    radius: int = 5,
    min_neighbours: int = 4,
) -> DataFrame:
    """Return usable ticks more than ``threshold_percent`` from their neighbours' lower median."""
    return (
        with_neighbour_rates(filter_usable(ticks), radius)
        .where(F.col("n_neighbours") >= min_neighbours)
        .select(
            *TICK.names,
            pushdown_barrier(neighbour_quantile(0.5).alias("neighbour_rate")),
        )
        .where(_is_far_from(F.col("neighbour_rate"), threshold_percent))
    )


def _latest_rate(condition: Column) -> Column:
    return F.max(F.when(condition, quote_struct()))["rate"]


def build_screened_report(
    ticks: DataFrame,
    spec: ReportSpec = ReportSpec(),
    threshold_percent: int = SPIKE_PERCENT,
) -> DataFrame:
    """Build the report with and without spikes, flagging rows whose rates differ as ``is_suspect``.

    Here a spike is a rate more than ``threshold_percent`` from the pair's lower median in the same
    window, so only the report's two windows are read.
    """
    group_keys = ["currency_pair", "is_current"]
    quotes = filter_report_windows(ticks, spec)
    medians = compute_lower_medians(quotes, group_keys, "rate").select(
        *group_keys, F.col("rate").alias("usual")
    )
    is_current = F.col("is_current")
    is_inlier = ~_is_far_from(F.col("usual"), threshold_percent)
    screened_current = F.col("sound_current")
    screened_baseline = F.col("sound_baseline")
    is_suspect = (screened_current != F.col("current_rate")) | (
        screened_baseline != F.col("yesterday_rate")
    )
    return (
        lookup_join(quotes, reliable_checkpoint(medians), group_keys)
        .groupBy("currency_pair")
        .agg(
            _latest_rate(is_current).alias("current_rate"),
            _latest_rate(~is_current).alias("yesterday_rate"),
            _latest_rate(is_current & is_inlier).alias("sound_current"),
            _latest_rate(~is_current & is_inlier).alias("sound_baseline"),
        )
        .dropna()
        .select(
            *report_columns(),
            round_rate(screened_current).alias("screened_rate"),
            format_change(screened_current, screened_baseline).alias("screened_change"),
            is_suspect.alias("is_suspect"),
        )
    )


def _normalize_nfkc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFKC")


def _canonicalize_pair_code(pair_col: str) -> Column:
    """Normalize a pair code to uppercase ASCII without separators, padding or suffixes like ``.SPT``.

    Spark has no Unicode normalization, so this uses a pandas UDF. Marking it non-deterministic
    prevents pushdown below aggregations, so it runs once per spelling instead of once per tick.
    """
    normalize_udf = F.pandas_udf(_normalize_nfkc, "string").asNondeterministic()
    without_suffix = F.substring_index(normalize_udf(pair_col), ".", 1)
    return F.upper(F.regexp_replace(without_suffix, "[^A-Za-z]", ""))


def find_pair_spelling_variants(ticks: DataFrame) -> DataFrame:
    """Find spellings that share a ``canonical`` form, flagging the most frequent as ``is_main``."""
    spellings = reliable_checkpoint(
        ticks.where(F.col("currency_pair").isNotNull())
        .groupBy(F.col("currency_pair").alias("spelling"))
        .agg(F.count("*").alias("n_ticks"))
        .withColumn("canonical", _canonicalize_pair_code("spelling"))
    )
    most_frequent = F.min(F.struct(-F.col("n_ticks"), "spelling"))["spelling"]
    pairs_with_variants = (
        spellings.groupBy("canonical")
        .agg(F.count("*").alias("n_spellings"), most_frequent.alias("main"))
        .where("n_spellings > 1 AND canonical != ''")
    )
    return spellings.join(pairs_with_variants, "canonical").select(
        "spelling",
        "canonical",
        "n_ticks",
        (F.col("spelling") == F.col("main")).alias("is_main"),
    )


def build_merged_spelling_report(
    ticks: DataFrame, spec: ReportSpec = ReportSpec()
) -> DataFrame:
    """Build the report with all spellings of a pair merged under their canonical form."""
    is_current = F.col("is_current")
    return (
        get_latest_per_pair(filter_report_windows(ticks, spec), is_current=is_current)
        .withColumn("currency_pair", _canonicalize_pair_code("currency_pair"))
        .where(F.col("currency_pair") != "")
        .groupBy("currency_pair")
        .agg(
            _latest_rate(is_current).alias("current_rate"),
            _latest_rate(~is_current).alias("yesterday_rate"),
        )
        .dropna()
        .select(*report_columns())
    )
