"""Resolve each slice's deadband entry state from the candidate outcomes of a pair's slices.

The filter state is the open band from ``low`` to ``high`` around the reference rate, plus the
number of ticks ``kept``. Each outcome gives a slice's final band and kept count, assuming the first
kept tick has the rate ``first``. The outcome that applies to a state is the one with the lowest
``place`` among those whose ``first`` lies outside the state's band.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickboard.operators.series import SLICE_COLUMN, Series, min_before
from tickboard.schemas import TICK
from tickboard.session import reliable_checkpoint

MAX_OUTCOMES_PER_TASK = 1_000_000

# A band's bound may need one more digit of precision than any rate.
_RATE_UNITS_TYPE = pa.decimal128(TICK["rate"].dataType.precision + 1, 0)
_STATE_FIELDS = {"low": _RATE_UNITS_TYPE, "high": _RATE_UNITS_TYPE, "kept": pa.int64()}
_BLOCK_KEYS = ["currency_pair", "block"]

ENTRY_STATE_SCHEMA = pa.schema(
    {SLICE_COLUMN: pa.int32(), "currency_pair": pa.string(), **_STATE_FIELDS}
)
OUTCOME_SCHEMA = pa.schema(
    [*ENTRY_STATE_SCHEMA, ("place", pa.int64()), ("first", _RATE_UNITS_TYPE)]
)


def compute_slice_entry_states(outcomes: DataFrame) -> DataFrame:
    """Compute the entry state of each slice of each pair. A pair starts with an empty band.

    Typical quotes have a few outcomes per slice, so one task scans a pair's outcomes sequentially.
    A slow monotonic trend has an outcome for nearly every tick. If any pair exceeds
    ``MAX_OUTCOMES_PER_TASK``, a parallel prefix scan computes the same states without shuffling a
    pair's outcomes into a single partition.
    """
    outcomes = reliable_checkpoint(outcomes)
    grouped = outcomes.groupBy("currency_pair")
    pair_stats = grouped.agg(
        F.count("*").alias("n"), F.max(SLICE_COLUMN).alias(SLICE_COLUMN)
    )
    max_outcomes, last_slice = pair_stats.agg(
        F.zeroifnull(F.max("n")), F.max(SLICE_COLUMN)
    ).first()
    if max_outcomes <= MAX_OUTCOMES_PER_TASK:
        by_pair = outcomes.repartition("currency_pair")
        sorted_outcomes = by_pair.sortWithinPartitions("currency_pair", "place")
        return sorted_outcomes.mapInArrow(_walk, from_arrow_schema(ENTRY_STATE_SCHEMA))
    entry_states = _prefix_scan(
        outcomes.withColumnRenamed(SLICE_COLUMN, "block"), last_slice.bit_length()
    )
    return entry_states.withColumnRenamed("block", SLICE_COLUMN)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for pair, pair_rows in groupby(rows, itemgetter("currency_pair")):
        entry_states, state = [], dict.fromkeys(_STATE_FIELDS, 0)
        for slice_id, outcomes in groupby(pair_rows, itemgetter(SLICE_COLUMN)):
            entry_states.append(
                {SLICE_COLUMN: slice_id, "currency_pair": pair, **state}
            )
            outside_band = (
                row
                for row in outcomes
                if not state["low"] < row["first"] < state["high"]
            )
            if outcome := next(outside_band, None):
                kept_count = state["kept"] + outcome["kept"]
                state = {
                    "low": outcome["low"],
                    "high": outcome["high"],
                    "kept": kept_count,
                }
        yield pa.RecordBatch.from_pylist(entry_states, ENTRY_STATE_SCHEMA)


def _prefix_scan(outcomes: DataFrame, levels: int) -> DataFrame:
    """Recursively compute the entry states of blocks numbered below ``2 ** levels``.

    Each level merges two adjacent blocks into a parent block. The parent's outcomes are those of
    the left block advanced through the right, followed by the right block's own outcomes, which
    apply when the left keeps no ticks.
    """
    block = F.col("block")
    blocks = outcomes.select(*_BLOCK_KEYS).distinct()
    if levels == 0:
        initial_state = {
            name: F.lit(0).cast(outcomes.schema[name].dataType)
            for name in _STATE_FIELDS
        }
        return blocks.withColumns(initial_state)
    left, right = (
        outcomes.where(block % 2 == parity).withColumn("block", F.shiftright(block, 1))
        for parity in (0, 1)
    )
    parent_states = _prefix_scan(
        reliable_checkpoint(_advance_states(left, right).unionByName(right)), levels - 1
    )
    left_states = parent_states.withColumn("block", 2 * block)
    right_states = _advance_states(parent_states, left).withColumn(
        "block", 2 * block + 1
    )
    return reliable_checkpoint(
        left_states.unionByName(right_states).join(blocks, _BLOCK_KEYS, "left_semi")
    )


def _advance_states(states: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Advance each state through its block, for any number of states and outcomes per block.

    Band bounds and rates are sorted together, once unchanged and once negated. A running minimum
    then finds the first outcome at or beyond each bound.
    """

    def explode_directions(up_col: str, down_col: str) -> Column:
        return F.posexplode(F.array(F.col(up_col), -F.col(down_col))).alias(
            "way", "level"
        )

    bounds = states.select("*", explode_directions("high", "low"))
    outcome = F.struct("place", *_STATE_FIELDS).alias("outcome")
    rates = outcomes.select(
        *_BLOCK_KEYS, "place", outcome, explode_directions("first", "first")
    )
    combined = bounds.unionByName(rates, allowMissingColumns=True)
    flagged = combined.withColumn("is_rate", F.isnotnull("outcome"))
    return (
        Series(flagged, [*_BLOCK_KEYS, "way"], ["level", "is_rate", "place"])
        .aggregate(descending=True, beyond=min_before(F.col("outcome")))
        .where("NOT is_rate")
        .groupBy(*states.columns)
        .agg(F.min("beyond").alias("beyond"))
        .withColumns(
            {bound: F.coalesce(f"beyond.{bound}", bound) for bound in ("low", "high")}
        )
        .withColumn("kept", F.col("kept") + F.zeroifnull("beyond.kept"))
        .drop("beyond")
    )
