"""Deadband filtering: keep a tick only if its rate differs enough from the last kept tick.

Each decision depends on all earlier ones, but a pair's history need not be processed in one task.
Whatever the reference rate at the start of a slice, the first tick kept is a new high or low within
that slice, and that tick alone determines all later decisions. The filter has three stages:

1. compute each slice's outcome for each of its few candidate first ticks;
2. chain these outcomes in :mod:`deadband_chain` to find each slice's actual entry band;
3. filter each slice starting from that band.

Rates are handled as integers in units of their last decimal place, so all comparisons are exact.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tickboard.operators.deadband_chain import (
    ENTRY_STATE_SCHEMA,
    OUTCOME_SCHEMA,
    compute_slice_entry_states,
)
from tickboard.operators.series import SLICE_COLUMN
from tickboard.operators.ticks import series_by_pair, filter_usable
from tickboard.schemas import TICK

_PARTITION_KEYS = ["currency_pair", SLICE_COLUMN]
_RATE_UNITS_TYPE = pa.decimal128(TICK["rate"].dataType.precision, 0)
_BITS_WITHIN_SLICE = 40
_TICKS_PER_BLOCK = 64
_UPDATE_SCHEMA = StructType([*TICK.fields, StructField("update_no", LongType())])


def apply_deadband(
    ticks: DataFrame, threshold: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Keep usable ticks that differ from their pair's last kept rate by at least ``threshold``.

    ``threshold`` is a fraction of that rate. A pair's first tick is always kept. ``update_no``
    numbers the kept ticks of each pair.
    """
    if not 0 < threshold <= Fraction(1, 4):
        raise ValueError("threshold must be above 0 and at most 1/4")
    band = Band(Fraction(threshold))
    series = series_by_pair(filter_usable(ticks).select(*TICK.names))
    outcomes = (
        series.distribute(series.split_rows)
        .sortWithinPartitions(*_PARTITION_KEYS, *series.order)
        .mapInArrow(
            partial(_summarize_slices, band=band), from_arrow_schema(OUTCOME_SCHEMA)
        )
    )
    entry_states = compute_slice_entry_states(outcomes)
    sorted_ticks = series.hand_over(entry_states).sortWithinPartitions(
        *_PARTITION_KEYS, *series.order
    )
    return sorted_ticks.mapInArrow(partial(_filter_slices, band=band), _UPDATE_SCHEMA)


class Band:
    """The open interval around a reference rate within which ticks are dropped."""

    def __init__(self, threshold: Fraction):
        self._numerator, self._denominator = threshold.as_integer_ratio()

    def width(self, reference_rate: int) -> int:
        """Return the minimum distance from ``reference_rate`` at which a tick is kept."""
        return -(-abs(reference_rate) * self._numerator // self._denominator)

    def edges(self, reference_rate: int) -> tuple[int, int]:
        """Return the interval's lower and upper bounds."""
        width = self.width(reference_rate)
        return reference_rate - width, reference_rate + width


class _CandidatePath:
    """One possible sequence of kept ticks. Paths that keep the same tick merge from then on."""

    def __init__(self) -> None:
        self.kept = self.shown = self.low = self.high = 0
        self.continues_as: _CandidatePath | None = None

    def keep(self, rate: int, band: Band) -> None:
        self.kept += 1
        self.shown = rate
        self.low, self.high = band.edges(rate)


def compute_slice_outcomes(chunks: Iterable[np.ndarray], band: Band) -> list[dict]:
    """Return the last kept rate and the kept count for each candidate first tick, in order.

    ``chunks`` contains the slice's rates, in order.
    """
    starts: list[tuple[int, _CandidatePath]] = []
    all_paths: list[_CandidatePath] = []
    active_paths: list[_CandidatePath] = []
    min_rate = math.inf
    max_rate = -math.inf
    can_start = True
    low = high = 0
    for _, rate in chain.from_iterable(
        _find_band_crossings(chunk, lambda: (low, high)) for chunk in chunks
    ):
        # Active paths are sorted by reference rate, so those that keep this tick are at the ends.
        left = bisect_right(active_paths, rate, key=lambda path: path.high)
        right = bisect_left(active_paths, rate, key=lambda path: path.low)
        triggered_paths = active_paths[:left] + active_paths[right:]
        del active_paths[right:], active_paths[:left]

        is_start = can_start and not min_rate <= rate <= max_rate
        if len(triggered_paths) == 1 and not is_start:
            current = triggered_paths[0]
        else:
            current = _CandidatePath()
            all_paths.append(current)
            for path in triggered_paths:
                path.continues_as = current
        current.keep(rate, band)
        insort(active_paths, current, key=lambda path: path.shown)

        if is_start:
            starts.append((rate, current))
            min_rate = min(min_rate, rate)
            max_rate = max(max_rate, rate)
            # Once no band can contain all rates seen so far, every path has already kept a tick.
            can_start = max_rate - min_rate < 4 * band.width(max(max_rate, -min_rate))
        low, high = active_paths[-1].low, active_paths[0].high
        if can_start:
            low, high = max(low, min_rate - 1), min(high, max_rate + 1)

    for path in reversed(all_paths):
        if path.continues_as:
            path.kept += path.continues_as.kept
            path.shown = path.continues_as.shown
    return [
        {"first": rate, "last": path.shown, "kept": path.kept} for rate, path in starts
    ]


def _summarize_slices(
    batches: Iterator[pa.RecordBatch], band: Band
) -> Iterator[pa.RecordBatch]:
    for group_key, chunks in _parts(batches, _PARTITION_KEYS):
        outcomes = compute_slice_outcomes(map(_to_rate_units, chunks), band)
        rows = []
        for position, outcome in enumerate(
            outcomes, group_key[SLICE_COLUMN] << _BITS_WITHIN_SLICE
        ):
            low, high = band.edges(outcome["last"])
            rows.append(
                {**group_key, **outcome, "place": position, "low": low, "high": high}
            )
        yield pa.RecordBatch.from_pylist(rows, OUTCOME_SCHEMA)


def _filter_slices(
    batches: Iterator[pa.RecordBatch], band: Band
) -> Iterator[pa.RecordBatch]:
    """Filter each slice of each pair, resuming from its entry band and count, if any."""
    for entry_state, chunks in _parts(batches, ENTRY_STATE_SCHEMA.names):
        low, high, count = (
            int(entry_state[name] or 0) for name in ("low", "high", "kept")
        )
        for chunk in chunks:
            kept_indices = []
            for index, rate in _find_band_crossings(
                _to_rate_units(chunk), lambda: (low, high)
            ):
                kept_indices.append(index)
                low, high = band.edges(rate)
            update_numbers = pa.array(
                np.arange(len(kept_indices), dtype=np.int64) + count + 1
            )
            count += len(kept_indices)
            ticks = chunk.select(TICK.names).take(pa.array(kept_indices, pa.int64()))
            yield ticks.append_column("update_no", update_numbers)


def _find_band_crossings(
    rates: np.ndarray, get_bounds: Callable[[], tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the index and rate of each tick outside the band.

    The caller may update the band after each yield. NumPy computes the min and max of each block
    of ticks, so blocks entirely within the band are skipped.
    """
    starts = range(0, len(rates), _TICKS_PER_BLOCK)
    extremes = (
        ufunc.reduceat(rates, starts).tolist() for ufunc in (np.minimum, np.maximum)
    )
    low, high = get_bounds()
    for start, min_rate, max_rate in zip(starts, *extremes):
        if min_rate <= low or max_rate >= high:
            for index, rate in enumerate(
                rates[start : start + _TICKS_PER_BLOCK].tolist(), start
            ):
                if not low < rate < high:
                    yield index, rate
                    low, high = get_bounds()


def _parts(
    batches: Iterator[pa.RecordBatch], key_cols: list[str]
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group sorted batches by slice and pair, holding only one batch in memory at a time."""

    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        key_changed = pc.or_(
            *[
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in _PARTITION_KEYS
            ]
        )
        offsets = [0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]
        return [
            batch.slice(start, end - start)
            for start, end in pairwise(offsets)
            if start < end
        ]

    chunks = chain.from_iterable(map(split_batch, batches))
    return groupby(chunks, key=lambda chunk: chunk.select(key_cols)[:1].to_pylist()[0])


def _to_rate_units(batch: pa.RecordBatch) -> np.ndarray:
    units = batch["rate"].view(_RATE_UNITS_TYPE)
    try:
        return units.cast(pa.int64()).to_numpy()
    except pa.ArrowInvalid:
        return np.array([int(value) for value in units.to_pylist()], dtype=object)
