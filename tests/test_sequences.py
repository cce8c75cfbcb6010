"""Compare sequential operators, where each tick depends on all prior ones, with reference loops."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    create_df,
    group_ticks_by_pair,
    collect_rows,
    read_dataset_ticks,
    tick,
)
from tickboard.operators import deadband, deadband_chain
from tickboard.operators.resample import smooth_rates

TICK_SCENARIOS = {
    "slow ramp": [tick(n, n, "A", 1 + n / 1e6) for n in range(3_000)],
    "peg with one step": [
        tick(n, n * 9_000, "A", 1 + (n > 1_500) / 1e4) for n in range(3_000)
    ],
    "one instant": [tick(n, 0, "A", 1 + (n * n % 7) / 2e4) for n in range(3_000)],
    "extremes": [
        tick(n, n * 900_000, "A", "1e-10" if n % 9 else "9e9") for n in range(300)
    ],
}


@pytest.fixture(params=[*TICK_SCENARIOS, "small_dir", "odd_dir"])
def ticks(request):
    return TICK_SCENARIOS.get(request.param) or read_dataset_ticks(
        request.getfixturevalue(request.param)
    )


def reference_update_indices(rates, last_emitted, threshold):
    for index, rate in enumerate(rates):
        if last_emitted is None or abs(rate - last_emitted) >= threshold * abs(
            last_emitted
        ):
            last_emitted = rate
            yield index


def test_smoothing_matches_ewma_recurrence(spark, ticks):
    expected = {}
    for history in group_ticks_by_pair(ticks, lambda rate: rate > 0).values():
        ewma = float(history[0].rate)
        prev_time = history[0].event_time
        for t in history:
            weight = 0.5 ** ((t.event_time - prev_time) / 30_000)
            ewma = weight * ewma + (1 - weight) * float(t.rate)
            prev_time = t.event_time
            expected[t.event_id] = ewma
    actual = {
        row[0]: row[2] for row in collect_rows(smooth_rates(create_df(spark, ticks)))
    }
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def reference_updates(ticks):
    for history in group_ticks_by_pair(ticks).values():
        indices = reference_update_indices(
            [Fraction(t.rate) for t in history], None, Fraction(1, 10_000)
        )
        yield from ((*history[index], n) for n, index in enumerate(indices, start=1))


def test_deadband_compares_with_last_emitted_tick(spark, ticks):
    expected = list(reference_updates(ticks))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        assert_same_rows(deadband.apply_deadband(create_df(spark, ticks)), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_deadband_filters_long_ramps_without_scanning_a_pair_in_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(deadband_chain, "MAX_OUTCOMES_PER_TASK", 500)
    monkeypatch.delattr(deadband_chain, "_walk")
    rates_by_pair = {
        "EXTREME": ["1e-10" if n % 9 else "9999999999" for n in range(900)],
        "NEGATIVE": [-1 - n / 1e7 for n in range(1_500)],
        "UPANDDOWN": [1 + min(n, 4_000 - n) / 1e6 for n in range(3_600)],
    }
    quotes = [(pair, rate) for pair, rates in rates_by_pair.items() for rate in rates]
    ticks = [tick(n, n, *quote) for n, quote in enumerate(quotes)]
    assert_same_rows(
        deadband.apply_deadband(create_df(spark, ticks)), list(reference_updates(ticks))
    )


RATES = st.integers(80, 125) | st.integers(-50, 300).filter(bool)


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(RATES, min_size=1, max_size=40),
    st.none() | RATES,
    st.sampled_from([4, 10, 50]),
)
def test_slice_outcomes_cover_any_initial_rate(rates, initial_rate, denominator):
    threshold = Fraction(1, denominator)
    emitted = [
        rates[index]
        for index in reference_update_indices(rates, initial_rate, threshold)
    ]
    outcomes = deadband.compute_slice_outcomes(
        [np.array(rates)], deadband.Band(threshold)
    )
    match_index = next(
        reference_update_indices(
            [o["first"] for o in outcomes], initial_rate, threshold
        ),
        None,
    )
    expected = (
        {"first": emitted[0], "last": emitted[-1], "kept": len(emitted)}
        if emitted
        else None
    )
    assert (None if match_index is None else outcomes[match_index]) == expected
