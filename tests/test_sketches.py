"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.support import group_ticks_by_pair, to_utc_datetime, read_dataset_ticks
from tickboard.plans import analytics


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(value, sorted_values, quantile):
    first = bisect_left(sorted_values, value) + 1
    last = bisect_right(sorted_values, value)
    tolerance = 0.002 * len(sorted_values) + 1
    return (
        first <= last
        and first - tolerance
        <= float(quantile) * len(sorted_values)
        <= last + tolerance
    )


def test_gap_quantiles_are_observed_gaps_within_rank_tolerance(spark, data_dir):
    gaps = {
        pair: sorted(
            later.event_time - earlier.event_time
            for earlier, later in pairwise(history)
        )
        for pair, history in group_ticks_by_pair(read_dataset_ticks(data_dir)).items()
        if len(history) > 1
    }
    rows = analytics.approx_quote_gap_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 3 * len(gaps)
    for pair, quantile, n_gaps, n_over_limit, gap in rows:
        assert (n_gaps, n_over_limit) == (
            len(gaps[pair]),
            sum(g > 30_000 for g in gaps[pair]),
        )
        assert is_within_rank_tolerance(gap, gaps[pair], quantile)


def test_rate_bands_are_observed_rates_within_rank_tolerance(spark, data_dir):
    rates = defaultdict(list)
    for pair, history in group_ticks_by_pair(
        read_dataset_ticks(data_dir), lambda rate: rate > 0
    ).items():
        for t in history:
            rates[pair, to_utc_datetime(t.event_time).date()].append(t.rate)
    rows = analytics.approx_rate_bands(spark, data_dir).collect()
    assert len(rows) == len(rates)
    for pair, day, n_ticks, *band in rows:
        sorted_rates = sorted(rates[pair, day])
        assert n_ticks == len(sorted_rates) and band == sorted(band)
        assert all(
            is_within_rank_tolerance(rate, sorted_rates, q)
            for rate, q in zip(band, (0.01, 0.5, 0.99))
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    ticks = [
        t
        for history in group_ticks_by_pair(read_dataset_ticks(data_dir)).values()
        for t in history
    ]
    first_day = to_utc_datetime(min(t.event_time for t in ticks)).date()
    ticks_by_period = defaultdict(list)
    for t in ticks:
        day = to_utc_datetime(t.event_time).date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            ticks_by_period[period].append(t)
    rows = analytics.approx_distinct_quotes(spark, data_dir).collect()
    assert len(rows) == len(ticks_by_period)
    for grain, start, n_ticks, n_quotes, n_levels in rows:
        period_ticks = ticks_by_period[grain, start]
        assert n_ticks == len(period_ticks)
        assert n_quotes == pytest.approx(
            len({t[1:] for t in period_ticks}), rel=0.05, abs=2
        )
        assert n_levels == pytest.approx(
            len({t[2:] for t in period_ticks}), rel=0.05, abs=2
        )
