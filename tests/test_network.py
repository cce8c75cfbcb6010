"""Compare currency graph operators with brute-force reference implementations."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from tests.support import (
    HOUR,
    MINUTE,
    assert_same_rows,
    create_df,
    group_ticks_by_pair,
    read_dataset_ticks,
    tick,
)
from tickboard.operators import network
from tickboard.plans import network as plans


def count_ticks_by_valid_pair(data_dir):
    groups = group_ticks_by_pair(
        read_dataset_ticks(data_dir), lambda rate: rate > 0
    ).items()
    return {
        pair: ticks
        for pair, ticks in groups
        if re.fullmatch(r"([A-Z]{3})(?!\1)[A-Z]{3}", pair)
    }


def build_graphs(data_dir, bucket_fn):
    graphs = defaultdict(dict)
    for pair, history in count_ticks_by_valid_pair(data_dir).items():
        for t in history:
            graphs[bucket_fn(t.event_time)][pair] = float(t.rate)
    graphs.pop(None, None)
    return graphs


def build_hourly_graphs(data_dir):
    return build_graphs(data_dir, lambda ms: ms - ms % HOUR)


def extend(walks, quotes):
    """Return all one-edge extensions of the walks, as (currencies, pairs, cumulative rate)."""
    return [
        ([*nodes, target], [*pairs, pair], gain * leg_rate)
        for nodes, pairs, gain in walks
        for pair, rate in quotes.items()
        for source, target, leg_rate in (
            (pair[:3], pair[3:], rate),
            (pair[3:], pair[:3], 1 / rate),
        )
        if source == nodes[-1]
    ]


def list_currencies(quotes):
    return sorted({ccy for pair in quotes for ccy in (pair[:3], pair[3:])})


def test_routes_are_shortest_paths_with_lexicographic_tie_break(spark, data_dir):
    ticks_by_pair = count_ticks_by_valid_pair(data_dir)
    source = min(ticks_by_pair, key=lambda pair: (-len(ticks_by_pair[pair]), pair))[:3]
    expected = []
    for hour, quotes in build_hourly_graphs(data_dir).items():
        walks, visited = [([source], [], 1.0)], {source}
        while walks := [
            walk for walk in extend(walks, quotes) if walk[0][-1] not in visited
        ]:
            for nodes, pairs, rate in sorted(walks, key=lambda walk: walk[1]):
                if nodes[-1] not in visited:
                    visited.add(nodes[-1])
                    expected.append(
                        (hour, nodes[-1], len(pairs), ">".join(pairs), rate)
                    )
    assert_same_rows(plans.cross_rate_routes(spark, data_dir), expected)


def test_currency_values_match_minimum_norm_least_squares(spark, data_dir):
    expected = []
    for hour, quotes in build_hourly_graphs(data_dir).items():
        currencies = list_currencies(quotes)
        design = [
            [(ccy == pair[:3]) - (ccy == pair[3:]) for ccy in currencies]
            for pair in quotes
        ]
        logs = np.linalg.lstsq(
            design, list(map(math.log, quotes.values())), rcond=1e-9
        )[0]
        degrees = Counter(ccy for pair in quotes for ccy in (pair[:3], pair[3:]))
        expected += [
            (hour, ccy, math.exp(log), degrees[ccy])
            for ccy, log in zip(currencies, logs)
        ]
    assert_same_rows(plans.currency_value_fit(spark, data_dir), expected)


def test_best_round_trip_gains_match_brute_force(spark, odd_dir):
    def get_active_minute(ms):
        return ms + -ms % MINUTE if -ms % MINUTE <= 30_000 else None

    expected = []
    for minute, quotes in build_graphs(odd_dir, get_active_minute).items():
        for start in list_currencies(quotes):
            walks, gains = [([start], [], 1.0)], []
            for _ in range(5):
                walks = extend(walks, quotes)
                gains += [gain for nodes, _, gain in walks if nodes[-1] == start]
            expected += [(minute, start, max(gains))] if max(gains) > 1.0001 else []

    def drop_borderline_gains(rows):
        return [row for row in rows if row[2] > 1.0001 + 1e-9]

    actual = plans.round_trip_gains(spark, odd_dir).collect()
    assert len(expected) > 50
    assert_same_rows(drop_borderline_gains(actual), drop_borderline_gains(expected))


def test_triangle_exactly_at_tolerance_is_not_a_breach(spark):
    rates = ["0.3003", "0.3003000001", "0.2997", "0.2996999999"]
    ticks = [
        tick(3 * n + leg, n * MINUTE, pair, rate)
        for n, ab_rate in enumerate(rates)
        for leg, (pair, rate) in enumerate(
            [("AAABBB", ab_rate), ("BBBCCC", 7), ("AAACCC", "2.1")]
        )
    ]
    (row,) = network.check_triangles(create_df(spark, ticks)).collect()
    assert (row.n_checks, row.n_breaches) == (4, 2)
