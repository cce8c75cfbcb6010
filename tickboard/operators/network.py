"""Currency graph analysis: cross rates, connected components, fitted values and arbitrage.

Spark first reduces the ticks to one quote per pair and hour or minute. Each period then forms a
small graph whose size depends on the number of pairs, not on tick volume. These graphs are
independent, so they are processed in parallel, grouped by hour.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.resample import resample_to_grid
from tickboard.operators.ticks import get_latest_per_pair, filter_positive
from tickboard.schemas import TICK
from tickboard.session import reliable_checkpoint
from tickboard.settings import ACTIVE_MS


def _base_currency() -> Column:
    return F.substring("currency_pair", 1, 3)


def _counter_currency() -> Column:
    return F.substring("currency_pair", 4, 3)


def filter_well_formed(ticks: DataFrame) -> DataFrame:
    """Keep positive ticks whose pair is two distinct three-letter uppercase codes, base first."""
    is_valid_format = F.col("currency_pair").rlike(r"\A[A-Z]{6}\z")
    return filter_positive(ticks).where(
        is_valid_format & (_base_currency() != _counter_currency())
    )


def infer_home_currency(ticks: DataFrame) -> str | None:
    """Return the base currency of the most frequently quoted pair."""
    counts = filter_well_formed(ticks).groupBy("currency_pair").count()
    top_row = (
        counts.orderBy(F.desc("count"), "currency_pair")
        .select(_base_currency())
        .first()
    )
    return top_row[0] if top_row else None


def _get_hourly_quotes(ticks: DataFrame) -> DataFrame:
    hour = clock.floor_to("event_time", clock.HOUR_MS)
    return get_latest_per_pair(filter_well_formed(ticks), period=hour)


def _get_live_quotes(ticks: DataFrame, active_ms: int) -> DataFrame:
    resampled = resample_to_grid(filter_well_formed(ticks), clock.MINUTE_MS, active_ms)
    return resampled.select(F.col("grid_time").alias("period"), "currency_pair", "rate")


def _apply_per_hour(
    quotes: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``func`` to each hour's quotes and prepend ``hour_start`` to its output columns."""
    edges = quotes.select(
        clock.floor_to("period", clock.HOUR_MS).alias("hour_start"),
        "period",
        _base_currency().alias("base"),
        _counter_currency().alias("counter"),
        F.col("rate").cast("double").alias("rate"),
    )
    # The graphs are small but CPU-intensive, so partition by core count rather than data size.
    return (
        edges.repartition(
            quotes.sparkSession.sparkContext.defaultParallelism, "hour_start"
        )
        .groupBy("hour_start")
        .applyInPandas(
            lambda key, pdf: func(pdf).assign(hour_start=key[0]),
            f"hour_start bigint, {schema}",
        )
    )


def _index_currencies(
    base: np.ndarray, counter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct currencies and each quote's base and counter indices into them."""
    currencies, indices = np.unique(
        np.concatenate([base, counter]), return_inverse=True
    )
    return currencies, indices[: len(base)], indices[len(base) :]


def _label_components(
    n_nodes: int, base: np.ndarray, counter: np.ndarray
) -> np.ndarray:
    """Label each currency with the lowest index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[base] != labels[counter]).any():
        min_labels = np.minimum(labels[base], labels[counter])
        np.minimum.at(labels, base, min_labels)
        np.minimum.at(labels, counter, min_labels)
        labels = labels[labels]
    return labels


def find_connected_components(ticks: DataFrame) -> DataFrame:
    """Find each hour's connected components, labeled by their alphabetically first currency."""

    def find_components(quotes: pd.DataFrame) -> pd.DataFrame:
        currencies, base, counter = _index_currencies(quotes.base, quotes.counter)
        labels = _label_components(len(currencies), base, counter)
        sizes = np.bincount(labels)[labels]
        return pd.DataFrame(
            {
                "currency": currencies,
                "component": currencies[labels],
                "n_currencies": sizes,
            }
        )

    schema = "currency string, component string, n_currencies bigint"
    return _apply_per_hour(_get_hourly_quotes(ticks), find_components, schema)


def compute_cross_rates(
    ticks: DataFrame, home_currency: str | None = None
) -> DataFrame:
    """Compute hourly cross rates, in units of each currency per unit of ``home_currency``.

    Uses the route with the fewest legs, breaking ties alphabetically. ``home_currency`` defaults
    to :func:`infer_home_currency`.
    """
    home_currency = home_currency or infer_home_currency(ticks)

    def find_shortest_routes(quotes: pd.DataFrame) -> pd.DataFrame:
        adjacency = defaultdict(list)
        for base, counter, rate in zip(quotes.base, quotes.counter, quotes.rate):
            adjacency[base].append((base + counter, counter, rate))
            adjacency[counter].append((base + counter, base, 1 / rate))
        # Breadth-first search over sorted edges reaches each currency by its best route first.
        visited = {home_currency}
        queue = [(home_currency, (), 1.0)]
        for currency, route, rate in queue:
            for pair, target, leg_rate in sorted(adjacency[currency]):
                if target not in visited:
                    visited.add(target)
                    queue.append((target, (*route, pair), rate * leg_rate))
        results = [
            (name, len(route), ">".join(route), rate) for name, route, rate in queue[1:]
        ]
        return pd.DataFrame(
            results, columns=["currency", "n_legs", "route", "cross_rate"]
        )

    schema = "currency string, n_legs int, route string, cross_rate double"
    return _apply_per_hour(_get_hourly_quotes(ticks), find_shortest_routes, schema)


def fit_currency_values(ticks: DataFrame) -> DataFrame:
    """Fit an hourly ``unit_value`` per currency so that their ratios best match the quoted rates.

    Uses least squares on log rates. Values are normalized to a geometric mean of 1 within each
    connected component, which makes the solution unique.
    """

    def fit_least_squares(quotes: pd.DataFrame) -> pd.DataFrame:
        currencies, base, counter = _index_currencies(quotes.base, quotes.counter)
        n_nodes = len(currencies)
        log_rate = np.log(quotes.rate.to_numpy())
        labels = _label_components(n_nodes, base, counter)
        adjacency = np.zeros((n_nodes, n_nodes))
        adjacency[base, counter] = 1
        adjacency += adjacency.T
        n_pairs = adjacency.sum(axis=1)
        # The normal equations, plus a term that constrains each component's mean log value to zero.
        lhs = np.diag(n_pairs) - adjacency + (labels[:, None] == labels)
        rhs = np.bincount(base, log_rate, n_nodes) - np.bincount(
            counter, log_rate, n_nodes
        )
        values = np.exp(np.linalg.solve(lhs, rhs))
        return pd.DataFrame(
            {
                "currency": currencies,
                "unit_value": values,
                "n_pairs": n_pairs.astype(np.int64),
            }
        )

    schema = "currency string, unit_value double, n_pairs bigint"
    return _apply_per_hour(_get_hourly_quotes(ticks), fit_least_squares, schema)


def find_arbitrage_cycles(
    ticks: DataFrame,
    min_gain: float = 1.0001,
    max_legs: int = 5,
    active_ms: int = ACTIVE_MS,
) -> DataFrame:
    """Find the minutes and currencies where a cycle of live quotes has a gain above ``min_gain``."""

    def detect_arbitrage(quotes: pd.DataFrame) -> pd.DataFrame:
        currencies, base, counter = _index_currencies(quotes.base, quotes.counter)
        rates, results = quotes.rate.to_numpy(), []
        for minute, idx in quotes.groupby("period").indices.items():
            if len(idx) > 1:
                nodes, gains = _compute_best_cycle_gains(
                    base[idx], counter[idx], rates[idx], max_legs
                )
                is_profitable = gains > min_gain
                results += [
                    (minute, *row)
                    for row in zip(
                        currencies[nodes[is_profitable]], gains[is_profitable]
                    )
                ]
        return pd.DataFrame(results, columns=["grid_time", "currency", "best_gain"])

    schema = "grid_time bigint, currency string, best_gain double"
    return _apply_per_hour(
        _get_live_quotes(ticks, active_ms), detect_arbitrage, schema
    ).drop("hour_start")


def _compute_best_cycle_gains(
    base: np.ndarray, counter: np.ndarray, rates: np.ndarray, max_legs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each currency's best gain over cycles of up to ``max_legs``, without enumerating them."""
    currencies, base, counter = _index_currencies(base, counter)
    targets = np.concatenate([counter, base])
    target_order = np.argsort(targets)
    sources = np.concatenate([base, counter])[target_order]
    leg_rates = np.concatenate([rates, 1 / rates])[target_order, None]
    target_offsets = np.searchsorted(targets[target_order], np.arange(len(currencies)))
    # amounts[c, s] is the maximum amount of c obtainable from one unit of s after the legs so far.
    amounts = np.eye(len(currencies))
    best_gains = np.zeros(len(currencies))
    for _ in range(max_legs):
        amounts = np.maximum.reduceat(amounts[sources] * leg_rates, target_offsets)
        best_gains = np.maximum(best_gains, amounts.diagonal())
    return currencies, best_gains


def _find_triangles(quotes: DataFrame) -> DataFrame:
    """Find the currency triples A, B, C for which AB, BC and AC are all quoted at some time.

    For each AC, B is found by intersecting A's out-neighbors with C's in-neighbors. This avoids
    enumerating the paths through a hub currency that do not form a triangle.
    """
    pairs = quotes.select(
        _base_currency().alias("ccy_a"), _counter_currency().alias("ccy_c")
    ).distinct()
    out_neighbors = pairs.groupBy("ccy_a").agg(F.collect_set("ccy_c").alias("onward"))
    in_neighbors = pairs.groupBy("ccy_c").agg(F.collect_set("ccy_a").alias("inward"))
    ccy_b = F.explode(F.array_intersect("onward", "inward")).alias("ccy_b")
    return (
        pairs.join(out_neighbors, "ccy_a")
        .join(in_neighbors, "ccy_c")
        .select("ccy_a", ccy_b, "ccy_c")
    )


def check_triangles(
    ticks: DataFrame, tolerance: Decimal = Decimal("0.001"), active_ms: int = ACTIVE_MS
) -> DataFrame:
    """Measure how often and how far ``AB * BC / AC`` deviates from 1, per triangle and UTC date.

    A check runs at each minute boundary where all three pairs are live. It is a breach if the
    exact ratio differs from 1 by more than ``tolerance``.
    """
    live_quotes = reliable_checkpoint(_get_live_quotes(ticks, active_ms))

    def get_leg_quotes(leg: str) -> DataFrame:
        return live_quotes.withColumnsRenamed(
            {"currency_pair": f"{leg}_pair", "rate": leg}
        )

    leg_pairs = {
        f"{a}{b}_pair": F.concat(f"ccy_{a}", f"ccy_{b}") for a, b in ("ab", "bc", "ac")
    }
    checks = (
        _find_triangles(live_quotes)
        .withColumns(leg_pairs)
        .join(get_leg_quotes("bc"), "bc_pair")
        .join(get_leg_quotes("ab"), ["period", "ab_pair"])
        .join(get_leg_quotes("ac"), ["period", "ac_pair"])
    )

    # Scale rates to integers to keep products exact; any that overflows is far out of tolerance.
    scale_factor = 10 ** TICK["rate"].dataType.scale
    ab, bc, ac = (
        (F.col(name) * scale_factor).cast("decimal(20,0)")
        for name in ("ab", "bc", "ac")
    )
    bounds = ac * int(scale_factor * (1 - tolerance)), ac * int(
        scale_factor * (1 + tolerance)
    )
    within_tolerance = F.coalesce(F.try_multiply(ab, bc).between(*bounds), F.lit(False))
    ratio = (
        F.col("ab").cast("double")
        * F.col("bc").cast("double")
        / F.col("ac").cast("double")
    )
    return checks.groupBy(
        "ccy_a", "ccy_b", "ccy_c", clock.utc_date("period").alias("check_date")
    ).agg(
        F.count("*").alias("n_checks"),
        F.count_if(~within_tolerance).alias("n_breaches"),
        F.min(ratio).alias("low_ratio"),
        F.max(ratio).alias("high_ratio"),
    )
