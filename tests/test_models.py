"""Model tests: holdout accuracy, absence of data leakage, and exact invariants."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLOSE,
    HOUR,
    MINUTE,
    assert_same_rows,
    create_df,
    group_ticks_by_pair,
    read_dataset_rows,
    read_dataset_ticks,
    tick,
    write_dataset,
)
from tickboard.models import activity, anomalies, dropouts, factors, moves
from tickboard.plans import forecasts
from tickboard.sources.dataset import read_table

SPLIT = forecasts.DEFAULT_SPLIT_MS


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 80
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def hourly_returns(ticks) -> dict[tuple[str, int], float]:
    rates = defaultdict(list)
    for pair, history in group_ticks_by_pair(ticks, lambda rate: rate > 0).items():
        for t in history:
            rates[pair, t.event_time // HOUR * HOUR].append(float(t.rate))
    medians = {key: statistics.median_low(values) for key, values in rates.items()}
    return {
        (pair, hour): math.log(median / medians[pair, hour - HOUR])
        for (pair, hour), median in medians.items()
        if (pair, hour - HOUR) in medians
    }


def test_bad_tick_classifier_meets_auc_threshold(spark, medium_dir):
    scores = forecasts.bad_tick_classifier(spark, medium_dir).toPandas()
    reviews = pd.read_parquet(f"{medium_dir}/tick_reviews.parquet").dropna()
    labelled = scores.merge(reviews.groupby("event_id").is_bad.any().reset_index())
    assert area_under_curve(labelled.score, labelled.is_bad) >= 0.85


def test_all_holdout_ticks_are_scored_without_label_leakage(spark, odd_dir, tmp_path):
    ticks = read_dataset_ticks(odd_dir)
    valid_ticks = [
        t for history in group_ticks_by_pair(ticks).values() for t in history
    ]
    holdout_ids = {t.event_id for t in valid_ticks if t.event_time >= SPLIT}
    flipped_reviews = [
        (event_id, not is_bad if event_id in holdout_ids else is_bad)
        for event_id, is_bad in read_dataset_rows(odd_dir, "tick_reviews")
    ]
    flipped_dir = write_dataset(tmp_path, ticks=ticks, tick_reviews=flipped_reviews)
    scores = forecasts.bad_tick_classifier(spark, odd_dir).collect()
    assert sorted(row.event_id for row in scores) == sorted(holdout_ids)
    assert all(0 <= row.score <= 1 for row in scores)
    assert_same_rows(
        forecasts.bad_tick_classifier(spark, flipped_dir), scores, tolerance=0
    )


def test_dropouts_are_labelled_for_every_active_minute(spark, data_dir):
    ticks = read_dataset_ticks(data_dir)
    max_event_time = max(t.event_time or 0 for t in ticks)
    active_minutes = {
        (pair, t.event_time + -t.event_time % MINUTE)
        for pair, history in group_ticks_by_pair(ticks).items()
        for t in history
        if -t.event_time % MINUTE <= 30_000
    }
    expected = [
        (pair, minute, (pair, minute + MINUTE) not in active_minutes)
        for pair, minute in active_minutes
        if SPLIT <= minute <= max_event_time - MINUTE
    ]
    rows = forecasts.pair_dropout_forecast(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_dropout_forecast_meets_auc_threshold(spark, medium_dir):
    predictions = forecasts.pair_dropout_forecast(spark, medium_dir).toPandas()
    assert area_under_curve(predictions.score, predictions.dropped) >= 0.62


def test_move_forecast_covers_every_holdout_hour(spark, data_dir):
    returns = hourly_returns(read_dataset_ticks(data_dir))
    expected = [(*key, abs(value)) for key, value in returns.items() if key[1] >= SPLIT]
    rows = forecasts.hourly_move_forecast(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_move < math.inf for row in rows)


def test_move_forecast_is_rank_correlated_with_actual_moves(spark, medium_dir):
    predictions = forecasts.hourly_move_forecast(spark, medium_dir).toPandas()
    assert predictions.forecast_move.rank().corr(predictions.actual_move.rank()) >= 0.15


def test_dropout_score_ignores_future_ticks(spark, medium_dir):
    ticks = read_table(spark, medium_dir, "ticks")
    cutoff = SPLIT + 22 * HOUR
    masked_df = ticks.withColumn(
        "rate", F.when(F.col("event_time") <= cutoff, F.col("rate"))
    )
    score_dfs = [
        dropouts.forecast_dropouts(df, SPLIT)
        .where(f"grid_time <= {cutoff}")
        .drop("dropped")
        for df in (ticks, masked_df)
    ]
    assert_same_rows(*score_dfs)


def test_move_forecast_ignores_rates_in_target_hour(spark, medium_dir):
    ticks = read_table(spark, medium_dir, "ticks")
    cutoff = SPLIT + 22 * HOUR
    doubled_df = ticks.withColumn(
        "rate", F.expr(f"rate * if(event_time >= {cutoff}, 2, 1)")
    )
    forecast_dfs = [
        moves.forecast_moves(df, SPLIT)
        .where(f"hour_start <= {cutoff}")
        .drop("actual_move")
        for df in (ticks, doubled_df)
    ]
    assert_same_rows(*forecast_dfs)


def test_every_pair_is_assigned_to_nearest_centroid(spark, data_dir):
    counts = {
        pair: np.bincount([t.event_time // HOUR % 24 for t in history], minlength=24)
        for pair, history in group_ticks_by_pair(read_dataset_ticks(data_dir)).items()
        if len(history) >= 50
    }
    rows = sorted(forecasts.pair_activity_clusters(spark, data_dir).collect())
    assert [row[:3] for row in rows] == sorted(
        (p, n.sum(), n.argmax()) for p, n in counts.items()
    )
    labels = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3]

    profiles = np.array([counts[row.currency_pair] / row.n_ticks for row in rows])
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3)]
    )
    for row, profile in zip(rows, profiles):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert row.distance == pytest.approx(distances[row.cluster_no - 1])
        assert row.distance <= distances.min() + 0.001


@pytest.mark.parametrize("hours", [[0, 0, 0], [5, 0, 5], [0] * 30 + [1, 2]])
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, hours):
    ticks = [tick(n, hour * HOUR, f"P{n:02d}", 1) for n, hour in enumerate(hours)]
    rows = sorted(
        activity.cluster_pairs(create_df(spark, ticks), min_ticks=1).collect()
    )
    distinct_hours = list(dict.fromkeys(hours))
    assert [row.cluster_no for row in rows] == [
        distinct_hours.index(hour) + 1 for hour in hours
    ]


def assert_leading_eigenvectors(factors_df, ticks):
    returns = pd.Series(hourly_returns(ticks)).unstack(fill_value=0.0)
    returns = returns[(returns != 0).sum(axis=1) >= 3]
    scaled = returns.to_numpy() / np.linalg.norm(returns, axis=1)[:, None]
    gram_matrix = scaled @ scaled.T

    pdf = factors_df.toPandas()
    loadings = pdf.pivot(index="currency_pair", columns="factor_no", values="loading")
    assert list(loadings.index) == list(returns.index)
    vectors = loadings.to_numpy()
    values = pdf.groupby("factor_no").eigenvalue.first().to_numpy()
    assert values == pytest.approx(np.linalg.eigvalsh(gram_matrix)[::-1][:3], abs=1e-9)
    assert np.allclose(gram_matrix @ vectors, vectors * values, atol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)


def test_factors_are_the_leading_eigenvectors(spark, data_dir):
    assert_leading_eigenvectors(
        forecasts.return_factors(spark, data_dir), read_dataset_ticks(data_dir)
    )


@pytest.mark.parametrize("pairs", ["A", "ABCD"])
def test_factors_handle_single_or_identical_pairs(spark, pairs):
    ticks = [
        tick(10 * n + hour, hour * HOUR, pair, rate)
        for n, pair in enumerate(pairs)
        for hour, rate in enumerate([1, 3, 2, 5])
    ]
    assert_leading_eigenvectors(
        factors.compute_return_factors(create_df(spark, ticks)), ticks
    )


def test_injected_anomalies_get_the_highest_scores(spark):
    rng, ticks = random.Random(0), []
    outage_hour = 108
    spike_hour = 230
    zeros_hour = 350
    stall_hour = 420
    for hour in range(4 * 7 * 24):
        baseline = 100 if 8 <= hour % 24 < 18 else 40
        for _ in range(
            {outage_hour: 0, spike_hour: 600}.get(hour, baseline + rng.randint(-8, 8))
        ):
            offset = rng.randrange(HOUR // 4 if hour == stall_hour else HOUR)
            is_zero = rng.random() < (0.7 if hour == zeros_hour else 0.02)
            ticks.append(
                tick(len(ticks), hour * HOUR + offset, "A", 0 if is_zero else 1)
            )
    rows = (
        anomalies.score_hours(create_df(spark, ticks))
        .orderBy(F.desc("score"))
        .collect()
    )
    top_signals = {(row.hour_start - CLOSE) // HOUR: row.signal for row in rows[:4]}
    assert len(rows) == 4 * 7 * 24
    assert top_signals.pop(outage_hour) in ("volume", "pause")
    assert top_signals == {
        spike_hour: "volume",
        zeros_hour: "zeros",
        stall_hour: "pause",
    }


def test_anomaly_scores_cover_all_ticks_with_time_and_pair(spark, odd_dir):
    rows = forecasts.feed_anomaly_scores(spark, odd_dir).collect()
    eligible_ticks = [t for t in read_dataset_ticks(odd_dir) if None not in t[1:3]]
    assert sum(row.n_ticks for row in rows) == len(eligible_ticks)
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(0 <= row.score < math.inf for row in rows)


def test_long_and_trailing_gaps_are_scored(spark):
    hours_by_pair = {
        "STEADY": range(700),
        "PAUSED": [*range(300), *range(492, 700)],
        "DEAD": range(650),
    }
    quotes = [
        (pair, h)
        for pair, hours in hours_by_pair.items()
        for h in hours
        for _ in range(6)
    ]
    ticks = [
        tick(n, h * HOUR + n % 6 * 10 * MINUTE, pair, 1)
        for n, (pair, h) in enumerate(quotes)
    ]
    ticks.append(tick(-1, CLOSE // 1000 - CLOSE, "STEADY", 1))
    rows = anomalies.score_hours(create_df(spark, ticks)).collect()
    empty_hours = [row for row in rows if row.n_ticks == 0]
    assert len(rows) == 3 * 700 + 1 and sum(row.is_mistimed for row in rows) == 1
    assert len(empty_hours) == 192 + 50 and min(row.score for row in empty_hours) > 1


def test_longest_pause_is_exact_in_high_volume_hour(spark):
    times = sorted(random.Random(0).sample(range(HOUR), 9_000))
    ticks = [tick(n, time, "A", 1) for n, time in enumerate(times)]
    (row,) = anomalies.compute_hourly_activity(create_df(spark, ticks)).collect()
    assert row.longest_pause_ms == np.diff([0, *times, HOUR]).max()


def test_solver_converges_after_restarts_on_clustered_eigenvalues():
    diagonal = np.linspace(1, 0, 1_500)
    values, vectors = factors.compute_leading_eigenvectors(
        lambda v: diagonal[:, None] * v, 1_500, 3
    )
    assert values == pytest.approx(diagonal[:3]) and np.allclose(
        abs(vectors[:3]), np.eye(3)
    )
