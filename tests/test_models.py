"""Tests for the ML jobs, using holdout evaluation and clustering invariants."""

import random
from datetime import date

import numpy as np
import pytest

from reportflow.operators.clustering import cluster_profiles
from reportflow.plans.models import cancellation_risk_model, symbol_return_clusters
from reportflow.plans.stocks_sql import MONTHLY_STOCK_REPORT
from tests.support import assert_rows, make_df, run_sql, write_tables

CUTOFF = date(2013, 11, 1)
EARLIER = date(2013, 10, 1)


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def assert_no_worse_than_driver_rates(spark, data_dir):
    trips = run_sql(data_dir, "SELECT DISTINCT * FROM trips").df()
    trips["cancelled"] = trips.status.fillna("").str.contains("cancelled")
    scoring_trips = trips[trips.request_at >= str(CUTOFF)]
    scores = cancellation_risk_model(spark, data_dir).toPandas()
    assert sorted(scores.trip_id) == sorted(scoring_trips.trip_id)
    assert scores.cancel_probability.between(0, 1).all()

    training = trips[(trips.request_at < str(CUTOFF)) & trips.status.notna()]
    holdout = scoring_trips[scoring_trips.status.notna()].merge(scores, on="trip_id")
    baseline = holdout.driver_id.map(training.groupby("driver_id").cancelled.mean())
    baseline = baseline.fillna(training.cancelled.mean())
    predictions = holdout.cancel_probability
    labels = holdout.cancelled
    assert (
        area_under_curve(predictions, labels)
        >= area_under_curve(baseline, labels) - 0.02
    )
    assert ((predictions - labels) ** 2).mean() <= 1.05 * (
        (baseline - labels) ** 2
    ).mean()
    return area_under_curve(predictions, labels) - area_under_curve(baseline, labels)


def test_risk_model_beats_driver_rate_baseline_on_holdout(spark, sample_dir):
    assert assert_no_worse_than_driver_rates(spark, sample_dir) > 0


def test_risk_model_scores_null_and_unseen_ids(spark, awkward_dir, large_plans):
    assert_no_worse_than_driver_rates(spark, awkward_dir)


def test_risk_model_captures_strong_driver_effects(spark, tmp_path):
    rng = random.Random(3)
    trips = []
    for trip_id in range(12_000):
        driver_id = int(400 * rng.random() ** 4)
        status = (
            "cancelled_by_driver"
            if rng.random() < (0.97 if driver_id % 3 else 0.02)
            else "completed"
        )
        trips.append(
            (
                trip_id,
                rng.randrange(900),
                driver_id,
                1,
                status,
                EARLIER if trip_id % 2 else CUTOFF,
            )
        )
    assert_no_worse_than_driver_rates(spark, write_tables(tmp_path, trips=trips))


def test_risk_model_does_not_leak_labels_from_scored_trips(spark, tmp_path):
    training = [
        (n, n % 7, n % 4, 1, "cancelled" if n % 4 == 0 else "completed", EARLIER)
        for n in range(200)
    ]

    def score_trips(status):
        holdout = [(1000 + n, n, n, 1, status, CUTOFF) for n in range(6)]
        return cancellation_risk_model(
            spark, write_tables(tmp_path / status, trips=training + holdout)
        ).collect()

    assert_rows(score_trips("cancelled"), score_trips("completed"))


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0.0), (["completed"], 0.0), (["cancelled"] * 2, 1.0)]
)
def test_risk_model_with_empty_or_single_class_training_data(
    spark, tmp_path, history, expected
):
    trips = [(n, 1, 1, 1, status, EARLIER) for n, status in enumerate(history)]
    data_dir = write_tables(
        tmp_path, trips=[*trips, (9, None, None, None, None, CUTOFF)]
    )
    assert_rows(cancellation_risk_model(spark, data_dir), [(9, CUTOFF, expected)])


def assert_valid_clusters(result_df, profiles: dict, num_clusters: int):
    rows = result_df.collect()
    assert sorted(row[0] for row in rows) == sorted(profiles)
    num_clusters = min(num_clusters, len(set(map(tuple, profiles.values()))))
    assert {row.cluster_id for row in rows} == set(range(num_clusters))
    if not rows:
        return
    points = np.array([profiles[row[0]] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [
            points[labels == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert len(set(zip(map(tuple, points), labels, strict=True))) == len(
        set(map(tuple, points))
    )


def test_symbol_clusters(spark, data_dir):
    monthly = run_sql(data_dir, MONTHLY_STOCK_REPORT).df().query("symbol != '^BENCH'")
    returns = (
        monthly.pivot(index="symbol", columns="month_start", values="monthly_return")
        .clip(-0.5, 0.5)
        .fillna(0)
    )
    profiles = dict(zip(returns.index, returns.to_numpy(), strict=True))
    assert_valid_clusters(symbol_return_clusters(spark, data_dir), profiles, 6)


@pytest.mark.parametrize(("distinct", "groups"), [(1, 6), (4, 6), (7, 6), (5, 1)])
def test_clustering_with_many_duplicate_profiles(spark, distinct, groups):
    profiles = {n: [float(min(n, distinct - 1)) ** 2, 0.1] for n in range(60)}
    profiles_df = make_df(spark, profiles.items(), "id bigint, profile array<double>")
    assert_valid_clusters(cluster_profiles(profiles_df, groups), profiles, groups)


def test_empty_k_means_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        "reportflow.operators.clustering._k_means", lambda *_: [[0.0], [0.0], [500.0]]
    )
    profiles = {n: [float(n * n)] for n in range(12)}
    profiles_df = make_df(spark, profiles.items(), "id bigint, profile array<double>")
    assert_valid_clusters(cluster_profiles(profiles_df, 3), profiles, 3)
