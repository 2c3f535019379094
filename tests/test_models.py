"""Tests for model accuracy on held-out data and for temporal data leakage."""

import json
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from tailback.analytics.speeds import daily_delay
from tailback.models import next_speed, persistence
from tailback.models.anomalies import score_hours
from tailback.models.clearance import estimate_clearance_curves
from tailback.models.next_speed import forecast_speeds
from tailback.models.persistence import predict_persistence
from tailback.models.profiles import cluster_streets
from tailback.models.volume import forecast_volumes
from tailback.plans import learning
from tailback.plans.shared_sql import (
    HAS_SPEED,
    HOUR_START,
    IN_COMMUNE,
    ON_STREET,
    UTC_HOUR,
)
from tailback.schemas import ALERTS, JAMS, STREET
from tailback.sources.tables import read_archive
from tests.awkward_data import at, make_df
from tests.compare import assert_matches_sql, assert_same_rows, connect, collect_rows

CUTOFF = learning.DEFAULT_CUT
OBSERVATIONS_SQL = f"""
WITH sightings AS (
    SELECT idjam, timestamp, lag(min(speedkmh)) OVER (PARTITION BY idjam ORDER BY timestamp) AS previous_speed,
        min(speedkmh) AS actual_speed
    FROM jam_archive WHERE idjam NOTNULL AND timestamp NOTNULL AND {HAS_SPEED} GROUP BY 1, 2)"""
VOLUMES_SQL = f"""
WITH volumes AS (
    SELECT country, commune, {HOUR_START} AS hour_start, count(DISTINCT idjam) AS volume FROM jam_archive
    WHERE {IN_COMMUNE} AND idjam NOTNULL AND timestamp NOTNULL AND speedkmh < 20 GROUP BY ALL),
hours AS (
    SELECT country, commune, TIMESTAMPTZ '{CUTOFF}' + to_hours(unnest(range(72))) AS hour_start,
        coalesce(sum(volume) FILTER (volumes.hour_start >= '{CUTOFF - timedelta(hours=432)}'), 0) / 432 AS flat
    FROM volumes WHERE volumes.hour_start < '{CUTOFF}' GROUP BY 1, 2)
SELECT hours.*, coalesce(volume, 0) AS actual FROM hours LEFT JOIN volumes USING (country, commune, hour_start)"""


def columns(df, *column_names):
    return np.array(collect_rows(df.select(*column_names)), dtype=float).T


def test_speed_forecast_covers_all_holdout_observations(spark, tables_dir):
    result = learning.jam_speed_forecast(spark, tables_dir)
    holdout_sql = f"{OBSERVATIONS_SQL} FROM sightings WHERE timestamp >= '{CUTOFF}' AND previous_speed NOTNULL"
    assert_matches_sql(result.drop("predicted_speed"), holdout_sql, tables_dir)
    [predicted] = columns(result, "predicted_speed")
    assert np.isfinite(predicted).all() and predicted.min() >= 0


def test_speed_forecast_beats_mean_and_previous_speed_baselines(spark, data_dir):
    result = learning.jam_speed_forecast(spark, data_dir)
    previous, actual, predicted = columns(
        result, "previous_speed", "actual_speed", "predicted_speed"
    )
    training_mean_sql = f"{OBSERVATIONS_SQL} SELECT avg(actual_speed) FROM sightings WHERE timestamp < '{CUTOFF}'"
    [(training_mean,)] = collect_rows(connect(data_dir).sql(training_mean_sql))
    assert (
        np.abs(predicted - actual).mean()
        <= 0.65 * np.abs(training_mean - actual).mean()
    )
    assert np.square(predicted - actual).mean() < np.square(previous - actual).mean()


def test_persistence_model_scores_all_holdout_jams(spark, tables_dir):
    result = learning.jam_persistence_model(spark, tables_dir)
    holdout_sql = f"""
        SELECT idjam, min(timestamp) AS first_seen, max(timestamp) >= first_seen + INTERVAL 15 MINUTE AS lasted
        FROM jam_archive WHERE idjam NOTNULL GROUP BY 1 HAVING first_seen >= '{CUTOFF}'"""
    assert_matches_sql(result.drop("probability"), holdout_sql, tables_dir)
    assert all(
        0 <= probability <= 1 for probability in columns(result, "probability")[0]
    )


def test_persistence_model_meets_minimum_roc_auc(spark, data_dir):
    labels, probability = columns(
        learning.jam_persistence_model(spark, data_dir), "lasted", "probability"
    )
    margins = np.subtract.outer(probability[labels == 1], probability[labels == 0])
    assert (np.sign(margins).mean() + 1) / 2 >= 0.6


@pytest.mark.parametrize(
    "plan",
    [
        learning.jam_persistence_model,
        learning.jam_speed_forecast,
        learning.street_profile_clusters,
    ],
)
def test_models_score_in_session_with_observed_metrics(spark, awkward_dir, plan):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert collect_rows(plan(spark, awkward_dir))


def test_model_serialization_round_trip_preserves_scores(spark, awkward_dir, tmp_path):
    jams = read_archive(spark, awkward_dir, JAMS)
    examples = persistence.examples(jams, CUTOFF)
    model = persistence.fit(examples)
    restored = persistence.PersistenceModel(*json.loads(json.dumps(model)))
    assert_same_rows(
        persistence.score(restored, examples), persistence.score(model, examples)
    )

    examples = next_speed.build_examples(jams)
    path = str(tmp_path / "model")
    model = next_speed.fit(examples)
    model.save(path)
    assert_same_rows(
        next_speed.score(LinearRegressionModel.load(path), examples),
        next_speed.score(model, examples),
    )


def test_volume_forecast_covers_every_commune_and_hour(spark, tables_dir):
    result = learning.commune_jam_forecast(spark, tables_dir)
    assert_matches_sql(
        result.drop("forecast"),
        f"SELECT * EXCLUDE (flat) FROM ({VOLUMES_SQL})",
        tables_dir,
    )
    [forecast] = columns(result, "forecast")
    assert np.isfinite(forecast).all() and forecast.min() >= 0


# The smaller dataset averages less than one jam per commune-hour, so random noise dominates any forecast's error.
@pytest.mark.parametrize(("scale", "ratio"), [("sf0.01", 1.0), ("sf0.1", 0.95)])
def test_volume_forecast_beats_constant_baseline(spark, data_root, scale, ratio):
    input_dir = str(data_root / scale)
    actual, forecast = columns(
        learning.commune_jam_forecast(spark, input_dir), "actual", "forecast"
    )
    [(baseline_mse,)] = collect_rows(
        connect(input_dir).sql(f"SELECT avg((flat - actual) ^ 2) FROM ({VOLUMES_SQL})")
    )
    assert np.square(forecast - actual).mean() < ratio * baseline_mse


@pytest.mark.parametrize(
    ("model", "time", "outcome"),
    [
        (forecast_speeds, "timestamp", []),
        (predict_persistence, "first_seen", ["lasted"]),
    ],
)
def test_future_rows_do_not_leak_into_predictions(
    spark, data_dir, model, time, outcome
):
    jams = read_archive(spark, data_dir, JAMS)
    as_of = CUTOFF + timedelta(hours=11)
    full_df = model(jams, CUTOFF).filter(col(time) < as_of).drop(*outcome)
    truncated_df = model(jams.filter(col("timestamp") < as_of), CUTOFF).drop(*outcome)
    full, truncated = (
        {row[:-1]: row[-1] for row in collect_rows(df)}
        for df in (full_df, truncated_df)
    )
    assert full and full == pytest.approx(truncated, rel=1e-5)


def test_rows_after_cutoff_do_not_leak_into_volume_forecast(spark, data_dir):
    jams = read_archive(spark, data_dir, JAMS)
    training_jams = jams.filter(col("timestamp") < CUTOFF)
    assert_same_rows(
        *(forecast_volumes(df, CUTOFF).drop("actual") for df in (jams, training_jams))
    )


@pytest.mark.parametrize("history", [[], [-90, -89], [-90, -89, -88]])
def test_models_handle_little_or_no_training_data(spark, history):
    observations = [("old", minute) for minute in history] + [("new", 0), ("new", 1)]
    rows = [
        {"idjam": jam_id, "speedkmh": 5.0, "timestamp": at(minute)}
        for jam_id, minute in observations
    ]
    jams = make_df(spark, JAMS.schema, rows)
    assert forecast_speeds(jams, at(0)).first().predicted_speed == pytest.approx(5.0)
    assert 0 < predict_persistence(jams, at(0)).first().probability < 1


def test_distances_are_measured_from_cluster_centroids(spark, tables_dir):
    street_hours = connect(tables_dir).sql(
        f"SELECT country, commune, streetname, list({UTC_HOUR}) FROM (SELECT DISTINCT * FROM jam_archive)"
        f" WHERE {ON_STREET} AND timestamp NOTNULL AND speedkmh < 20 GROUP BY ALL HAVING count(*) >= 20"
    )
    counts = {
        row[:3]: np.bincount(row[3], minlength=24) for row in collect_rows(street_hours)
    }
    result = collect_rows(learning.street_profile_clusters(spark, tables_dir))
    assert_same_rows(
        [row[:5] for row in result],
        [(*key, int(n.sum()), int(n.argmax())) for key, n in counts.items()],
    )
    profiles = np.array([counts[row[:3]] / row[3] for row in result])
    clusters, distances = np.array([row[5:] for row in result]).T
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert set(clusters) == set(range(len(set(clusters)))) <= {0, 1, 2, 3}
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert (
        np.square(distances).sum()
        <= 0.85 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_identical_profiles_form_single_cluster(spark):
    rows = [
        (str(jam_id), "Alto", "XA", street, None, 5.0, None, at(0))
        for street in "ab"
        for jam_id in range(20)
    ]
    result = cluster_streets(make_df(spark, JAMS.schema, rows)).select(
        "cluster_no", "distance"
    )
    assert collect_rows(result) == [(0, 0.0), (0, 0.0)]


def test_anomaly_scores_use_per_street_baseline(spark):
    rng = Random(0)
    jams, alerts = [], []
    for street, baseline_speed in (("highway", 40.0), ("alley", 3.0)):
        for hour in range(200):
            speed = (
                3.0
                if (street, hour) == ("highway", 7)
                else baseline_speed * rng.uniform(0.9, 1.1)
            )
            jams.append(
                (
                    f"{street}{hour}",
                    "Alto",
                    "XA",
                    street,
                    None,
                    speed,
                    500.0,
                    at(60 * hour),
                )
            )
            alert_count = 12 if (street, hour) == ("alley", 9) else 1
            alerts += [
                (f"{hour}-{n}", "Alto", "XA", "JAM", street, at(60 * hour))
                for n in range(alert_count)
            ]
    scores = score_hours(
        make_df(spark, JAMS.schema, jams), make_df(spark, ALERTS.schema, alerts)
    )
    flagged = scores.filter("needs_review").select("streetname", "hour_start", "reason")
    assert_same_rows(
        flagged,
        [("highway", at(7 * 60), "speed"), ("alley", at(9 * 60), "alert_count")],
    )


def test_flags_alert_type_that_is_rare_for_street(spark):
    alerts = [
        (
            str(hour),
            "Alto",
            "XA",
            "JAM" if hour else " accident",
            "alley",
            at(60 * hour),
        )
        for hour in range(300)
    ]
    scores = score_hours(
        make_df(spark, JAMS.schema, []), make_df(spark, ALERTS.schema, alerts)
    )
    flagged = scores.filter("needs_review").select(
        "hour_start", "reason", "rarest_alert"
    )
    assert collect_rows(flagged) == [(at(0), "alert_type", "ACCIDENT")]


@pytest.mark.parametrize(
    "later_reports",
    [[], [500_000], range(200, 300)],
    ids=["end", "misdated row", "outage"],
)
def test_possibly_ongoing_jam_is_right_censored(spark, later_reports):
    spans = {
        "short": (0, 1),
        "ongoing": (98, 100),
        "long": (0, 5),
        "longer": (0, 9),
        None: later_reports,
    }
    jams = [
        {"idjam": jam_id, "timestamp": at(minute)}
        for jam_id, span in spans.items()
        for minute in span
    ]
    alerts = [
        {"timestamp": at(minute), "country": "XB" if minute > 100 else None}
        for minute in range(0, 200, 4)
    ]
    curve = estimate_clearance_curves(
        make_df(spark, JAMS.schema, jams), make_df(spark, ALERTS.schema, alerts)
    )
    expected = [(1, 4, 0.75), (2, 3, 0.75), (5, 2, 0.375), (9, 1, 0.0)]
    assert_same_rows(curve.select("age_minutes", "at_risk", "survival"), expected)


def test_anomaly_score_increases_with_speed_deviation(spark):
    speeds = [129.0, 131.0, 400.0, *(10.0 + hour % 3 for hour in range(300))]
    jams = [
        (str(hour), "Alto", "XA", "Sur", None, speed, 500.0, at(60 * hour))
        for hour, speed in enumerate(speeds)
    ]
    scores = score_hours(
        make_df(spark, JAMS.schema, jams), make_df(spark, ALERTS.schema, [])
    )
    flagged = (
        scores.filter("needs_review").orderBy("score").select("hour_start", "reason")
    )
    assert collect_rows(flagged) == [
        (at(0), "speed"),
        (at(60), "speed"),
        (at(120), "speed"),
    ]


def test_speed_forecast_fits_wide_speed_range_and_is_robust_to_outliers(spark):
    speeds = {str(jam): 200.0 if jam % 2 else 10.0 for jam in range(40)}
    rows = [
        {"idjam": jam, "speedkmh": speeds[jam], "timestamp": at(minute)}
        for jam in speeds
        for minute in range(-5, 1)
    ]
    rows += [
        {"idjam": "freak", "speedkmh": speed, "timestamp": at(n - 9)}
        for n, speed in enumerate([10.0, 1e6])
    ]
    forecast = forecast_speeds(make_df(spark, JAMS.schema, rows), at(0))
    actual, predicted = columns(forecast, "actual_speed", "predicted_speed")
    assert predicted == pytest.approx(actual, abs=1)


def test_volume_forecast_uses_full_training_history(spark):
    days_by_commune = {"Steady": range(-60, 0), "Calmed": range(-60, -30)}
    rows = [
        (
            "jam",
            commune,
            "XA",
            None,
            None,
            5.0,
            None,
            CUTOFF + timedelta(days=day, hours=hour),
        )
        for commune in days_by_commune
        for day in days_by_commune[commune]
        for hour in range(24)
    ]
    forecast = forecast_volumes(
        make_df(spark, JAMS.schema, rows), CUTOFF, half_life=timedelta(days=30)
    )
    mean_forecasts = dict(collect_rows(forecast.groupBy("commune").avg("forecast")))
    assert mean_forecasts == pytest.approx({"Steady": 1, "Calmed": 1 / 3}, rel=0.05)


def test_delay_index_accounts_for_all_readings(spark):
    readings = [
        (10.0, 1000.0),
        (20.0, 1000.0),
        (20.0, 500.0),
        (0.0, 300.0),
        (-1.0, 300.0),
    ]
    rows = [
        ("a", "Alto", "XA", "Sur", None, *reading, at(minute))
        for minute, reading in enumerate(readings)
    ]
    rows += [rows[0], ("b", "Bajo", "XA", None, None, 0.0, None, at(0))]
    # At the commune's reference speed of 20 km/h, 2.5 km takes 450 s; the first kilometre adds 180 s of delay.
    expected = [
        ("Alto", 5, 1, 1, 180.0, 60.0, 72.0, 1.4),
        ("Bajo", 1, 1, 0, 0.0, None, None, None),
    ]
    assert_same_rows(
        daily_delay(make_df(spark, JAMS.schema, rows)).drop("country", "utc_day"),
        expected,
    )


def test_all_street_hours_have_finite_scores_and_few_are_flagged(spark, tables_dir):
    result = learning.unusual_traffic_scores(spark, tables_dir)
    street_hours_sql = f"""
        SELECT DISTINCT country, commune, streetname, {HOUR_START} AS hour_start
        FROM (FROM jam_archive UNION ALL BY NAME FROM alert_archive) WHERE {ON_STREET} AND timestamp NOTNULL"""
    assert_matches_sql(
        result.select(*STREET, "hour_start"), street_hours_sql, tables_dir
    )
    score, needs_review = columns(result, "score", "needs_review")
    assert np.isfinite(score).all() and needs_review.mean() < 0.05
