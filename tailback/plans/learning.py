"""Models fitted on the archives. Forecasts are backtests that train on data before ``cut`` and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tailback.models import (
    anomalies,
    associations,
    clearance,
    next_speed,
    persistence,
    profiles,
    volume,
)
from tailback.plans.shared_sql import HOUR_START, ON_STREET, WINDOW_START
from tailback.schemas import ALERTS, JAMS
from tailback.sources.tables import read_archive

DEFAULT_CUT = datetime(2025, 3, 24, tzinfo=UTC)


def jam_speed_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Backtest a model that predicts a jam's speed at its next observation.

    Fits a robust regression on each jam's earlier observations, using data before ``cut``. One row per
    test-period observation other than a jam's first, with the previous, actual and predicted speed.
    """
    return next_speed.forecast_speeds(read_archive(spark, data_dir, JAMS), cut)


def jam_persistence_model(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Backtest a classifier that predicts whether a new jam will last 15 minutes and so warrants a warning.

    Fits a logistic regression on the first observation's speed and length, using data before ``cut``. One row
    per jam that started in the test period, with its label and predicted probability.
    """
    return persistence.predict_persistence(read_archive(spark, data_dir, JAMS), cut)


def jam_clearance_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate jam survival probability by age in minutes.

    One Kaplan-Meier curve per country and ``began_slow`` value. Jams still active when their country stopped
    reporting, due to an outage or the end of the archive, are right-censored.
    """
    return clearance.estimate_clearance_curves(
        read_archive(spark, data_dir, JAMS), read_archive(spark, data_dir, ALERTS)
    )


JAM_CLEARANCE_CURVES_SQL = f"""
WITH lives AS (
    SELECT country, min(timestamp) FILTER (speedkmh < 20) IS NOT DISTINCT FROM min(timestamp) AS began_slow,
        (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 60000000 AS age_minutes,
        max({WINDOW_START}) + INTERVAL 10 MINUTE AS soon_after
    FROM jam_archive WHERE idjam IS NOT NULL AND timestamp IS NOT NULL GROUP BY country, idjam),
reports AS (SELECT country AS place, {WINDOW_START} AS period FROM (FROM jam_archive UNION BY NAME FROM alert_archive)),
jams AS (
    SELECT *, NOT EXISTS (FROM reports WHERE place IS NOT DISTINCT FROM country AND period = soon_after) AS is_ongoing
    FROM lives),
ages AS (
    SELECT country, began_slow, age_minutes, count(*) FILTER (NOT is_ongoing) AS cleared,
        count(*) FILTER (is_ongoing) AS ongoing, at_risk
    FROM (SELECT *, count(*) OVER (PARTITION BY country, began_slow ORDER BY age_minutes DESC) AS at_risk FROM jams)
    GROUP BY ALL)
SELECT *, product(1 - cleared / at_risk) OVER (PARTITION BY country, began_slow ORDER BY age_minutes) AS survival
FROM ages"""


def commune_jam_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Backtest a forecast of each commune's slow jam count over a 72-hour horizon starting at ``cut``.

    One row per commune and hour, including zero-count hours, with the actual distinct slow jam count and a
    forecast based on the commune's level and weekly seasonality, using all prior days weighted by recency.
    """
    return volume.forecast_volumes(read_archive(spark, data_dir, JAMS), cut)


def street_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets into four clusters by hourly congestion profile, such as morning or evening peaks.

    One row per street with at least 20 slow observations: its peak UTC hour, its k-means cluster, and the
    distance from its vector of 24 hourly shares to the cluster centroid.
    """
    return profiles.cluster_streets(read_archive(spark, data_dir, JAMS))


def alert_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules such as "accident + police -> slow traffic", with one basket per street and hour.

    One row per rule with support of at least 0.5% and confidence of at least 25%. Items are upper-cased
    alert types and 'slow'.
    """
    return associations.mine_association_rules(
        read_archive(spark, data_dir, ALERTS), read_archive(spark, data_dir, JAMS)
    )


ALERT_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY country, commune, streetname, {HOUR_START}) AS basket,
        coalesce(upper(typealert), 'slow') AS item
    FROM (FROM alert_archive WHERE typealert <> '' UNION ALL BY NAME FROM jam_archive WHERE speedkmh < 20)
    WHERE {ON_STREET} AND timestamp IS NOT NULL),
subsets AS (
    SELECT basket, [item] AS held FROM items
    UNION ALL SELECT basket, list_append(held, item) FROM subsets JOIN items USING (basket) WHERE item > held[-1]),
support AS (SELECT held, count(*) AS n, (SELECT max(basket) FROM items) AS total FROM subsets GROUP BY held)
SELECT array_to_string(rest.held, '+') AS antecedent, consequent, whole.n AS baskets, whole.n / rest.n AS confidence,
    confidence * whole.total / single.n AS lift
FROM (SELECT *, unnest(held) AS consequent FROM support WHERE n * 200 >= total) whole
JOIN support rest ON rest.held = list_filter(whole.held, lambda item: item <> consequent)
JOIN support single ON single.held = [consequent]
WHERE whole.n * 4 >= rest.n"""


def unusual_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per street and hour so that operators can review the largest outliers first.

    Speed, length, jam and alert counts, and alert types are compared with the street's other hours.
    ``reason`` names the most anomalous feature.
    """
    return anomalies.score_hours(
        read_archive(spark, data_dir, JAMS), read_archive(spark, data_dir, ALERTS)
    )
