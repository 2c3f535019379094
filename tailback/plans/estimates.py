"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tailback.analytics import estimates
from tailback.plans.shared_sql import ON_STREET
from tailback.schemas import ALERTS, COMMUNE, JAMS
from tailback.session import spill_to_table
from tailback.sources.tables import read_archive


def approx_distinct_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct jams per commune and day, per commune and per country, from stored sketches.

    A HyperLogLog sketch of at most 16 kB is written per commune and day. Rollups merge these sketches
    without rescanning the archive. The standard error is 0.8%.
    """
    sketches = spill_to_table(
        estimates.daily_jam_sketches(read_archive(spark, data_dir, JAMS)),
        "jam-sketches",
    )
    return estimates.distinct_jam_estimates(sketches)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed and length percentiles for each commune in a single pass.

    Returns six percentiles from p05 to p99 per commune and measure, over finite, non-negative values. Each
    is an observed value with a rank error of at most 0.05%.
    """
    return estimates.percentile_estimates(read_archive(spark, data_dir, JAMS))


def approx_alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streets that account for at least 0.5% of all reports of an alert type.

    Alert types are upper-cased, and rows are not deduplicated. The counts are exact, since counting per
    street costs no more than a sketch would.
    """
    return estimates.alert_hotspots(read_archive(spark, data_dir, ALERTS))


APPROX_ALERT_HOTSPOTS_SQL = f"""
SELECT upper(typealert) AS alert_type, country, commune, streetname,
    sum(count(*)) OVER (PARTITION BY alert_type)::BIGINT AS type_rows, count(*) AS rows_estimate
FROM alert_archive WHERE {ON_STREET} AND typealert IS NOT NULL
GROUP BY 1, 2, 3, 4 QUALIFY rows_estimate * 200 >= type_rows"""


def jams_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of the jam archive, stratified by commune, for exploratory analysis.

    Returns up to 100 distinct rows from every commune. ``weight`` is the inverse of the commune's sampling
    fraction, so weighted estimates are unbiased.
    """
    return estimates.stratified_sample(read_archive(spark, data_dir, JAMS), COMMUNE)
