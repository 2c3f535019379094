"""Reports on the alert archive, and on how alerts relate to jams."""

from pyspark.sql import DataFrame, SparkSession

from tailback.analytics import alerts, counts
from tailback.plans.shared_sql import HAS_SPEED, ON_STREET, WINDOW_BOUNDS
from tailback.schemas import ALERTS, JAMS
from tailback.sources.tables import read_archive

_STREET_JOIN_CONDITION = (
    "a.country = j.country AND a.commune = j.commune AND a.streetname = j.streetname"
)


def alerts_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per type, country and 5-minute window, as a time series for incident charts.

    ``count`` is the number of distinct observations and ``alerts`` the number of distinct alert ids. Empty
    windows are omitted.
    """
    return counts.area_counts(read_archive(spark, data_dir, ALERTS), ALERTS)


ALERTS_TYPE_COUNTS_SQL = f"""
SELECT typealert, country, count(DISTINCT (idalert, timestamp)) AS count, count(DISTINCT idalert) AS alerts,
    {WINDOW_BOUNDS}
FROM alert_archive WHERE timestamp IS NOT NULL GROUP BY ALL"""


def alert_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert duration statistics per country and type, e.g. to choose a staleness threshold.

    Duration is the time from an alert's first to its last observation, so it is 0 for alerts counted in
    ``seen_once``. The median and 90th percentile are exact.
    """
    return alerts.durations(read_archive(spark, data_dir, ALERTS))


ALERT_DURATIONS_SQL = """
WITH spans AS (
    SELECT idalert, country, typealert, (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 1000 AS ms,
        count(DISTINCT timestamp) AS sightings
    FROM alert_archive WHERE idalert IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT country, typealert, count(*) AS alerts, count(*) FILTER (sightings = 1) AS seen_once, avg(ms) AS mean_ms,
    median(ms) AS median_ms, quantile_cont(ms, 0.9) AS p90_ms, max(ms) AS max_ms
FROM spans GROUP BY ALL"""


def alert_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of alert types in each commune.

    Returns, per commune and type, the distinct alert count, its share of the commune's alerts, and the
    ``lift`` over the type's country-wide share. Types are trimmed and upper-cased; blanks become 'UNKNOWN'.
    """
    return alerts.alert_type_shares(read_archive(spark, data_dir, ALERTS))


ALERT_TYPE_MIX_SQL = """
WITH counts AS (
    SELECT country, commune, coalesce(nullif(upper(trim(typealert, ' ')), ''), 'UNKNOWN') AS alert_type,
        count(DISTINCT idalert) AS alerts
    FROM alert_archive WHERE idalert IS NOT NULL GROUP BY ALL)
SELECT *, alerts / sum(alerts) OVER (PARTITION BY country, commune) AS share,
    share * sum(alerts) OVER (PARTITION BY country) / sum(alerts) OVER (PARTITION BY country, alert_type) AS lift
FROM counts"""


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alerts that report the same incident into one row.

    Alerts with the same type and street are merged transitively if their time ranges overlap or are at most
    10 minutes apart. ``lead_alert`` is the incident's earliest alert.
    """
    return alerts.merge_alerts_into_incidents(read_archive(spark, data_dir, ALERTS))


ALERT_INCIDENTS_SQL = """
WITH spans AS (
    SELECT country, commune, streetname, typealert, idalert, min(timestamp) AS began, max(timestamp) AS ended
    FROM alert_archive WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
breaks AS (
    SELECT *, began - INTERVAL 10 MINUTE > max(ended) OVER (
        PARTITION BY country, commune, streetname, typealert ORDER BY began
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_break
    FROM spans),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (
        PARTITION BY country, commune, streetname, typealert ORDER BY began) AS incident
    FROM breaks)
SELECT country, commune, streetname, typealert, min(began) AS first_seen, max(ended) AS last_seen, count(*) AS alerts,
    first(idalert ORDER BY began, idalert) AS lead_alert
FROM numbered GROUP BY country, commune, streetname, typealert, incident"""


def accident_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident black spots by counting accidents per street after merging duplicate reports.

    Returns one row per street with at least one accident. An accident is ``secondary`` if it started within
    an hour of the previous one's end.
    """
    return alerts.accident_black_spots(read_archive(spark, data_dir, ALERTS))


ACCIDENT_BLACK_SPOTS_SQL = f"""
WITH alert_archive AS (
    SELECT * REPLACE ('ACCIDENT' AS typealert) FROM main.alert_archive WHERE upper(typealert) = 'ACCIDENT'),
accidents AS (
    SELECT *, lag(last_seen) OVER (PARTITION BY country, commune, streetname ORDER BY first_seen) AS previous_end
    FROM ({ALERT_INCIDENTS_SQL}))
SELECT country, commune, streetname, count(*) AS accidents, sum(alerts)::BIGINT AS reports,
    count(*) FILTER (first_seen <= previous_end + INTERVAL 1 HOUR) AS secondary,
    sum((epoch_us(last_seen) - epoch_us(first_seen)) // 1000)::BIGINT AS blocked_ms, max(first_seen) AS latest_accident
FROM accidents GROUP BY ALL"""


def jam_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each slow jam to a likely cause: the latest preceding alert on the same street.

    Returns one row per street and jam, with the latest alert in the 10 minutes up to the jam's first slow
    observation, or nulls if there is no match. Alerts of type 'JAM' are excluded.
    """
    return alerts.jam_causes(
        read_archive(spark, data_dir, JAMS), read_archive(spark, data_dir, ALERTS)
    )


JAM_CAUSES_SQL = f"""
WITH onsets AS (
    SELECT country, commune, streetname, idjam, min(timestamp) AS onset FROM jam_archive
    WHERE {ON_STREET} AND idjam IS NOT NULL AND timestamp IS NOT NULL AND speedkmh < 20 GROUP BY ALL)
SELECT j.*, idalert, typealert, a.timestamp AS alert_seen
FROM onsets j LEFT JOIN (FROM alert_archive WHERE idalert IS NOT NULL AND upper(typealert) <> 'JAM') a
    ON {_STREET_JOIN_CONDITION} AND a.timestamp BETWEEN onset - INTERVAL 10 MINUTE AND onset
QUALIFY row_number() OVER (
    PARTITION BY j.country, j.commune, j.streetname, idjam ORDER BY a.timestamp DESC, idalert, typealert) = 1"""


def alert_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic speed on each alert's street before and after the alert.

    Returns one row per street, alert and type, with the count and mean of jam speed readings in the 15
    minutes before the alert's first observation and in the 15 minutes starting at it.
    """
    return alerts.speed_impact(
        read_archive(spark, data_dir, ALERTS), read_archive(spark, data_dir, JAMS)
    )


ALERT_SPEED_IMPACT_SQL = f"""
WITH appearances AS (
    SELECT country, commune, streetname, idalert, typealert, min(timestamp) AS first_seen FROM alert_archive
    WHERE {ON_STREET} AND idalert IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT a.*, count(*) FILTER (timestamp < first_seen) AS readings_before,
    avg(speedkmh) FILTER (timestamp < first_seen) AS speed_before,
    count(*) FILTER (timestamp >= first_seen) AS readings_after,
    avg(speedkmh) FILTER (timestamp >= first_seen) AS speed_after
FROM appearances a LEFT JOIN (SELECT DISTINCT * FROM jam_archive WHERE {HAS_SPEED}) j ON {_STREET_JOIN_CONDITION}
    AND timestamp >= first_seen - INTERVAL 15 MINUTE AND timestamp < first_seen + INTERVAL 15 MINUTE
GROUP BY ALL"""
