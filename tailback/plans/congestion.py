"""Reports on the jam archive."""

from pyspark.sql import DataFrame, SparkSession

from tailback.analytics import congestion, counts, speeds, tracks
from tailback.plans.shared_sql import (
    HAS_SPEED,
    HOUR_START,
    IN_COMMUNE,
    ON_STREET,
    UTC_DAY,
    UTC_HOUR,
    WINDOW_BOUNDS,
    WINDOW_START,
)
from tailback.schemas import ALERTS, JAMS
from tailback.sources.tables import read_archive


def jams_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slow jam observations per commune and 5-minute window, as a time series for congestion charts.

    ``count`` is the number of distinct observations below 20 km/h, and ``jams`` the number of distinct jam
    ids among them. Empty windows are omitted.
    """
    return counts.area_counts(
        counts.kept(read_archive(spark, data_dir, JAMS), JAMS), JAMS
    )


JAMS_AREA_COUNTS_SQL = f"""
SELECT commune, country, count(DISTINCT (idjam, timestamp)) AS count, count(DISTINCT idjam) AS jams, {WINDOW_BOUNDS}
FROM jam_archive WHERE timestamp IS NOT NULL AND speedkmh < 20 GROUP BY ALL"""


def jam_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations to one row per jam for jam-level analysis.

    Returns the first and last observation times, total and slow observation counts, minimum and mean speed,
    maximum length, and the latest reported street name.
    """
    return congestion.lifecycles(read_archive(spark, data_dir, JAMS))


JAM_LIFECYCLES_SQL = f"""
SELECT idjam, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    (epoch_us(last_seen) - epoch_us(first_seen)) // 1000 AS duration_ms, count(DISTINCT timestamp) AS sightings,
    count(DISTINCT timestamp) FILTER (speedkmh < 20) AS slow_sightings,
    min(speedkmh) FILTER ({HAS_SPEED}) AS min_speed, avg(speedkmh) FILTER ({HAS_SPEED}) AS mean_speed,
    max(length) FILTER (isfinite(length)) AS max_length,
    first(streetname ORDER BY timestamp DESC, streetname) FILTER (streetname IS NOT NULL) AS streetname
FROM (SELECT DISTINCT * FROM jam_archive WHERE idjam IS NOT NULL AND timestamp IS NOT NULL) GROUP BY idjam"""


def traffic_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time snapshot of active jams at the start of each hour.

    Each snapshot holds the latest record of every jam observed in the 10 minutes up to the snapshot time.
    Later records are never used.
    """
    return congestion.jam_snapshots(read_archive(spark, data_dir, JAMS))


TRAFFIC_SNAPSHOTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timestamp + INTERVAL 10 MINUTE) AS snapshot_at,
    idjam, country, commune, streetname, speedkmh, length, timestamp AS last_seen
FROM jam_archive WHERE idjam IS NOT NULL AND timestamp <= snapshot_at AND timestamp > snapshot_at - INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY snapshot_at, idjam ORDER BY timestamp DESC, speedkmh, length, country, commune, streetname) = 1"""


def top_congested_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested streets per country and UTC day.

    Streets are ranked by the number of 5-minute windows with slow traffic, to avoid bias from crawl
    frequency. Ties are broken by distinct jam count, then by name.
    """
    return congestion.top_streets(read_archive(spark, data_dir, JAMS))


TOP_CONGESTED_STREETS_SQL = f"""
WITH streets AS (
    SELECT country, {UTC_DAY} AS utc_day, commune, streetname, count(DISTINCT {WINDOW_START}) AS slow_windows,
        count(DISTINCT idjam) AS jams
    FROM jam_archive WHERE {ON_STREET} AND timestamp IS NOT NULL AND speedkmh < 20 GROUP BY ALL)
SELECT country, utc_day,
    row_number() OVER (PARTITION BY country, utc_day ORDER BY slow_windows DESC, jams DESC, commune, streetname)::INT
        AS rank_no,
    commune, streetname, slow_windows, jams
FROM streets QUALIFY rank_no <= 10"""


def congestion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive at four drill-down levels: grand total, country, commune and street.

    Each group has counts of distinct observations, slow observations and jams, and the length-weighted mean
    speed. ``depth`` distinguishes total and subtotal rows from groups with a null key.
    """
    return congestion.rollup(read_archive(spark, data_dir, JAMS))


CONGESTION_ROLLUP_SQL = f"""
SELECT (3 - grouping(country) - grouping(commune) - grouping(streetname))::INT AS depth, country, commune, streetname,
    count(*) AS sightings, count(*) FILTER (speedkmh < 20) AS slow_sightings, count(DISTINCT idjam) AS jams,
    sum(speedkmh * weight) / sum(weight) AS weighted_speed
FROM (
    SELECT DISTINCT *, CASE WHEN {HAS_SPEED} AND isfinite(length) AND length > 0 THEN length END AS weight
    FROM jam_archive)
GROUP BY ROLLUP (country, commune, streetname) HAVING count(*) > 0"""


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets with slow traffic on three or more consecutive UTC days.

    One row per street and run of consecutive days, with its distinct jam count and the hour of day that had
    slow traffic on the most days.
    """
    return congestion.recurring_bottlenecks(read_archive(spark, data_dir, JAMS))


RECURRING_BOTTLENECKS_SQL = f"""
WITH slow AS (
    SELECT *, {UTC_DAY} AS day, {UTC_HOUR}::INT AS hour,
        day - dense_rank() OVER (PARTITION BY country, commune, streetname ORDER BY day)::INT AS run
    FROM jam_archive WHERE {ON_STREET} AND timestamp IS NOT NULL AND speedkmh < 20),
counted AS (SELECT *, count(DISTINCT day) OVER (PARTITION BY country, commune, streetname, run, hour) AS days FROM slow)
SELECT country, commune, streetname, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS day_count,
    count(DISTINCT idjam) AS jams, first(hour ORDER BY days DESC, hour) AS usual_hour
FROM counted GROUP BY country, commune, streetname, run HAVING day_count >= 3"""


def congestion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily congestion trend for each commune.

    Counts distinct slow jams per UTC day, zero-filling gaps between the commune's first and last day, and
    adds a trailing 7-day mean and a week-over-week ratio.
    """
    return congestion.daily_trend(read_archive(spark, data_dir, JAMS))


CONGESTION_TREND_SQL = f"""
WITH busy AS (
    SELECT country, commune, {UTC_DAY} AS utc_day, count(DISTINCT idjam) AS jams
    FROM jam_archive WHERE idjam IS NOT NULL AND timestamp IS NOT NULL AND speedkmh < 20 GROUP BY ALL),
calendar AS (
    SELECT country, commune, unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY))::DATE, 0
    FROM busy GROUP BY 1, 2),
days AS (
    SELECT country, commune, utc_day, max(jams) AS slow_jams FROM (FROM busy UNION ALL FROM calendar) GROUP BY ALL)
SELECT *, avg(slow_jams) OVER (in_order ROWS 6 PRECEDING) AS mean_7d, lag(slow_jams, 7) OVER in_order AS week_before,
    slow_jams / nullif(week_before, 0) AS week_ratio
FROM days WINDOW in_order AS (PARTITION BY country, commune ORDER BY utc_day)"""


def peak_concurrent_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent jams per commune and UTC day, and when it occurred.

    A jam is active from its first to its last observation, regardless of speed or day boundaries.
    ``active_jams`` counts all jams that overlap the day.
    """
    return congestion.peak_concurrency(read_archive(spark, data_dir, JAMS))


PEAK_CONCURRENT_JAMS_SQL = f"""
WITH spans AS (
    SELECT country, commune, idjam, min(timestamp AT TIME ZONE 'UTC') AS began,
        max(timestamp AT TIME ZONE 'UTC') AS ended
    FROM jam_archive WHERE {IN_COMMUNE} AND idjam IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
days AS (SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight FROM spans),
levels AS (
    SELECT country, commune, midnight, a.idjam, greatest(a.began, midnight) AS instant, count(*) AS level
    FROM days a JOIN days b USING (country, commune, midnight)
    WHERE greatest(a.began, midnight) BETWEEN b.began AND b.ended GROUP BY ALL)
SELECT country, commune, midnight::DATE AS utc_day, count(*) AS active_jams, max(level) AS peak,
    first(instant ORDER BY level DESC, instant) AT TIME ZONE 'UTC' AS peak_at
FROM levels GROUP BY 1, 2, 3"""


def congestion_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a commune's congestion far exceeded its baseline for that hour of day.

    A surge requires at least 5 distinct slow jams and more than three times the mean for the same hour over
    the previous 7 days. The archive's first week is used only as a baseline.
    """
    return congestion.detect_surges(read_archive(spark, data_dir, JAMS))


CONGESTION_SURGES_SQL = f"""
WITH hours AS (
    SELECT country, commune, {HOUR_START} AS hour_start, {UTC_DAY} AS day, {UTC_HOUR} AS hour,
        count(DISTINCT idjam) AS slow_jams
    FROM jam_archive WHERE {IN_COMMUNE} AND idjam IS NOT NULL AND timestamp IS NOT NULL AND speedkmh < 20 GROUP BY ALL)
SELECT h.country, h.commune, h.hour_start, h.slow_jams, coalesce(sum(b.slow_jams), 0) / 7 AS baseline
FROM hours h LEFT JOIN hours b
    ON b.country = h.country AND b.commune = h.commune AND b.hour = h.hour AND h.day - b.day BETWEEN 1 AND 7
WHERE h.day >= (SELECT min(day) + 7 FROM hours) AND h.slow_jams >= 5
GROUP BY 1, 2, 3, 4 HAVING h.slow_jams > 3 * baseline"""


def commune_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly commune dashboard table from the jam and alert archives.

    One row per commune and UTC hour with data: distinct jam and slow jam counts, mean speed, distinct alert
    count, and the most frequent alert type.
    """
    return congestion.dashboard(
        read_archive(spark, data_dir, JAMS), read_archive(spark, data_dir, ALERTS)
    )


COMMUNE_DASHBOARD_SQL = f"""
WITH sightings AS (
    SELECT DISTINCT *, {HOUR_START} AS hour_start
    FROM (FROM jam_archive UNION ALL BY NAME FROM alert_archive) WHERE timestamp IS NOT NULL),
counted AS (
    SELECT *, count(DISTINCT idalert) OVER (PARTITION BY country, commune, hour_start, typealert) AS of_type
    FROM sightings)
SELECT country, commune, hour_start, count(DISTINCT idjam) AS jams,
    count(DISTINCT idjam) FILTER (speedkmh < 20) AS slow_jams, avg(speedkmh) FILTER ({HAS_SPEED}) AS mean_speed,
    count(DISTINCT idalert) AS alerts,
    first(typealert ORDER BY of_type DESC, typealert) FILTER (typealert IS NOT NULL AND of_type > 0) AS top_alert_type
FROM counted GROUP BY ALL"""


def weekly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each commune's jam speeds by UTC weekday and hour to identify rush hours.

    Each group has distinct observation and day counts, the mean and exact median speed, and the share of
    observations below 20 km/h. Weekdays use ISO numbering (Monday is 1).
    """
    return speeds.weekly_profile(read_archive(spark, data_dir, JAMS))


WEEKLY_SPEED_PROFILE_SQL = f"""
SELECT country, commune, isodow({UTC_DAY})::INT AS weekday, {UTC_HOUR}::INT AS hour_of_day, count(*) AS sightings,
    count(DISTINCT {UTC_DAY}) AS day_count, avg(speedkmh) AS mean_speed, median(speedkmh) AS median_speed,
    avg((speedkmh < 20)::INT) AS slow_share
FROM (SELECT DISTINCT * FROM jam_archive WHERE timestamp IS NOT NULL AND {HAS_SPEED}) GROUP BY ALL"""


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of jam speeds per country to evaluate alternative slow-speed thresholds.

    Each country has 22 bins of 5 km/h, including empty bins. The underflow bin holds negative speeds and the
    overflow bin holds speeds of 100 km/h or more. ``cumulative_share`` includes the current bin.
    """
    return speeds.histogram(read_archive(spark, data_dir, JAMS))


SPEED_HISTOGRAM_SQL = """
WITH binned AS (
    SELECT country, CASE WHEN speedkmh < 0 THEN -5 ELSE least(floor(speedkmh / 5) * 5, 100) END::INT AS bin_start,
        1 AS n
    FROM (SELECT DISTINCT * FROM jam_archive WHERE isfinite(speedkmh))),
padded AS (FROM binned UNION ALL SELECT country, unnest(range(-5, 105, 5))::INT, 0 FROM binned GROUP BY country)
SELECT country, bin_start, sum(n)::BIGINT AS sightings, sum(n) / sum(sum(n)) OVER whole AS share,
    sum(sum(n)) OVER (whole ORDER BY bin_start) / sum(sum(n)) OVER whole AS cumulative_share
FROM padded GROUP BY 1, 2 WINDOW whole AS (PARTITION BY country)"""


def street_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard travel time reliability indices for each street.

    Returns exact speed percentiles for streets with at least 20 observations above 0 km/h. The travel time
    and planning time indices divide the p85 speed by the median and p05 speeds, respectively.
    """
    return speeds.street_reliability(read_archive(spark, data_dir, JAMS))


STREET_RELIABILITY_SQL = f"""
SELECT country, commune, streetname, count(*) AS sightings, quantile_cont(speedkmh, 0.05) AS p05_speed,
    median(speedkmh) AS median_speed, quantile_cont(speedkmh, 0.85) AS p85_speed,
    p85_speed / median_speed AS travel_time_index, p85_speed / p05_speed AS planning_time_index,
    avg(3.6 * length / speedkmh) FILTER (isfinite(length) AND length > 0) AS mean_crossing_s
FROM (SELECT DISTINCT * FROM jam_archive WHERE {ON_STREET} AND isfinite(speedkmh) AND speedkmh > 0)
GROUP BY 1, 2, 3 HAVING count(*) >= 20"""


def commune_delay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay caused by jams per commune and UTC day.

    Delay is the travel time through a jam minus the travel time at the street's p85 speed, falling back to
    the commune's p85 speed if the street has too few observations. It is reported in total, per observation,
    per kilometre and as a ratio. Standstills and rows missing a speed or length have no travel time and are
    counted separately.
    """
    return speeds.daily_delay(read_archive(spark, data_dir, JAMS))


COMMUNE_DELAY_INDEX_SQL = f"""
WITH crossings AS (
    SELECT country, commune, timestamp, speedkmh, if(isfinite(speedkmh) AND speedkmh > 0, speedkmh, NULL) AS speed,
        if(speed IS NOT NULL AND isfinite(length) AND length > 0, length, NULL) AS metres,
        3.6 * metres / coalesce(p85_speed, quantile_cont(speed, 0.85) OVER (PARTITION BY country, commune)) AS good_s,
        greatest(3.6 * metres / speed - good_s, 0) AS delay_s
    FROM (SELECT DISTINCT * FROM jam_archive)
    LEFT JOIN ({STREET_RELIABILITY_SQL}) USING (country, commune, streetname))
SELECT country, commune, {UTC_DAY} AS utc_day, count(*) AS sightings, count(*) FILTER (speedkmh = 0) AS standstills,
    count(*) - count(metres) - standstills AS unmeasured, sum(delay_s) AS total_delay_s,
    avg(delay_s) FILTER (metres > 0) AS mean_delay_s, 1000 * sum(delay_s) / sum(metres) AS delay_s_per_km,
    1 + sum(delay_s) / sum(good_s) AS travel_time_index
FROM crossings GROUP BY ALL"""


def jam_identity_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link observations into jam tracks without using ids, for historical data stored with random ids.

    One row per distinct observation with a non-null id and timestamp, plus its ``track_id``. The original id
    is retained only so that the tracks can be validated against it.
    """
    jams = read_archive(spark, data_dir, JAMS)
    return tracks.with_tracks(jams.filter(jams.idjam.isNotNull()))
