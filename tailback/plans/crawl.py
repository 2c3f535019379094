"""Reports on the crawl and the map views."""

from pyspark.sql import DataFrame, SparkSession

from tailback.analytics import crawl, maps
from tailback.ingest.views import load_views
from tailback.plans.shared_sql import HOUR_START, JSON_NUMBERS, RESPONSES_CTE, VIEWS_CTE
from tailback.sources.tables import read_table


def visit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and the jam and alert counts for each page visit.

    The status is 'no_response', 'invalid_json' if the body is malformed or has no data, 'no_alerts' if it
    has no alerts array, or 'ok'.
    """
    return crawl.visit_outcomes(read_table(spark, data_dir, "captures"))


VISIT_STATUS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT v.visit_id,
    CASE WHEN c.visit_id IS NULL THEN 'no_response' WHEN NOT c.usable THEN 'invalid_json'
        WHEN json_type(c.doc, '$.alerts') = 'ARRAY' THEN 'ok' ELSE 'no_alerts' END AS status,
    count(*) FILTER (topic = 'jams') AS jams, count(*) FILTER (topic = 'alerts') AS alerts
FROM (SELECT DISTINCT visit_id FROM captures) v
LEFT JOIN chosen c ON c.visit_id = v.visit_id
LEFT JOIN elements e ON e.visit_id = v.visit_id AND e.is_chosen
GROUP BY ALL"""


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawler failures and feed latency per city and hour.

    Counts visits, distinct pages, missing responses and invalid JSON responses. ``mean_wait_ms`` is the mean
    latency from ``listen_start`` to the processed response.
    """
    return crawl.hourly_health(read_table(spark, data_dir, "captures"))


CRAWL_HEALTH_SQL = f"""
WITH {RESPONSES_CTE},
marked AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, listen_start) AS hour_start, is_candidate AND row_number() OVER (
        PARTITION BY city, hour_start, visit_id, is_candidate ORDER BY response_seq DESC NULLS LAST) = 1 AS picked
    FROM responses)
SELECT city, hour_start, count(DISTINCT visit_id) AS visits, count(DISTINCT page_url) AS pages,
    visits - count(*) FILTER (picked) AS no_response, count(*) FILTER (picked AND NOT usable) AS invalid_json,
    count(*) FILTER (picked AND usable) / visits AS usable_share,
    avg(epoch_us(response_ts) - epoch_us(listen_start)) FILTER (picked) / 1000 AS mean_wait_ms
FROM marked GROUP BY city, hour_start"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the feed's records to detect schema drift.

    One row per record kind, field and JSON type, with the count and share of records containing it across
    all feed responses. ``is_read`` indicates whether the collector uses the field.
    """
    return crawl.field_census(read_table(spark, data_dir, "captures"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {RESPONSES_CTE},
found AS (SELECT topic, element, count(*) OVER (PARTITION BY topic) AS total FROM elements WHERE is_feed AND is_record),
fields AS (SELECT topic AS kind, total, key AS field_name, type FROM found, json_each(element))
SELECT kind, field_name,
    CASE WHEN type IN {JSON_NUMBERS} THEN 'number' WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END
        AS json_type,
    count(*) AS records, count(*) / max(total) AS share,
    field_name IN ('id', 'country', 'city', 'street') OR kind = 'alerts' AND field_name = 'type'
        OR kind = 'jams' AND field_name IN ('endNode', 'speedKMH', 'length') AS is_read
FROM fields GROUP BY 1, 2, 3"""


def superseded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records dropped by processing only the last feed response of each visit.

    One row per visit, kind and id present in an earlier candidate response but missing from the processed
    one, with the sequence number of the last response that contained it.
    """
    return crawl.superseded_records(read_table(spark, data_dir, "captures"))


SUPERSEDED_RECORDS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT visit_id, topic AS kind, id, max(response_seq) AS last_seq
FROM elements WHERE is_candidate AND id IS NOT NULL GROUP BY ALL HAVING NOT bool_or(is_chosen)"""


def view_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the view lists against the recorded visits.

    One row per URL that is listed or visited. ``problem`` is the first of 'unlisted', 'unvisited',
    'conflicting_city' and 'listed_twice' that applies, or null.
    """
    views = load_views(read_table(spark, data_dir, "view_lists"))
    return crawl.listing_audit(views, read_table(spark, data_dir, "captures"))


VIEW_LIST_AUDIT_SQL = f"""
WITH {VIEWS_CTE}
SELECT url, count(file_id) AS listings, count(DISTINCT visit_id) AS visits, max(listen_start) AS last_visit,
    CASE WHEN listings = 0 THEN 'unlisted' WHEN visits = 0 THEN 'unvisited'
        WHEN count(DISTINCT city) > 1 THEN 'conflicting_city' WHEN listings > 1 THEN 'listed_twice' END AS problem
FROM (FROM views UNION ALL BY NAME SELECT page_url AS url, visit_id, listen_start FROM captures) GROUP BY url"""


def view_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between map views, which causes duplicate observations of the same jam.

    One row per pair of views that share a jam id: each view's jam count, the shared jam count, and their
    Jaccard similarity.
    """
    return crawl.view_overlap(read_table(spark, data_dir, "captures"))


VIEW_OVERLAP_SQL = f"""
WITH {RESPONSES_CTE},
seen AS (SELECT DISTINCT page_url, id FROM elements WHERE is_feed AND topic = 'jams' AND id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY page_url) AS jams FROM seen)
SELECT a.page_url AS url_a, b.page_url AS url_b, a.jams AS jams_a, b.jams AS jams_b, count(*) AS shared,
    shared / (a.jams + b.jams - shared) AS jaccard
FROM sized a JOIN sized b ON a.id = b.id AND a.page_url < b.page_url GROUP BY 1, 2, 3, 4"""


def view_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimal set cover to identify redundant map views that the crawler could drop.

    One row per visited view. The views flagged ``kept`` together cover every reported jam, and each covers a
    jam that no other kept view does. The cover is minimal, but not necessarily the smallest possible.
    """
    return crawl.minimal_view_cover(read_table(spark, data_dir, "captures"))


def view_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each map view's jams between consecutive visits to help tune the crawl frequency.

    One row per visit whose response is a JSON object, with counts of jam ids added, retained and removed
    since the view's previous such visit.
    """
    return crawl.snapshot_changes(read_table(spark, data_dir, "captures"))


VIEW_SNAPSHOT_CHANGES_SQL = f"""
WITH {RESPONSES_CTE},
visits AS (
    SELECT page_url, visit_id, response_ts, list_distinct(json_extract_string(doc, '$.jams[*].id')) AS ids
    FROM chosen WHERE json_type(doc) = 'OBJECT'),
paired AS (
    SELECT *, lag(visit_id) OVER turns AS previous_visit_id, coalesce(lag(ids) OVER turns, []) AS earlier
    FROM visits WINDOW turns AS (PARTITION BY page_url ORDER BY response_ts, visit_id))
SELECT page_url, visit_id, previous_visit_id, len(ids) - len(list_intersect(ids, earlier)) AS appeared,
    len(list_intersect(ids, earlier)) AS stayed, len(earlier) - stayed AS cleared
FROM paired"""


def city_commune_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the view lists' cities against the communes that the feed reports for their views.

    One row per listed city and reported country and commune, with counts of visits, records, distinct jams
    and distinct alerts.
    """
    return crawl.commune_coverage(read_table(spark, data_dir, "captures"))


CITY_COMMUNE_COVERAGE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT city, country, commune, count(DISTINCT visit_id) AS visits, count(*) AS records,
    count(DISTINCT id) FILTER (topic = 'jams') AS jams, count(DISTINCT id) FILTER (topic = 'alerts') AS alerts
FROM elements WHERE is_chosen AND is_record GROUP BY ALL"""


def traffic_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's coordinates into heat map tiles.

    Counts the distinct jams, slow jams and alerts with a point in each zoom-14 Web Mercator tile, per hour.
    """
    return maps.tile_counts(
        maps.located_records(read_table(spark, data_dir, "captures"))
    )


TRAFFIC_MAP_TILES_SQL = f"""
WITH {RESPONSES_CTE},
points AS (
    SELECT *, unnest(if(topic = 'jams', json_extract(element, '$.path[*]'), [json_extract(element, '$.spot')])) AS point
    FROM elements WHERE is_chosen AND id IS NOT NULL),
located AS (
    SELECT *, CASE WHEN json_type(point, '$.x') IN {JSON_NUMBERS} THEN (point ->> '$.x')::DOUBLE END AS x,
        CASE WHEN json_type(point, '$.y') IN {JSON_NUMBERS} THEN (point ->> '$.y')::DOUBLE END AS y
    FROM points)
SELECT 14 AS zoom, {HOUR_START} AS hour_start, floor((x + 180) / 360 * 16384)::BIGINT % 16384 AS tile_x,
    floor((1 - asinh(tan(radians(y))) / pi()) / 2 * 16384)::BIGINT AS tile_y,
    count(DISTINCT id) FILTER (topic = 'jams') AS jams, count(DISTINCT id) FILTER (speedkmh < 20) AS slow_jams,
    count(DISTINCT id) FILTER (topic = 'alerts') AS alerts
FROM located WHERE abs(x) <= 180 AND abs(y) <= 85.05 GROUP BY ALL"""


def alert_nearest_jam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to the nearest jam with a spatial join, which tolerates missing or misspelt street names.

    One row per alert and location, with its first observation time and the nearest jam within 250 metres
    observed by any visit within 10 minutes of that time.
    """
    return maps.nearest_jams(read_table(spark, data_dir, "captures"))


ALERT_NEAREST_JAM_SQL = f"""
WITH {RESPONSES_CTE},
sighted AS (
    SELECT topic, id, response_ts, list_filter(
        list_transform(
            if(topic = 'jams', json_extract(element, '$.path[*]'), [json_extract(element, '$.spot')]),
            lambda p: {{
                'x': CASE WHEN json_type(p, '$.x') IN {JSON_NUMBERS} THEN (p ->> '$.x')::DOUBLE END,
                'y': CASE WHEN json_type(p, '$.y') IN {JSON_NUMBERS} THEN (p ->> '$.y')::DOUBLE END}}),
        lambda p: p.x >= -180 AND p.x < 180 AND abs(p.y) <= 85) AS points
    FROM elements WHERE is_feed AND response_ts IS NOT NULL AND id IS NOT NULL),
spots AS (
    SELECT id AS idalert, points[1].x AS x, points[1].y AS y, min(response_ts) AS first_seen
    FROM sighted WHERE topic = 'alerts' AND len(points) > 0 GROUP BY ALL),
segments AS (
    SELECT id, response_ts, unnest(points) AS a, unnest(points[2:] || points[-1:]) AS b
    FROM sighted WHERE topic = 'jams'),
distances AS (
    SELECT idalert, x, y, id, 111200 * cos(radians(y)) AS wide, (a.x - x) * wide AS ax, (a.y - y) * 111200 AS ay,
        (b.x - a.x) * wide AS dx, (b.y - a.y) * 111200 AS dy,
        if(a = b, 0, least(greatest(-(ax * dx + ay * dy) / (dx * dx + dy * dy), 0), 1)) AS t,
        round(sqrt((ax + t * dx) ^ 2 + (ay + t * dy) ^ 2))::INT AS metres
    FROM spots JOIN segments
        ON response_ts BETWEEN first_seen - INTERVAL 10 MINUTE AND first_seen + INTERVAL 10 MINUTE),
nearest AS (
    SELECT idalert, x, y, first(id ORDER BY metres, id) AS idjam, min(metres) AS distance_m
    FROM distances WHERE metres <= 250 GROUP BY ALL)
FROM spots LEFT JOIN nearest USING (idalert, x, y)"""
