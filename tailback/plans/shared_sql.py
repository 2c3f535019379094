"""Common table expressions shared by the plans' SQL statements."""

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, timestamp)"
WINDOW_BOUNDS = (
    f"{WINDOW_START} AS window_start, {WINDOW_START} + INTERVAL 5 MINUTE AS window_end"
)
UTC_DAY = "(timestamp AT TIME ZONE 'UTC')::DATE"
UTC_HOUR = "hour(timestamp AT TIME ZONE 'UTC')"
HOUR_START = "time_bucket(INTERVAL 1 HOUR, timestamp)"
IN_COMMUNE = "country IS NOT NULL AND commune IS NOT NULL"
ON_STREET = f"{IN_COMMUNE} AND streetname IS NOT NULL"
HAS_SPEED = "isfinite(speedkmh) AND speedkmh >= 0"
JAM_COLUMNS = (
    "idjam, commune, country, streetname, streetend, speedkmh, length, timestamp"
)
ALERT_COLUMNS = "idalert, commune, country, typealert, streetname, timestamp"
JSON_NUMBERS = "('UBIGINT', 'BIGINT', 'DOUBLE')"
# DuckDB accepts NaN, Infinity and trailing commas, which are not valid JSON, so reject them explicitly.
IS_JSON = r"""json_valid({0})
    AND NOT regexp_matches(regexp_replace({0}, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')"""

# decoded: all messages with their parsed fields. jams, alerts: decoded messages filtered by topic.
MESSAGES_CTE = f"""
texts AS (SELECT *, try(decode(value)) AS text FROM topic_messages),
parsed AS (SELECT *, CASE WHEN {IS_JSON.format("text")} THEN text END AS doc FROM texts),
decoded AS (
    SELECT topic, partition_no, offset_no, arrived_at, value, doc,
        CASE topic WHEN 'jams' THEN doc ->> '$.idJam' ELSE doc ->> '$.idAlert' END AS id,
        doc ->> '$.commune' AS commune, doc ->> '$.country' AS country, doc ->> '$.typeAlert' AS typealert,
        doc ->> '$.streetName' AS streetname, doc ->> '$.streetEnd' AS streetend,
        CASE WHEN json_type(doc, '$.speedKmh') IN {JSON_NUMBERS} THEN (doc ->> '$.speedKmh')::DOUBLE END AS speedkmh,
        CASE WHEN json_type(doc, '$.length') IN {JSON_NUMBERS} THEN (doc ->> '$.length')::DOUBLE END AS length,
        try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ) AS timestamp
    FROM parsed),
jams AS (SELECT *, id AS idjam FROM decoded WHERE topic = 'jams'),
alerts AS (SELECT *, id AS idalert FROM decoded WHERE topic = 'alerts')"""

# responses: deduplicated captures. chosen: last candidate response per visit. elements: non-null array elements.
RESPONSES_CTE = f"""
responses AS (
    SELECT DISTINCT *, CASE WHEN {IS_JSON.format("body")} THEN body END AS doc, contains(url, '/api/georss') AS is_feed,
        is_feed AND response_ts >= listen_start AND response_ts < listen_start + INTERVAL 10 SECOND AS is_candidate,
        coalesce(json(doc)::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""'), false) AS usable
    FROM captures),
ranked AS (
    SELECT *, is_candidate AND row_number() OVER (
        PARTITION BY visit_id, is_candidate ORDER BY response_seq DESC NULLS LAST) = 1 AS is_chosen
    FROM responses),
chosen AS (SELECT * FROM ranked WHERE is_chosen),
unnested AS (
    SELECT * EXCLUDE (body, doc), 'jams' AS topic, unnest(json_extract(doc, '$.jams[*]')) AS element FROM ranked
    UNION ALL
    SELECT * EXCLUDE (body, doc), 'alerts', unnest(json_extract(doc, '$.alerts[*]')) FROM ranked),
elements AS (
    SELECT *, json_type(element) = 'OBJECT' AS is_record, element ->> '$.id' AS id, element ->> '$.country' AS country,
        element ->> '$.city' AS commune, element ->> '$.street' AS streetname,
        CASE WHEN topic = 'jams' THEN element ->> '$.endNode' END AS streetend,
        CASE WHEN topic = 'jams' AND json_type(element, '$.speedKMH') IN {JSON_NUMBERS}
            THEN (element ->> '$.speedKMH')::DOUBLE END AS speedkmh,
        CASE WHEN topic = 'jams' AND json_type(element, '$.length') IN {JSON_NUMBERS}
            THEN (element ->> '$.length')::DOUBLE END AS length,
        CASE WHEN topic = 'alerts' THEN element ->> '$.type' END AS typealert,
        time_bucket(INTERVAL 1 MILLISECOND, response_ts) AS timestamp
    FROM unnested WHERE json_type(element) <> 'NULL')"""

# listed: raw url and city of each CSV record. views: records with both fields non-empty, whitespace trimmed.
VIEWS_CTE = r"""
files AS (
    SELECT file_id, list_transform(
        regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS lines
    FROM view_lists),
listed AS (
    SELECT file_id, line[list_position(header, 'url')] AS url, line[list_position(header, 'city')] AS city
    FROM (SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS line FROM files)),
views AS (
    SELECT file_id, regexp_replace(url, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS url,
        regexp_replace(city, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS city
    FROM listed WHERE listed.url <> '' AND listed.city <> '')"""
