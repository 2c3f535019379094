"""Plans that create, backfill and validate the keyed tables, archives and document indices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    from_json,
    lit,
    map_keys,
    sort_array,
)

from tailback.analytics import counts, quality
from tailback.defaults import COUNT_WINDOW, ALLOWED_LATENESS
from tailback.functions.times import floor_time, shift_time
from tailback.maintenance import archives, stores
from tailback.maintenance.curation import CuratedJams
from tailback.maintenance.documents import DocumentIndices, infer_field_types
from tailback.maintenance.retention import TieredArchive
from tailback.messages import union_observations, decode, decode_observations
from tailback.operators.groups import union_by_name
from tailback.plans.shared_sql import (
    HAS_SPEED,
    HOUR_START,
    IS_JSON,
    JSON_NUMBERS,
    MESSAGES_CTE,
    UTC_DAY,
    WINDOW_BOUNDS,
)
from tailback.schemas import ALERTS, JAMS, KINDS, TOPICS
from tailback.session import new_scratch_path, spill_to_table
from tailback.sinks.external import IndexStore
from tailback.sinks.indices import FileIndices
from tailback.sources.tables import (
    read_archive,
    read_log,
    read_store,
    read_table,
    stream_table,
)
from tailback.sources.topics import FileTopics
from tailback.streaming.upkeep import Indexer
from tailback.streaming.workspace import Workspace

_KEEP_FROM = date(2025, 3, 20)
_ARCHIVES_CTE = """
archived AS (
    SELECT 'jams' AS topic, * RENAME (idjam AS id) FROM jam_archive
    UNION ALL BY NAME SELECT 'alerts' AS topic, * RENAME (idalert AS id) FROM alert_archive)"""


def stores_create(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create, load and describe the keyed jam and alert tables.

    Table setup runs again after the load and must be idempotent. Returns one row per table and column, with
    the column's position, data type, key flag and non-null count.
    """
    root = work_dir or new_scratch_path(spark, "stores")
    for kind in KINDS:
        table = stores.open_observation_table(spark, root, kind, history=False)
        stores.load_stored_rows(table, read_store(spark, data_dir, kind))
    return union_by_name(
        *(
            stores.describe_table(
                stores.open_observation_table(spark, root, kind, history=False), kind
            )
            for kind in KINDS
        )
    )


STORES_CREATE_SQL = """
WITH filled AS (
    SELECT 'jams' AS table_name, count(*) AS row_count,
        ['idjam', 'commune', 'country', 'streetname', 'streetend', 'speedkmh', 'length', 'timestamp'] AS names,
        [count(idjam), count(commune), count(country), count(streetname), count(streetend), count(speedkmh),
            count(length), count(timestamp)] AS counts
    FROM jam_store
    UNION ALL
    SELECT 'alerts', count(*), ['idalert', 'commune', 'country', 'typealert', 'streetname', 'timestamp'],
        [count(idalert), count(commune), count(country), count(typealert), count(streetname), count(timestamp)]
    FROM alert_store)
SELECT table_name, names[n] AS column_name, n::INT AS column_no,
    CASE WHEN column_name IN ('speedkmh', 'length') THEN 'double' WHEN column_name = 'timestamp' THEN 'timestamp'
        ELSE 'string' END AS data_type,
    n = 1 AS is_key, row_count, counts[n] AS filled
FROM (SELECT *, generate_subscripts(names, 1) AS n FROM filled)"""


def documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the index requests as upserts and return the resulting documents.

    The latest request per index and id replaces the whole document, and ``version`` counts the accepted requests.
    A request without an id creates a new document. Requests whose body is not a JSON object are quarantined.
    """
    indices = DocumentIndices(spark, new_scratch_path(spark, "indices"))
    indices.apply(read_table(spark, data_dir, "index_requests"), "requests")
    return indices.read().drop("from_store")


DOCUMENTS_UPSERT_SQL = f"""
SELECT request_id, index_name, doc_id, body, count(*) OVER document AS version
FROM index_requests WHERE CASE WHEN {IS_JSON.format("body")} THEN json_type(body) = 'OBJECT' END
WINDOW document AS (PARTITION BY index_name, doc_id, CASE WHEN doc_id IS NULL THEN request_id END)
QUALIFY row_number() OVER (document ORDER BY sent_at DESC, request_id DESC) = 1"""


def stores_reindex(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target: IndexStore | None = None,
) -> DataFrame:
    """Rebuild the document indices from the keyed tables, then apply updates from the request stream.

    Documents are written by id to ``target`` (file-backed by default). Returns one row per document: whether it
    originated in a keyed table, its last accepted request, its body, and the street and timestamp in the body.
    """
    workspace = Workspace(spark, work_dir)
    indexer = Indexer(workspace, target or FileIndices(workspace.path("target")))
    indexer.indices.load(*(read_store(spark, data_dir, kind) for kind in KINDS))
    documents_df = indexer.run(stream_table(spark, data_dir, "index_requests")).read()
    decoded_df = decode(
        documents_df.withColumns({"topic": lit(JAMS.topic), "value": col("body")}), JAMS
    )
    return decoded_df.select(
        "index_name",
        "doc_id",
        "from_store",
        "request_id",
        "body",
        "streetname",
        "timestamp",
    )


def stats_index_repair(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target: IndexStore | None = None,
) -> DataFrame:
    """Update the dashboard statistics indices to include late-arriving messages.

    An empty index in ``target`` (file-backed by default) is first seeded from the on-time messages. Counts are
    then recomputed from all messages, and only changed documents are written. Returns one row per written
    document, with its counts before and after.
    """
    target = target or FileIndices(work_dir or new_scratch_path(spark, "indices"))
    group_cols = ["topic", "id", "country", "commune", "typealert"]
    messages_df = decode_observations(read_log(spark, data_dir)).select(
        *group_cols, "speedkmh", "timestamp", "arrived_at"
    )
    messages_df = spill_to_table(messages_df, "decoded")
    is_on_time = col("arrived_at") < shift_time(
        floor_time("timestamp", COUNT_WINDOW), COUNT_WINDOW + ALLOWED_LATENESS
    )
    report_dfs = []
    for kind in KINDS:
        filtered_df = counts.kept(
            messages_df.filter(col("topic") == kind.topic).withColumnRenamed(
                "id", kind.id_column
            ),
            kind,
        )
        on_time_counts_df, total_counts_df = (
            counts.window_counts(df, kind)
            for df in (filtered_df.filter(is_on_time), filtered_df)
        )
        if target.read(spark, kind.statistics_name, total_counts_df.schema).isEmpty():
            target.write(
                on_time_counts_df,
                kind.statistics_name,
                [*kind.count_keys, "window_start"],
            )
        updated_df = stores.repair_statistics(target, total_counts_df, kind)
        stored_df = target.read(spark, kind.statistics_name, total_counts_df.schema)
        report_dfs.append(
            updated_df.join(
                stored_df.select("document_key", col("count").alias("count_after")),
                "document_key",
            )
        )
    report_cols = [
        "window_start",
        "window_end",
        "count_before",
        "count_after",
        col("document_key").alias("doc_id"),
    ]
    return union_observations(*report_dfs).select(*group_cols, *report_cols)


LATE_COUNT_CHANGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, id, country, if(topic = 'jams', commune, NULL) AS commune,
    if(topic = 'alerts', typealert, NULL) AS typealert, window_start, window_end,
    count(DISTINCT timestamp) FILTER (arrived_at < window_end + INTERVAL 10 MINUTE) AS count_before,
    count(DISTINCT timestamp) AS count_after
FROM (SELECT *, {WINDOW_BOUNDS} FROM decoded)
WHERE timestamp IS NOT NULL AND (topic = 'alerts' OR topic = 'jams' AND speedkmh < 20)
GROUP BY ALL HAVING count_before <> count_after"""


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    keep_from: date = _KEEP_FROM,
) -> DataFrame:
    """Apply retention to a copy of the archives, rolling up days before ``keep_from`` into hourly summaries.

    The remaining days are compacted. Returns one row per kind, commune and UTC day of the resulting archive,
    with its tier, stored row count, and the observation count, slow-jam count and mean speed those rows represent.
    """
    archive = TieredArchive(
        spark, work_dir or new_scratch_path(spark, "tiered-archive")
    )
    archive.add(
        union_observations(*(read_archive(spark, data_dir, kind) for kind in KINDS)),
        "copy",
    )
    archive.retain(keep_from)
    return archive.daily_totals()


ARCHIVE_RETENTION_SQL = f"""
WITH {_ARCHIVES_CTE}
SELECT topic AS kind, country, commune, utc_day, if(utc_day < '{_KEEP_FROM}', 'summary', 'raw') AS tier,
    if(utc_day < '{_KEEP_FROM}', count(DISTINCT (streetname, typealert, {HOUR_START})), count(*)) AS stored_rows,
    count(*) AS observations, count(*) FILTER (speedkmh < 20) AS slow, avg(speedkmh) FILTER ({HAS_SPEED}) AS mean_speed
FROM (SELECT *, {UTC_DAY} AS utc_day FROM archived) GROUP BY 1, 2, 3, 4"""


def jam_archive_curate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the curated table from the jam archive, quarantining rows with a null id or timestamp.

    Returns one row per id and timestamp. Missing speeds and lengths are interpolated over time within each jam,
    and a missing commune is imputed from the street. ``filled_fields`` lists the imputed columns.
    """
    table = CuratedJams(spark, work_dir or new_scratch_path(spark, "curated-jams"))
    table.rebuild(read_archive(spark, data_dir, JAMS))
    return table.clean()


_NEAREST_NON_NULL_TEMPLATE = """
        max(if({0} IS NULL, NULL, (epoch_us(timestamp), {0}))) OVER (jam ORDER BY timestamp) AS {0}_a,
        min(if({0} IS NULL, NULL, (epoch_us(timestamp), {0}))) OVER (jam ORDER BY timestamp DESC) AS {0}_b,
        coalesce({0}, {0}_a[2] + ({0}_b[2] - {0}_a[2]) * (epoch_us(timestamp) - {0}_a[1]) / ({0}_b[1] - {0}_a[1]),
            {0}_a[2], {0}_b[2]) AS new_{0}"""
JAM_ARCHIVE_CURATE_SQL = f"""
WITH own AS (
    SELECT idjam, min(nullif(commune, '')) AS commune, min(nullif(country, '')) AS country,
        min(nullif(streetname, '')) AS streetname, min(nullif(streetend, '')) AS streetend,
        min(speedkmh) FILTER ({HAS_SPEED}) AS speed, min(length) FILTER (isfinite(length) AND length >= 0) AS metres,
        timestamp
    FROM jam_archive WHERE idjam IS NOT NULL AND timestamp IS NOT NULL GROUP BY idjam, timestamp),
majorities AS (
    SELECT country, streetname, commune AS usual FROM own WHERE commune IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY country, streetname)),
filled AS (
    SELECT *, {_NEAREST_NON_NULL_TEMPLATE.format("speed")}, {_NEAREST_NON_NULL_TEMPLATE.format("metres")}
    FROM own LEFT JOIN majorities USING (country, streetname) WINDOW jam AS (PARTITION BY idjam))
SELECT idjam, coalesce(commune, usual) AS commune, country, streetname, streetend, new_speed AS speedkmh,
    new_metres AS length, timestamp,
    concat_ws(',', if(filled.commune IS NULL AND usual IS NOT NULL, 'commune', NULL),
        if(metres IS DISTINCT FROM new_metres, 'length', NULL), if(speed IS DISTINCT FROM new_speed, 'speedkmh', NULL))
        AS filled_fields
FROM filled"""


def index_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of indexed fields to detect mapping conflicts.

    Returns the request count and earliest send time per index, top-level field and type. ``mapped_type`` is the
    first type seen for the field, which dynamic mapping would have assigned.
    """
    return infer_field_types(read_table(spark, data_dir, "index_requests"))


INDEX_FIELD_TYPES_SQL = f"""
WITH accepted AS MATERIALIZED (
    FROM index_requests WHERE CASE WHEN {IS_JSON.format("body")} THEN json_type(body) = 'OBJECT' END),
fields AS (
    SELECT index_name, key AS field_name, sent_at, request_id,
        CASE WHEN type IN {JSON_NUMBERS} THEN 'number' WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END
            AS json_type
    FROM accepted, json_each(body) WHERE type <> 'NULL'),
mapped AS (
    SELECT *, first(json_type) OVER (PARTITION BY index_name, field_name ORDER BY sent_at, request_id) AS mapped_type
    FROM fields)
SELECT index_name, field_name, json_type, count(*) AS requests, min(sent_at) AS first_sent, mapped_type
FROM mapped GROUP BY ALL"""


def archive_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill copies of the archives after an outage by replaying the topics.

    Each missing (id, timestamp) key is inserted once; existing rows are unchanged. Per topic and UTC day, returns
    the row counts before and after, the number of rows inserted, and the number of messages already archived.
    """
    root = work_dir or new_scratch_path(spark, "archives")
    archive_copies = (
        archives.open_archive_table(spark, root, kind, start_from=data_dir)
        for kind in KINDS
    )
    return archives.catch_up(*archive_copies, read_log(spark, data_dir))


ARCHIVE_CATCH_UP_SQL = f"""
WITH {MESSAGES_CTE}, {_ARCHIVES_CTE},
offered AS (
    SELECT topic, id, timestamp,
        EXISTS (FROM archived a WHERE a.topic = m.topic AND a.id = m.id AND a.timestamp = m.timestamp) AS known
    FROM decoded m WHERE topic IN ('jams', 'alerts') AND id IS NOT NULL AND timestamp IS NOT NULL)
SELECT topic, {UTC_DAY} AS utc_day, count(*) FILTER (known IS NULL) AS rows_before,
    count(*) FILTER (known) AS known_messages, count(DISTINCT (id, timestamp)) FILTER (NOT known) AS added,
    rows_before + added AS rows_after
FROM (FROM archived UNION ALL BY NAME FROM offered) GROUP BY 1, 2"""


def stats_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the statistics tables from both archives, including rows a streaming job would drop as late.

    Returns the union of both tables, with the distinct timestamp count for each slow jam and each alert per
    5-minute window. Existing counts are overwritten, never incremented.
    """
    root = work_dir or new_scratch_path(spark, "statistics")
    tables = {kind: stores.open_statistics_table(spark, root, kind) for kind in KINDS}
    for kind, table in tables.items():
        archives.backfill_statistics(table, read_archive(spark, data_dir, kind), kind)
    return stores.union_statistics(*tables.values())


STATS_BACKFILL_SQL = f"""
WITH {_ARCHIVES_CTE}
SELECT topic, id, country, CASE WHEN topic = 'jams' THEN commune END AS commune, typealert,
    count(DISTINCT timestamp) AS count, {WINDOW_BOUNDS}
FROM archived WHERE timestamp IS NOT NULL AND (topic = 'alerts' OR speedkmh < 20) GROUP BY ALL"""


def archive_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every archived row to its topic, for example to bootstrap a new consumer.

    Reads the messages back and returns the payload, id, timestamp and sorted JSON keys of each. Null fields
    and non-finite numbers, which JSON cannot represent, are omitted from the payload.
    """
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    jams_df, alerts_df = (
        read_table(spark, data_dir, kind.archive_name) for kind in KINDS
    )
    archives.republish(jams_df, alerts_df, topics, "archives")
    published_df = topics.read(*TOPICS).select("topic", col("value").cast("string"))
    fields = from_json("value", "map<string, string>")
    return published_df.withColumn("fields", fields).select(
        "topic",
        coalesce(*(col("fields")[kind.id_field.message_key] for kind in KINDS)).alias(
            "id"
        ),
        col("fields")["timestamp"].alias("time_text"),
        array_join(sort_array(map_keys("fields")), ",").alias("json_keys"),
        "value",
    )


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each keyed table with its archive and return the mismatched ids, to detect lost writes.

    ``problem`` is 'missing' (not in the table), 'orphan' (not in the archive), 'stale' or 'ahead' (older or newer
    than the latest archive row), or 'differs' (matches no archive row). Jams are compared with slow rows only.
    """
    return union_by_name(
        *(
            quality.reconcile(
                read_store(spark, data_dir, kind),
                read_archive(spark, data_dir, kind),
                kind,
            )
            for kind in KINDS
        )
    )


STORE_RECONCILE_SQL = f"""
WITH {_ARCHIVES_CTE},
stored AS (
    SELECT 'jams' AS topic, * RENAME (idjam AS id) FROM jam_store
    UNION ALL BY NAME SELECT 'alerts' AS topic, * RENAME (idalert AS id) FROM alert_store),
fed AS (FROM archived WHERE id IS NOT NULL AND timestamp IS NOT NULL AND (topic = 'alerts' OR speedkmh < 20)),
newest AS (SELECT topic, id, max(timestamp) AS archived_at FROM fed GROUP BY ALL),
agreeing AS (SELECT topic, id, true AS agrees FROM (FROM stored INTERSECT FROM fed))
SELECT topic AS kind, id,
    CASE WHEN stored.id IS NULL THEN 'missing' WHEN archived_at IS NULL THEN 'orphan'
        WHEN timestamp IS NULL OR timestamp < archived_at THEN 'stale' WHEN timestamp > archived_at THEN 'ahead'
        WHEN agrees IS NULL THEN 'differs' END AS problem,
    timestamp AS stored_at, archived_at
FROM stored FULL JOIN newest USING (topic, id) LEFT JOIN agreeing USING (topic, id) WHERE problem IS NOT NULL"""


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily completeness of each archive column, so feed changes can be traced to a date.

    Returns row, null, distinct and ``unusable`` counts per kind, UTC day and column. Blank strings and
    negative or non-finite numbers count as unusable.
    """
    return union_by_name(
        *(
            quality.profile_completeness(read_archive(spark, data_dir, kind), kind)
            for kind in KINDS
        )
    )


ARCHIVE_COMPLETENESS_SQL = f"""
WITH cells AS (
    SELECT 'jams' AS kind, timestamp, column_name, text
    FROM jam_archive UNPIVOT INCLUDE NULLS (text FOR column_name IN (idjam, commune, country, streetname, streetend))
    UNION ALL BY NAME SELECT 'jams' AS kind, timestamp, column_name, number
    FROM jam_archive UNPIVOT INCLUDE NULLS (number FOR column_name IN (speedkmh, length))
    UNION ALL BY NAME SELECT 'alerts' AS kind, timestamp, column_name, text
    FROM alert_archive
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (idalert, commune, country, typealert, streetname)))
SELECT kind, {UTC_DAY} AS utc_day, column_name, count(*) AS row_count,
    count(*) - count(text) - count(number) AS null_count,
    count(*) FILTER (trim(text, ' ') = '' OR number < 0 OR NOT isfinite(number)) AS unusable,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_values
FROM cells GROUP BY 1, 2, 3"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely collector outages: gaps of over 30 minutes with no jams or alerts in a country.

    Returns one row per gap, bounded by the last observation before it and the first after it. Country codes
    are compared case-insensitively.
    """
    return quality.find_data_gaps(
        read_archive(spark, data_dir, JAMS), read_archive(spark, data_dir, ALERTS)
    )


FEED_SILENCES_SQL = f"""
WITH {_ARCHIVES_CTE},
steps AS (
    SELECT upper(country) AS country,
        lag(timestamp) OVER (PARTITION BY upper(country) ORDER BY timestamp) AS silent_from, timestamp AS silent_until
    FROM archived WHERE country IS NOT NULL AND timestamp IS NOT NULL)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silence_ms
FROM steps WHERE silent_until > silent_from + INTERVAL 30 MINUTE"""


def jams_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the jam archive by id and timestamp, and report duplicate counts.

    Keeps one input row intact per key. ``copies`` is the total row count for that key, and ``variants`` is
    the distinct row count.
    """
    return counts.deduplicate(read_archive(spark, data_dir, JAMS), JAMS)


JAMS_DEDUP_SQL = """
SELECT * EXCLUDE (repeats), sum(repeats) OVER observation::BIGINT AS copies, count(*) OVER observation AS variants
FROM (SELECT *, count(*) AS repeats FROM jam_archive GROUP BY ALL)
WINDOW observation AS (PARTITION BY idjam, timestamp)
QUALIFY row_number() OVER (
    observation ORDER BY commune DESC, country DESC, streetname DESC, streetend DESC, speedkmh DESC, length DESC) = 1"""


def alerts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert archive by id and timestamp, and report duplicate counts.

    Keeps one input row intact per key. ``copies`` is the total row count for that key, and ``variants`` is
    the distinct row count.
    """
    return counts.deduplicate(read_archive(spark, data_dir, ALERTS), ALERTS)


ALERTS_DEDUP_SQL = """
SELECT * EXCLUDE (repeats), sum(repeats) OVER observation::BIGINT AS copies, count(*) OVER observation AS variants
FROM (SELECT *, count(*) AS repeats FROM alert_archive GROUP BY ALL)
WINDOW observation AS (PARTITION BY idalert, timestamp)
QUALIFY row_number() OVER (observation ORDER BY commune DESC, country DESC, typealert DESC, streetname DESC) = 1"""
