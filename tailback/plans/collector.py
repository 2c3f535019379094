"""Plans that run the collector end to end or by stage: view lists, responses, records and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object

from tailback.ingest import collector, payloads, views
from tailback.ingest.responses import (
    DEFAULT_RESPONSE_FILTER,
    select_response_with_candidate_count,
)
from tailback.messages import decode_observations, of_kind
from tailback.plans.shared_sql import (
    ALERT_COLUMNS,
    JAM_COLUMNS,
    RESPONSES_CTE,
    VIEWS_CTE,
)
from tailback.schemas import ALERTS, JAMS, OBSERVATION, TOPICS
from tailback.session import new_scratch_path
from tailback.sources.tables import read_table, stream_table
from tailback.sources.topics import FileTopics
from tailback.streaming.feed import PROVENANCE_SCHEMA, ContinuousIngest
from tailback.streaming.workspace import Workspace


def seeds_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the view lists without filtering or trimming any records.

    Returns one row per CSV record, with ``url`` and ``city`` resolved from each file's own header. A column
    missing from the header is null for that file.
    """
    return views.scan_view_lists(read_table(spark, data_dir, "view_lists"))


SEEDS_SCAN_SQL = f"WITH {VIEWS_CTE} SELECT * FROM listed"


def seeds_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untrimmed view list records that have both a URL and a city.

    The filter runs before trimming, so whitespace-only values pass.
    """
    return views.filter_complete_views(seeds_scan(spark, data_dir))


SEEDS_REQUIRED_SQL = f"{SEEDS_SCAN_SQL} WHERE url <> '' AND city <> ''"


def map_views_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map views to crawl.

    Returns one row per CSV record that has a URL and a city, with leading and trailing Unicode whitespace
    trimmed. Views are not deduplicated.
    """
    return views.load_views(read_table(spark, data_dir, "view_lists"))


MAP_VIEWS_LOAD_SQL = f"WITH {VIEWS_CTE} SELECT * FROM views"


def responses_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate feed responses received within each visit's listening window.

    Returns one row per response whose URL contains the feed marker and that arrived within 10 seconds of
    ``listen_start``. Response bodies are not read.
    """
    candidates_df = DEFAULT_RESPONSE_FILTER.candidates(
        read_table(spark, data_dir, "captures")
    )
    return candidates_df.select(
        "visit_id", "response_seq", "response_ts", "url"
    ).distinct()


RESPONSES_FILTER_SQL = f"""
WITH {RESPONSES_CTE}
SELECT visit_id, response_seq, response_ts, url FROM ranked WHERE is_candidate"""


def responses_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected response and the candidate count for each visit.

    Selects the last feed response in the listening window by ``response_seq``, even if its body is invalid.
    Visits without a candidate are omitted.
    """
    return select_response_with_candidate_count(read_table(spark, data_dir, "captures"))


RESPONSES_LAST_SQL = f"""
WITH {RESPONSES_CTE}
SELECT visit_id, response_seq, response_ts, url, body, count(*) OVER (PARTITION BY visit_id) AS candidates
FROM ranked WHERE is_candidate QUALIFY is_chosen"""


def payloads_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected responses that have a usable JSON body.

    Malformed JSON and the values null, false, 0 and "" are excluded. Only bodies where ``is_object`` is
    true can contain records.
    """
    parsed_df = payloads.parse_bodies(
        DEFAULT_RESPONSE_FILTER.chosen(read_table(spark, data_dir, "captures"))
    )
    return parsed_df.filter("usable").select(
        "visit_id", "response_seq", "response_ts", "is_object"
    )


PAYLOADS_VALID_SQL = f"""
WITH {RESPONSES_CTE}
SELECT visit_id, response_seq, response_ts, json_type(doc) = 'OBJECT' AS is_object FROM chosen WHERE usable"""


def jams_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract jams from the captured visits as archive rows, without publishing to a topic.

    Returns one row per element of each selected response's ``jams`` array, timestamped with the response's
    arrival time.
    """
    return of_kind(
        collector.feed_observations(read_table(spark, data_dir, "captures")), JAMS
    )


JAMS_PROJECT_SQL = f"WITH {RESPONSES_CTE} SELECT id AS {JAM_COLUMNS} FROM elements WHERE is_chosen AND topic = 'jams'"


def alerts_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract alerts from the captured visits as archive rows, without publishing to a topic.

    Returns one row per element of each selected response's ``alerts`` array, timestamped with the response's
    arrival time.
    """
    return of_kind(
        collector.feed_observations(read_table(spark, data_dir, "captures")), ALERTS
    )


ALERTS_PROJECT_SQL = f"WITH {RESPONSES_CTE} SELECT id AS {ALERT_COLUMNS} FROM elements WHERE is_chosen AND topic = 'alerts'"


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the jams and alerts from every captured visit, then read back and decode the topics.

    Returns one row per message, as a consumer would read it. Only the last feed response of each visit is
    published; if it is malformed, that visit is skipped without affecting the others.
    """
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    collector.publish_captures(
        read_table(spark, data_dir, "captures"), topics, "captures"
    )
    return decode_observations(topics.read(*TOPICS)).select(OBSERVATION.fieldNames())


FEED_INGEST_SQL = f"""
WITH {RESPONSES_CTE}
SELECT topic, id, country, commune, streetname, streetend, speedkmh, length, typealert, timestamp
FROM elements WHERE is_chosen"""


def crawl_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector from the view lists to the topics, and report metrics for each listed view.

    Returns one row per distinct listed URL, with counts of visits, visits without a usable response, and
    messages published per topic. Visits to unlisted pages are ignored.
    """
    view_lists_df = read_table(spark, data_dir, "view_lists")
    captures_df = read_table(spark, data_dir, "captures")
    topics = FileTopics(spark, new_scratch_path(spark, "topics"))
    return collector.publish_listed_views(view_lists_df, captures_df, topics, "crawl")


CRAWL_AND_PUBLISH_SQL = f"""
WITH {VIEWS_CTE}, {RESPONSES_CTE},
yields AS (
    SELECT visit_id, count_if(topic = 'jams') AS jams, count_if(topic = 'alerts') AS alerts
    FROM elements WHERE is_chosen GROUP BY ALL),
visits AS (
    SELECT v.page_url, visit_id, coalesce(usable, false) AS usable, jams, alerts
    FROM (SELECT DISTINCT page_url, visit_id FROM captures) v
    LEFT JOIN chosen USING (visit_id) LEFT JOIN yields USING (visit_id))
SELECT url, count(visit_id) AS visits, count(*) FILTER (NOT usable) AS failed_visits,
    coalesce(sum(jams), 0)::BIGINT AS jam_messages, coalesce(sum(alerts), 0)::BIGINT AS alert_messages
FROM (SELECT DISTINCT url FROM views) LEFT JOIN visits ON url = page_url GROUP BY url"""


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the collector as a stream, publishing each visit once its last response cannot be superseded.

    Visits still open at the end of the input are flushed. Returns one row per visit and topic that has
    messages, with the source response, message count and timestamp.
    """
    workspace = Workspace(spark, work_dir)
    topics = FileTopics(spark, workspace.path("topics"), headers=PROVENANCE_SCHEMA)
    ContinuousIngest(workspace, topics, final=True).run(
        stream_table(spark, data_dir, "captures")
    )
    time_text_col = get_json_object(col("value").cast("string"), "$.timestamp")
    return (
        topics.read(*TOPICS)
        .groupBy("visit_id", "topic", "response_seq", time_text_col.alias("time_text"))
        .agg(count("*").alias("messages"))
        .select("visit_id", "topic", "response_seq", "messages", "time_text")
    )


STREAM_FEED_INGEST_SQL = f"""
WITH {RESPONSES_CTE}
SELECT visit_id, topic, response_seq, count(*) AS messages,
    strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS time_text
FROM elements WHERE is_chosen GROUP BY ALL"""
