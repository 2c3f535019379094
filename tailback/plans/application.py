"""Plans that run the streaming application over a recorded broker log, end to end or one output at a time."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tailback.functions.times import utc_date
from tailback.maintenance.stores import (
    union_statistics,
    load_stored_rows,
    open_observation_table,
)
from tailback.operators.groups import union_by_name, merge_counts
from tailback.plans.shared_sql import (
    ALERT_COLUMNS,
    JAM_COLUMNS,
    MESSAGES_CTE,
    RESPONSES_CTE,
    UTC_DAY,
    WINDOW_BOUNDS,
    WINDOW_START,
)
from tailback.schemas import ALERTS, JAMS, TOPICS, RecordKind
from tailback.sources.tables import read_log, read_store, stream_log, stream_table
from tailback.sources.topics import FileTopics
from tailback.streaming.application import (
    JobSettings,
    RawIndex,
    TableUpsertJob,
    TopicJob,
    TrafficApplication,
)
from tailback.streaming.feed import ContinuousIngest
from tailback.streaming.workspace import Workspace

# These plans read each raw index in a single full scan, so partitioning would only create more files.
_SINGLE_RUN_SETTINGS = JobSettings(partition_by_day=False)
_LATEST_DELIVERY_ORDER = "arrived_at DESC NULLS LAST, partition_no DESC, offset_no DESC"


def jams_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the jams topic into its raw index, slow jams table and windowed counts.

    Returns the number of distinct event times with a speed below 20 km/h per commune, country, jam id and
    5-minute window, so redeliveries are not double-counted. The recorded log is processed as a single
    backlog, so no messages are treated as late.
    """
    return _run_topic_job(spark, data_dir, work_dir, JAMS).statistics.read()


JAMS_JOB_SQL = f"""
WITH {MESSAGES_CTE}
SELECT commune, country, idjam, count(DISTINCT timestamp) AS count, {WINDOW_BOUNDS}
FROM jams WHERE speedkmh < 20 AND timestamp IS NOT NULL GROUP BY ALL"""


def alerts_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the alerts topic into its raw index, table and windowed counts.

    Returns the number of distinct event times per type, country, alert id and 5-minute window. Unlike jams,
    alerts are not filtered. Alerts without a valid timestamp are stored but not counted.
    """
    return _run_topic_job(spark, data_dir, work_dir, ALERTS).statistics.read()


ALERTS_JOB_SQL = f"""
WITH {MESSAGES_CTE}
SELECT typealert, country, idalert, count(DISTINCT timestamp) AS count, {WINDOW_BOUNDS}
FROM alerts WHERE timestamp IS NOT NULL GROUP BY ALL"""


def jams_job_random_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the jams job, replacing each message's id with a random UUID.

    Intended for stores that are keyed only by id but must retain history. Returns the jams table, with one
    row per slow jam message, including redeliveries.
    """
    return (
        _run_topic_job(spark, data_dir, work_dir, JAMS, random_ids=True)
        .table.read()
        .select(JAMS.columns)
    )


def alerts_job_random_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the alerts job, replacing each message's id with a random UUID.

    Returns the windowed counts. Ids are unique, so each message with a timestamp produces one row with a
    count of 1.
    """
    return _run_topic_job(
        spark, data_dir, work_dir, ALERTS, random_ids=True
    ).statistics.read()


def traffic_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run both topic jobs as one application and count the rows in its six outputs.

    Returns the row count per output and UTC day; rows without a timestamp are grouped under a null day. If
    any streaming query fails, all queries are stopped and the error is raised.
    """
    app = TrafficApplication(Workspace(spark, work_dir), _SINGLE_RUN_SETTINGS).run(
        stream_log(spark, data_dir)
    )
    outputs = {}
    for job in app.jobs.values():
        outputs[job.raw.name] = job.raw.read()
        outputs[job.kind.topic] = job.table.read()
        outputs[job.kind.statistics_name] = job.statistics.read().withColumnRenamed(
            "window_start", "timestamp"
        )
    day_col = utc_date("timestamp").alias("utc_day")
    labelled_df = union_by_name(
        *(
            df.select(lit(name).alias("output_name"), day_col)
            for name, df in outputs.items()
        )
    )
    return labelled_df.groupBy("output_name", "utc_day").agg(
        count("*").alias("row_count")
    )


TRAFFIC_APP_SQL = f"""
WITH {MESSAGES_CTE},
outputs(output_name, timestamp) AS (
    SELECT 'jams_raw', timestamp FROM jams
    UNION ALL SELECT 'alerts_raw', timestamp FROM alerts
    UNION ALL SELECT 'jams', timestamp FROM jams WHERE speedkmh < 20 GROUP BY id, timestamp
    UNION ALL SELECT 'alerts', timestamp FROM alerts GROUP BY id, timestamp
    UNION ALL SELECT 'jams_stats_processed', {WINDOW_START} FROM jams
        WHERE speedkmh < 20 AND timestamp IS NOT NULL GROUP BY commune, country, id, 2
    UNION ALL SELECT 'alerts_stats_processed', {WINDOW_START} FROM alerts
        WHERE timestamp IS NOT NULL GROUP BY typealert, country, id, 2)
SELECT output_name, {UTC_DAY} AS utc_day, count(*) AS row_count FROM outputs GROUP BY ALL"""


def traffic_app_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 3, 31, 12, tzinfo=UTC),
) -> DataFrame:
    """Simulate an outage to show that the application resumes without losing or duplicating rows.

    The first run processes messages that arrived before ``stop_at``, the second processes the rest, and the
    third has no new input. Returns the raw index row count, table row count and sum of the stored counts
    per topic and UTC day.
    """
    log_df = read_log(spark, data_dir)
    workspace = Workspace(spark)
    topics = FileTopics(spark, workspace.path("topics"))

    def run_app() -> TrafficApplication:
        return TrafficApplication(workspace, _SINGLE_RUN_SETTINGS).run(
            topics.stream(*TOPICS)
        )

    topics.restore(log_df.filter(col("arrived_at") < stop_at), "before-stop")
    run_app()
    topics.restore(log_df.filter(col("arrived_at") >= stop_at), "during-stop")
    run_app()
    count_dfs = []
    for topic, job in run_app().jobs.items():
        topic_col = lit(topic).alias("topic")
        day_col = utc_date("timestamp").alias("utc_day")
        stats_df = job.statistics.read().withColumnRenamed("window_start", "timestamp")
        count_dfs += [
            job.raw.read().select(topic_col, day_col, lit(1).alias("raw_rows")),
            job.table.read().select(topic_col, day_col, lit(1).alias("table_rows")),
            stats_df.select(topic_col, day_col, col("count").alias("counted")),
        ]
    return merge_counts(["topic", "utc_day"], *count_dfs)


TRAFFIC_APP_RESTART_SQL = f"""
WITH {MESSAGES_CTE},
marked AS (SELECT *, topic = 'alerts' OR speedkmh < 20 AS kept FROM decoded WHERE topic IN ('jams', 'alerts'))
SELECT topic, {UTC_DAY} AS utc_day, count(*) AS raw_rows, count(DISTINCT (id, timestamp)) FILTER (kept) AS table_rows,
    count(DISTINCT (id, timestamp, country, if(topic = 'jams', commune, typealert)))
        FILTER (kept AND timestamp IS NOT NULL) AS counted
FROM marked GROUP BY ALL"""


def captures_to_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish the captured visits, then stream both topics into all outputs.

    Returns the union of both topics' 5-minute counts. ``commune`` is a grouping key for jams only and
    ``typealert`` for alerts only; each is null in the other topic's rows.
    """
    workspace = Workspace(spark, work_dir)
    topics = FileTopics(spark, workspace.path("topics"))
    ContinuousIngest(workspace, topics, final=True).run(
        stream_table(spark, data_dir, "captures")
    )
    app = TrafficApplication(workspace, _SINGLE_RUN_SETTINGS).run(
        topics.stream(*TOPICS)
    )
    return union_statistics(*(job.statistics for job in app.jobs.values()))


CAPTURES_TO_STATS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT topic, id, country, CASE WHEN topic = 'jams' THEN commune END AS commune, typealert,
    count(DISTINCT timestamp) AS count, {WINDOW_BOUNDS}
FROM elements WHERE is_chosen AND (topic = 'alerts' OR speedkmh < 20) GROUP BY ALL"""


def jams_raw_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Populate the jams raw index from the stream and return it.

    The index is the source of truth for rebuilding all other outputs, so it has one row per message,
    including fast jams, duplicates and late messages. Malformed messages produce a row of nulls.
    """
    return _populate_raw_index(spark, data_dir, work_dir, JAMS)


JAMS_RAW_INDEX_SQL = f"WITH {MESSAGES_CTE} SELECT {JAM_COLUMNS} FROM jams"


def alerts_raw_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Populate the alerts raw index from the stream and return it.

    Appends one row per message, without filtering or deduplication. Fields that cannot be parsed are null.
    """
    return _populate_raw_index(spark, data_dir, work_dir, ALERTS)


ALERTS_RAW_INDEX_SQL = f"WITH {MESSAGES_CTE} SELECT {ALERT_COLUMNS} FROM alerts"


def jams_latest_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest slow observation of each jam from the stream.

    Initializes the table from ``jam_store`` and returns one row per id. Keeps the row with the latest event
    time, however late it arrives, breaking ties by latest delivery. Messages without an id are skipped.
    """
    return _upsert_from_stream(spark, data_dir, work_dir, JAMS, history=False)


JAMS_LATEST_UPSERT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {JAM_COLUMNS} FROM (FROM jam_store UNION ALL BY NAME FROM jams WHERE speedkmh < 20 AND id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY idjam ORDER BY timestamp DESC NULLS LAST, {_LATEST_DELIVERY_ORDER}) = 1"""


def alerts_latest_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest observation of each alert from the stream.

    Initializes the table from ``alert_store`` and returns one row per id. Keeps the row with the latest
    event time, breaking ties by latest delivery. Updates overwrite every column, even with nulls.
    """
    return _upsert_from_stream(spark, data_dir, work_dir, ALERTS, history=False)


ALERTS_LATEST_UPSERT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {ALERT_COLUMNS} FROM (FROM alert_store UNION ALL BY NAME FROM alerts WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY idalert ORDER BY timestamp DESC NULLS LAST, {_LATEST_DELIVERY_ORDER}) = 1"""


def jams_history_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge slow jams from the stream into the history table.

    Initializes the table from ``jam_store`` and returns one row per id and timestamp, using null-safe
    equality. On conflict, the latest delivery is kept, and any message takes precedence over the stored row.
    """
    return _upsert_from_stream(spark, data_dir, work_dir, JAMS, history=True)


JAMS_HISTORY_MERGE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {JAM_COLUMNS} FROM (FROM jam_store UNION ALL BY NAME FROM jams WHERE speedkmh < 20)
QUALIFY row_number() OVER (PARTITION BY idjam, timestamp ORDER BY {_LATEST_DELIVERY_ORDER}) = 1"""


def alerts_history_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge alerts from the stream into the history table.

    Initializes the table from ``alert_store`` and returns one row per id and timestamp, using null-safe
    equality. On conflict, the latest delivery is kept, and any message takes precedence over the stored row.
    """
    return _upsert_from_stream(spark, data_dir, work_dir, ALERTS, history=True)


ALERTS_HISTORY_MERGE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT {ALERT_COLUMNS} FROM (FROM alert_store UNION ALL BY NAME FROM alerts)
QUALIFY row_number() OVER (PARTITION BY idalert, timestamp ORDER BY {_LATEST_DELIVERY_ORDER}) = 1"""


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    subscribe_at: datetime = datetime(2025, 3, 27, tzinfo=UTC),
) -> DataFrame:
    """Count the messages a consumer skips when it reads the jams topic from the latest offsets.

    The consumer subscribes at ``subscribe_at``. Returns, per partition, the skipped and consumed message
    counts, the consumed offset range and the latest event time consumed.
    """
    log_df = read_log(spark, data_dir).filter(col("topic") == JAMS.topic)
    workspace = Workspace(spark)
    topics = FileTopics(spark, workspace.path("topics"))
    index = RawIndex(workspace, JAMS, _SINGLE_RUN_SETTINGS)
    topics.restore(log_df.filter(col("arrived_at") < subscribe_at), "backlog")
    index.skip_backlog(topics.stream(JAMS.topic))
    topics.restore(log_df.filter(col("arrived_at") >= subscribe_at), "live")
    consumed_df = index.run(topics.stream(JAMS.topic)).read()
    return (
        union_by_name(
            topics.read(JAMS.topic).select("partition_no", lit(True).alias("in_log")),
            consumed_df,
        )
        .groupBy("partition_no")
        .agg(
            (count("in_log") - count("offset_no")).alias("skipped"),
            count("offset_no").alias("consumed"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.max("timestamp").alias("newest_seen"),
        )
    )


STREAM_FROM_LATEST_SQL = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, count(*) FILTER (NOT live) AS skipped, count(*) FILTER (live) AS consumed,
    min(offset_no) FILTER (live) AS first_offset, max(offset_no) FILTER (live) AS last_offset,
    max(timestamp) FILTER (live) AS newest_seen
FROM (SELECT *, arrived_at >= TIMESTAMPTZ '2025-03-27 00:00:00+00' AS live FROM jams) GROUP BY ALL"""


def _run_topic_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    kind: RecordKind,
    random_ids: bool = False,
) -> TopicJob:
    app = TrafficApplication(
        Workspace(spark, work_dir),
        replace(_SINGLE_RUN_SETTINGS, random_ids=random_ids),
        [kind],
    )
    return app.run(stream_log(spark, data_dir)).jobs[kind.topic]


def _populate_raw_index(
    spark: SparkSession, data_dir: str, work_dir: str | None, kind: RecordKind
) -> DataFrame:
    index = RawIndex(Workspace(spark, work_dir), kind, _SINGLE_RUN_SETTINGS)
    return index.run(stream_log(spark, data_dir)).read().select(kind.columns)


def _upsert_from_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    kind: RecordKind,
    history: bool,
) -> DataFrame:
    workspace = Workspace(spark, work_dir)
    table = open_observation_table(spark, workspace.root, kind, history)
    load_stored_rows(table, read_store(spark, data_dir, kind))
    return (
        TableUpsertJob(workspace, kind, table).run(stream_log(spark, data_dir)).read()
    )
