"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import re
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tailback.maintenance.archives import backfill_statistics
from tailback.maintenance.stores import load_stored_rows, open_observation_table
from tailback.messages import as_text
from tailback.plans import application, collector, live
from tailback.plans.shared_sql import JAM_COLUMNS, MESSAGES_CTE, WINDOW_BOUNDS
from tailback.schemas import ALERTS, JAMS, KINDS, MESSAGE_SCHEMA, TABLE_SCHEMAS, TOPICS
from tailback.sinks.tables import AppendTable
from tailback.sources.tables import read_archive, read_store, read_table, table_path
from tailback.sources.topics import FileTopics
from tailback.streaming.application import (
    JobSettings,
    RawIndex,
    TableUpsertJob,
    TrafficApplication,
)
from tailback.streaming.feed import PROVENANCE_SCHEMA, ContinuousIngest
from tailback.streaming.filters import Deduplicator, NewAlertDetector, SlowdownDetector
from tailback.streaming.on_time import OnTimeCounts
from tailback.streaming.revising import (
    AccidentMatches,
    JamStateChanges,
    StreetStatus,
    StreetEpisodes,
)
from tailback.streaming.windows import (
    ClearedAlerts,
    ClosedWindows,
    RunningAreaCounts,
    SlidingSpeeds,
)
from tailback.streaming.workspace import Workspace
from tests.awkward_data import at, make_df, message, random_observation, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, connect, collect_rows

UUID_4 = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)
PLACE = {"country": "XA", "commune": "Alto", "streetname": "Sur"}


class StreamingHarness:
    """File-backed topics and a workspace. Each batch is processed by a newly started job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.topics = FileTopics(spark, base_dir / "topics")
        self.workspace = Workspace(spark, base_dir / "job")
        self.deliveries = 0

    def send(self, messages):
        self.deliveries += 1
        df = (
            make_df(self.spark, MESSAGE_SCHEMA, messages)
            if isinstance(messages, list)
            else messages
        )
        self.topics.restore(df, f"delivery-{self.deliveries}")

    def run(self, make_job, *batches):
        for messages in batches or [None]:
            if messages is not None:
                self.send(messages)
            job = make_job(self.workspace).run(self.topics.stream(*TOPICS))
        return job


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def punctual_dir(tmp_path_factory):
    """Write a dataset with out-of-order and duplicate messages, all less than 10 minutes late."""
    rng = Random(2)
    messages = []
    for offset in range(600):
        arrival = at(offset // 9 * 2)
        kind = rng.choice([JAMS, JAMS, ALERTS])
        row = random_observation(
            rng, kind, arrival - timedelta(minutes=rng.randrange(6))
        )
        messages.append(message(kind, offset, arrival, **row))
        if offset > 9 and rng.random() < 0.2:
            messages[-1] |= {name: messages[-9][name] for name in ("topic", "value")}
    tables = {
        "topic_messages": messages,
        "jam_archive": [
            random_observation(rng, JAMS, at(-minute)) for minute in range(400)
        ],
        "jam_store": [
            {"idjam": "1", "timestamp": at(500)},
            {"idjam": "2"},
            {"idjam": "gone"},
        ],
        "alert_store": [{"idalert": "1"}],
    }
    return write_tables(tmp_path_factory.mktemp("punctual"), tables)


def split_log(spark, data_dir, num_batches=4):
    """Split the log evenly into batches in arrival order. Messages with the same arrival time may span batches."""
    rows = sorted(
        collect_rows(read_table(spark, data_dir, "topic_messages")),
        key=lambda row: row[:3],
    )
    return [
        rows[start:end]
        for start, end in pairwise(
            len(rows) * i // num_batches for i in range(num_batches + 1)
        )
    ]


def jams(*observations, first_offset=0, arrival=at(600)):
    return [
        message(
            JAMS,
            first_offset + i,
            arrival,
            idjam=jam_id,
            speedkmh=float(speed),
            timestamp=at(minute),
            **PLACE,
        )
        for i, (jam_id, minute, speed) in enumerate(observations)
    ]


def make_table_upsert_job(workspace, data_dir, keep_history):
    table = open_observation_table(workspace.spark, workspace.root, JAMS, keep_history)
    load_stored_rows(table, read_store(workspace.spark, data_dir, JAMS))
    return TableUpsertJob(workspace, JAMS, table)


class JamCounts(TrafficApplication):
    def __init__(self, workspace):
        super().__init__(workspace, kinds=[JAMS])

    def read(self):
        return self.jobs["jams"].statistics.read()


AREA_COUNTS_SQL = f"""
SELECT max(delivery_day) AS delivery_day, typealert, country, max(count) AS count, window_start, window_end
FROM ({live.STREAM_COUNT_UPDATES_SQL}) GROUP BY ALL"""

JOBS = {
    "counts": (lambda ws, _: JamCounts(ws), application.JAMS_JOB_SQL),
    "areas": (lambda ws, _: RunningAreaCounts(ws, ALERTS), AREA_COUNTS_SQL),
    "closed": (lambda ws, _: ClosedWindows(ws), live.STREAM_CLOSED_WINDOWS_SQL),
    "cleared": (lambda ws, _: ClearedAlerts(ws), live.STREAM_CLEARED_ALERTS_SQL),
    "sliding": (lambda ws, _: SlidingSpeeds(ws), live.STREAM_SLIDING_SPEED_SQL),
    "episodes": (lambda ws, _: StreetEpisodes(ws), live.STREAM_STREET_EPISODES_SQL),
    "accidents": (
        lambda ws, _: AccidentMatches(ws),
        live.STREAM_ACCIDENT_JAM_MATCH_SQL,
    ),
    "states": (lambda ws, _: JamStateChanges(ws), live.STREAM_JAM_STATE_CHANGES_SQL),
    "on_time": (lambda ws, _: OnTimeCounts(ws), live.STREAM_COUNTS_ON_TIME_SQL),
    "latest": (
        lambda ws, data_dir: make_table_upsert_job(ws, data_dir, False),
        application.JAMS_LATEST_UPSERT_SQL,
    ),
    "history": (
        lambda ws, data_dir: make_table_upsert_job(ws, data_dir, True),
        application.JAMS_HISTORY_MERGE_SQL,
    ),
    "new": (
        lambda ws, data_dir: NewAlertDetector(
            ws, read_store(ws.spark, data_dir, ALERTS)
        ),
        live.STREAM_NEW_ALERTS_SQL,
    ),
    "usual": (
        lambda ws, data_dir: SlowdownDetector(
            ws, read_archive(ws.spark, data_dir, JAMS)
        ),
        live.STREAM_SPEED_VS_USUAL_SQL,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarts_between_batches_do_not_change_results(spark, rig, punctual_dir, name):
    make_job, sql = JOBS[name]
    job = rig.run(
        lambda ws: make_job(ws, punctual_dir), *split_log(spark, punctual_dir), None
    )
    assert not job.read().isEmpty()
    assert_matches_sql(job.read(), sql, punctual_dir)


@pytest.mark.parametrize(
    "name",
    ["counts", "areas", "sliding", "episodes", "states", "on_time", "new", "history"],
)
def test_output_is_exactly_once_with_crash_after_each_write(
    spark, rig, punctual_dir, name, monkeypatch
):
    make_job, sql = JOBS[name]
    first_batch, second_batch = split_log(spark, punctual_dir, 2)
    rig.run(lambda ws: make_job(ws, punctual_dir), first_batch)
    rig.send(second_batch)
    original_append = AppendTable.append

    def append_then_crash(table, rows, tag):
        is_replay = table.find(tag)
        commit = original_append(table, rows, tag)
        if not is_replay:
            raise OSError("power cut")
        return commit

    monkeypatch.setattr(AppendTable, "append", append_then_crash)
    for num_crashes in range(6):
        try:
            job = rig.run(lambda ws: make_job(ws, punctual_dir))
            break
        except StreamingQueryException as error:
            assert "power cut" in str(error)
    assert 0 < num_crashes < 5
    assert_matches_sql(job.read(), sql, punctual_dir)


def test_late_data_detection_is_independent_of_batch_boundaries(
    spark, rig, awkward_dir
):
    job = rig.run(OnTimeCounts, *split_log(spark, awkward_dir, 7))
    assert_matches_sql(job.read(), live.STREAM_COUNTS_ON_TIME_SQL, awkward_dir)
    assert_matches_sql(job.late_messages.read(), live.STREAM_LATE_DATA_SQL, awkward_dir)


def test_only_counts_drop_late_rows_and_only_slow_jams_advance_watermark(rig):
    app = rig.run(
        lambda ws: TrafficApplication(ws, kinds=[JAMS]),
        jams(("a", 1, 5), ("a", 2, 19.99), ("a", 1, 5), ("fast", 500, 20)),
        jams(("a", 3, 0), ("a", 1, 5), ("b", 30, -1), first_offset=10),
        jams(("b", 31, 5), first_offset=20),
        jams(("a", 4, 5), ("c", 21, 5), first_offset=30),
    )
    job = app.jobs["jams"]
    counts_df = job.statistics.read().select("idjam", "count", "window_start")
    assert_same_rows(counts_df, [("a", 3, at(0)), ("b", 2, at(30)), ("c", 1, at(20))])
    assert (job.raw.read().count(), job.table.read().count()) == (10, 7)


def test_future_timestamp_does_not_close_windows_early(rig):
    next_year = 365 * 24 * 60
    app = rig.run(
        lambda ws: TrafficApplication(ws, kinds=[JAMS]),
        jams(("a", 1, 5), ("misdated", next_year, 5), arrival=at(1)),
        jams(("a", 2, 5), first_offset=10, arrival=at(2)),
        jams(
            ("a", 3, 5),
            ("misdated", next_year + 1, 5),
            ("late", -60, 5),
            first_offset=20,
            arrival=at(3),
        ),
    )
    assert_same_rows(
        app.jobs["jams"].statistics.read().select("idjam", "count"),
        [("a", 3), ("misdated", 2)],
    )


def test_stream_does_not_double_count_backfilled_rows(rig):
    job = rig.run(JamCounts, jams(("a", 1, 5))).jobs["jams"]
    raw_index = rig.run(
        lambda ws: RawIndex(ws, JAMS), jams(("a", 2, 5), first_offset=1)
    )
    backfill_statistics(job.statistics, raw_index.read(), JAMS)
    assert collect_rows(rig.run(JamCounts).read().select("count")) == [(2,)]


def test_random_ids_are_consistent_across_outputs(rig):
    settings = JobSettings(random_ids=True)
    app = rig.run(
        lambda ws: TrafficApplication(ws, settings, [JAMS]),
        jams(("a", 1, 5), ("a", 1, 5)),
    )
    job = app.jobs["jams"]
    raw_ids, table_ids, stats_ids = (
        sorted(collect_rows(sink.read().select("idjam")))
        for sink in (job.raw, job.table, job.statistics)
    )
    assert raw_ids == table_ids == stats_ids and len(set(raw_ids)) == 2


@pytest.mark.parametrize(
    ("plan", "kind", "sql"),
    [
        (
            application.jams_job_random_ids,
            JAMS,
            f"SELECT {JAM_COLUMNS.removeprefix('idjam,')} FROM jams WHERE speedkmh < 20",
        ),
        (
            application.alerts_job_random_ids,
            ALERTS,
            f"SELECT typealert, country, 1::BIGINT AS count, {WINDOW_BOUNDS} FROM alerts WHERE timestamp IS NOT NULL",
        ),
    ],
    ids=TOPICS,
)
def test_random_ids_prevent_deduplication(spark, tables_dir, plan, kind, sql):
    result_df = plan(spark, tables_dir)
    ids = [value for (value,) in collect_rows(result_df.select(kind.id_column))]
    assert len(set(ids)) == len(ids) and all(map(UUID_4.fullmatch, ids))
    assert_matches_sql(
        result_df.drop(kind.id_column), f"WITH {MESSAGES_CTE} {sql}", tables_dir
    )


class MemoryStore:
    def __init__(self, failing=None):
        self.tables, self.failing = {}, failing

    def write(self, df, table_name, keys):
        if table_name == self.failing:
            raise OSError(f"{table_name} is down")
        self.tables.setdefault(table_name, {}).update(
            {tuple(row[key] for key in keys): row for row in df.collect()}
        )


def test_sink_failure_stops_application_and_restart_syncs_external_stores(
    spark, rig, punctual_dir
):
    rig.send(read_table(spark, punctual_dir, "topic_messages"))
    store = MemoryStore(failing="alerts_stats_processed")
    settings = JobSettings(index_store=store, table_store=store)
    long_running_workspace = Workspace(
        spark, rig.workspace.root, interval=timedelta(milliseconds=100)
    )
    with pytest.raises(StreamingQueryException, match="is down"):
        TrafficApplication(long_running_workspace, settings).run(
            rig.topics.stream(*TOPICS)
        )
    assert spark.streams.active == []

    store.failing = None
    next_batch = [message(ALERTS, 900, at(200), idalert="later", timestamp=at(200))]
    app = rig.run(lambda ws: TrafficApplication(ws, settings), None, next_batch)
    for topic, job in app.jobs.items():
        outputs = {
            f"{topic}_raw": job.raw,
            topic: job.table,
            f"{topic}_stats_processed": job.statistics,
        }
        assert {name: len(store.tables[name]) for name in outputs} == {
            n: o.read().count() for n, o in outputs.items()
        }
    assert_matches_sql(
        app.jobs["jams"].statistics.read(), application.JAMS_JOB_SQL, punctual_dir
    )


def test_raw_index_time_range_read_prunes_date_partitions(spark, rig, capsys):
    day = 24 * 60
    rig.run(
        lambda ws: RawIndex(ws, JAMS),
        jams(("early", -1, 5), ("in", 0, 5), ("on the bound", day, 5)),
    )
    period_df = read_archive(
        spark, rig.workspace.root, JAMS, since=at(0), until=at(day)
    )
    assert collect_rows(period_df.select("idjam")) == [("in",)]
    period_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 2025-03-10.*<= 2025-03-11", capsys.readouterr().out
    )


def test_starting_from_latest_offsets_skips_backlog_only_on_first_run(rig):
    def make_index_from_latest(workspace):
        index = RawIndex(workspace, JAMS)
        index.skip_backlog(rig.topics.stream(*TOPICS))
        return index

    index = rig.run(
        make_index_from_latest,
        jams(("skipped", 1, 5)),
        jams(("sent while down", -900, 5), first_offset=1),
    )
    assert collect_rows(index.read().select("idjam")) == [("sent while down",)]


def test_deduplicates_across_batches_and_restarts(spark, rig, tables_dir):
    messages_sql = f"""WITH {MESSAGES_CTE}
        SELECT topic, id, timestamp, partition_no, offset_no FROM decoded WHERE topic IN {TOPICS}"""
    messages = set(collect_rows(connect(tables_dir).sql(messages_sql)))
    single_run_df = live.stream_dedup(spark, tables_dir)
    for df in (
        single_run_df,
        rig.run(Deduplicator, *split_log(spark, tables_dir, 3))
        .read()
        .select(single_run_df.columns),
    ):
        deduplicated_rows = collect_rows(df)
        assert set(deduplicated_rows) <= messages
        assert_same_rows(
            [row[:3] for row in deduplicated_rows], {row[:3] for row in messages}
        )


def test_batch_of_duplicates_emits_no_count_updates(rig):
    job = rig.run(
        lambda ws: RunningAreaCounts(ws, JAMS),
        jams(("a", 1, 5)),
        jams(("a", 1, 7), first_offset=1),
        jams(("b", 2, 5), first_offset=2),
    )
    assert_same_rows(job.updates().select("count"), [(1,), (2,)])
    assert_same_rows(job.table.read().select("count"), [(2,)])


def test_batch_is_deduplicated_before_reaching_single_dedup_state_store(rig):
    rig.send(jams(*[("a", 1, 5)] * 500, ("b", 2, 5)))
    job = RunningAreaCounts(rig.workspace, JAMS)
    with rig.workspace.running():
        job.start(rig.topics.stream(*TOPICS))
        (count_query,) = rig.workspace.queries
    (progress,) = count_query.recentProgress
    rows_updated = {
        operator.operatorName: operator.numRowsUpdated
        for operator in progress.stateOperators
    }
    assert (
        progress.numInputRows,
        len(progress.stateOperators),
        rows_updated["dedupe"],
    ) == (2, 2, 2)
    assert collect_rows(job.updates().select("count")) == [(2,)]


def test_running_counts_treat_nulls_as_equal_and_ignore_malformed_and_late_messages(
    rig,
):
    def make_batch(day, *alerts):
        rows = [
            {"idalert": alert_id, "typealert": alert_type, "timestamp": ts}
            for alert_id, alert_type, ts in alerts
        ]
        return [
            message(ALERTS, 10 * day + i, at(day * 24 * 60), **row)
            for i, row in enumerate(rows)
        ]

    null_id = (None, None, at(1))
    empty_type = ("a", "", at(1))
    null_ts = ("a", "", None)
    # These malformed payloads are synthetic test data.
    malformed = [
        row | {"value": value}
        for row, value in zip(
            make_batch(1, *[empty_type] * 3), [None, b"", b'{"idAlert":']
        )
    ]
    job = rig.run(
        lambda ws: RunningAreaCounts(ws, ALERTS),
        make_batch(0, null_id, null_id, ("", None, at(1)), empty_type, null_ts),
        malformed,
        make_batch(2, null_id, (None, None, at(2)), empty_type, ("a", "JAM", at(15))),
        make_batch(3, ("late", None, at(4)), ("a", "jam", at(5))),
    )
    expected = [
        (0, None, 2, 0),
        (0, "", 1, 0),
        (2, None, 3, 0),
        (2, "JAM", 1, 15),
        (3, "jam", 1, 5),
    ]
    assert_same_rows(
        job.updates().drop("window_end"),
        [
            (at(day * 24 * 60).date(), alert_type, None, count, at(minute))
            for day, alert_type, count, minute in expected
        ],
    )


def test_running_counts_reject_staging_table_that_would_skip_new_batches(rig):
    rig.send(jams(("a", 1, 5)))
    job = RunningAreaCounts(rig.workspace, JAMS)
    rig.workspace.gathered(rig.topics.stream(*TOPICS), job.name)
    with pytest.raises(ValueError, match="use a new workspace"):
        job.run(rig.topics.stream(*TOPICS))


@pytest.mark.parametrize("name", ["episodes", "accidents", "states", "board"])
def test_revised_results_are_independent_of_batch_order(spark, rig, awkward_dir, name):
    unfiltered_status_sql = re.sub(
        "AND arrived_at >= '.*?'", "", live.STREAM_STREET_BOARD_SQL
    )
    make_job, sql = JOBS.get(
        name, (lambda ws, _: StreetStatus(ws), unfiltered_status_sql)
    )
    messages = collect_rows(read_table(spark, awkward_dir, "topic_messages"))
    Random(0).shuffle(messages)
    batches = [messages[:900], messages[900:-12], messages[-12:]]
    assert_matches_sql(
        rig.run(lambda ws: make_job(ws, awkward_dir), *batches).read(), sql, awkward_dir
    )


def test_late_observation_merges_two_episodes_without_rewriting_others(rig):
    hourly_jams = [("other", 60 * hour, 5) for hour in range(1, 200)]
    rig.run(
        StreetEpisodes,
        jams(("fast", 50, 80)),
        jams(("a", 0, 9), ("b", 20, 8), *hourly_jams, first_offset=1),
    )
    job = rig.run(StreetEpisodes, jams(("a", 10, 7), ("a", 0, 9), first_offset=1000))
    assert collect_rows(job.read().filter("jams > 1")) == [
        (*PLACE.values(), at(0), at(20), 3, 2, 7.0)
    ]
    assert (
        job.read().count(),
        job.results.changes().count(),
        job.sightings.changes().count(),
    ) == (200, 203, 203)


def test_jam_state_does_not_expire(rig):
    month, year = 31 * 24 * 60, 365 * 24 * 60
    batch1 = jams(("a", 0, 5), ("b", year, 5))
    batch2 = jams(("a", month, 5), ("a", month + 1, 50), first_offset=2)
    changes_df = rig.run(JamStateChanges, batch1, batch2).read().filter("idjam = 'a'")
    assert_same_rows(
        changes_df,
        [("a", at(0), "slow", 5.0, None), ("a", at(month + 1), "flowing", 50.0, at(0))],
    )


def test_future_timestamp_does_not_drop_speeds_or_clear_alerts_early(rig):
    def make_batch(arrival, *events):
        records = [
            {"idjam": key, "idalert": key, "speedkmh": 5.0, "timestamp": at(minute)}
            for key, minute in events
        ]
        return [
            message(kind, 10 * arrival + i, at(arrival), **row)
            for kind in KINDS
            for i, row in enumerate(records)
        ]

    for arrival, *events in [
        (0, ("a", 0), ("misdated", 500_000)),
        (5, ("a", 5)),
        (10, ("a", 10)),
        (60, ("b", 60)),
    ]:
        speeds_job = rig.run(SlidingSpeeds, make_batch(arrival, *events))
        cleared_job = rig.run(ClearedAlerts)
    assert collect_rows(speeds_job.read().groupBy().sum("sightings")) == [(3 * 5,)]
    assert collect_rows(
        cleared_job.read().select("idalert", "first_seen", "last_seen")
    ) == [("a", at(0), at(10))]


@pytest.mark.parametrize(
    ("name", "keeps_running"),
    [
        ("counts", True),
        ("sliding", True),
        ("closed", True),
        ("cleared", False),
        ("on_time", False),
        ("ingest", False),
    ],
)
def test_rate_limit_does_not_mark_unordered_backlog_as_late(
    spark, awkward_dir, tmp_path, name, keeps_running
):
    table = "captures" if name == "ingest" else "topic_messages"
    read_table(spark, awkward_dir, table).repartition(4).write.parquet(
        str(tmp_path / "log")
    )
    stream = (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "log"))
    )
    workspace = Workspace(
        spark, tmp_path / "job", timedelta(0) if keeps_running else None
    )
    topics = FileTopics(spark, tmp_path / "topics", PROVENANCE_SCHEMA)
    visit_counts_sql = f"SELECT visit_id, topic, messages AS count FROM ({collector.STREAM_FEED_INGEST_SQL})"
    make_job, sql = JOBS.get(
        name, (lambda ws, _: ContinuousIngest(ws, topics, final=True), visit_counts_sql)
    )
    job = make_job(workspace, awkward_dir)
    with workspace.running():
        job.start(stream)
        if keeps_running:
            workspace.process_available()
            workspace.stop()
    result_df = (
        topics.read(*TOPICS).groupBy("visit_id", "topic").count()
        if name == "ingest"
        else job.read()
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def test_visit_is_published_once_on_close(spark, tmp_path):
    captures = AppendTable(spark, tmp_path / "captures", TABLE_SCHEMAS["captures"])
    topics = FileTopics(spark, tmp_path / "topics", PROVENANCE_SCHEMA)

    def run_ingest(*responses, final=False):
        rows = [
            (
                visit_id,
                "page",
                None,
                at(minute),
                seq,
                at(minute),
                "/api/georss",
                '{"jams":[{"id":1}]}',
            )
            for visit_id, minute, seq in responses
        ]
        captures.append(
            make_df(spark, TABLE_SCHEMAS["captures"], rows),
            f"batch-{captures.next_number()}",
        )
        ContinuousIngest(Workspace(spark, tmp_path / "job"), topics, final=final).run(
            captures.stream()
        )
        return sorted(
            collect_rows(topics.read(*TOPICS).select("visit_id", "response_seq"))
        )

    assert run_ingest((1, 0, 0)) == []
    assert run_ingest((1, 0, 2), (1, 0, 1), (2, 30, 0)) == [(1, 2)]
    assert run_ingest((1, 0, 2), (2, 30, 1), final=True) == [(1, 2), (2, 1)]
    assert run_ingest((2, 30, 1), (3, 29, 0), (4, 60, 0)) == [(1, 2), (2, 1), (3, 0)]
    assert run_ingest((5, 0, 0), final=True) == [(1, 2), (2, 1), (3, 0), (4, 0), (5, 0)]


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (collector.stream_feed_ingest, collector.STREAM_FEED_INGEST_SQL),
        (application.captures_to_stats, application.CAPTURES_TO_STATS_SQL),
    ],
    ids=["ingest", "whole chain"],
)
def test_rerun_ingests_each_visit_once_regardless_of_start_time(
    spark, awkward_dir, tmp_path, plan, sql
):
    captures = read_table(spark, awkward_dir, "captures")
    for batch_df in (
        captures.filter(
            (captures.visit_id % 2 == 0) & (captures.listen_start <= at(100))
        ),
        captures,
    ):
        batch_df.write.parquet(table_path(tmp_path, "captures"), mode="append")
        result_df = plan(spark, str(tmp_path), str(tmp_path / "job"))
    assert_matches_sql(result_df, sql, awkward_dir)


def test_consumer_group_logs_each_message_once_in_the_run_that_consumed_it(
    spark, awkward_dir
):
    log_df = live.topic_follow(spark, awkward_dir)
    assert_matches_sql(log_df.drop("value_text"), live.CONSUMING_RUNS_SQL, awkward_dir)
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    assert_same_rows(
        log_df.drop("run_no"),
        as_text(messages_df.filter(messages_df.topic.isin(*TOPICS))),
    )
