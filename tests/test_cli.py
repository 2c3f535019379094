"""End-to-end tests for the CLI."""

import json
import logging
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tailback.cli import main
from tailback.cli.stream import LIVE_JOBS
from tailback.plans import application, catalog, collector, congestion, stores
from tailback.schemas import JAMS, MESSAGE_SCHEMA, TOPICS
from tailback.sources.tables import read_archive, read_table, table_path
from tailback.sources.topics import FileTopics
from tests.awkward_data import at, make_df, message
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def command(spark, tmp_path_factory):
    """Run a CLI command with keyword arguments as options. With ``output=True``, return its output as a DataFrame."""

    def run(*args, output=False, **options):
        output_path = tmp_path_factory.mktemp("command") / "output"
        argv = [*map(str, args), *(["--output", str(output_path)] if output else [])]
        for name, value in options.items():
            argv += [
                f"--{name.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        main(argv)
        return spark.read.parquet(str(output_path)) if output else None

    return run


@pytest.fixture(scope="module")
def recorded_topics(spark, awkward_dir, tmp_path_factory):
    topics_dir = tmp_path_factory.mktemp("topics")
    FileTopics(spark, topics_dir).restore(
        read_table(spark, awkward_dir, "topic_messages"), "recorded"
    )
    return topics_dir


def test_end_to_end_from_captures_to_report(spark, command, awkward_dir, tmp_path):
    topics_dir = tmp_path / "topics"
    workspace = tmp_path / "app"
    for _ in range(2):
        command(
            "collect",
            captures=table_path(awkward_dir, "captures"),
            topics=topics_dir,
            tag="monday",
        )
        command("stream", topics=topics_dir, workspace=workspace)
    assert_matches_sql(
        read_archive(spark, workspace, JAMS), collector.JAMS_PROJECT_SQL, awkward_dir
    )
    expected_sql = f"WITH jam_archive AS ({collector.JAMS_PROJECT_SQL}) {congestion.JAMS_AREA_COUNTS_SQL}"
    assert_matches_sql(
        command("run", "jams_area_counts", data=workspace, output=True),
        expected_sql,
        awkward_dir,
    )


def test_streaming_ingest_matches_batch_collector(command, awkward_dir, tmp_path):
    captures_path = table_path(awkward_dir, "captures")
    command("collect", captures=captures_path, topics=tmp_path / "batch", tag="all")
    command(
        "ingest",
        captures=captures_path,
        topics=tmp_path / "stream",
        workspace=tmp_path / "job",
        final=True,
    )
    batch_df, stream_df = (
        command("replay", topics=tmp_path / name, output=True)
        for name in ("batch", "stream")
    )
    assert not batch_df.isEmpty()
    assert_same_rows(
        stream_df.select("topic", "value_text"), batch_df.select("topic", "value_text")
    )


def test_only_listed_views_are_collected(command, awkward_dir, tmp_path):
    views_csv = tmp_path / "views.csv"
    views_csv.write_text(
        "url,city\nhttps://map.example/1,Norte\nhttps://map.example/unvisited,Norte\n"
    )
    captures_path = table_path(awkward_dir, "captures")
    topics_dir = tmp_path / "topics"
    report = command(
        "collect",
        captures=captures_path,
        views=views_csv,
        topics=topics_dir,
        tag="listed",
        output=True,
    )
    visited, unvisited = sorted(collect_rows(report))
    assert unvisited[1:] == (0, 0, 0, 0)
    assert (
        command("replay", topics=topics_dir, output=True).count()
        == sum(visited[-2:])
        > 0
    )


def test_backfill_restores_counts_logged_as_dropped_late(
    spark, command, tmp_path, caplog, capsys
):
    topics = FileTopics(spark, tmp_path / "topics")
    workspace = tmp_path / "app"
    for offset, minute in enumerate([60, 61, 0]):
        jam_message = message(
            JAMS, offset, at(60), idjam="a", speedkmh=5.0, timestamp=at(minute)
        )
        topics.restore(
            make_df(spark, MESSAGE_SCHEMA, [jam_message]), f"message-{offset}"
        )
        command("stream", topics=tmp_path / "topics", workspace=workspace, only="jams")
    warnings = [
        json.loads(record.message)
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    assert [warning["dropped_as_late"] for warning in warnings] == [1]

    stats_path = workspace / JAMS.statistics_name
    assert_same_rows(
        command("show", stats_path, output=True).select("window_start", "count"),
        [(at(60), 2)],
    )
    command(
        "backfill",
        data=workspace,
        workspace=workspace,
        only="jams",
        until=at(30).isoformat(),
    )
    command("compact", stats_path)
    assert capsys.readouterr().out.startswith(f"{stats_path}/commit=")
    counts = command("show", stats_path, where="idjam = 'a'", output=True)
    assert_same_rows(counts.select("window_start", "count"), [(at(0), 1), (at(60), 2)])


def test_stream_applies_speed_threshold_and_rate_limit(
    command, recorded_topics, awkward_dir, tmp_path
):
    options = {"only": "jams", "slow_below": 5, "topic_option": "maxFilesPerTrigger=1"}
    command("stream", topics=recorded_topics, workspace=tmp_path, **options)
    assert (tmp_path / JAMS.raw_name / "_spark_metadata" / "1").exists()
    counts = command("show", tmp_path / JAMS.statistics_name, output=True)
    assert_matches_sql(
        counts,
        application.JAMS_JOB_SQL.replace("speedkmh < 20", "speedkmh < 5"),
        awkward_dir,
    )
    with pytest.raises(ValueError, match="use a new workspace"):
        command(
            "stream", topics=recorded_topics, workspace=tmp_path, window=60, **options
        )


def test_starting_from_latest_offsets_skips_backlog(
    spark, command, recorded_topics, tmp_path
):
    command(
        "stream",
        topics=recorded_topics,
        workspace=tmp_path,
        only="jams",
        from_latest=True,
    )
    assert read_archive(spark, tmp_path, JAMS).isEmpty()


def test_watch_from_latest_and_follow_from_earliest_resume_on_restart(
    spark, command, tmp_path
):
    paths = {"topics": tmp_path / "topics", "workspace": tmp_path / "job"}
    topics = FileTopics(spark, paths["topics"])
    for offset, commune in enumerate(["before the start", "during the stop"]):
        jam_message = message(
            JAMS, offset, at(0), commune=commune, speedkmh=5.0, timestamp=at(0)
        )
        topics.restore(
            make_df(spark, MESSAGE_SCHEMA, [jam_message]), f"message-{offset}"
        )
        counts = command("watch", "jam-counts", from_latest=True, output=True, **paths)
        consumer_log = command("follow", output=True, **paths)
    assert collect_rows(counts.select("commune")) == [("during the stop",)]
    assert_same_rows(consumer_log.select("offset_no", "run_no"), [(0, 1), (1, 2)])
    assert_same_rows(
        command("follow", group="new", output=True, **paths).select("run_no"),
        [(1,), (1,)],
    )


def test_backfill_and_index_write_to_elasticsearch(
    command, awkward_dir, tmp_path, monkeypatch
):
    writes = {}
    with monkeypatch.context() as patch:
        # Stub the connector, which requires a running server.
        patch.setattr(
            DataFrameWriter,
            "save",
            lambda writer, **opts: writes.update({opts["es.resource"]: writer._df}),
        )
        sink_options = {"workspace": tmp_path, "elasticsearch": "search.example"}
        command("backfill", data=awkward_dir, only="jams", **sink_options)
        command(
            "index", requests=table_path(awkward_dir, "index_requests"), **sink_options
        )
    counts = command("show", tmp_path / JAMS.statistics_name, output=True)
    assert_same_rows(writes[JAMS.statistics_name].drop("document_key"), counts)
    assert {"a", "b"} < {
        json.loads(text)["document_key"]
        for (text,) in collect_rows(writes["{index_name}"])
    }


@pytest.mark.parametrize("job", LIVE_JOBS)
def test_watch_supports_every_live_job(
    command, recorded_topics, awkward_dir, empty_dir, tmp_path, job
):
    history = empty_dir if job == "new-alerts" else awkward_dir
    assert not command(
        "watch",
        job,
        topics=recorded_topics,
        workspace=tmp_path,
        data=history,
        output=True,
    ).isEmpty()


def test_plan_resumes_from_work_dir(command, awkward_dir, tmp_path):
    messages_dir = Path(table_path(tmp_path, "topic_messages"))
    messages_dir.mkdir()
    for part_file in Path(table_path(awkward_dir, "topic_messages")).iterdir():
        shutil.copy(part_file, messages_dir)
        index = command(
            "run",
            "jams_raw_index",
            data=tmp_path,
            work_dir=tmp_path / "job",
            output=True,
        )
    assert (tmp_path / "job" / JAMS.raw_name / "_spark_metadata" / "1").exists()
    assert_matches_sql(index, application.JAMS_RAW_INDEX_SQL, awkward_dir)


def test_streams_from_kafka_to_cassandra_and_elasticsearch(
    spark, command, recorded_topics, tmp_path, monkeypatch
):
    subscriptions, writes = [], {}

    # Stub the source and sink connectors, which require running servers.
    def fake_load(reader, **options):
        subscriptions.append(
            (
                options["subscribe"],
                options["startingOffsets"],
                options["maxOffsetsPerTrigger"],
            )
        )
        column_mapping = {
            "arrived_at": "timestamp",
            "partition_no": "partition",
            "offset_no": "offset",
        }
        return (
            FileTopics(spark, recorded_topics)
            .stream(options["subscribe"])
            .withColumnsRenamed(column_mapping)
        )

    def fake_save(writer, **options):
        writes[options.get("es.resource") or options["table"]] = (
            options["format"],
            len(collect_rows(writer._df)),
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    servers = {
        "topics": "kafka://broker.example:9092",
        "cassandra": "db.example",
        "elasticsearch": "search.example",
    }
    command(
        "stream",
        workspace=tmp_path,
        from_latest=True,
        topic_option="maxOffsetsPerTrigger=9",
        **servers,
    )
    monkeypatch.undo()

    assert subscriptions == [(topic, "latest", "9") for topic in TOPICS]
    assert len(writes) == 6
    for name, (connector, row_count) in writes.items():
        assert ("cassandra" if name in TOPICS else "elasticsearch") in connector
        assert row_count == command("show", tmp_path / name, output=True).count() > 0


def test_catch_up_output_is_usable_as_data_dir(
    spark, command, recorded_topics, awkward_dir, tmp_path
):
    report = command(
        "catch-up",
        topics=recorded_topics,
        archives=tmp_path,
        start_from=awkward_dir,
        output=True,
    )
    assert_matches_sql(report, stores.ARCHIVE_CATCH_UP_SQL, awkward_dir)
    command(
        "republish",
        data=tmp_path,
        topics=tmp_path / "topics",
        tag="again",
        since="2025-03-20",
    )
    [(recent_count,)] = collect_rows(
        report.filter("utc_day >= '2025-03-20'").agg({"rows_after": "sum"})
    )
    assert FileTopics(spark, tmp_path / "topics").read(*TOPICS).count() == recent_count


def test_index_command_is_idempotent(command, awkward_dir, tmp_path):
    requests_path = table_path(awkward_dir, "index_requests")
    for _ in range(2):
        documents = command(
            "index", requests=requests_path, workspace=tmp_path, output=True
        )
        assert_matches_sql(
            documents.drop("from_store"), stores.DOCUMENTS_UPSERT_SQL, awkward_dir
        )


def test_plan_docs_are_up_to_date(command, capsys):
    command("list", markdown=True)
    assert (
        capsys.readouterr().out
        == (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    )


def test_prints_plans_and_cql_statements(command, capsys):
    command("list")
    assert set(catalog()) <= set(capsys.readouterr().out.split())
    command("cql", keyspace="roads", replicas=3, random_ids=True)
    keyspace_ddl, jams_ddl, alerts_ddl = capsys.readouterr().out.splitlines()
    assert "'replication_factor': 3" in keyspace_ddl
    assert "roads.jams" in jams_ddl and alerts_ddl.endswith("PRIMARY KEY (idalert));")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "backfill --data {0} --workspace {0} --since 2025-03-10T12:01",
            "inside a window",
        ),
        ("watch new-alerts --topics {0} --workspace {0}", "needs --data"),
        ("stream --topics {0} --workspace {0} --window 0", "positive number"),
        ("replay --topics {0} --topic-option fast", "KEY=VALUE, not fast"),
        ("run jam_causes --data {0} --work-dir {0}", "takes no --work-dir"),
        ("compact {0}", "not a keyed table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    command, tmp_path, capsys, line, complaint
):
    with pytest.raises(SystemExit):
        command(*line.format(tmp_path).split())
    assert complaint in capsys.readouterr().err
