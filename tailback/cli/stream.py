"""Commands that consume the topics."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from tailback.cli import options
from tailback.defaults import ALLOWED_LATENESS
from tailback.maintenance.stores import open_observation_table
from tailback.messages import as_text
from tailback.schemas import ALERTS, JAMS, KINDS, TOPICS, RecordKind
from tailback.sinks.external import (
    Cassandra,
    create_keyspace_statement,
    create_table_statement,
)
from tailback.sources.tables import read_archive
from tailback.sources.topics import FileTopics, Topics
from tailback.streaming.application import (
    JobSettings,
    TableUpsertJob,
    TrafficApplication,
)
from tailback.streaming.filters import Deduplicator, NewAlertDetector, SlowdownDetector
from tailback.streaming.on_time import OnTimeCounts
from tailback.streaming.revising import (
    AccidentMatches,
    JamStateChanges,
    StreetStatus,
    StreetEpisodes,
)
from tailback.streaming.upkeep import ConsumerGroup, Quarantine
from tailback.streaming.windows import (
    ClearedAlerts,
    ClosedWindows,
    RunningAreaCounts,
    SlidingSpeeds,
)
from tailback.streaming.workspace import Source, StreamingJob, Workspace

LIVE_JOBS: dict[str, Callable[[Workspace, Namespace], StreamingJob]] = {
    "accident-matches": lambda workspace, args: AccidentMatches(workspace),
    "alert-counts": lambda workspace, args: RunningAreaCounts(
        workspace, ALERTS, lateness=args.lateness
    ),
    "cleared-alerts": lambda workspace, args: ClearedAlerts(workspace, args.lateness),
    "closed-windows": lambda workspace, args: ClosedWindows(
        workspace, lateness=args.lateness
    ),
    "dedup": lambda workspace, args: Deduplicator(workspace),
    "episodes": lambda workspace, args: StreetEpisodes(workspace),
    "jam-counts": lambda workspace, args: RunningAreaCounts(
        workspace, JAMS, lateness=args.lateness
    ),
    "latest-alerts": lambda workspace, args: _latest_table_feed(workspace, ALERTS),
    "latest-jams": lambda workspace, args: _latest_table_feed(workspace, JAMS),
    "new-alerts": lambda workspace, args: NewAlertDetector(
        workspace, _read_history(args, ALERTS).select("idalert").distinct()
    ),
    "on-time-counts": lambda workspace, args: OnTimeCounts(
        workspace, lateness=args.lateness
    ),
    "quarantine": lambda workspace, args: Quarantine(workspace),
    "sliding-speeds": lambda workspace, args: SlidingSpeeds(
        workspace, lateness=args.lateness
    ),
    "slower-than-usual": lambda workspace, args: SlowdownDetector(
        workspace, _read_history(args, JAMS)
    ),
    "state-changes": lambda workspace, args: JamStateChanges(workspace),
    "street-board": lambda workspace, args: StreetStatus(workspace),
}


def register(commands: options.Commands) -> None:
    consumer_options = (
        options.topics_options,
        options.job_options,
        _add_consumer_options,
    )
    parser = commands.add(
        "stream",
        stream,
        *consumer_options,
        options.counting_options,
        _add_table_options,
    )
    options.add_elasticsearch_options(parser)
    parser.add_argument(
        "--cassandra", metavar="HOST", help="mirror the keyed tables there"
    )
    options.add_key_value_option(
        parser, "--cassandra-option", "for the Cassandra connector"
    )

    parser = commands.add("watch", watch, *consumer_options, options.output_options)
    parser.add_argument(
        "job", choices=LIVE_JOBS, metavar="JOB", help="one of %(choices)s"
    )
    parser.add_argument(
        "--data",
        help="folder of tables or workspace, for jobs that compare with the archives",
    )

    commands.add("replay", replay, options.topics_options, options.output_options)

    parser = commands.add(
        "follow",
        follow,
        options.topics_options,
        options.job_options,
        options.output_options,
    )
    parser.add_argument(
        "--group",
        default="default",
        help="the consumer group, which has its own log and progress",
    )

    parser = commands.add("cql", cql, _add_table_options)
    parser.add_argument(
        "--replicas", type=int, default=1, help="the keyspace's replication factor"
    )


def stream(arguments: Namespace) -> None:
    """Stream the topics into raw indices, keyed tables and windowed counts."""
    host = arguments.cassandra
    settings = JobSettings(
        slow_below_kmh=arguments.slow_below,
        window=arguments.window,
        lateness=arguments.lateness,
        random_ids=arguments.random_ids,
        index_store=options.open_elasticsearch(arguments),
        table_store=(
            Cassandra(host, arguments.keyspace, dict(arguments.cassandra_option))
            if host
            else None
        ),
    )
    application = TrafficApplication(
        options.open_workspace(arguments), settings, options.selected_kinds(arguments)
    )
    _consume(
        application,
        arguments,
        lambda topics: {topic: topics.stream(topic) for topic in application.jobs},
    )


def watch(arguments: Namespace) -> None:
    """Run a streaming analysis on the topics and output its result once it has caught up."""
    job = LIVE_JOBS[arguments.job](options.open_workspace(arguments), arguments)
    _consume(job, arguments, lambda topics: topics.stream(*TOPICS))
    options.write_or_show(job.read(), arguments)


def replay(arguments: Namespace) -> None:
    """Read both topics from the beginning as text."""
    options.write_or_show(
        as_text(options.open_topics(arguments).read(*TOPICS)), arguments
    )


def follow(arguments: Namespace) -> None:
    """Log both topics as text, resuming from the consumer group's checkpoint. Use --every to keep running."""
    group = ConsumerGroup(options.open_workspace(arguments), arguments.group)
    options.run_job(group, options.open_topics(arguments).stream(*TOPICS))
    options.write_or_show(group.read(), arguments)


def cql(arguments: Namespace) -> None:
    """Print the statements that create the Cassandra keyspace and tables."""
    print(create_keyspace_statement(arguments.keyspace, arguments.replicas))
    for kind in KINDS:
        keys = kind.table_keys(history=not arguments.random_ids)
        print(create_table_statement(arguments.keyspace, kind.topic, kind.schema, keys))


def _consume(
    job: StreamingJob, arguments: Namespace, subscribe: Callable[[Topics], Source]
) -> None:
    topics = options.open_topics(
        arguments, "latest" if arguments.from_latest else "earliest"
    )
    source = subscribe(topics)
    if arguments.from_latest and isinstance(topics, FileTopics):
        job.skip_backlog(source)
    options.run_job(job, source)


def _add_consumer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from-latest",
        action="store_true",
        help="on the first start, skip what the topics hold",
    )
    parser.add_argument(
        "--lateness",
        type=options.seconds,
        default=ALLOWED_LATENESS,
        metavar="SECONDS",
        help="default %(default)s",
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--keyspace", default="traffic", help="the Cassandra keyspace")
    parser.add_argument(
        "--random-ids",
        action="store_true",
        help="give each message a new id instead of the feed's",
    )


def _latest_table_feed(workspace: Workspace, kind: RecordKind) -> TableUpsertJob:
    return TableUpsertJob(
        workspace,
        kind,
        open_observation_table(
            workspace.spark, workspace.path("latest"), kind, history=False
        ),
    )


def _read_history(arguments: Namespace, kind: RecordKind) -> DataFrame:
    if not arguments.data:
        arguments.error(
            f"{arguments.job} compares with the archives, so it needs --data"
        )
    return read_archive(options.session(), arguments.data, kind)
