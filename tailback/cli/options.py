"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tailback.defaults import COUNT_WINDOW, SLOW_THRESHOLD_KMH
from tailback.schemas import KINDS, TOPICS, RecordKind
from tailback.session import build_session
from tailback.sinks.external import Elasticsearch
from tailback.sources.tables import read_archive
from tailback.sources.topics import FileTopics, KafkaTopics, Topics
from tailback.streaming.monitoring import progress_logged
from tailback.streaming.workspace import Source, StreamingJob, Workspace

_KAFKA_SCHEME = "kafka://"


class Commands:
    """Subcommand registry for a parser. Each handler's docstring is used as its help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self,
        name: str,
        handler: Callable[[Namespace], None],
        *shared_options: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        parser = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(handler=handler, error=parser.error)
        for add_options in shared_options:
            add_options(parser)
        return parser


def session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def seconds(text: str) -> timedelta:
    duration = timedelta(seconds=float(text))
    if duration <= timedelta(0):
        raise ArgumentTypeError(f"expected a positive number of seconds, not {text}")
    return duration


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def add_key_value_option(parser: ArgumentParser, flag: str, description: str) -> None:
    """Add a repeatable KEY=VALUE option."""
    parser.add_argument(
        flag,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=description,
    )


def topics_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topics",
        required=True,
        help=f"a folder, or {_KAFKA_SCHEME}HOST:PORT[,HOST:PORT...]",
    )
    add_key_value_option(
        parser,
        "--topic-option",
        "for Spark's Kafka or file source, such as a rate limit",
    )


def open_topics(arguments: Namespace, starting_offsets: str = "earliest") -> Topics:
    address = arguments.topics
    options = dict(arguments.topic_option)
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(
            session(), address.removeprefix(_KAFKA_SCHEME), starting_offsets, options
        )
    return FileTopics(session(), address, options=options)


def add_elasticsearch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--elasticsearch", metavar="NODES", help="mirror the indices there"
    )
    add_key_value_option(
        parser, "--elasticsearch-option", "for the Elasticsearch connector"
    )


def open_elasticsearch(arguments: Namespace) -> Elasticsearch | None:
    nodes = arguments.elasticsearch
    return Elasticsearch(nodes, dict(arguments.elasticsearch_option)) if nodes else None


def tag_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tag",
        required=True,
        help="names this batch; a folder of topics takes each tag once",
    )


def job_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--workspace",
        required=True,
        help="folder for outputs and progress; reuse it to resume",
    )
    parser.add_argument(
        "--every",
        type=seconds,
        metavar="SECONDS",
        help="keep running; else stop when caught up",
    )


def open_workspace(arguments: Namespace) -> Workspace:
    return Workspace(session(), arguments.workspace, arguments.every)


def run_job(job: StreamingJob, source: Source) -> None:
    """Run a streaming job with progress logging."""
    with progress_logged(job.spark):
        job.run(source)


def counting_options(parser: ArgumentParser) -> None:
    parser.add_argument("--only", choices=TOPICS, help="leave the other topic out")
    parser.add_argument(
        "--slow-below",
        type=float,
        default=SLOW_THRESHOLD_KMH,
        metavar="KMH",
        help="default %(default)s",
    )
    parser.add_argument(
        "--window",
        type=seconds,
        default=COUNT_WINDOW,
        metavar="SECONDS",
        help="default %(default)s",
    )


def selected_kinds(arguments: Namespace) -> list[RecordKind]:
    return [kind for kind in KINDS if arguments.only in (None, kind.topic)]


def archive_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of tables, or the application's workspace"
    )
    parser.add_argument(
        "--since",
        type=instant,
        metavar="TIME",
        help="only observations from this time on",
    )
    parser.add_argument(
        "--until",
        type=instant,
        metavar="TIME",
        help="only observations before this time",
    )


def open_archive(arguments: Namespace, kind: RecordKind) -> DataFrame:
    return read_archive(
        session(), arguments.data, kind, arguments.since, arguments.until
    )


def output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it a preview is printed",
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "json", "csv"],
        default="parquet",
        help="of the output",
    )


def write_or_show(df: DataFrame, arguments: Namespace) -> None:
    """Write the full result to ``--output`` if set; otherwise print its first rows."""
    if arguments.output:
        csv_options = (
            {"header": True, "escape": '"'} if arguments.format == "csv" else {}
        )
        df.write.save(arguments.output, arguments.format, **csv_options)
    else:
        df.show(truncate=80)
