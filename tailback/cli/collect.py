"""Commands that publish captured visits as messages."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from tailback.cli import options
from tailback.defaults import FEED_URL_MARKER, ALLOWED_LATENESS, LISTEN_TIME
from tailback.ingest.collector import publish_captures, publish_listed_views
from tailback.ingest.responses import ResponseFilter
from tailback.schemas import TABLE_SCHEMAS
from tailback.sources.tables import read_view_files, stream_parquet
from tailback.streaming.feed import ContinuousIngest


def register(commands: options.Commands) -> None:
    parser = commands.add(
        "collect",
        collect,
        _add_capture_options,
        options.topics_options,
        options.tag_option,
        options.output_options,
    )
    parser.add_argument(
        "--views",
        help="CSV file or folder of map views; only their visits are published",
    )

    parser = commands.add(
        "ingest",
        ingest,
        _add_capture_options,
        options.topics_options,
        options.job_options,
    )
    parser.add_argument(
        "--grace",
        type=options.seconds,
        default=ALLOWED_LATENESS,
        metavar="SECONDS",
        help="wait so long for a visit's rows",
    )
    parser.add_argument(
        "--final",
        action="store_true",
        help="the captures are complete: close every open visit",
    )


def collect(arguments: Namespace) -> None:
    """Publish the jams and alerts from captured visits in a single batch."""
    topics = options.open_topics(arguments)
    captures = _read_captures(arguments)
    response_filter = _build_response_filter(arguments)
    if arguments.views:
        views = read_view_files(options.session(), arguments.views)
        options.write_or_show(
            publish_listed_views(
                views, captures, topics, arguments.tag, response_filter
            ),
            arguments,
        )
    else:
        publish_captures(captures, topics, arguments.tag, response_filter)


def ingest(arguments: Namespace) -> None:
    """Stream captures from a directory and publish each visit once it has closed."""
    workspace = options.open_workspace(arguments)
    topics = options.open_topics(arguments)
    job = ContinuousIngest(
        workspace,
        topics,
        _build_response_filter(arguments),
        arguments.grace,
        arguments.final,
    )
    options.run_job(
        job, stream_parquet(job.spark, arguments.captures, TABLE_SCHEMAS["captures"])
    )


def _add_capture_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--captures", required=True, help="Parquet file or folder of captured responses"
    )
    parser.add_argument(
        "--feed-url",
        default=FEED_URL_MARKER,
        metavar="TEXT",
        help="what a feed url contains",
    )
    parser.add_argument(
        "--listen",
        type=options.seconds,
        default=LISTEN_TIME,
        metavar="SECONDS",
        help="how long a visit listens",
    )


def _read_captures(arguments: Namespace) -> DataFrame:
    return (
        options.session()
        .read.schema(TABLE_SCHEMAS["captures"])
        .parquet(arguments.captures)
    )


def _build_response_filter(arguments: Namespace) -> ResponseFilter:
    return ResponseFilter(arguments.feed_url, arguments.listen)
