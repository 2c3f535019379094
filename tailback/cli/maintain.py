"""Maintenance commands: backfill, catch-up, republishing, indexing and compaction."""

from argparse import Namespace

from tailback.cli import options
from tailback.maintenance import archives
from tailback.maintenance.stores import open_statistics_table
from tailback.schemas import KINDS, TABLE_SCHEMAS, TOPICS
from tailback.sinks.tables import KeyedTable
from tailback.sources.tables import stream_parquet
from tailback.streaming.upkeep import Indexer


def register(commands: options.Commands) -> None:
    parser = commands.add(
        "backfill", backfill, options.archive_options, options.counting_options
    )
    parser.add_argument(
        "--workspace", required=True, help="the workspace of the stopped application"
    )
    options.add_elasticsearch_options(parser)

    parser = commands.add(
        "catch-up", catch_up, options.topics_options, options.output_options
    )
    parser.add_argument(
        "--archives",
        required=True,
        help="the folder in which this command keeps both archives",
    )
    parser.add_argument(
        "--start-from",
        metavar="DATA",
        help="on the first run, begin with a copy of these archives",
    )

    commands.add(
        "republish",
        republish,
        options.archive_options,
        options.topics_options,
        options.tag_option,
    )

    parser = commands.add("index", index, options.job_options, options.output_options)
    parser.add_argument(
        "--requests", required=True, help="Parquet file or folder of index requests"
    )
    options.add_elasticsearch_options(parser)

    parser = commands.add("compact", compact)
    parser.add_argument(
        "table", help="the folder of a keyed table that no job is writing to"
    )


def backfill(arguments: Namespace) -> None:
    """Recompute counts from the archives, including late rows, and overwrite the application's counts."""
    for bound in filter(None, (arguments.since, arguments.until)):
        if bound.timestamp() % arguments.window.total_seconds():
            arguments.error(
                f"{bound} lies inside a window, whose count would be replaced by a part of it"
            )
    index_store = options.open_elasticsearch(arguments)
    for kind in options.selected_kinds(arguments):
        table = open_statistics_table(
            options.session(), arguments.workspace, kind, by_day=True
        )
        archive_df = options.open_archive(arguments, kind)
        archives.backfill_statistics(
            table, archive_df, kind, arguments.slow_below, arguments.window, index_store
        )


def catch_up(arguments: Namespace) -> None:
    """Replay the topics into the archives, inserting only missing observations."""
    spark = options.session()
    tables = (
        archives.open_archive_table(
            spark, arguments.archives, kind, arguments.start_from
        )
        for kind in KINDS
    )
    options.write_or_show(
        archives.catch_up(*tables, options.open_topics(arguments).read(*TOPICS)),
        arguments,
    )


def republish(arguments: Namespace) -> None:
    """Republish archived observations to the topics."""
    jams_df, alerts_df = (options.open_archive(arguments, kind) for kind in KINDS)
    archives.republish(
        jams_df, alerts_df, options.open_topics(arguments), arguments.tag
    )


def index(arguments: Namespace) -> None:
    """Stream a directory of index requests, keeping the latest full document per index and id."""
    job = Indexer(
        options.open_workspace(arguments), options.open_elasticsearch(arguments)
    )
    options.run_job(
        job,
        stream_parquet(job.spark, arguments.requests, TABLE_SCHEMAS["index_requests"]),
    )
    options.write_or_show(job.read(), arguments)


def compact(arguments: Namespace) -> None:
    """Compact a keyed table's batches into one and print the obsolete directories."""
    table = KeyedTable.open(options.session(), arguments.table)
    if table is None:
        arguments.error(f"{arguments.table} is not a keyed table")
    table.compact()
    for folder in table.obsolete_folders():
        print(folder)
