"""Replay a recorded message log through a job in micro-batches grouped by original arrival time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tailback.filesystem import Location
from tailback.functions.times import period_index
from tailback.schemas import MESSAGE_SCHEMA
from tailback.session import new_scratch_path
from tailback.streaming.workspace import StreamingJob


def filter_by_arrival_time(
    messages: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Return messages with an arrival time in ``[since, until)``. A bound of None is ignored."""
    if since:
        messages = messages.filter(messages.arrived_at >= since)
    return messages.filter(messages.arrived_at < until) if until else messages


def replay_in_micro_batches(
    job: StreamingJob, messages: DataFrame, period: timedelta
) -> None:
    """Run a job with one micro-batch per ``period`` of ``arrived_at``, oldest first, then stop it.

    The log is partitioned in a single parallel pass, and each micro-batch may span multiple files.
    """
    if job.workspace.interval is None:
        raise ValueError(
            "The job's workspace needs an interval, so that it keeps running between deliveries."
        )
    scratch_dir = Location(job.spark, new_scratch_path(job.spark, "deliveries"))
    staging = scratch_dir / "waiting"
    source = scratch_dir / "inbox"
    messages.withColumn("period", period_index("arrived_at", period)).write.partitionBy(
        "period"
    ).parquet(staging.uri)
    source.make_folder()
    try:
        job.start(
            job.spark.readStream.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(source.uri)
        )
        for partition in sorted(staging.partitions("period"), key=int):
            (staging / f"period={partition}").move_to(source / partition)
            job.workspace.process_available()
    finally:
        job.workspace.stop()
