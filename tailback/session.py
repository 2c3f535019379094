"""Spark session setup, checkpointing and scratch space on the cluster's shared storage."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tailback.filesystem import Location

# Spark's default Parquet timestamp type, INT96, has no statistics, which prevents data skipping on time filters.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
SESSION_DEFAULTS = {
    **PARQUET_TIMESTAMP_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Several streaming queries in one session would otherwise evict each other's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Some streaming jobs checkpoint a DataFrame in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SESSION_CONF_LOCK = threading.RLock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("tailback").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode (a single process)."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(
                f"{Location(spark, configured_dir).qualified()}/"
            )
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tailback-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, float]:
    """Checkpoint ``rows`` and also return the aggregate ``measure``, without running a second job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, measure.alias("measure"))),
        observation.get["measure"],
    )


def materialize_partitioned(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Checkpoint ``rows`` partitioned and sorted by ``keys``, so later joins on them do not shuffle this side."""
    # Disable AQE: an adaptive plan does not expose its output partitioning to the checkpoint.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(
            rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        )


def spill_to_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, enabling column pruning and accurate size statistics for join planning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. A lock prevents threads from restoring each other's values."""
    with _SESSION_CONF_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
