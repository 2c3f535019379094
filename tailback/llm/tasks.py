"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tailback.functions.columns import ColumnOrName, total
from tailback.llm.arrays import ArrowColumn, runs
from tailback.session import new_scratch_path, session_settings

# Bytes of text a task holds at once. Memory use is about 30 times this; larger blocks reduce shuffle volume.
BLOCK_BYTES_SETTING = "spark.tailback.llm.blockBytes"
_BLOCK_BYTES = 4 << 20
# When texts are processed independently, chunks that fit in the CPU cache are fastest.
_CHUNK_BYTES = 512 << 10
_ROW_BYTES = 16
_MIN_BYTES_PER_TASK = 256 << 10
# Keep Arrow batches small: the JVM and Python hold several copies of each, and they are processed in chunks anyway.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}
# Some tables have megabyte-sized rows, and by default Parquet checks the page size only after 100 rows.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so the result survives executor loss."""
    path = new_scratch_path(rows.sparkSession, label)
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> None:
    """Write a new Parquet table and let Spark clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, _STAGE_SETTINGS):
        rows.write.options(**_STAGE_OPTIONS).parquet(path)


def block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(_BLOCK_BYTES)))


def count_blocks(rows: DataFrame) -> int:
    """Return the number of blocks to split the ``text`` column into. Triggers a Spark job."""
    spark = rows.sparkSession
    total_bytes = rows.agg(
        total(octet_length("text")) + count("*") * _ROW_BYTES
    ).first()[0]
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    return max(math.ceil(total_bytes / block_bytes(spark)), parallelism, 1)


def lot(n_buckets: int | Column, *columns: ColumnOrName) -> Column:
    """Hash the columns into one of ``n_buckets`` buckets. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def chunk_slices(texts: ArrowColumn, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_ROW_BYTES)
    )
    return [
        slice(start, start + length)
        for start, length in zip(*runs(ends // chunk_bytes))
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``chunk_bytes`` bytes of ``text`` each, regardless of input batch size."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        *full_chunks, remainder = chunk_slices(table["text"], chunk_bytes) or [
            slice(0, 0)
        ]
        yield from (table[chunk] for chunk in full_chunks)
        buffered = table[remainder].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def map_text_column(
    function: Callable[..., pa.Array],
    result_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName
) -> Column:
    """Apply ``function`` as an Arrow UDF to a text column and any extra columns, one chunk at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0])
        return pa.concat_arrays(
            [function(*(column[chunk] for column in columns)) for chunk in slices]
        )

    _prepare_workers(SparkSession.active())
    return arrow_udf(apply_in_chunks, result_type)(make_valid_utf8(text), *extra_cols)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's record batches, producing Arrow tables."""
    _prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (
            batch for table in function(batches) for batch in table.to_batches()
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    _prepare_workers(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: function(group), schema)


def map_blocks(
    rows: DataFrame,
    other: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``function`` to each pair of Arrow tables."""
    _prepare_workers(rows.sparkSession)
    return (
        rows.groupBy("block")
        .cogroup(other.groupBy("block"))
        .applyInArrow(lambda a, b: function(a, b), schema)
    )


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add this library to the workers' ``PYTHONPATH``.

    Nodes that do not have the library at the same path need ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).parents[2])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])
