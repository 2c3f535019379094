"""Operators that handle data skew by processing hot keys separately from regular keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tailback.functions.columns import total
from tailback.operators.groups import lookup_join
from tailback.session import spill_to_table

Transform = Callable[[DataFrame], DataFrame]

# Keys are counted in this many hash buckets, which bounds the number of counts collected to the driver.
_BUCKETS = 1 << 12
# Keys with at most this many rows are never treated as hot, since a separate plan would not be worth the cost.
MIN_HOT_ROWS_SETTING = "spark.tailback.minHotKeyRows"
_MIN_HOT_ROWS = 25_000
# Each chained operator buffers its task's rows in memory, using up to 1 KB per row in total.
ROWS_PER_TASK_SETTING = "spark.tailback.rowsPerTask"
_ROWS_PER_TASK = 400_000
# Lookup table bytes per task, and the estimated size of a row excluding its keys.
_LOOKUP_BYTES = 32 << 20
_LOOKUP_ROW_BYTES = 64


def transform_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    if_hot: Transform | None = None,
) -> DataFrame:
    """Run a chain of aggregations and windows, all grouped by at least ``keys``, with a single shuffle.

    Once rows are partitioned by the keys, Spark needs no further shuffle for any step whose grouping
    includes them. A hot key would overload one task, though, so its rows are not repartitioned and
    each step partially aggregates and shuffles them on its own finer-grained key. Pass ``if_hot`` as
    an alternative for those rows if ``transform`` has a step that needs a whole group in one task.

    The partition count scales with the row count, so a larger table gets more tasks, not larger ones.
    Counting rows and detecting hot keys costs a scan of the key columns, so ``df`` should be cheap to read.
    """
    counts = dict(df.groupBy(_bucket(keys)).count().collect())
    n_rows = sum(counts.values())
    is_hot = _hot_keys(_find_hot_buckets(df.sparkSession, counts), keys)
    if is_hot is None:
        return transform(_repartition_by_keys(df, keys, n_rows))
    regular_df = transform(_repartition_by_keys(df.filter(~is_hot), keys, n_rows))
    return regular_df.unionByName((if_hot or transform)(df.filter(is_hot)))


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], preaggregate: Transform
) -> DataFrame:
    """Apply ``preaggregate`` to the rows of hot keys ahead of windows over ``keys``, leaving other rows unchanged.

    Only hot keys incur an extra shuffle before the window shuffle. As with ``transform_per_group``, a larger
    table gets more tasks, and ``df`` should be cheap to read. List the cheapest key first: each subsequent key
    is computed only for rows that are hot on the preceding keys.
    """
    spark = df.sparkSession
    n_rows = 0
    is_hot = lit(True)
    for depth in range(1, len(keys) + 1):
        counts = dict(
            df.filter(is_hot).groupBy(_bucket(keys[:depth])).count().collect()
        )
        n_rows = max(n_rows, sum(counts.values()))
        is_hot_prefix = _hot_keys(_find_hot_buckets(spark, counts), keys[:depth])
        if is_hot_prefix is None:
            break
        is_hot &= is_hot_prefix
    else:
        df = df.filter(~is_hot).unionByName(
            preaggregate(df.filter(is_hot)), allowMissingColumns=True
        )
    n_tasks = count_tasks(spark, n_rows)
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else df
    )


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows in fixed-size tasks. The partition ``keys`` should be cheap to read and well distributed."""
    return transform_per_group(df, keys, lambda subset_df: subset_df.distinct())


def hash_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join a batch or streaming DataFrame to a static ``table`` on string ``keys``. Null keys never match.

    ``df`` is never sorted or buffered, so neither a large backlog nor a hot key increases memory use. Each task
    holds only a fixed-size partition of ``table``, which is scanned once to estimate its size and broadcast if small.
    """
    table_bytes = table.agg(
        total(octet_length(concat_ws("", *keys)) + _LOOKUP_ROW_BYTES)
    ).first()[0]
    if table_bytes <= _LOOKUP_BYTES:
        return df.join(broadcast(table), list(keys))
    n_tasks = max(
        math.ceil(table_bytes / _LOOKUP_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(n_tasks, *keys).join(
        table.repartition(n_tasks, *keys).hint("shuffle_hash"), list(keys)
    )


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    small: Transform,
    large: Transform,
) -> DataFrame:
    """Apply ``small`` to groups of up to ``max_rows``, which it may collect into arrays, and ``large`` to the rest."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    oversized_keys = spill_to_table(
        group_sizes.filter(col("_size") > max_rows).drop("_size"), "large-groups"
    )
    if oversized_keys.isEmpty():
        return small(df)
    small_groups, large_groups = (
        lookup_join(df, oversized_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return small(small_groups).unionByName(large(large_groups))


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores by high-cardinality ``columns``, ahead of a step with a high cost per row.

    Spark sizes tasks by input bytes, so it would otherwise give such a step too little parallelism.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def count_tasks(spark: SparkSession, size: int) -> int:
    """Return the number of tasks needed to hold ``size`` rows."""
    return math.ceil(size / _rows_per_task(spark))


def _repartition_by_keys(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition at most ``size`` rows by ``keys``. If they fit in one task, let AQE choose the partition count."""
    n_tasks = count_tasks(df.sparkSession, size)
    if n_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_BUCKETS))


def _find_hot_buckets(spark: SparkSession, counts: Mapping[int, int]) -> list[int]:
    """Return the buckets where a key may exceed half of a task's row limit or of an average shuffle partition."""
    n_rows = sum(counts.values())
    partition_rows = min(
        n_rows / int(spark.conf.get("spark.sql.shuffle.partitions")),
        _rows_per_task(spark),
    )
    threshold = max(
        n_rows / _BUCKETS + partition_rows / 2,
        int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
    )
    return [bucket_id for bucket_id, count in counts.items() if count > threshold]


def _hot_keys(hot_buckets: list[int], keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys in ``hot_buckets``, or None if there are no hot buckets."""
    return _bucket(keys).isin(hot_buckets) if hot_buckets else None
