"""Per-group ranking, aggregation and lookups that never load a whole group into one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)

from tailback.functions.columns import ColumnOrName, all_of, fingerprint, total

# About 10 MB at roughly 50 bytes per row.
_MAX_BROADCAST_ROWS = 200_000


def select_with_fingerprint(df: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns and a fingerprint of the rest, so that ``distinct`` shuffles less data."""
    return df.select(
        *keep,
        fingerprint(*(name for name in df.columns if name not in keep)).alias("_rest"),
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit in
    every task before the shuffle, so only the candidate rows of a hot key are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*_reverse_keys(keys)).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(df, keys, order, 1).drop("rank_no")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup_df``, which has one or a few rows per key. Null keys match each other.

    A null-safe join shuffles each side separately, even when ``lookup_df`` was just aggregated on
    the join keys. That plan lets adaptive query execution (AQE) split a hot key across many tasks,
    or broadcast ``lookup_df`` once its size is known.
    """
    aliases = {key: f"_other_{key}" for key in _reverse_keys(keys)}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row ``count`` is within the limit. Assumes a few fixed-width columns."""
    return broadcast(df) if count <= _MAX_BROADCAST_ROWS else df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window but without forcing each group into one task."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_counts(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge count tables on ``keys``, filling missing counts with 0. Acts as a full outer join in one shuffle."""
    combined = union_by_name(*dfs)
    return combined.groupBy(*keys).agg(
        *(total(name).alias(name) for name in combined.columns if name not in keys)
    )


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Return the maximum of a timestamp column as a literal, or null if ``df`` is empty. Triggers a Spark job."""
    return timestamp_micros(
        lit(df.agg(F.max(unix_micros(column))).first()[0]).cast("long")
    )


def get_min_timestamp(df: DataFrame, column: str) -> Column:
    """Return the minimum of a timestamp column as a literal, or null if ``df`` is empty. Triggers a Spark job."""
    return timestamp_micros(
        lit(df.agg(F.min(unix_micros(column))).first()[0]).cast("long")
    )


def _reverse_keys(keys: Sequence[str]) -> Sequence[str]:
    # Keys are listed from coarse to fine, but a sort is fastest when its first column has high cardinality.
    return keys[::-1]
