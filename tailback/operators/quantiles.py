"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. Here
``rank_values`` ranks them in parallel, and the quantiles are ordinary aggregates over its output::

    rank_values(jams, ["country"], "speedkmh").groupBy("country").agg(interpolated("speedkmh", 50))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from tailback.functions.columns import floor_div
from tailback.operators.scans import with_running_sum
from tailback.operators.skew import count_tasks, distinct_rows, transform_per_group

# Buckets are about 3% wide: narrow enough to spread a group across tasks, with fewer than 50,000 over all doubles.
_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_TASK = 8


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *aggregates: Column,
    split_by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Return one ranked row per combination of ``keys``, ``value`` and ``split_by``, with its row count in ``copies``.

    Values must be finite or null; null rows are kept but not ranked. ``aggregates`` are computed
    in the same aggregation, so the caller needs no second pass for them. Each group is ranked in
    narrow value buckets, unless ``small_groups`` indicates that every group fits in one task.
    """
    value_counts = _count_values(df, [*keys, value, *split_by], aggregates)
    return _rank_value_counts(
        value_counts, keys, value, None if small_groups else _value_bucket(value)
    )


def rank_distinct_rows(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *aggregates: Column,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows, then rank them as in ``rank_values``. Only hot keys need more than one shuffle."""

    def count_values(deduped_df: DataFrame) -> DataFrame:
        return _count_values(deduped_df, [*keys, value, *split_by], aggregates)

    def rank_hot_groups(hot_df: DataFrame) -> DataFrame:
        value_counts = transform_per_group(
            hot_df,
            [*keys, value],
            lambda rare_df: count_values(rare_df.distinct()),
            if_hot=lambda frequent_df: count_values(
                distinct_rows(frequent_df, frequent_df.columns)
            ),
        )
        n_tasks = count_tasks(hot_df.sparkSession, hot_df.count())
        return _rank_value_counts(
            value_counts, keys, value, _value_bucket(value, n_tasks), n_tasks
        )

    return transform_per_group(
        df,
        keys,
        lambda regular_df: _rank_value_counts(
            count_values(regular_df.distinct()), keys, value, None
        ),
        if_hot=rank_hot_groups,
    )


def nearest_rank(value: str, percent: int) -> Column:
    """Return the smallest value greater than or equal to at least ``percent`` percent of the values."""
    return F.min(
        when(col("running_sum") * 100 >= col("group_sum") * percent, col(value))
    )


def interpolated(value: str, percent: int) -> Column:
    """Return the linearly interpolated quantile at position p(n-1) of the n sorted values."""
    position = (col("group_sum") - 1) * percent

    def value_at(index: Column) -> Column:
        return F.min(when(col("running_sum") > index, col(value)))

    lower = value_at(floor_div(position, 100))
    upper = value_at(floor_div(position + 99, 100))
    return lower + (upper - lower) * (F.max(position) % 100 / 100)


def mean(value: str) -> Column:
    """Return the mean of the original values, weighting each distinct value by its count."""
    return F.sum(col(value).cast("double") * col("copies")) / F.max("group_sum")


def _count_values(
    df: DataFrame, columns: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("copies"), *aggregates)


def _value_bucket(value: str, n_tasks: int = 1) -> Column:
    """Return the log-scale bucket of ``value``, narrowing the buckets as needed to give each task several."""
    return floor(
        signum(value)
        * log1p(F.abs(value))
        * max(_BUCKETS_PER_LOG_UNIT, _BUCKETS_PER_TASK * n_tasks)
    )


def _rank_value_counts(
    value_counts: DataFrame,
    keys: Sequence[str],
    value: str,
    bucket: Column | None,
    min_tasks: int = 1,
) -> DataFrame:
    non_null_count = when(col(value).isNotNull(), col("copies"))
    return with_running_sum(
        value_counts, keys, [value], bucket, non_null_count, min_tasks
    )
