"""Ordered windows over groups of any size.

A plain window sorts each group in one task. Here the caller splits the sort order into buckets (an
hour of time, a range of offsets). A small window over one summary row per bucket computes the state
carried over from earlier buckets. That state is prepended to each bucket as a seed row, and all
buckets are then scanned in parallel.

``bucket`` must be non-decreasing in ``order_by``. Reduce the input to one row per key and ``order_by``
value first, since that is what bounds the size of a bucket. If groups are known to be small, pass
None as the bucket to use a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lag, lit, max_by, struct

from tailback.functions.columns import ColumnOrName, as_column
from tailback.operators.groups import lookup_join


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column | None,
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the previous row's ``value`` as column ``name``, or null for the first row of each group."""
    if bucket is None:
        return df.withColumn(
            name, lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    df = df.withColumns({"_bucket": bucket, "_value": as_column(value)})
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    seeds = (
        df.groupBy(*keys, "_bucket")
        .agg(max_by("_value", sort_key).alias("_value"))
        .withColumn("_value", lag("_value").over(_cross_bucket_window(keys)))
        .filter(col("_value").isNotNull())
    )
    return _scan(
        _union_seed_rows(df, seeds),
        {name: lag("_value").over(_within_bucket_window(keys, order_by))},
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column | None,
    value: ColumnOrName,
    min_tasks: int = 1,
) -> DataFrame:
    """Add ``running_sum``, the sum of ``value`` up to and including the current row, and ``group_sum``.

    The buckets are distributed across at least ``min_tasks`` tasks.
    """
    if bucket is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        sums = {
            "running_sum": F.sum(value).over(_running_frame(group_window)),
            "group_sum": F.sum(value).over(_unbounded_frame(group_window)),
        }
        return df.withColumns(sums)
    df = df.withColumns({"_bucket": bucket, "_value": as_column(value)})
    bucket_window = _cross_bucket_window(keys)
    preceding_frame = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = _unbounded_frame(bucket_window)
    seeds = (
        df.groupBy(*keys, "_bucket")
        .agg(F.sum("_value").alias("_sum"))
        .select(
            *keys,
            "_bucket",
            F.sum("_sum").over(preceding_frame).alias("_value"),
            F.sum("_sum").over(full_frame).alias("_all"),
        )
    )
    running_window = _running_frame(_within_bucket_window(keys, order_by))
    sums = {
        "running_sum": F.sum("_value").over(running_window),
        "group_sum": F.max("_all").over(running_window),
    }
    seeded_df = _union_seed_rows(df, seeds)
    if min_tasks > 1:
        seeded_df = seeded_df.repartition(
            max(min_tasks, df.sparkSession.sparkContext.defaultParallelism),
            "_bucket",
            *keys,
        )
    return _scan(seeded_df, sums).drop("_all")


def with_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column | None,
    values: Mapping[str, Column],
) -> DataFrame:
    """Forward-fill each value into ``<name>_before`` and backward-fill it into ``<name>_after``.

    Both include the current row. Each value must be null or a struct whose first field is the ``order_by`` column.
    """
    directions = {"before": (F.max, asc), "after": (F.min, desc)}
    fill_specs = {
        f"{name}_{suffix}": (value, *fns)
        for name, value in values.items()
        for suffix, fns in directions.items()
    }
    if bucket is None:
        group_window = Window.partitionBy(*keys)
        return df.withColumns(
            {
                name: agg_fn(value).over(
                    _running_frame(group_window.orderBy(sort_fn(order_by)))
                )
                for name, (value, agg_fn, sort_fn) in fill_specs.items()
            }
        )
    df = df.withColumn("_bucket", bucket)
    preceding_frame = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_cols = [
        agg_fn(agg_fn(value))
        .over(preceding_frame.orderBy(sort_fn("_bucket")))
        .alias(f"_{name}")
        for name, (value, agg_fn, sort_fn) in fill_specs.items()
    ]
    bucket_filled_df = with_nearest_non_null(
        df, [*keys, "_bucket"], order_by, None, values
    )
    return (
        lookup_join(
            bucket_filled_df,
            df.groupBy(*keys, "_bucket").agg(*carryover_cols),
            [*keys, "_bucket"],
        )
        .withColumns({name: coalesce(name, f"_{name}") for name in fill_specs})
        .drop("_bucket", *(f"_{name}" for name in fill_specs))
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cross_bucket_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_bucket")


def _within_bucket_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_bucket", *keys).orderBy(desc("_seed"), *order_by)


def _union_seed_rows(df: DataFrame, seeds: DataFrame) -> DataFrame:
    return df.withColumn("_seed", lit(False)).unionByName(
        seeds.withColumn("_seed", lit(True)), allowMissingColumns=True
    )


def _scan(seeded_df: DataFrame, output_cols: dict[str, Column]) -> DataFrame:
    return (
        seeded_df.withColumns(output_cols)
        .filter(~col("_seed"))
        .drop("_seed", "_bucket", "_value")
    )
