"""Temporal joins that avoid generating every matching pair of rows.

A range join on a hot key pairs every probe row with every nearby event. These operators instead union
probes and events into one timeline, aggregate it to one row per key and timestamp, and scan it in
time blocks one or a few ranges long. The cost is linear, and no task processes more of a hot key than
the distinct timestamps of one block.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from tailback.functions.columns import floor_div, total
from tailback.functions.times import micros, period_index
from tailback.operators.groups import lookup_join
from tailback.operators.skew import preaggregate_hot_keys
from tailback.session import materialize

# In an as-of join, only the events in a block's last range are replicated to the next block.
_RANGES_PER_BLOCK = 6


def with_latest_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    event_time: Column,
    within: timedelta,
    value: Column,
    name: str,
) -> DataFrame:
    """As-of join: for each probe at time t, add the ``value`` of the latest event in [t - within, t] as ``name``.

    Both bounds are inclusive. Ties on the event timestamp are broken by the smallest value.
    """
    lookback_us = micros(within)
    probes = probes.withColumn("_at", unix_micros(probe_time))
    events = events.select(
        *keys, unix_micros(event_time).alias("_at"), value.alias("_value")
    )
    block, last_block = (
        floor_div(col("_at") + offset, _RANGES_PER_BLOCK * lookback_us)
        for offset in (0, lookback_us)
    )
    replicated_events = events.withColumn(
        "_block", explode(sequence(block, last_block))
    )
    probe_markers = probes.select(
        *keys, "_at", block.alias("_block"), lit(True).alias("_probe")
    )
    event = when(col("_value").isNotNull(), struct("_at", "_value"))
    probe_results = (
        replicated_events.unionByName(probe_markers, allowMissingColumns=True)
        .groupBy(*keys, "_block", "_at")
        .agg(F.min("_value").alias("_value"), F.max("_probe").alias("_probe"))
        .withColumn(
            "_latest", last(event, ignorenulls=True).over(_block_prefix_window(keys))
        )
        .filter(col("_probe") & (col("_latest._at") >= col("_at") - lookback_us))
        .select(*keys, "_at", col("_latest._value").alias(name))
    )
    return lookup_join(probes, probe_results, [*keys, "_at"], "left").drop("_at")


def with_sums_around(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    event_time: Column,
    span: timedelta,
    value: Column,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add ``count_before`` and ``sum_before`` over [t - span, t), and ``*_after`` over [t, t + span).

    Each range is a suffix of one block plus a prefix of the next. Partial sums are never subtracted, so an
    extreme value outside a range cannot cause catastrophic cancellation.

    If ``identity`` is given, events are deduplicated on those columns plus the keys, time and value, which
    avoids the shuffle of a separate ``distinct``. Both inputs are scanned more than once, so should be cheap to read.
    """
    span_us = micros(span)
    probes = probes.withColumn("_at", unix_micros(probe_time))
    steps = explode(array(lit(-1), lit(0), lit(1)))
    step = col("_step")
    step_bit = F.expr("shiftleft(1, _step + 1)")
    boundaries = probes.withColumn("_step", steps).select(
        *keys,
        (col("_at") + step.cast("long") * span_us).alias("_at"),
        step_bit.alias("_edges"),
    )
    preceding_frame = _block_window(keys, "_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    timeline = (
        events.select(
            *keys, unix_micros(event_time).alias("_at"), value.alias("sum"), *identity
        )
        .unionByName(boundaries, allowMissingColumns=True)
        .withColumn("_block", floor_div("_at", span_us))
    )
    measures = ("count", "sum")
    partial_sums = _aggregate_probed_blocks(timeline, keys, identity).withColumns(
        {
            f"{measure}_head": F.sum(measure).over(preceding_frame)
            for measure in measures
        }
        | {
            f"{measure}_tail": F.sum(measure).over(_block_suffix_window(keys))
            for measure in measures
        }
    )

    def sum_range(measure: str, first_step: int) -> Column:
        suffix_sum = col(f"{measure}_tail")
        prefix_sum = col(f"{measure}_head")
        return total(
            when(step == first_step, suffix_sum).when(
                step == first_step + 1, prefix_sum
            )
        )

    probe_results = (
        partial_sums.filter(col("_edges").isNotNull())
        .withColumn("_step", steps)
        .filter(col("_edges").bitwiseAND(step_bit) != 0)
        .groupBy(*keys, (col("_at") - step.cast("long") * span_us).alias("_at"))
        .agg(
            *(
                sum_range(measure, -1).alias(f"{measure}_before")
                for measure in measures
            ),
            *(sum_range(measure, 0).alias(f"{measure}_after") for measure in measures),
        )
    )
    return lookup_join(probes, probe_results, [*keys, "_at"]).drop("_at")


def with_nearby_members(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    radius: timedelta,
    member_col: str,
    value: str,
) -> DataFrame:
    """Add ``members`` (distinct count of ``member_col``) and ``least`` (minimum ``value``) of events within ``radius``.

    Each event covers an interval one block long: a suffix of one block and a prefix of the next. Within a
    block, a member therefore covers one prefix and one suffix, which are made disjoint to avoid double counting.
    """
    radius_us = micros(radius)
    block_us = 2 * radius_us
    probes = probes.withColumn("_at", unix_micros(time_col))
    event_us = unix_micros(time_col)
    null_long = lit(None).cast("long")
    interval_bounds = array(
        struct((event_us - radius_us).alias("_from"), null_long.alias("_until")),
        struct(null_long.alias("_from"), (event_us + radius_us).alias("_until")),
    )
    # Probes are usually the smaller side, so a semi join filters out most events before they are exploded.
    cells = array(
        *(
            floor_div(col("_at") + offset, block_us)
            for offset in (-radius_us, radius_us)
        )
    )
    probed_cells = probes.select(*keys, explode(cells).alias("_cell")).distinct()
    nearby_events = lookup_join(
        events.withColumn("_cell", floor_div(event_us, block_us)),
        probed_cells,
        [*keys, "_cell"],
        "left_semi",
    )
    endpoints = (
        materialize(nearby_events.select(*keys, member_col, value, time_col))
        .select(*keys, member_col, value, inline(interval_bounds))
        .withColumn("_at", coalesce("_from", "_until"))
        .withColumn("_block", floor_div("_at", block_us))
    )
    endpoint_values = endpoints.select(
        *keys,
        "_block",
        "_at",
        when(col("_from").isNotNull(), col(value)).alias("_value_from"),
        when(col("_until").isNotNull(), col(value)).alias("_value_until"),
    )
    suffix_start = when(col("_from").isNotNull(), greatest("_from", col("_until") + 1))
    transitions = array(
        struct(
            suffix_start.alias("_at"),
            lit(1).alias("_joining"),
            lit(0).alias("_leaving"),
        ),
        struct(
            col("_until").alias("_at"),
            lit(0).alias("_joining"),
            lit(1).alias("_leaving"),
        ),
    )
    membership_changes = (
        endpoints.groupBy(*keys, "_block", member_col)
        .agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"))
        .select(*keys, "_block", inline(transitions))
        .filter(col("_at").isNotNull())
    )
    probe_markers = probes.select(
        *keys,
        floor_div("_at", block_us).alias("_block"),
        "_at",
        lit(True).alias("_probe"),
    )
    prefix_window = _block_prefix_window(keys)
    suffix_window = _block_suffix_window(keys)
    probe_results = (
        endpoint_values.unionByName(membership_changes, allowMissingColumns=True)
        .unionByName(probe_markers, allowMissingColumns=True)
        .groupBy(*keys, "_block", "_at")
        .agg(
            *(total(name).alias(name) for name in ("_joining", "_leaving")),
            *(
                F.min(name).alias(name)
                for name in ("_value_from", "_value_until", "_probe")
            ),
        )
        .select(
            *keys,
            "_at",
            "_probe",
            (
                F.sum("_joining").over(prefix_window)
                + F.sum("_leaving").over(suffix_window)
            ).alias("members"),
            least(
                F.min("_value_from").over(prefix_window),
                F.min("_value_until").over(suffix_window),
            ).alias("least"),
        )
        .filter("_probe")
    )
    return lookup_join(probes, probe_results.drop("_probe"), [*keys, "_at"]).drop("_at")


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    small_groups: bool = False,
) -> DataFrame:
    """Sessionize intervals that overlap or are at most ``gap`` apart, and add the session's start as ``run_start``.

    Intervals that start in the same time bucket of length ``gap`` always share a session, so only one row
    per bucket is sorted. The sort size is thus bounded by the time range, not the number of intervals.
    With ``small_groups``, the intervals are sorted directly.
    """
    if small_groups:
        window = Window.partitionBy(*keys).orderBy(start_col)
        prev_max_end = F.max(unix_micros(end_col)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_run_start = when(
            unix_micros(start_col) <= prev_max_end + micros(gap), None
        ).otherwise(col(start_col))
        return intervals.withColumn("run_start", new_run_start).withColumn(
            "run_start", F.max("run_start").over(window)
        )
    intervals = intervals.withColumn("_cell", period_index(start_col, gap))
    buckets = intervals.groupBy(*keys, "_cell").agg(
        F.min(start_col).alias("_start"), F.max(end_col).alias("_end")
    )
    runs = with_run_start(buckets, keys, "_start", "_end", gap, small_groups=True).drop(
        "_start", "_end"
    )
    return lookup_join(intervals, runs, [*keys, "_cell"]).drop("_cell")


def _aggregate_probed_blocks(
    timeline: DataFrame, keys: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Aggregate ``count``, ``sum`` and ``_edges`` per timestamp, for the blocks that contain a range boundary.

    Uses window functions rather than ``groupBy`` to share one shuffle and sort with the running sums that follow.
    """
    aggregates = {
        "count": F.sum("count"),
        "sum": F.sum("sum"),
        "_edges": bit_or("_edges"),
    }

    def preaggregate(df: DataFrame) -> DataFrame:
        grouped = (df.distinct() if identity else df).groupBy(*keys, "_block", "_at")
        return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))

    event_window = Window.partitionBy(*keys, "_block").orderBy("_at", "sum", *identity)
    is_needed = (
        count("_edges").over(
            event_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        > 0
    )
    if identity:
        is_needed &= _is_first_of_ties(event_window) | col("_edges").isNotNull()
    time_window = _block_window(keys, "_at")
    timestamp_frame = time_window.rangeBetween(Window.currentRow, Window.currentRow)
    timestamp_totals = {
        name: expr.over(timestamp_frame) for name, expr in aggregates.items()
    }
    return (
        preaggregate_hot_keys(
            timeline.withColumn("count", col("sum").isNotNull().cast("long")),
            ["_block", *keys],
            preaggregate,
        )
        .withColumn("_needed", is_needed)
        .filter("_needed")
        .withColumns(timestamp_totals | {"_first": _is_first_of_ties(time_window)})
        .filter("_first")
        .select(*keys, "_block", "_at", *aggregates)
    )


def _is_first_of_ties(window: WindowSpec) -> Column:
    return row_number().over(window) == rank().over(window)


def _block_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(order_by)


def _block_prefix_window(keys: Sequence[str]) -> WindowSpec:
    return _block_window(keys, "_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _block_suffix_window(keys: Sequence[str]) -> WindowSpec:
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
    return _block_window(keys, desc("_at")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
