"""Broker delivery analytics: throughput, offset gaps, lag, redeliveries and data loss per watermark delay."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tailback.analytics.counts import with_window_start
from tailback.defaults import COUNT_WINDOW
from tailback.functions.columns import fingerprint, floor_div, all_not_null, total
from tailback.functions.times import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    floor_time,
    micros,
    millis_between,
    utc_date,
)
from tailback.functions.traffic import is_slow
from tailback.messages import decode_observations, value_bytes
from tailback.operators.groups import lookup_join
from tailback.operators.quantiles import nearest_rank, rank_values
from tailback.operators.scans import with_previous
from tailback.schemas import ALERTS, DELIVERY_ORDER, OBSERVATION, TOPICS
from tailback.session import materialize

DELAYS = tuple(minutes * MINUTE for minutes in (0, 1, 5, 10, 30, 60, 1440))
_OFFSETS_PER_WORD = 64
_WORDS_PER_BUCKET = 1 << 14


def offsets_audit(messages: DataFrame) -> DataFrame:
    """Report each topic partition's offset range, offset gaps and share of the topic's messages.

    Offsets are packed into 64-bit bitmaps before the shuffle, so a dense log shrinks 64-fold.
    """
    keys = ["topic", "partition_no"]
    offset_bitmaps = messages.groupBy(
        *keys, floor_div("offset_no", _OFFSETS_PER_WORD).alias("word")
    ).agg(
        bit_or(expr(f"shiftleft(1L, int(pmod(offset_no, {_OFFSETS_PER_WORD})))")).alias(
            "bits"
        ),
        count("*").alias("messages"),
        F.min("offset_no").alias("first"),
        F.max("offset_no").alias("last"),
        F.sum(value_bytes()).alias("value_bytes"),
    )
    gap_before = coalesce(col("first") - col("previous") - 1, lit(0))
    partition_stats = (
        with_previous(
            offset_bitmaps,
            keys,
            ["word"],
            floor_div("word", _WORDS_PER_BUCKET),
            "last",
            "previous",
        )
        .withColumn("inner_gaps", regexp_extract_all(F.bin("bits"), lit("0++(?=1)"), 0))
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (count_if(gap_before > 0) + F.sum(size("inner_gaps"))).alias("gaps"),
            (F.max("last") - F.min("first") + 1 - F.sum("messages")).alias("missing"),
            F.max(greatest(gap_before, length(array_max("inner_gaps")))).alias(
                "largest_gap"
            ),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    # This window has one row per broker partition, so its size does not grow with data volume.
    return partition_stats.withColumn(
        "topic_share",
        col("messages") / F.sum("messages").over(Window.partitionBy("topic")),
    )


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag from event time to arrival, per topic and arrival hour."""
    keys = ["topic", "hour_start"]
    lags = decode_observations(messages).select(
        "topic",
        floor_time("arrived_at", HOUR).alias("hour_start"),
        millis_between("timestamp", "arrived_at").alias("lag"),
    )
    lag = col("lag")
    return (
        rank_values(lags, keys, "lag")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("messages"),
            total("copies", lag.isNull()).alias("untimed"),
            total("copies", lag < 0).alias("early"),
            total("copies", lag > 10 * MINUTE // MILLISECOND).alias("over_10_minutes"),
            nearest_rank("lag", 50).alias("median_ms"),
            nearest_rank("lag", 95).alias("p95_ms"),
            F.max(lag).alias("max_ms"),
        )
    )


def redeliveries(messages: DataFrame) -> DataFrame:
    """Return the first delivery of each set of byte-identical messages, with the copy count and arrival spread.

    Values are compared by fingerprint to avoid shuffling the payloads.
    """
    return (
        messages.filter(col("topic").isin(*TOPICS) & (value_bytes() > 0))
        .groupBy(fingerprint("value").alias("digest"), "topic", "partition_no")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*DELIVERY_ORDER)).alias("first"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .groupBy("digest", "topic")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("partition_count"),
            F.min("first").alias("first"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(col("copies") > 1)
        .withColumn("spread_ms", millis_between("first.arrived_at", "last_arrival"))
        .select(
            "topic",
            "first.partition_no",
            "first.offset_no",
            "copies",
            "partition_count",
            "spread_ms",
        )
    )


def conflicting_copies(messages: DataFrame) -> DataFrame:
    """Find observations delivered in conflicting versions, and list the fields that differ.

    For these it matters which copy deduplication keeps. ``slow_disputed`` flags jams that are slow
    in only some of their copies. Fields are compared by hash to avoid a sort.
    """
    keys = ["topic", "id", "timestamp"]
    fields = sorted(set(OBSERVATION.fieldNames()) - set(keys))
    changed_fields = [
        when(F.min(xxhash64(name)) != F.max(xxhash64(name)), name) for name in fields
    ]
    slow_copies = count_if(is_slow())
    return (
        decode_observations(messages)
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("copies"),
            concat_ws(",", *changed_fields).alias("changed_fields"),
            ((slow_copies > 0) & (slow_copies < count("*"))).alias("slow_disputed"),
            millis_between(F.min("arrived_at"), F.max("arrived_at")).alias("spread_ms"),
        )
        .filter(col("changed_fields") != "")
    )


def throughput(messages: DataFrame) -> DataFrame:
    """Compute each topic's daily volume and peak minute, for sizing the stream's rate limit and the broker."""
    volume_sums = [F.sum(name).alias(name) for name in ("messages", "value_bytes")]
    return (
        messages.groupBy(
            "topic", floor_time("arrived_at", MINUTE).alias("minute"), "partition_no"
        )
        .agg(count("*").alias("messages"), F.sum(value_bytes()).alias("value_bytes"))
        .groupBy("topic", "minute")
        .agg(*volume_sums, F.max("messages").alias("in_one_partition"))
        .groupBy("topic", utc_date("minute").alias("utc_day"))
        .agg(
            *volume_sums,
            count("*").alias("active_minutes"),
            F.min(struct(-col("messages"), "minute"))["minute"].alias("peak_at"),
            F.max("messages").alias("peak_per_minute"),
            F.max("in_one_partition").alias("partition_peak_per_minute"),
        )
    )


def window_close_times(
    arrivals: DataFrame, delays: Sequence[timedelta], window: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Compute ``closes_at`` (null while open) per ``topic``, ``delay_us`` and non-empty ``window_start``.

    A window closes on the first arrival whose ``timestamp`` is at least the watermark delay past its end.
    Anything arriving for it after that is late. This avoids a running maximum over all messages
    in arrival order and only needs a scan with one row per time window.
    """
    tick = gcd(*map(micros, [window, *delays])) * MICROSECOND
    latest_closed = timestamp_micros(
        unix_micros("tick") - col("delay_us") - micros(window)
    )
    window_markers = array(
        struct(
            floor_time("tick", window).alias("window_start"),
            lit(None).cast("timestamp").alias("closer"),
        ),
        struct(
            floor_time(latest_closed, window).alias("window_start"),
            col("first_arrival").alias("closer"),
        ),
    )
    latest_first = Window.partitionBy("topic", "delay_us").orderBy(desc("window_start"))
    return (
        arrivals.groupBy("topic", floor_time("timestamp", tick).alias("tick"))
        .agg(F.min("arrived_at").alias("first_arrival"))
        .withColumn(
            "delay_us",
            explode(array(*(lit(micros(delay)).cast("long") for delay in delays))),
        )
        .select("topic", "delay_us", inline(window_markers))
        .groupBy("topic", "delay_us", "window_start")
        .agg(
            F.min("closer").alias("closer"),
            bool_or(col("closer").isNull()).alias("has_rows"),
        )
        .withColumn("closes_at", F.min("closer").over(latest_first))
        .filter("has_rows")
        .select("topic", "delay_us", "window_start", "closes_at")
    )


def late_message_counts(
    messages: DataFrame, delays: Sequence[timedelta] = DELAYS
) -> DataFrame:
    """Count the alert and slow jam messages that each watermark delay would drop, and the windows affected."""
    observations = decode_observations(messages).filter(
        all_not_null("timestamp") & ((col("topic") == ALERTS.topic) | is_slow())
    )
    arrivals = materialize(observations.select("topic", "timestamp", "arrived_at"))
    is_late = col("arrived_at") > col("closes_at")
    return (
        lookup_join(
            with_window_start(arrivals),
            window_close_times(arrivals, delays),
            ["topic", "window_start"],
        )
        .groupBy("topic", "delay_us", "window_start")
        .agg(count("*").alias("messages"), count_if(is_late).alias("lost"))
        .groupBy(
            "topic",
            floor_div("delay_us", micros(MINUTE)).cast("int").alias("delay_minutes"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("lost").alias("lost"),
            (F.sum("lost") / F.sum("messages")).alias("lost_share"),
            count_if(col("lost") > 0).alias("windows_hit"),
        )
    )
