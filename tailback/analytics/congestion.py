"""Congestion analytics per jam, street and commune.

Plain window functions in this module run over one row per group and day, so the date range bounds partition size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_last,
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from tailback.analytics.counts import with_hour_start
from tailback.defaults import COUNT_WINDOW
from tailback.functions.columns import floor_div, is_finite, all_not_null, total
from tailback.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    hour_of_day,
    micros,
    millis_between,
    period_index,
    shift_time,
    utc_date,
)
from tailback.functions.traffic import has_valid_length, has_valid_speed, is_slow
from tailback.operators.groups import (
    first_per_group,
    lookup_join,
    select_with_fingerprint,
    union_by_name,
    top_per_group,
)
from tailback.operators.scans import with_running_sum
from tailback.operators.skew import transform_per_group
from tailback.schemas import COMMUNE, STREET
from tailback.session import materialize

_COMMUNE_HOUR = (*COMMUNE, "hour_start")


def lifecycles(jams: DataFrame) -> DataFrame:
    """Return one row per jam with its start and end times, speed statistics, maximum length and latest street."""
    valid_jams = jams.filter(all_not_null("idjam", "timestamp"))
    return transform_per_group(
        select_with_fingerprint(
            valid_jams, "idjam", "timestamp", "speedkmh", "length", "streetname"
        ),
        ["idjam"],
        lambda df: _aggregate_lifecycles(_sightings(df)),
        if_hot=lambda df: _aggregate_lifecycles(
            transform_per_group(df, ["idjam", "timestamp"], _sightings)
        ),
    )


def _sightings(jams: DataFrame) -> DataFrame:
    speed = when(has_valid_speed(), col("speedkmh"))
    return (
        jams.distinct()
        .groupBy("idjam", "timestamp")
        .agg(
            bool_or(is_slow()).alias("is_slow"),
            F.min(speed).alias("min_speed"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
            F.max(when(is_finite("length"), col("length"))).alias("max_length"),
            F.min("streetname").alias("streetname"),
        )
    )


def _aggregate_lifecycles(sightings: DataFrame) -> DataFrame:
    latest_street_key = when(
        all_not_null("streetname"), struct(-unix_micros("timestamp"), "streetname")
    )
    return sightings.groupBy("idjam").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        millis_between(F.min("timestamp"), F.max("timestamp")).alias("duration_ms"),
        count("*").alias("sightings"),
        count_if("is_slow").alias("slow_sightings"),
        F.min("min_speed").alias("min_speed"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        F.max("max_length").alias("max_length"),
        F.min(latest_street_key)["streetname"].alias("streetname"),
    )


def jam_snapshots(
    jams: DataFrame, interval: timedelta = HOUR, active_for: timedelta = 10 * MINUTE
) -> DataFrame:
    """Build periodic snapshots with the latest state of each jam seen in the preceding ``active_for``."""
    if active_for > interval:
        raise ValueError("active_for must not exceed the time between snapshots")
    active_jams = (
        jams.filter(all_not_null("idjam", "timestamp"))
        .withColumn("snapshot_at", ceil_time("timestamp", interval))
        .filter(col("timestamp") > shift_time("snapshot_at", -active_for))
        .select(
            "snapshot_at",
            "idjam",
            *STREET,
            "speedkmh",
            "length",
            col("timestamp").alias("last_seen"),
        )
    )
    order_by = [
        desc("last_seen"),
        *map(asc_nulls_last, ("speedkmh", "length", *STREET)),
    ]
    return first_per_group(active_jams, ["snapshot_at", "idjam"], order_by)


def top_streets(jams: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most congested streets per country and day, ranked by the number of windows with slow traffic."""
    street_counts = (
        jams.filter(all_not_null(*STREET, "timestamp") & is_slow())
        .groupBy(*STREET, utc_date("timestamp").alias("utc_day"))
        .agg(
            count_distinct(period_index("timestamp", COUNT_WINDOW)).alias(
                "slow_windows"
            ),
            count_distinct("idjam").alias("jams"),
        )
    )
    order_by = [desc("slow_windows"), desc("jams"), "commune", "streetname"]
    ranked = top_per_group(street_counts, ["country", "utc_day"], order_by, limit)
    return ranked.select(
        "country", "utc_day", "rank_no", "commune", "streetname", "slow_windows", "jams"
    )


def rollup(jams: DataFrame) -> DataFrame:
    """Aggregate congestion at four levels: grand total, country, commune and street.

    Spark's ``rollup`` would shuffle each jam once per level to count distinct jams. Partitioning
    by jam allows counting within each partition, so only partial sums are shuffled afterwards.
    """
    jam_sums = transform_per_group(
        select_with_fingerprint(jams, "idjam", *STREET, "speedkmh", "length"),
        ["idjam"],
        _jam_sums_by_depth,
    )
    return jam_sums.groupBy("depth", *STREET).agg(
        F.sum("sightings").alias("sightings"),
        F.sum("slow_sightings").alias("slow_sightings"),
        count("idjam").alias("jams"),
        (F.sum("weighted_sum") / F.sum("weight")).alias("weighted_speed"),
    )


def _jam_sums_by_depth(jams: DataFrame) -> DataFrame:
    weight = when(has_valid_speed() & has_valid_length(), col("length"))
    aggregates = {
        "sightings": count("*"),
        "slow_sightings": count_if(is_slow()),
        "weighted_sum": F.sum(weight * col("speedkmh")),
        "weight": F.sum(weight),
    }
    rollup_keys = [
        when(col("depth") > level, col(name)).alias(name)
        for level, name in enumerate(STREET)
    ]
    return (
        jams.distinct()
        .groupBy("idjam", *STREET)
        .agg(*(column.alias(name) for name, column in aggregates.items()))
        .withColumn("depth", explode(sequence(lit(0), lit(len(STREET)))))
        .groupBy("idjam", "depth", *rollup_keys)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def recurring_bottlenecks(jams: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each street's runs of consecutive days with slow traffic, and the most frequent slow hour per run."""
    street_day_keys = [*STREET, "utc_day"]
    # Encode the hours of each day as an integer bitmask.
    jam_days = materialize(
        jams.filter(all_not_null(*STREET, "timestamp") & is_slow())
        .withColumns(
            {"utc_day": utc_date("timestamp"), "hour": hour_of_day("timestamp")}
        )
        .groupBy(*street_day_keys, "idjam")
        .agg(bit_or(expr("shiftleft(1, hour)")).alias("hours"))
    )
    run_id = unix_date("utc_day") - row_number().over(
        Window.partitionBy(*STREET).orderBy("utc_day")
    )
    days_per_hour = array(*(F.sum(getbit("hours", lit(hour))) for hour in range(24)))
    run_days = (
        jam_days.groupBy(*street_day_keys)
        .agg(bit_or("hours").alias("hours"))
        .withColumn("run", run_id)
        .groupBy(*STREET, "run")
        .agg(
            F.min("utc_day").alias("first_day"),
            F.max("utc_day").alias("last_day"),
            count("*").alias("day_count"),
            days_per_hour.alias("days_per_hour"),
        )
        .filter(col("day_count") >= min_days)
        .withColumn(
            "usual_hour",
            array_position("days_per_hour", array_max("days_per_hour")).cast("int") - 1,
        )
        .withColumn(
            "utc_day", explode(sequence(unix_date("first_day"), unix_date("last_day")))
        )
        .withColumn("utc_day", date_from_unix_date("utc_day"))
    )
    return (
        lookup_join(jam_days, run_days, street_day_keys)
        .groupBy(*STREET, "first_day", "last_day", "day_count", "usual_hour")
        .agg(count_distinct("idjam").alias("jams"))
        .select(*STREET, "first_day", "last_day", "day_count", "jams", "usual_hour")
    )


def daily_trend(jams: DataFrame) -> DataFrame:
    """Count slow jams per commune and day, zero-filling gaps, with a 7-day rolling mean and week-over-week ratio."""
    commune_window = Window.partitionBy(*COMMUNE).orderBy("day")
    day = col("day")
    return (
        jams.filter(all_not_null("idjam", "timestamp") & is_slow())
        .groupBy(*COMMUNE, period_index("timestamp", DAY).cast("int").alias("day"))
        .agg(count_distinct("idjam").alias("slow_jams"))
        .withColumns(
            {
                "busy_day": day,
                "quiet_until": coalesce(lead(day).over(commune_window) - 1, day),
            }
        )
        .withColumn("day", explode(sequence("busy_day", "quiet_until")))
        .withColumn(
            "slow_jams", when(day == col("busy_day"), col("slow_jams")).otherwise(0)
        )
        .select(
            *COMMUNE,
            date_from_unix_date(day).alias("utc_day"),
            "slow_jams",
            avg("slow_jams").over(commune_window.rowsBetween(-6, 0)).alias("mean_7d"),
            lag("slow_jams", 7).over(commune_window).alias("week_before"),
        )
        .withColumn("week_ratio", try_divide("slow_jams", "week_before"))
    )


def peak_concurrency(jams: DataFrame) -> DataFrame:
    """Compute peak concurrent jams per commune and day with a sweep line over their start and end times."""
    keys = [*COMMUNE, "day"]
    micros_per_day = micros(DAY)
    day_start = col("day") * micros_per_day
    sweep_events = array(
        struct(greatest("first", day_start).alias("at"), lit(1).alias("step")),
        struct(
            least(col("last") + 1, day_start + micros_per_day).alias("at"),
            lit(-1).alias("step"),
        ),
    )
    deltas = (
        jams.filter(all_not_null("idjam", *COMMUNE, "timestamp"))
        .groupBy(*COMMUNE, "idjam")
        .agg(
            F.min(unix_micros("timestamp")).alias("first"),
            F.max(unix_micros("timestamp")).alias("last"),
        )
        .withColumn(
            "day",
            explode(
                sequence(
                    floor_div("first", micros_per_day),
                    floor_div("last", micros_per_day),
                )
            ),
        )
        .select(*keys, inline(sweep_events))
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("started"))
    )
    return (
        with_running_sum(deltas, keys, ["at"], floor_div("at", micros(HOUR)), "change")
        .groupBy(*keys)
        .agg(
            F.sum("started").alias("active_jams"),
            F.max("running_sum").alias("peak"),
            timestamp_micros(max_by("at", struct("running_sum", -col("at")))).alias(
                "peak_at"
            ),
        )
        .withColumn("day", date_from_unix_date(col("day").cast("int")))
        .withColumnRenamed("day", "utc_day")
    )


def hourly_slow_jams(jams: DataFrame) -> DataFrame:
    """Count distinct slow jams per commune and hour, omitting hours with none."""
    return (
        jams.filter(all_not_null("idjam", *COMMUNE, "timestamp") & is_slow())
        .groupBy(*COMMUNE, floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(count_distinct("idjam").alias("slow_jams"))
    )


def detect_surges(
    jams: DataFrame, lookback_days: int = 7, factor: int = 3, min_jams: int = 5
) -> DataFrame:
    """Find hours when a commune's slow jams exceed ``factor`` times its same-hour mean over ``lookback_days``."""
    hourly_counts = hourly_slow_jams(jams).withColumn(
        "day", period_index("hour_start", DAY)
    )
    first_day = hourly_counts.agg(F.min("day")).scalar()
    lookback_window = (
        Window.partitionBy(*COMMUNE, hour_of_day("hour_start"))
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    slow_jams = col("slow_jams")
    lookback_total = col("earlier")
    return (
        hourly_counts.withColumn(
            "earlier", coalesce(F.sum(slow_jams).over(lookback_window), lit(0))
        )
        .filter(
            (col("day") >= first_day + lookback_days)
            & (slow_jams >= min_jams)
            & (slow_jams * lookback_days > lookback_total * factor)
        )
        .select(
            *COMMUNE,
            "hour_start",
            "slow_jams",
            (lookback_total / lookback_days).alias("baseline"),
        )
    )


def dashboard(jams: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute jam and alert metrics per commune and hour."""
    jam_readings = select_with_fingerprint(
        with_hour_start(jams), *_COMMUNE_HOUR, "idjam", "speedkmh"
    )
    # An alert's type can change, so count it once per type and once under null for the total.
    exploded_type = explode(array("typealert", lit(None))).alias("typealert")
    alert_reports = with_hour_start(alerts).select(
        *_COMMUNE_HOUR, "idalert", exploded_type
    )
    return transform_per_group(
        union_by_name(jam_readings, alert_reports), _COMMUNE_HOUR, _hourly_metrics
    )


def _hourly_metrics(sightings: DataFrame) -> DataFrame:
    speed = when(has_valid_speed(), col("speedkmh"))
    top_type_key = when(
        all_not_null("typealert") & (col("alerts") > 0),
        struct(-col("alerts"), "typealert"),
    )
    return (
        sightings.distinct()
        .groupBy(*_COMMUNE_HOUR, "typealert", "idjam")
        .agg(
            bool_or(is_slow()).alias("is_slow"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
            count("idalert").alias("alerts"),
        )
        .groupBy(*_COMMUNE_HOUR)
        .agg(
            count("idjam").alias("jams"),
            count_if(all_not_null("idjam") & col("is_slow")).alias("slow_jams"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
            total("alerts", col("typealert").isNull()).alias("alerts"),
            F.min(top_type_key)["typealert"].alias("top_alert_type"),
        )
    )
