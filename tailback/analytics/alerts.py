"""Alert analytics: durations, type distribution by location, and relationship to jams."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    nullif,
    struct,
    trim,
    try_divide,
    upper,
)

from tailback.functions.columns import all_not_null
from tailback.functions.times import HOUR, MINUTE, millis_between, shift_time
from tailback.functions.traffic import (
    has_valid_speed,
    is_alert_type,
    is_slow,
    street_key,
)
from tailback.operators.groups import lookup_join, select_with_fingerprint
from tailback.operators.quantiles import interpolated, mean, rank_values
from tailback.operators.skew import transform_per_group
from tailback.operators.temporal import (
    with_latest_event,
    with_run_start,
    with_sums_around,
)
from tailback.schemas import ALERTS, COMMUNE, STREET
from tailback.session import materialize, spill_to_table


def durations(alerts: DataFrame) -> DataFrame:
    """Compute alert duration statistics per country and alert type."""
    keys = ["country", "typealert"]
    first_seen = F.min("timestamp")
    last_seen = F.max("timestamp")
    alert_durations = (
        alerts.filter(all_not_null("idalert", "timestamp"))
        .groupBy(*keys, "idalert")
        .agg(
            millis_between(first_seen, last_seen).alias("duration"),
            (first_seen == last_seen).alias("once"),
        )
    )
    return (
        rank_values(
            alert_durations, keys, "duration", count_if("once").alias("seen_once")
        )
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("alerts"),
            F.sum("seen_once").alias("seen_once"),
            mean("duration").alias("mean_ms"),
            interpolated("duration", 50).alias("median_ms"),
            interpolated("duration", 90).alias("p90_ms"),
            F.max("duration").alias("max_ms"),
        )
    )


def alert_type_shares(alerts: DataFrame) -> DataFrame:
    """Compute each type's share of a commune's alerts and its lift over the country-wide share."""
    alert_type = coalesce(nullif(upper(trim("typealert")), lit("")), lit("UNKNOWN"))
    counts = materialize(
        alerts.filter(all_not_null("idalert"))
        .groupBy(*COMMUNE, alert_type.alias("alert_type"))
        .agg(count_distinct("idalert").alias("alerts"))
    )
    with_totals = counts
    for name, keys in {
        "in_commune": COMMUNE,
        "of_type": ("country", "alert_type"),
        "in_country": ("country",),
    }.items():
        with_totals = lookup_join(
            with_totals, counts.groupBy(*keys).agg(F.sum("alerts").alias(name)), keys
        )
    share = col("alerts") / col("in_commune")
    lift = share / (col("of_type") / col("in_country"))
    return with_totals.select(*counts.columns, share.alias("share"), lift.alias("lift"))


def merge_alerts_into_incidents(
    alerts: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Merge alerts with the same type and street whose intervals overlap or are at most ``max_gap`` apart."""
    keys = [*STREET, "typealert"]

    def merge_intervals(df: DataFrame, small_groups: bool = False) -> DataFrame:
        intervals = df.groupBy(*keys, "idalert").agg(
            F.min("timestamp").alias("start"), F.max("timestamp").alias("end")
        )
        return (
            with_run_start(intervals, keys, "start", "end", max_gap, small_groups)
            .groupBy(*keys, col("run_start").alias("first_seen"))
            .agg(
                F.max("end").alias("last_seen"),
                count("*").alias("alerts"),
                F.min(struct("start", "idalert"))["idalert"].alias("lead_alert"),
            )
        )

    return transform_per_group(
        alerts.filter(all_not_null(*ALERTS.columns)),
        keys,
        partial(merge_intervals, small_groups=True),
        if_hot=merge_intervals,
    )


def accident_black_spots(
    alerts: DataFrame, secondary_within: timedelta = HOUR
) -> DataFrame:
    """Count total and ``secondary`` accidents per street after merging repeated reports.

    An accident is secondary if it began at most ``secondary_within`` after the street's previous one
    was last seen. Incidents of one type are minutes apart, so the time range bounds the window partition size.
    """
    accidents = merge_alerts_into_incidents(
        alerts.filter(is_alert_type("ACCIDENT")).withColumn(
            "typealert", upper("typealert")
        )
    )
    previous_end = lag("last_seen").over(
        Window.partitionBy(*STREET, "typealert").orderBy("first_seen")
    )
    return (
        accidents.withColumn("previous_end", previous_end)
        .groupBy(*STREET)
        .agg(
            count("*").alias("accidents"),
            F.sum("alerts").alias("reports"),
            count_if(
                col("first_seen") <= shift_time("previous_end", secondary_within)
            ).alias("secondary"),
            F.sum(millis_between("first_seen", "last_seen")).alias("blocked_ms"),
            F.max("first_seen").alias("latest_accident"),
        )
    )


def jam_causes(
    jams: DataFrame, alerts: DataFrame, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """As-of join each slow jam to the latest non-jam alert on its street within ``lookback`` before its onset."""
    onsets = (
        jams.filter(all_not_null(*STREET, "idjam", "timestamp") & is_slow())
        .groupBy(*STREET, "idjam")
        .agg(F.min("timestamp").alias("onset"))
    )
    candidates = alerts.filter(
        all_not_null(*STREET, "idalert", "timestamp") & ~is_alert_type("JAM")
    )
    cause = struct("idalert", "typealert", col("timestamp").alias("alert_seen"))
    probes, events = (
        df.withColumn("street", street_key()) for df in (onsets, candidates)
    )
    matched = with_latest_event(
        probes,
        events,
        ["street"],
        col("onset"),
        col("timestamp"),
        lookback,
        cause,
        "cause",
    )
    return matched.select(*onsets.columns, "cause.*")


def speed_impact(
    alerts: DataFrame, jams: DataFrame, span: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute the mean jam speed on each alert's street in the ``span`` before and after it was first seen."""
    alert_onsets = (
        alerts.filter(all_not_null(*STREET, "idalert", "timestamp"))
        .groupBy(*STREET, "idalert", "typealert")
        .agg(F.min("timestamp").alias("first_seen"))
    )
    readings = (
        jams.filter(all_not_null(*STREET, "timestamp") & has_valid_speed())
        .withColumn("street", street_key())
        .drop(*STREET)
    )
    speed_sums = with_sums_around(
        spill_to_table(alert_onsets, "appearances").withColumn("street", street_key()),
        select_with_fingerprint(readings, "street", "timestamp", "speedkmh"),
        ["street"],
        probe_time=col("first_seen"),
        event_time=col("timestamp"),
        span=span,
        value=col("speedkmh"),
        identity=["_rest"],
    )
    metrics = []
    for side in ("before", "after"):
        metrics.append(col(f"count_{side}").alias(f"readings_{side}"))
        metrics.append(
            try_divide(f"sum_{side}", f"count_{side}").alias(f"speed_{side}")
        )
    return speed_sums.select(*alert_onsets.columns, *metrics)
