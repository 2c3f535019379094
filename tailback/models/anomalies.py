"""Hourly anomaly scores relative to each street's baseline."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expm1,
    getbit,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from tailback.analytics.counts import with_hour_start
from tailback.functions.columns import all_not_null, total
from tailback.models.features import known_speed, log_length
from tailback.operators.groups import (
    select_with_fingerprint,
    union_by_name,
    with_group_aggregates,
)
from tailback.operators.skew import transform_per_group
from tailback.schemas import STREET
from tailback.session import spill_to_table

# The feed's known alert types, followed by a catch-all for unrecognized ones.
ALERT_TYPES = (
    "ACCIDENT",
    "HAZARD",
    "JAM",
    "POLICE",
    "ROAD_CLOSED",
    "ROADWORKS",
    "WEATHER",
    "OTHER",
)

_KEYS = [*STREET, "hour_start"]
# Maps each ``reason`` label to its metric column. Metrics are compared on a log scale.
_MEASURES = {
    "speed": "typical_speed",
    "length": "typical_length",
    "jam_count": "jams",
    "alert_count": "alerts",
}
# Weight of the network-wide prior in a street's baseline, in equivalent hours of street data.
_PRIOR_HOURS = 5
# Variance floor on the log scale, so that differences below about 10% are never anomalous.
_MIN_VARIANCE = 0.01


def street_hours(jams: DataFrame, alerts: DataFrame) -> DataFrame:
    """Aggregate metrics for each street and hour with at least one jam or alert.

    Bit n of ``type_bits`` is set if there was an alert of type ``ALERT_TYPES[n]``.
    """
    jams, alerts = (
        with_hour_start(df.filter(all_not_null(*STREET))) for df in (jams, alerts)
    )
    position = array_position(lit(list(ALERT_TYPES)), upper(trim("typealert")))
    type_bit = call_function(
        "shiftleft", lit(1), pmod(position - 1, lit(len(ALERT_TYPES))).cast("int")
    )
    sightings = union_by_name(
        select_with_fingerprint(jams, *_KEYS, "idjam", "speedkmh", "length"),
        alerts.select(*_KEYS, "idalert", type_bit.alias("type_bits")),
    )
    return transform_per_group(sightings, _KEYS, _aggregate_hourly_metrics)


def score_hours(
    jams: DataFrame, alerts: DataFrame, review_threshold: float = 4.0
) -> DataFrame:
    """Return each street-hour's anomaly ``score``, top contributing ``reason`` and ``needs_review`` flag.

    The score is the Euclidean norm of the z-scores for speed, length, jam count and alert count, and
    a surprisal term for ``rarest_alert``: the hour's alert type that is least frequent in the street's
    other hours with alerts. Baselines are leave-one-out, so an outlier cannot mask itself by
    inflating the variance.
    """
    hourly_metrics = spill_to_table(street_hours(jams, alerts), "street-hours")
    baseline_aggs = [
        _moments(column).alias(f"{name}_moments") for name, column in _MEASURES.items()
    ]
    baseline_aggs += [
        count("type_bits").alias("alert_hours"),
        array(*(total(_has_type(index)) for index in range(len(ALERT_TYPES)))).alias(
            "type_hours"
        ),
    ]
    network_stats = hourly_metrics.agg(*baseline_aggs).first()
    deviations = {name: _squared_z(name, network_stats) for name in _MEASURES}
    # Twice the negative log-likelihood is on the same scale as a squared z-score.
    deviations["alert_type"] = coalesce(-2 * log("rarest.share"), lit(0.0))
    deviation_array = array(
        *(
            struct(value.alias("size"), lit(name).alias("name"))
            for name, value in deviations.items()
        )
    )
    return (
        with_group_aggregates(hourly_metrics, STREET, *baseline_aggs)
        .withColumn("rarest", _rarest_type(network_stats))
        .withColumn("departures", deviation_array)
        .withColumn(
            "score",
            sqrt(
                sum(
                    col("departures")[index]["size"] for index in range(len(deviations))
                )
            ),
        )
        .select(
            *_KEYS,
            *_MEASURES.values(),
            col("rarest.type").alias("rarest_alert"),
            col("rarest.share").alias("rarest_alert_share"),
            "score",
            array_max("departures")["name"].alias("reason"),
            (col("score") > review_threshold).alias("needs_review"),
        )
    )


def _aggregate_hourly_metrics(sightings: DataFrame) -> DataFrame:
    totals_by_id = (
        sightings.distinct()
        .groupBy(*_KEYS, "idjam", "idalert")
        .agg(
            F.sum(log1p(known_speed())).alias("log_speed_sum"),
            count(known_speed()).alias("speeds"),
            F.sum(log_length()).alias("log_length_sum"),
            count(log_length()).alias("lengths"),
            bit_or("type_bits").alias("type_bits"),
        )
    )
    return totals_by_id.groupBy(*_KEYS).agg(
        expm1(try_divide(F.sum("log_speed_sum"), F.sum("speeds"))).alias(
            "typical_speed"
        ),
        expm1(try_divide(F.sum("log_length_sum"), F.sum("lengths"))).alias(
            "typical_length"
        ),
        count("idjam").alias("jams"),
        count("idalert").alias("alerts"),
        bit_or("type_bits").alias("type_bits"),
    )


def _moments(column: str) -> Column:
    value = log1p(column)
    return struct(
        count(value).alias("n"),
        total(value).alias("sum"),
        total(value * value).alias("squares"),
    )


def _squared_z(name: str, network_stats: Row) -> Column:
    value = log1p(_MEASURES[name])
    street_moments = col(f"{name}_moments")
    network_moments = network_stats[f"{name}_moments"]
    prior_scale = _PRIOR_HOURS / max(network_moments["n"], 1)
    weight = street_moments["n"] - 1 + _PRIOR_HOURS
    mean = (
        street_moments["sum"] - value + prior_scale * network_moments["sum"]
    ) / weight
    variance = (
        street_moments["squares"]
        - value * value
        + prior_scale * network_moments["squares"]
    ) / weight - mean * mean
    return coalesce(
        F.pow(value - mean, 2) / greatest(variance, lit(_MIN_VARIANCE)), lit(0.0)
    )


def _has_type(type_index: int) -> Column:
    return getbit("type_bits", lit(type_index))


def _rarest_type(network_stats: Row) -> Column:
    """Return the ``type`` and ``share`` of the hour's rarest alert type, or null if it has no alerts."""

    def build_candidate(index: int, name: str) -> Column:
        prior = (
            _PRIOR_HOURS
            * network_stats["type_hours"][index]
            / max(network_stats["alert_hours"], 1)
        )
        share = (col("type_hours")[index] - 1 + prior) / (
            col("alert_hours") - 1 + _PRIOR_HOURS
        )
        return when(
            _has_type(index) == 1, struct(share.alias("share"), lit(name).alias("type"))
        )

    return least(
        *(build_candidate(index, name) for index, name in enumerate(ALERT_TYPES))
    )
