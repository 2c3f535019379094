"""Forecasts of hourly slow jam counts per commune."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_micros,
)

from tailback.analytics.congestion import hourly_slow_jams
from tailback.functions.times import DAY, HOUR, micros, period_index
from tailback.schemas import COMMUNE
from tailback.session import materialize

_HOURS_PER_WEEK = 7 * 24
# Smoothing pseudo-count: an effect based on about this many jams is shrunk halfway toward no effect.
_PRIOR_JAMS = 20.0


def forecast_volumes(
    jams: DataFrame,
    cutoff: datetime,
    horizon: timedelta = 3 * DAY,
    half_life: timedelta = 28 * DAY,
) -> DataFrame:
    """Forecast hourly volumes over ``horizon`` from ``cutoff`` (an hour boundary) for every commune seen before it.

    The model multiplies the commune's level, a weekly seasonality shared by all communes, and a
    commune-specific hour-of-day adjustment. It trains on all earlier rows, with weights that decay
    exponentially by ``half_life``. Days without any jams are treated as outages.
    """
    cutoff_hour = int(cutoff.timestamp()) // HOUR.seconds
    hour = col("hour")
    volumes = materialize(
        hourly_slow_jams(jams).withColumn("hour", period_index("hour_start", HOUR))
    )
    training_df = volumes.filter(hour < cutoff_hour)
    latest_hour = training_df.agg(coalesce(F.max(hour), lit(cutoff_hour))).first()[0]
    weight = F.pow(0.5, (latest_hour - hour) / (half_life / HOUR))

    day_starts = training_df.select(
        (hour - _hour_of_cycle(24)).alias("hour")
    ).distinct()
    observed_hours = day_starts.select(
        explode(sequence(hour, hour + 23)).alias("hour")
    ).filter(hour < cutoff_hour)
    exposure = _sum_by_hour_of_week(observed_hours, weight)
    seasonality = _estimate_weekly_seasonality(
        _sum_by_hour_of_week(training_df, weight * col("slow_jams")), exposure
    )
    share_by_hour = (seasonality * exposure).reshape(7, 24).sum(axis=0)
    # Volumes are summed per hour of the day first, so a commune's list has at most 24 entries.
    communes = (
        training_df.groupBy(*COMMUNE, _hour_of_cycle(24).alias("slot"))
        .agg(F.sum(weight * col("slow_jams")).alias("volume"))
        .groupBy(*COMMUNE)
        .agg(
            F.sum("volume").alias("level"),
            map_from_entries(collect_list(struct("slot", "volume"))).alias("by_hour"),
        )
    )
    observed = coalesce(col("by_hour")[_hour_of_cycle(24)], lit(0))
    expected = col("level") * lit(share_by_hour)[_hour_of_cycle(24)]
    forecast = (
        col("level")
        * lit(seasonality)[_hour_of_cycle(_HOURS_PER_WEEK)]
        * (observed + _PRIOR_JAMS)
        / (expected + _PRIOR_JAMS)
    )
    forecast_hours = sequence(
        lit(cutoff_hour).cast("long"), lit(cutoff_hour + horizon // HOUR - 1)
    )
    return (
        communes.withColumn("hour", explode(forecast_hours))
        .withColumn("forecast", forecast)
        .join(volumes.filter(hour >= cutoff_hour), [*COMMUNE, "hour"], "left")
        .select(
            *COMMUNE,
            timestamp_micros(hour * micros(HOUR)).alias("hour_start"),
            coalesce("slow_jams", lit(0)).alias("actual"),
            "forecast",
        )
    )


def _sum_by_hour_of_week(df: DataFrame, value: Column) -> np.ndarray:
    sums = np.zeros(_HOURS_PER_WEEK)
    for hour_of_week, total in (
        df.groupBy(_hour_of_cycle(_HOURS_PER_WEEK)).agg(F.sum(value)).collect()
    ):
        sums[hour_of_week] = total
    return sums


def _estimate_weekly_seasonality(
    counts: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Estimate the expected share of total volume for a single occurrence of each hour of the week."""
    if not exposure.any():
        return exposure
    counts, uniform_counts = counts.reshape(7, 24), (
        exposure * counts.sum() / exposure.sum()
    ).reshape(7, 24)
    day_factors, hour_factors = (
        (counts.sum(axis) + _PRIOR_JAMS) / (uniform_counts.sum(axis) + _PRIOR_JAMS)
        for axis in (1, 0)
    )
    seasonality = np.outer(day_factors, hour_factors).ravel()
    return seasonality / (seasonality @ exposure)


def _hour_of_cycle(cycle_hours: int) -> Column:
    return pmod("hour", lit(cycle_hours)).cast("int")
