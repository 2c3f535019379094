"""Survival analysis of jam clearance times."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, product, when

from tailback.functions.columns import floor_div, all_not_null
from tailback.functions.times import MINUTE, micros, micros_between, period_index
from tailback.functions.traffic import is_slow
from tailback.operators.groups import lookup_join, union_by_name


def estimate_clearance_curves(
    jams: DataFrame, alerts: DataFrame, poll_interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Estimate Kaplan-Meier curves per country, stratified by whether a jam was slow when first observed.

    ``survival`` is the probability that a jam lasts more than ``age_minutes`` whole minutes. A jam has ``cleared``
    only if its country still reported jams or alerts two ``poll_interval`` periods after its last observation.
    Jams cut off by an outage or the end of the archive are right-censored and count as ``ongoing`` at their
    last observed age. A plain mean of durations would be biased by these jams.
    """
    observations = jams.filter(all_not_null("idjam", "timestamp"))
    first_seen = F.min("timestamp")
    last_seen = F.max("timestamp")
    period = period_index("timestamp", poll_interval).alias("period")
    reported_periods = (
        union_by_name(jams, alerts)
        .select("country", period, lit(True).alias("reported"))
        .distinct()
    )
    # A curve has one row per minute of age, so window partition size is bounded by the data's time span.
    curve_window = Window.partitionBy("country", "began_slow")
    durations = observations.groupBy("country", "idjam").agg(
        F.min(when(is_slow(), col("timestamp")))
        .eqNullSafe(first_seen)
        .alias("began_slow"),
        floor_div(micros_between(first_seen, last_seen), micros(MINUTE)).alias(
            "age_minutes"
        ),
        (period_index(last_seen, poll_interval) + 2).alias("period"),
    )
    return (
        lookup_join(durations, reported_periods, ["country", "period"], "left")
        .groupBy("country", "began_slow", "age_minutes")
        .agg(
            count("reported").alias("cleared"),
            count_if(col("reported").isNull()).alias("ongoing"),
        )
        .withColumn(
            "at_risk",
            F.sum(col("cleared") + col("ongoing")).over(
                curve_window.orderBy(desc("age_minutes"))
            ),
        )
        .withColumn(
            "survival",
            product(1 - col("cleared") / col("at_risk")).over(
                curve_window.orderBy("age_minutes")
            ),
        )
    )
