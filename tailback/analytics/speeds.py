"""Distributions of jam speeds. Exact duplicate rows are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
)

from tailback.functions.columns import is_finite, all_not_null, total
from tailback.functions.times import hour_of_day, iso_weekday, utc_date
from tailback.functions.traffic import has_valid_length, has_valid_speed, is_slow
from tailback.operators.groups import lookup_join, select_with_fingerprint
from tailback.operators.quantiles import (
    interpolated,
    mean,
    nearest_rank,
    rank_distinct_rows,
)
from tailback.operators.skew import distinct_rows, transform_per_group
from tailback.schemas import COMMUNE, STREET
from tailback.session import spill_to_table


def weekly_profile(jams: DataFrame) -> DataFrame:
    """Aggregate each commune's speeds by UTC weekday and hour for a rush-hour heat map."""
    keys = [*COMMUNE, "weekday", "hour_of_day"]
    calendar_columns = {
        "weekday": iso_weekday("timestamp"),
        "hour_of_day": hour_of_day("timestamp"),
        "utc_day": utc_date("timestamp"),
    }
    readings = jams.filter(all_not_null("timestamp") & has_valid_speed()).withColumns(
        calendar_columns
    )
    return (
        rank_distinct_rows(
            select_with_fingerprint(readings, *keys, "utc_day", "speedkmh"),
            keys,
            "speedkmh",
            split_by=["utc_day"],
        )
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("sightings"),
            count_distinct("utc_day").alias("day_count"),
            mean("speedkmh").alias("mean_speed"),
            interpolated("speedkmh", 50).alias("median_speed"),
            (total("copies", is_slow()) / F.sum("copies")).alias("slow_share"),
        )
    )


def histogram(jams: DataFrame, bin_width: int = 5, upper_bound: int = 100) -> DataFrame:
    """Compute a speed histogram per country, including empty bins.

    Speeds below 0 go in an underflow bin, and speeds at or above ``upper_bound`` in an overflow bin.
    """
    clamped = least(greatest("speedkmh", lit(-bin_width)), lit(upper_bound))
    bin_start = (
        when(clamped < 0, -bin_width)
        .otherwise(floor(clamped / bin_width) * bin_width)
        .cast("int")
    )
    # After aggregation a country has one row per bin, which bounds both the collected list and the window partition.
    country_window = Window.partitionBy("country")
    country_total = F.sum("sightings").over(country_window)
    return (
        select_with_fingerprint(
            jams.filter(is_finite("speedkmh")), "country", "speedkmh"
        )
        .distinct()
        .groupBy("country", bin_start.alias("bin_start"))
        .count()
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("bin_start", "count"))).alias("counts")
        )
        .withColumn(
            "bin_start",
            explode(sequence(lit(-bin_width), lit(upper_bound), lit(bin_width))),
        )
        .select(
            "country",
            "bin_start",
            coalesce(col("counts")[col("bin_start")], lit(0)).alias("sightings"),
        )
        .withColumn("share", col("sightings") / country_total)
        .withColumn(
            "cumulative_share",
            F.sum("sightings").over(country_window.orderBy("bin_start"))
            / country_total,
        )
    )


def street_reliability(jams: DataFrame, min_observations: int = 20) -> DataFrame:
    """Compute each street's travel time and planning time indices against its free-flow (85th percentile) speed."""
    readings = jams.filter(
        all_not_null(*STREET) & is_finite("speedkmh") & (col("speedkmh") > 0)
    )
    travel_time = when(has_valid_length(), 3.6 * col("length") / col("speedkmh"))
    travel_time_aggs = [
        F.sum(travel_time).alias("seconds"),
        count(travel_time).alias("crossings"),
    ]
    return (
        rank_distinct_rows(
            select_with_fingerprint(readings, *STREET, "speedkmh", "length"),
            STREET,
            "speedkmh",
            *travel_time_aggs,
        )
        .filter(col("group_sum") >= min_observations)
        .groupBy(*STREET)
        .agg(
            F.sum("copies").alias("sightings"),
            interpolated("speedkmh", 5).alias("p05_speed"),
            interpolated("speedkmh", 50).alias("median_speed"),
            interpolated("speedkmh", 85).alias("p85_speed"),
            try_divide(F.sum("seconds"), F.sum("crossings")).alias("mean_crossing_s"),
        )
        .select(
            *STREET,
            "sightings",
            "p05_speed",
            "median_speed",
            "p85_speed",
            (col("p85_speed") / col("median_speed")).alias("travel_time_index"),
            (col("p85_speed") / col("p05_speed")).alias("planning_time_index"),
            "mean_crossing_s",
        )
    )


def daily_delay(jams: DataFrame) -> DataFrame:
    """Compute the delay from jams per commune and day, relative to each street's free-flow speed.

    Unlike mean speed, this accounts for inherently slow streets, so communes are comparable. Streets not
    covered by ``street_reliability`` fall back to their commune's free-flow speed. ``sightings`` counts all
    distinct rows; ``standstills`` and ``unmeasured`` rows (no valid speed or length) add no delay.
    """
    is_moving = has_valid_speed() & (col("speedkmh") > 0)
    street_speeds = spill_to_table(
        street_reliability(jams).select(*STREET, "p85_speed"), "street-speeds"
    )
    commune_speeds = (
        rank_distinct_rows(
            select_with_fingerprint(jams.filter(is_moving), *COMMUNE, "speedkmh"),
            COMMUNE,
            "speedkmh",
        )
        .groupBy(*COMMUNE)
        .agg(interpolated("speedkmh", 85).alias("commune_speed"))
    )
    # Deduplication and the join to the street's free-flow speed share a single shuffle by street.
    readings = transform_per_group(
        select_with_fingerprint(jams, *STREET, "timestamp", "speedkmh", "length"),
        STREET,
        lambda df: df.distinct().join(
            street_speeds.hint("shuffle_hash"), list(STREET), "left"
        ),
        if_hot=lambda df: lookup_join(
            distinct_rows(df, ["timestamp"]), street_speeds, STREET, "left"
        ),
    )
    free_flow_speed = coalesce("p85_speed", "commune_speed")
    length = when(is_moving & has_valid_length(), col("length"))
    free_flow_time = F.sum(try_divide(3.6 * length, free_flow_speed))
    delay = total(
        greatest(
            try_divide(3.6 * length, "speedkmh")
            - try_divide(3.6 * length, free_flow_speed),
            lit(0),
        )
    )
    standstills = count_if(col("speedkmh") == 0)
    return (
        lookup_join(
            readings, spill_to_table(commune_speeds, "commune-speeds"), COMMUNE, "left"
        )
        .groupBy(*COMMUNE, utc_date("timestamp").alias("utc_day"))
        .agg(
            count("*").alias("sightings"),
            standstills.alias("standstills"),
            (count("*") - count(length) - standstills).alias("unmeasured"),
            delay.alias("total_delay_s"),
            try_divide(delay, count(length)).alias("mean_delay_s"),
            (delay / F.sum(length) * 1000).alias("delay_s_per_km"),
            (1 + try_divide(delay, free_flow_time)).alias("travel_time_index"),
        )
    )


def usual_speeds(jams: DataFrame, min_observations: int = 10) -> DataFrame:
    """Return the median speed of each street with enough readings, using the lower median for even counts."""
    return (
        rank_distinct_rows(
            select_with_fingerprint(
                jams.filter(all_not_null(*STREET) & has_valid_speed()),
                *STREET,
                "speedkmh",
            ),
            STREET,
            "speedkmh",
        )
        .filter(col("group_sum") >= min_observations)
        .groupBy(*STREET)
        .agg(nearest_rank("speedkmh", 50).alias("usual_speed"))
    )
