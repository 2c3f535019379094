"""Low-cost approximate analytics for very large archives: sketches, heavy hitters and weighted sampling."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    percentile_approx,
    upper,
    when,
    xxhash64,
)

from tailback.functions.columns import is_finite, all_not_null
from tailback.functions.times import utc_date
from tailback.operators.groups import lookup_join, top_per_group, with_group_aggregates
from tailback.schemas import COMMUNE, STREET


def daily_jam_sketches(jams: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of jam ids per commune and day.

    A sketch takes at most 2 ** ``precision`` bytes; at precision 14 its standard error is 0.8%.
    """
    # Ids are hashed first because a sketch ignores the empty string.
    sketch = hll_sketch_agg(xxhash64("idjam"), precision)
    return (
        jams.filter(all_not_null("idjam", *COMMUNE, "timestamp"))
        .groupBy(*COMMUNE, utc_date("timestamp").alias("utc_day"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def distinct_jam_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct jam counts at the commune-day, commune and country grains.

    Filter ``sketches`` first to restrict the estimates to a date range.
    """
    grouping_sets = [[*COMMUNE, "utc_day"], [*COMMUNE], ["country"]]
    grain = (
        when(all_not_null("utc_day"), "commune_day")
        .when(all_not_null("commune"), "commune")
        .otherwise("country")
    )
    return (
        sketches.groupingSets(grouping_sets, *COMMUNE, "utc_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("jams_estimate"),
        )
        .select(grain.alias("grain"), "*")
    )


def percentile_estimates(
    jams: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate speed and length percentiles per commune, with a relative rank error of at most 1 / ``accuracy``."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        jams.unpivot(list(COMMUNE), ["speedkmh", "length"], "measure", "value")
        .filter(is_finite("value") & (col("value") >= 0))
        .groupBy(*COMMUNE, "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select(
            *COMMUNE, "measure", "value_count", inline(arrays_zip("pct", "estimate"))
        )
        .select(*COMMUNE, "measure", "pct", "value_count", "estimate")
    )


def alert_hotspots(
    alerts: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return the streets that account for at least ``min_share`` of each alert type's reports.

    Map-side aggregation reduces the archive to about one row per street and type, so a sketch would
    save little and ``rows_estimate`` is the exact count.
    """
    counts = (
        alerts.filter(all_not_null(*STREET, "typealert"))
        .groupBy(upper("typealert").alias("alert_type"), *STREET)
        .agg(count("*").alias("rows_estimate"))
    )
    return (
        with_group_aggregates(
            counts, ["alert_type"], F.sum("rows_estimate").alias("type_rows")
        )
        .filter(
            col("rows_estimate") * min_share.denominator
            >= col("type_rows") * min_share.numerator
        )
        .select("alert_type", *STREET, "type_rows", "rows_estimate")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per stratum, with the inverse sampling fraction as ``weight``.

    Rows are selected by content hash, so the sample is deterministic regardless of order, partitioning and retries.
    """
    deduplicated = df.distinct()
    row_hash = xxhash64(lit(seed), *df.columns, *(isnull(name) for name in df.columns))
    sampled = top_per_group(
        deduplicated.withColumn("_lot", row_hash),
        strata,
        ["_lot", *df.columns],
        sample_size,
    )
    weights = deduplicated.groupBy(*strata).agg(
        (count("*") / least(count("*"), lit(sample_size))).alias("weight")
    )
    return lookup_join(sampled.select(df.columns), weights, strata)
