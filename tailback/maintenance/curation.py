"""A curated table of jam observations for analysts, deduplicated and with missing values imputed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tailback.functions.columns import is_finite, all_not_null
from tailback.functions.times import HOUR, micros_between, period_index
from tailback.operators.groups import lookup_join, union_by_name
from tailback.operators.scans import with_nearest_non_null
from tailback.operators.skew import transform_per_group
from tailback.schemas import DOUBLE, JAMS, Field, schema_of, text_columns
from tailback.session import spill_to_table
from tailback.sinks.tables import AppendTable

_MEASURE_COLUMNS = ("length", "speedkmh")


class CuratedJams:
    """The curated table and its quarantined rows. A rebuild replaces both atomically."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schema_of(
            JAMS.schema, text_columns("filled_fields", "reason", "output")
        )
        self._versions = AppendTable(spark, path, schema, ["output"])

    def rebuild(self, jams: DataFrame) -> None:
        reason = when(col("idjam").isNull(), "no_id").when(
            col("timestamp").isNull(), "no_time"
        )
        invalid_df = jams.withColumn("reason", reason).filter(all_not_null("reason"))
        outputs = {"clean": curate(jams), "quarantine": invalid_df}
        output_dfs = (
            df.withColumn("output", lit(name)) for name, df in outputs.items()
        )
        self._versions.append(
            union_by_name(*output_dfs), f"version-{self._versions.next_number()}"
        )

    def clean(self) -> DataFrame:
        return self._current("clean").select(*JAMS.columns, "filled_fields")

    def quarantined(self) -> DataFrame:
        return self._current("quarantine").select(*JAMS.columns, "reason")

    def _current(self, output: str) -> DataFrame:
        return self._versions.read(self._versions.commits()[-1:]).filter(
            col("output") == output
        )


def curate(jams: DataFrame) -> DataFrame:
    """Deduplicate by id and timestamp, keeping each field's minimum valid value, then impute missing values.

    Speed and length are interpolated over time from the same jam's nearest readings. Commune is set by majority
    vote among the street's observations. Imputed fields are listed in ``filled_fields`` and never fill others.
    """
    valid_df = jams.filter(all_not_null("idjam", "timestamp"))
    observations = transform_per_group(
        valid_df,
        ["idjam"],
        partial(_with_estimates, small_groups=True),
        if_hot=_with_estimates,
    )
    observations = spill_to_table(observations, "observations")
    street_keys = ["country", "streetname"]
    majority_communes = (
        observations.filter(all_not_null(*street_keys, "commune"))
        .groupBy(*street_keys, "commune")
        .count()
        .groupBy(*street_keys)
        .agg(
            when(2 * F.max("count") > F.sum("count"), max_by("commune", "count")).alias(
                "likely_commune"
            )
        )
    )
    fillable_columns = ("commune", *_MEASURE_COLUMNS)
    filled_names = (
        when(col(name).isNull() & all_not_null(f"likely_{name}"), name)
        for name in fillable_columns
    )
    filled_columns = {
        name: coalesce(name, f"likely_{name}") for name in fillable_columns
    }
    # Materialize before joining, otherwise the join output would inherit the aggregation's partition count.
    majority_communes = spill_to_table(majority_communes, "majorities")
    joined_df = transform_per_group(
        observations,
        street_keys,
        lambda df: df.join(majority_communes.hint("shuffle_hash"), street_keys, "left"),
        if_hot=lambda df: lookup_join(df, majority_communes, street_keys, "left"),
    )
    imputed_df = joined_df.withColumns(
        {**filled_columns, "filled_fields": concat_ws(",", *filled_names)}
    )
    return imputed_df.select(*JAMS.columns, "filled_fields")


def _with_estimates(jams: DataFrame, small_groups: bool = False) -> DataFrame:
    deduplicated_df = jams.groupBy("idjam", "timestamp").agg(
        *map(_min_valid_value, JAMS.attributes)
    )
    readings = {
        name: when(all_not_null(name), struct("timestamp", col(name).alias("value")))
        for name in _MEASURE_COLUMNS
    }
    bucket = None if small_groups else period_index("timestamp", HOUR)
    neighbours_df = with_nearest_non_null(
        deduplicated_df, ["idjam"], "timestamp", bucket, readings
    )
    return neighbours_df.select(*JAMS.columns, *map(_interpolate, _MEASURE_COLUMNS))


def _min_valid_value(field: Field) -> Column:
    value = col(field.column)
    is_valid = is_finite(value) & (value >= 0) if field.dtype == DOUBLE else value != ""
    return F.min(when(is_valid, value)).alias(field.column)


def _interpolate(name: str) -> Column:
    before = col(f"{name}_before")
    after = col(f"{name}_after")
    fraction = try_divide(
        *(
            micros_between(before["timestamp"], end)
            for end in ("timestamp", after["timestamp"])
        )
    )
    interpolated = before["value"] + (after["value"] - before["value"]) * fraction
    return coalesce(interpolated, before["value"], after["value"]).alias(
        f"likely_{name}"
    )
