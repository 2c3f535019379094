"""Data quality checks: store reconciliation, column completeness and outage detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
    trim,
    upper,
    when,
)

from tailback.analytics.counts import kept
from tailback.functions.columns import is_finite, all_not_null, total
from tailback.functions.times import (
    MINUTE,
    millis_between,
    period_index,
    shift_time,
    utc_date,
)
from tailback.operators.skew import transform_per_group
from tailback.schemas import DOUBLE, RecordKind


def reconcile(store: DataFrame, archive: DataFrame, kind: RecordKind) -> DataFrame:
    """Return ids where store and archive disagree, labelled 'missing', 'orphan', 'stale', 'ahead' or 'differs'.

    Both sides are unioned and aggregated rather than joined, so a heavily skewed id is reduced in parallel.
    """
    archived = kept(archive, kind).filter(all_not_null(kind.id_column, "timestamp"))
    in_store = col("stored")
    in_archive = col("archived")
    timestamp = col("timestamp")
    mismatch_type = (
        when(~in_store, "missing")
        .when(col("archived_at").isNull(), "orphan")
        .when(
            col("stored_at").isNull() | (col("stored_at") < col("archived_at")), "stale"
        )
        .when(col("stored_at") > col("archived_at"), "ahead")
        .when(~col("agrees"), "differs")
    )

    def compare_versions(df: DataFrame) -> DataFrame:
        versions = df.groupBy(kind.columns).agg(
            bool_or(in_store).alias("stored"), bool_or(~in_store).alias("archived")
        )
        return versions.groupBy(col(kind.id_column).alias("id")).agg(
            bool_or(in_store).alias("stored"),
            bool_or(in_store & in_archive).alias("agrees"),
            F.max(when(in_store, timestamp)).alias("stored_at"),
            F.max(when(in_archive, timestamp)).alias("archived_at"),
        )

    combined = store.withColumn("stored", lit(True)).unionByName(
        archived.withColumn("stored", lit(False))
    )
    return (
        transform_per_group(combined, [kind.id_column], compare_versions)
        .select(
            lit(kind.topic).alias("kind"),
            "id",
            mismatch_type.alias("problem"),
            "stored_at",
            "archived_at",
        )
        .filter(all_not_null("problem"))
    )


def profile_completeness(archive: DataFrame, kind: RecordKind) -> DataFrame:
    """Count rows, nulls, blank or invalid values, and distinct values per day and column in a single scan."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    column_structs = [
        struct(
            lit(field.column).alias("column_name"),
            (null_string if field.dtype == DOUBLE else col(field.column)).alias("text"),
            (col(field.column) if field.dtype == DOUBLE else null_double).alias(
                "number"
            ),
        )
        for field in kind.fields
    ]
    is_null = col("text").isNull() & col("number").isNull()
    is_invalid = (trim("text") == "") | (col("number") < 0) | ~is_finite("number")
    return (
        archive.select(
            utc_date("timestamp").alias("utc_day"), inline(array(*column_structs))
        )
        .groupBy("utc_day", "column_name", "text", "number")
        .count()
        .groupBy(lit(kind.topic).alias("kind"), "utc_day", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            total("count", is_null).alias("null_count"),
            total("count", is_invalid).alias("unusable"),
            count_if(~is_null).alias("distinct_values"),
        )
    )


def find_data_gaps(
    jams: DataFrame, alerts: DataFrame, gap_threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find intervals longer than ``gap_threshold`` in which a country has no jams or alerts.

    Such a gap cannot fit inside a time bucket of length ``gap_threshold``, so only each bucket's first and
    last timestamps need sorting, regardless of the country's row count.
    """
    observations = jams.select("country", "timestamp").union(
        alerts.select("country", "timestamp")
    )
    return (
        observations.filter(all_not_null("country", "timestamp"))
        .groupBy("country", period_index("timestamp", gap_threshold).alias("period"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .groupBy(upper("country").alias("country"), "period")
        .agg(F.min("first").alias("silent_until"), F.max("last").alias("last"))
        .withColumn(
            "silent_from",
            lag("last").over(Window.partitionBy("country").orderBy("period")),
        )
        .filter(col("silent_until") > shift_time("silent_from", gap_threshold))
        .select("country", "silent_from", "silent_until")
        .withColumn("silence_ms", millis_between("silent_from", "silent_until"))
    )
