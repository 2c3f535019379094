"""Clustering of streets by their time-of-day congestion profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tailback.functions.columns import all_not_null
from tailback.functions.times import hour_of_day
from tailback.functions.traffic import is_slow
from tailback.operators.groups import select_with_fingerprint, with_group_aggregates
from tailback.schemas import STREET
from tailback.session import materialize


def build_daily_profiles(jams: DataFrame, min_observations: int = 20) -> DataFrame:
    """Compute each street's ``profile``: the fraction of its slow observations in each of the 24 UTC hours."""
    profile = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("sightings"),
    )
    # Rows are counted per hour first, so a street's list has at most 24 entries.
    return (
        select_with_fingerprint(
            jams.filter(all_not_null(*STREET, "timestamp") & is_slow()),
            *STREET,
            "timestamp"
        )
        .distinct()
        .groupBy(*STREET, hour_of_day("timestamp").alias("hour"))
        .count()
        .groupBy(*STREET)
        .agg(
            F.sum("count").alias("sightings"),
            F.min(struct(-col("count"), "hour"))["hour"].alias("peak_hour"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("sightings") >= min_observations)
        .select(*STREET, "sightings", "peak_hour", profile.alias("profile"))
    )


def cluster_streets(jams: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster the daily profiles with k-means and compute each street's distance to its cluster centroid."""
    streets = materialize(build_daily_profiles(jams)).withColumn(
        "features", array_to_vector("profile")
    )
    min_profile, max_profile = streets.agg(F.min("profile"), F.max("profile")).first()
    if min_profile == max_profile:
        # Spark's k-means fails with fewer than two distinct points.
        assigned = streets.withColumn("cluster_no", lit(0))
    else:
        assigned = (
            KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster_no")
            .fit(streets)
            .transform(streets)
        )
    # Recompute the centroids, since the fitted ones lag one iteration behind the final assignment.
    centroid = vector_to_array(Summarizer.mean(col("features")))
    squared_diffs = zip_with(
        "profile", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return with_group_aggregates(
        assigned, ["cluster_no"], centroid.alias("centre")
    ).select(
        *STREET, "sightings", "peak_hour", "cluster_no", distance.alias("distance")
    )
