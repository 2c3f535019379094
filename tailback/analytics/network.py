"""Graph analytics on the street network, where each jam is an edge from its street to its end street."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from tailback.analytics.counts import with_window_start
from tailback.functions.columns import fingerprint, all_not_null
from tailback.functions.times import (
    MICROSECOND,
    MINUTE,
    micros_between,
    shift_time,
    utc_date,
)
from tailback.functions.traffic import (
    has_valid_length,
    has_valid_speed,
    is_alert_type,
    is_slow,
    street_key,
)
from tailback.operators.graphs import (
    find_shortest_paths,
    components_in_array,
    find_nearest_origins,
    page_rank,
    with_component,
)
from tailback.operators.groups import lookup_join, select_with_fingerprint
from tailback.operators.skew import transform_by_group_size
from tailback.operators.temporal import with_latest_event
from tailback.schemas import COMMUNE, STREET
from tailback.session import materialize, spill_to_table

_GRAPH_KEYS = (*COMMUNE, "window_start")


def spillback(jams: DataFrame, max_lag: timedelta = 10 * MINUTE) -> DataFrame:
    """Measure, per link, how often and how soon a slow jam follows one on the downstream street."""
    link_keys = [*STREET, "streetend"]
    onsets = materialize(
        jams.filter(all_not_null("idjam", *STREET, "timestamp") & is_slow())
        .groupBy(*link_keys, "idjam")
        .agg(F.min("timestamp").alias("onset"))
        .drop("idjam")
    )
    joined_onsets = with_latest_event(
        onsets.filter(col("streetend") != col("streetname")).withColumn(
            "street", street_key("streetend")
        ),
        onsets.withColumn("street", street_key()),
        ["street"],
        # The downstream jam must start strictly earlier.
        probe_time=shift_time("onset", -MICROSECOND),
        event_time=col("onset"),
        within=max_lag - MICROSECOND,
        value=col("onset"),
        name="leader_onset",
    )
    return joined_onsets.groupBy(*link_keys).agg(
        count("*").alias("jams"),
        count("leader_onset").alias("followers"),
        (count("leader_onset") / count("*")).alias("follow_share"),
        (avg(micros_between("leader_onset", "onset")) / 1000).alias("mean_lag_ms"),
    )


def gridlock_clusters(jams: DataFrame, max_rows_in_array: int = 500) -> DataFrame:
    """Find the connected components of streets linked by slow jams, per commune and window.

    Nearly all of these graphs are tiny, so each is processed within one row after a single shuffle. Those
    with more than ``max_rows_in_array`` observations use the distributed algorithm.
    """
    links = with_window_start(jams.filter(all_not_null(*STREET) & is_slow())).select(
        *_GRAPH_KEYS, "streetname", "streetend", "idjam"
    )
    return transform_by_group_size(
        links,
        _GRAPH_KEYS,
        max_rows_in_array,
        small=_small_gridlocks,
        large=_large_gridlocks,
    )


def _small_gridlocks(links: DataFrame) -> DataFrame:
    edges = transform(
        "links", lambda link: array_compact(array(link.streetname, link.streetend))
    )
    cluster_links = F.filter(
        "links", lambda link: array_contains("cluster", link.streetname)
    )
    return (
        links.groupBy(*_GRAPH_KEYS)
        .agg(collect_set(struct("streetname", "streetend", "idjam")).alias("links"))
        .withColumn("cluster", explode(components_in_array(array_distinct(edges))))
        .withColumns(
            {
                "cluster_name": array_min("cluster"),
                "cluster_size": size("cluster").cast("long"),
                "cluster_jams": size(
                    array_distinct(array_compact(cluster_links["idjam"]))
                ).cast("long"),
            }
        )
        .select(
            *_GRAPH_KEYS,
            explode("cluster").alias("streetname"),
            "cluster_name",
            "cluster_size",
            "cluster_jams",
        )
    )


def _large_gridlocks(links: DataFrame) -> DataFrame:
    node_ids = {
        "source": fingerprint(*_GRAPH_KEYS, "streetname"),
        "target": when(
            all_not_null("streetend"), fingerprint(*_GRAPH_KEYS, "streetend")
        ),
    }
    links = materialize(links.distinct().withColumns(node_ids))
    endpoints = array(
        struct("streetname", col("source").alias("node")),
        struct(col("streetend").alias("streetname"), col("target").alias("node")),
    )
    streets = links.select(*_GRAPH_KEYS, "idjam", inline(endpoints)).filter(
        all_not_null("node")
    )
    streets = materialize(
        with_component(streets, links.select("source", "target")).drop("node")
    )
    clusters = streets.groupBy("component").agg(
        F.min("streetname").alias("cluster_name"),
        count_distinct("streetname").alias("cluster_size"),
        count_distinct("idjam").alias("cluster_jams"),
    )
    return lookup_join(streets.drop("idjam").distinct(), clusters, ["component"]).drop(
        "component"
    )


def bottleneck_rank(
    jams: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each street, weighting links by their number of distinct slow jams."""
    is_link = (
        all_not_null("idjam", *COMMUNE)
        & (col("streetname") != col("streetend"))
        & is_slow()
    )
    links = materialize(
        jams.filter(is_link)
        .groupBy(*STREET, "streetend")
        .agg(count_distinct("idjam").alias("weight"))
        .withColumns({"source": street_key(), "target": street_key("streetend")})
    )
    streets = (
        links.select(*STREET, col("source").alias("node"), lit(0).alias("weight"))
        .union(links.select(*COMMUNE, "streetend", "target", "weight"))
        .groupBy(*STREET, "node")
        .agg(F.sum("weight").alias("jams_in"))
    )
    scores = page_rank(links.select("source", "target", "weight"), iterations, damping)
    return streets.join(scores, "node").drop("node")


def closure_reach(alerts: DataFrame, jams: DataFrame) -> DataFrame:
    """Find every street upstream of a road closure per day, with the nearest closure and the hop count to it."""
    reversed_links = jams.filter(all_not_null(*STREET, "streetend")).select(
        *COMMUNE, col("streetend").alias("source"), col("streetname").alias("target")
    )
    closures = _closures(alerts).withColumnRenamed("closed_street", "node")
    return find_nearest_origins(reversed_links, closures, COMMUNE, ["utc_day"]).select(
        *COMMUNE,
        "utc_day",
        col("node").alias("streetname"),
        "hops",
        col("origin").alias("closed_street"),
    )


def closure_detours(alerts: DataFrame, jams: DataFrame) -> DataFrame:
    """Find the fastest detour per day and closed street, between its busiest open inbound and outbound streets.

    Detours use only open streets. A link's cost is the mean travel time through its jams.
    """
    day_keys = [*COMMUNE, "utc_day"]
    closure_keys = [*COMMUNE, "utc_day", "closed_street"]
    closures = spill_to_table(_closures(alerts).distinct(), "closures")
    is_link = all_not_null(*COMMUNE) & (col("streetname") != col("streetend"))
    valid_jams = jams.filter(
        is_link & has_valid_speed() & (col("speedkmh") > 0) & has_valid_length()
    )
    links = (
        select_with_fingerprint(valid_jams, *STREET, "streetend", "speedkmh", "length")
        .distinct()
        .groupBy(
            *COMMUNE,
            col("streetname").alias("source"),
            col("streetend").alias("target"),
        )
        .agg(
            avg(3.6 * col("length") / col("speedkmh")).alias("cost"),
            count("*").alias("uses"),
        )
    )
    links = lookup_join(links, closures.select(day_keys).distinct(), COMMUNE)
    for end in ("source", "target"):
        closure_lookup = closures.select(
            *day_keys,
            col("closed_street").alias(end),
            col("closed_street").alias(f"closed_{end}"),
        )
        links = lookup_join(links, closure_lookup, [*day_keys, end], "left")
    links = spill_to_table(links, "daily-links")

    def find_open_neighbours(closed_end: str, open_end: str) -> DataFrame:
        incident_links = links.filter(
            all_not_null(f"closed_{closed_end}") & col(f"closed_{open_end}").isNull()
        )
        return incident_links.select(
            *day_keys,
            col(closed_end).alias("closed_street"),
            col(open_end).alias("street"),
            "uses",
        )

    busiest_street = F.min(struct(-col("uses"), "street"))["street"]
    inbound = (
        find_open_neighbours("target", "source")
        .groupBy(closure_keys)
        .agg(busiest_street.alias("from_street"))
    )
    endpoints = lookup_join(closures, inbound, closure_keys, "left")
    outbound_candidates = lookup_join(
        find_open_neighbours("source", "target"), endpoints, closure_keys
    )
    outbound = (
        outbound_candidates.filter("street IS DISTINCT FROM from_street")
        .groupBy(closure_keys)
        .agg(busiest_street.alias("to_street"))
    )
    endpoints = materialize(lookup_join(endpoints, outbound, closure_keys, "left"))

    route_keys = ["from_street", "to_street"]
    open_links = links.filter(coalesce("closed_source", "closed_target").isNull())
    origins = endpoints.filter(all_not_null(*route_keys)).withColumn(
        "node", col("from_street")
    )
    detours = find_shortest_paths(
        open_links.select(*day_keys, "source", "target", "cost"),
        origins,
        day_keys,
        route_keys,
        "to_street",
    )
    return lookup_join(endpoints, detours, [*day_keys, *route_keys], "left").select(
        *closure_keys, *route_keys, col("cost").alias("detour_s")
    )


def _closures(alerts: DataFrame) -> DataFrame:
    return alerts.filter(
        all_not_null(*STREET, "timestamp") & is_alert_type("ROAD_CLOSED")
    ).select(
        *COMMUNE,
        utc_date("timestamp").alias("utc_day"),
        col("streetname").alias("closed_street"),
    )
