"""Crawl quality analytics: visit outcomes, feed schema drift and map view coverage."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from tailback.functions.columns import all_not_null, with_column_once
from tailback.functions.json_values import json_type
from tailback.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    period_index,
)
from tailback.ingest.payloads import (
    element_count,
    element_id,
    elements,
    parse_bodies,
    records,
)
from tailback.ingest.responses import DEFAULT_RESPONSE_FILTER, ResponseFilter
from tailback.operators.groups import lookup_join, union_by_name, with_group_aggregates
from tailback.operators.scans import with_previous
from tailback.operators.sets import find_minimal_set_cover, count_overlaps
from tailback.operators.skew import transform_per_group
from tailback.schemas import KINDS, TOPICS
from tailback.session import materialize, spill_to_table


def visit_outcomes(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Return each visit's status ('no_response', 'invalid_json', 'no_alerts' or 'ok') and element count per topic."""
    status = (
        when(col("response_ts").isNull(), "no_response")
        .when(~col("usable"), "invalid_json")
        .when(col("alerts").isNull(), "no_alerts")
        .otherwise("ok")
    )
    topic_counts = [element_count(topic).alias(topic) for topic in TOPICS]
    return parse_bodies(response_filter.visits(captures)).select(
        "visit_id", status.alias("status"), *topic_counts
    )


def hourly_health(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Compute failed visit counts and mean feed response latency per city and hour."""
    keys = ["city", "hour_start"]
    captures = captures.withColumn("hour_start", floor_time("listen_start", HOUR))
    has_response = col("response_ts").isNotNull()
    health = (
        parse_bodies(response_filter.visits(captures, *keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("visits"),
            count_if(~has_response).alias("no_response"),
            count_if(has_response & ~col("usable")).alias("invalid_json"),
            avg(col("usable").cast("double")).alias("usable_share"),
            (avg(micros_between("listen_start", "response_ts")) / 1000).alias(
                "mean_wait_ms"
            ),
        )
    )
    page_counts = captures.groupBy(*keys).agg(count_distinct("page_url").alias("pages"))
    return lookup_join(health, page_counts, keys).select(
        *keys,
        "visits",
        "pages",
        "no_response",
        "invalid_json",
        "usable_share",
        "mean_wait_ms",
    )


def field_census(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Profile the feed's schema: which fields occur, their JSON types, and whether ingestion reads them."""
    responses = captures.filter(response_filter.is_feed())
    response_keys = ["visit_id", "response_seq"]
    fields = try_variant_get("element", "$", "map<string, variant>")
    objects = with_column_once(
        elements(parse_bodies(responses), *response_keys), "fields", fields
    ).filter(all_not_null("fields"))
    # Count each record once, on its first field or on the null placeholder if it has no fields.
    per_response = (
        objects.select(
            *response_keys,
            "topic",
            posexplode_outer("fields").alias("no", "field_name", "value"),
        )
        .groupBy(
            *response_keys,
            col("topic").alias("kind"),
            "field_name",
            schema_of_variant("value").alias("sql_type"),
        )
        .agg(
            count("*").alias("records"),
            count_if(coalesce("no", lit(0)) == 0).alias("led"),
        )
    )
    # Dividing by the number of copies deduplicates responses without shuffling their bodies.
    copy_counts = responses.groupBy(response_keys).agg(count("*").alias("copies"))
    # Force a sort-merge join: Spark sizes exploded rows from the compressed bodies and would broadcast millions.
    counts = materialize(
        lookup_join(per_response, copy_counts.hint("merge"), response_keys)
        .groupBy("kind", "field_name", "sql_type")
        .agg(
            *(
                F.sum(expr(f"{name} div copies")).alias(name)
                for name in ("records", "led")
            )
        )
    )
    ingested_fields = [
        f"{kind.topic}.{field.feed_key}" for kind in KINDS for field in kind.fields
    ]
    return (
        with_group_aggregates(counts, ["kind"], F.sum("led").alias("of_kind"))
        .filter(all_not_null("field_name"))
        .groupBy("kind", "field_name", json_type("sql_type").alias("json_type"))
        .agg(
            F.sum("records").alias("records"),
            (F.sum("records") / F.max("of_kind")).alias("share"),
        )
        .withColumn(
            "is_read", concat_ws(".", "kind", "field_name").isin(ingested_fields)
        )
    )


def superseded_records(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Find jams and alerts present in an earlier response of a visit but missing from its chosen response."""
    candidates = response_filter.candidates(captures).select(
        "visit_id", "response_seq", "body"
    )
    seq = col("response_seq")
    # Only visits with multiple candidate responses can have superseded records, so parse only their bodies.
    multi_response_visits = (
        candidates.groupBy("visit_id")
        .agg(
            F.max(seq).alias("chosen_seq"),
            ((F.min(seq) < F.max(seq)) | bool_or(seq.isNull())).alias("contested"),
        )
        .filter("contested")
    )
    return (
        elements(
            parse_bodies(lookup_join(candidates, multi_response_visits, ["visit_id"])),
            "visit_id",
            "response_seq",
            "chosen_seq",
        )
        .groupBy(
            "visit_id",
            "chosen_seq",
            col("topic").alias("kind"),
            element_id(col("element")).alias("id"),
        )
        .agg(F.max(seq).alias("last_seq"))
        .filter(all_not_null("id") & ~col("last_seq").eqNullSafe(col("chosen_seq")))
        .drop("chosen_seq")
    )


def listing_audit(views: DataFrame, captures: DataFrame) -> DataFrame:
    """Reconcile listed and visited views, returning each with the first ``problem`` that applies, if any.

    The problems are 'unlisted', 'unvisited', 'conflicting_city' and 'listed_twice'.
    """
    listed = views.groupBy("url").agg(
        count("*").alias("listings"),
        (F.min("city") != F.max("city")).alias("conflicting"),
    )
    visited = captures.groupBy(col("page_url").alias("url")).agg(
        count_distinct("visit_id").alias("visits"),
        F.max("listen_start").alias("last_visit"),
    )
    problem = (
        when(col("listings") == 0, "unlisted")
        .when(col("visits") == 0, "unvisited")
        .when(col("conflicting"), "conflicting_city")
        .when(col("listings") > 1, "listed_twice")
    )
    joined = listed.join(visited, "url", "full").fillna(0, ["listings", "visits"])
    return joined.select(
        "url", "listings", "visits", "last_visit", problem.alias("problem")
    )


def view_overlap(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Return pairs of views that share jams, with the Jaccard similarity of their jam sets."""
    view_jams = _jams_by_view(captures, response_filter)
    jam_counts = view_jams.groupBy("owner").count()
    pairs = count_overlaps(view_jams).toDF("url_a", "url_b", "shared")
    for side in "ab":
        pairs = lookup_join(
            pairs, jam_counts.toDF(f"url_{side}", f"jams_{side}"), [f"url_{side}"]
        )
    jaccard = col("shared") / (col("jams_a") + col("jams_b") - col("shared"))
    return pairs.select(
        "url_a", "url_b", "jams_a", "jams_b", "shared", jaccard.alias("jaccard")
    )


def minimal_view_cover(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Flag a minimal set cover as ``kept``: views that together report every jam, with none redundant."""
    view_jams = _jams_by_view(captures, response_filter)
    return (
        union_by_name(
            captures.select("page_url"),
            view_jams.toDF("page_url", "idjam"),
            find_minimal_set_cover(view_jams).select(
                col("owner").alias("page_url"), lit(True).alias("kept")
            ),
        )
        .groupBy("page_url")
        .agg(count("idjam").alias("jams"), (count("kept") > 0).alias("kept"))
    )


def snapshot_changes(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Count the jams that appeared, stayed and cleared between consecutive usable visits of a view."""
    # A visit's ids come from a single response body, so they fit in one row.
    usable_responses = parse_bodies(
        response_filter.chosen(captures, "page_url")
    ).filter("is_object")
    visits = spill_to_table(
        usable_responses.select(
            "page_url", "visit_id", "response_ts", _jam_ids().alias("ids")
        ),
        "visits",
    )

    def with_previous_visit(df: DataFrame, bucket: Column | None = None) -> DataFrame:
        order_by = ["response_ts", "visit_id"]
        return with_previous(
            df, ["page_url"], order_by, bucket, struct("visit_id", "ids"), "previous"
        )

    previous_ids = coalesce("previous.ids", array())
    return (
        transform_per_group(
            visits,
            ["page_url"],
            with_previous_visit,
            if_hot=partial(
                with_previous_visit, bucket=period_index("response_ts", MINUTE)
            ),
        )
        .withColumn("stayed", size(array_intersect("ids", previous_ids)).cast("long"))
        .select(
            "page_url",
            "visit_id",
            col("previous.visit_id").alias("previous_visit_id"),
            (size("ids") - col("stayed")).alias("appeared"),
            "stayed",
            (size(previous_ids) - col("stayed")).alias("cleared"),
        )
    )


def commune_coverage(
    captures: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Report which communes are actually covered by the views listed under each city."""
    feed_records = records(
        parse_bodies(response_filter.chosen(captures)), "visit_id", "city"
    ).filter("is_record")
    distinct_id_counts = [
        count_distinct(when(col("topic") == topic, col("id"))).alias(topic)
        for topic in TOPICS
    ]
    return feed_records.groupBy("city", "country", "commune").agg(
        count_distinct("visit_id").alias("visits"),
        count("*").alias("records"),
        *distinct_id_counts,
    )


def _jam_ids() -> Column:
    return coalesce(
        array_distinct(array_compact(transform("jams", element_id))), array()
    )


def _jams_by_view(captures: DataFrame, response_filter: ResponseFilter) -> DataFrame:
    payloads = parse_bodies(captures.filter(response_filter.is_feed()))
    view_jams = payloads.select(
        col("page_url").alias("owner"), explode(_jam_ids()).alias("item")
    ).distinct()
    return spill_to_table(view_jams, "view-jams")
