"""Collector batch jobs that parse captured visits and publish their observations as messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tailback.ingest.payloads import element_count, observations, parse_bodies
from tailback.ingest.responses import DEFAULT_RESPONSE_FILTER, ResponseFilter
from tailback.ingest.views import load_views
from tailback.messages import encode
from tailback.operators.groups import lookup_join
from tailback.session import cached, materialize
from tailback.sources.topics import Topics


def feed_observations(
    captures_df: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Extract the jams and alerts from each visit's last feed response. A malformed response yields no rows."""
    return observations(parse_bodies(response_filter.chosen(captures_df)), "visit_id")


def publish_captures(
    captures_df: DataFrame,
    topics: Topics,
    tag: str,
    response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER,
) -> None:
    """Publish one message per jam and alert extracted from the captured visits."""
    topics.publish(encode(feed_observations(captures_df, response_filter)), tag)


def publish_listed_views(
    view_lists_df: DataFrame,
    captures_df: DataFrame,
    topics: Topics,
    tag: str,
    response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER,
) -> DataFrame:
    """Publish observations for the listed views only, and return visit, failure and message counts per view."""
    urls_df = materialize(
        load_views(view_lists_df).select(col("url").alias("page_url")).distinct()
    )
    visits_df = lookup_join(
        response_filter.visits(captures_df, "page_url"),
        urls_df,
        ["page_url"],
        "left_semi",
    )
    with cached(
        parse_bodies(visits_df.select("page_url", "response_ts", "body"))
    ) as payloads_df:
        topics.publish(encode(observations(payloads_df)), tag)
        counts_df = payloads_df.groupBy("page_url").agg(
            count("*").alias("visits"),
            count_if(~col("usable")).alias("failed_visits"),
            F.sum(element_count("jams")).alias("jam_messages"),
            F.sum(element_count("alerts")).alias("alert_messages"),
        )
        return materialize(
            urls_df.join(counts_df, "page_url", "left")
            .fillna(0)
            .withColumnRenamed("page_url", "url")
        )
