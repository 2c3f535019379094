"""Select which captured HTTP response to process for each visit."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, struct, when

from tailback.defaults import FEED_URL_MARKER, LISTEN_TIME
from tailback.functions.times import shift_time


@dataclass(frozen=True)
class ResponseFilter:
    """Filters a visit's responses by URL substring and listening window."""

    url_marker: str = FEED_URL_MARKER
    listen_time: timedelta = LISTEN_TIME

    def is_feed(self) -> Column:
        return col("url").contains(self.url_marker)

    def is_candidate(self) -> Column:
        """Check whether the row is a feed response that arrived within the visit's listening window."""
        arrival = col("response_ts")
        return (
            self.is_feed()
            & (arrival >= col("listen_start"))
            & (arrival < shift_time("listen_start", self.listen_time))
        )

    def candidates(self, captures_df: DataFrame) -> DataFrame:
        return captures_df.filter(self.is_candidate())

    def chosen(self, captures_df: DataFrame, *keys: str) -> DataFrame:
        """Return each visit's last candidate, if any, even if malformed. ``keys`` are extra grouping columns."""
        return last_response(self.candidates(captures_df), "visit_id", *keys)

    def visits(self, captures_df: DataFrame, *keys: str) -> DataFrame:
        """Like ``chosen``, but also return visits with no candidate, with a null ``response_ts``."""
        return last_response(captures_df, "visit_id", *keys, among=self.is_candidate())


DEFAULT_RESPONSE_FILTER = ResponseFilter()


def last_response(
    responses_df: DataFrame, *keys: str, among: Column | None = None
) -> DataFrame:
    """Return the row with the highest ``response_seq`` for each key, ranking nulls lowest.

    Using an aggregation supports streaming DataFrames and drops superseded bodies before the shuffle.
    """
    # Wrap the sequence number in a struct so nulls are comparable; max_by would otherwise skip them.
    sort_key = (
        struct("response_seq") if among is None else when(among, struct("response_seq"))
    )
    aggregates = [
        max_by(name, sort_key).alias(name)
        for name in responses_df.columns
        if name not in keys
    ]
    return responses_df.groupBy(*keys).agg(*aggregates)


def select_response_with_candidate_count(
    captures_df: DataFrame, response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER
) -> DataFrame:
    """Return each visit's selected response and its number of distinct candidates."""
    counts_df = (
        response_filter.candidates(captures_df)
        .select("visit_id", "response_seq")
        .distinct()
        .groupBy("visit_id")
        .agg(count("*").alias("candidates"))
    )
    selected_df = response_filter.chosen(captures_df).select(
        "visit_id", "response_seq", "response_ts", "url", "body"
    )
    return selected_df.join(counts_df, "visit_id")
