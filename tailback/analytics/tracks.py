"""Identify observations of the same jam when the feed id is unavailable, e.g. in history stored with random ids."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.columns import fingerprint, all_not_null
from tailback.functions.times import MINUTE
from tailback.operators.skew import transform_per_group
from tailback.operators.temporal import with_run_start
from tailback.schemas import STREET

_LINK = (*STREET, "streetend")


def with_tracks(jams: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return the distinct timestamped rows, each with a ``track_id`` that does not depend on ``idjam``.

    A jam's street and end street never change in the feed, but the crawler can miss a few consecutive
    visits. A track is therefore a session of observations on one link with no gap longer than ``max_gap``.
    """

    def sessionize(df: DataFrame, small_groups: bool = False) -> DataFrame:
        return with_run_start(
            df.distinct(), _LINK, "timestamp", "timestamp", max_gap, small_groups
        )

    sessionized = transform_per_group(
        jams.filter(all_not_null("timestamp")),
        _LINK,
        partial(sessionize, small_groups=True),
        if_hot=sessionize,
    )
    return sessionized.select(
        *jams.columns, F.hex(fingerprint(*_LINK, "run_start")).alias("track_id")
    )
