"""Default business rules shared by all jobs unless overridden."""

from datetime import timedelta

# Feed response matching: the required URL substring and the listening window of each visit.
FEED_URL_MARKER = "/api/georss"
LISTEN_TIME = timedelta(seconds=10)

# Traffic statistics: the speed below which a jam is slow, the aggregation window and the allowed lateness.
SLOW_THRESHOLD_KMH = 20.0
COUNT_WINDOW = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=10)
