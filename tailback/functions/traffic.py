"""Column expressions for jam and alert observations."""

from pyspark.sql import Column
from pyspark.sql.functions import col, upper

from tailback.defaults import SLOW_THRESHOLD_KMH
from tailback.functions.columns import fingerprint, is_finite
from tailback.schemas import COMMUNE


def is_slow(threshold_kmh: float = SLOW_THRESHOLD_KMH) -> Column:
    """Check whether the speed is below the threshold. Zero and negative speeds are slow; null and NaN are not."""
    return col("speedkmh") < threshold_kmh


def has_valid_speed() -> Column:
    """Check whether the speed is finite and non-negative. The feed uses -1 for unknown."""
    return is_finite("speedkmh") & (col("speedkmh") >= 0)


def has_valid_length() -> Column:
    """Check whether the length is finite and positive."""
    return is_finite("length") & (col("length") > 0)


def is_alert_type(alert_type: str) -> Column:
    """Match the feed's alert type case-insensitively. ``alert_type`` must be uppercase."""
    return upper("typealert") == alert_type


def street_key(street_column: str = "streetname") -> Column:
    """Hash the commune and street name into a 16-byte key. Names can be kilobytes long and slow to sort."""
    return fingerprint(*COMMUNE, street_column)
