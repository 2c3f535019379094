"""Heat maps and spatial joins on the feed's coordinates, which are not included in messages or archives."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    cos,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    radians,
    sequence,
    struct,
    transform,
    try_variant_get,
    when,
)

from tailback.functions.columns import all_not_null, with_column_once
from tailback.functions.geo import (
    METRES_PER_DEGREE,
    is_within_map_bounds,
    metres_to_segment,
    tile_x,
    tile_y,
)
from tailback.functions.json_values import json_number
from tailback.functions.times import HOUR, MINUTE, floor_time, period_index, shift_time
from tailback.functions.traffic import is_slow
from tailback.ingest.payloads import element_id, elements, parse_bodies
from tailback.ingest.responses import DEFAULT_RESPONSE_FILTER, ResponseFilter
from tailback.operators.groups import lookup_join
from tailback.schemas import ALERTS, JAMS
from tailback.session import spill_to_table

# Maximum absolute latitude of a valid point and cell size of the finest grid, both in degrees.
_MAX_Y = 85
_MIN_CELL_SIZE = 0.01


def located_records(
    captures: DataFrame,
    line_key: str = "path",
    point_key: str = "spot",
    response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER,
) -> DataFrame:
    """Return one row with a ``longitude`` and ``latitude`` per point of each captured jam and alert.

    A jam's points are the array under ``line_key``, and an alert's point is the object under ``point_key``.
    Each point has numeric ``x`` and ``y`` fields. Records without an id or an in-bounds point are dropped.
    """
    jam_points = try_variant_get("element", f"$.{line_key}", "array<variant>")
    alert_points = array(try_variant_get("element", f"$.{point_key}", "variant"))
    points = (
        elements(parse_bodies(response_filter.chosen(captures)), "response_ts")
        .withColumn("id", element_id(col("element")))
        .withColumn(
            "speedkmh", json_number(try_variant_get("element", "$.speedKMH", "variant"))
        )
        .withColumn(
            "point",
            explode(
                when(col("topic") == JAMS.topic, jam_points).otherwise(alert_points)
            ),
        )
    )
    x, y = (
        json_number(try_variant_get("point", f"$.{axis}", "variant")) for axis in "xy"
    )
    return (
        with_column_once(
            points, "position", struct(x.alias("longitude"), y.alias("latitude"))
        )
        .select(
            "topic",
            "id",
            col("response_ts").alias("timestamp"),
            "speedkmh",
            "position.*",
        )
        .filter(all_not_null("id") & is_within_map_bounds("longitude", "latitude"))
    )


def tile_counts(points: DataFrame, zoom: int = 14) -> DataFrame:
    """Count distinct jams, slow jams and alerts per hour and web-map tile.

    A jam is counted in every tile that contains one of its points.
    """
    hour = floor_time("timestamp", HOUR).alias("hour_start")
    tile_columns = [
        tile_x("longitude", zoom).alias("tile_x"),
        tile_y("latitude", zoom).alias("tile_y"),
    ]
    is_jam = col("topic") == JAMS.topic
    return (
        points.groupBy(hour, *tile_columns, "topic", "id")
        .agg(bool_or(is_slow()).alias("is_slow"))
        .groupBy("hour_start", "tile_x", "tile_y")
        .agg(
            count_if(is_jam).alias("jams"),
            count_if(is_jam & col("is_slow")).alias("slow_jams"),
            count_if(col("topic") == ALERTS.topic).alias("alerts"),
        )
        .select(lit(zoom).alias("zoom"), "*")
    )


def nearest_jams(
    captures: DataFrame,
    radius_m: int = 250,
    tolerance: timedelta = 10 * MINUTE,
    response_filter: ResponseFilter = DEFAULT_RESPONSE_FILTER,
) -> DataFrame:
    """Find the nearest jam within ``radius_m`` for each alert and location.

    The jam must have been observed within ``tolerance`` of the alert's first observation at that location.

    Alert locations are joined to jam path segments on grid cell and time bucket. Each segment is indexed at
    the finest grid level whose cell size covers its buffered bounding box, so it overlaps at most four cells
    regardless of its length. Repeated observations are deduplicated before the join.
    """
    observations = spill_to_table(_observed_points(captures, response_filter), "points")
    probe_keys = ["x", "y", "first_seen"]
    alerts = (
        observations.filter(col("topic") == ALERTS.topic)
        .groupBy(
            col("id").alias("idalert"),
            *(col("points")[0][axis].alias(axis) for axis in "xy"),
        )
        .agg(F.min("response_ts").alias("first_seen"))
    )
    segments = spill_to_table(
        _segment_cells(
            observations.filter(col("topic") == JAMS.topic), radius_m, tolerance
        ),
        "cells",
    )
    # Safe to collect: cell size doubles at each level, so fewer than twenty levels cover the globe.
    levels = lit(
        [level for (level,) in segments.select("level").distinct().collect()]
    ).cast("array<long>")
    period = period_index("first_seen", tolerance)
    probes = (
        alerts.select(probe_keys)
        .distinct()
        .withColumn("level", explode(levels))
        .withColumn("period", explode(sequence(period - 1, period + 1)))
        .withColumns({f"cell_{axis}": _cell(col(axis)) for axis in "xy"})
    )
    distance = F.round(
        metres_to_segment(struct("x", "y"), col("start"), col("end"))
    ).cast("int")
    nearest = (
        probes.join(segments, ["level", "cell_x", "cell_y", "period"])
        .filter(
            col("first_seen").between(
                shift_time("earliest", -tolerance), shift_time("latest", tolerance)
            )
        )
        .groupBy(probe_keys)
        .agg(F.min(struct(distance.alias("distance_m"), "idjam")).alias("nearest"))
        .filter(col("nearest.distance_m") <= radius_m)
    )
    return lookup_join(alerts, nearest, probe_keys, "left").select(
        "idalert", *probe_keys, "nearest.idjam", "nearest.distance_m"
    )


def _observed_points(captures: DataFrame, response_filter: ResponseFilter) -> DataFrame:
    """Extract records with an id and valid ``points`` (a jam's path or an alert's location) from all feed responses."""

    def parse_point(point: Column) -> Column:
        return struct(
            *(
                json_number(try_variant_get(point, f"$.{axis}", "variant")).alias(axis)
                for axis in "xy"
            )
        )

    jam_points = try_variant_get("element", "$.path", "array<variant>")
    alert_points = array(try_variant_get("element", "$.spot", "variant"))
    parsed_points = transform(
        when(col("topic") == JAMS.topic, jam_points).otherwise(alert_points),
        parse_point,
    )
    valid_points = F.filter(
        parsed_points,
        lambda point: (point.x >= -180) & (point.x < 180) & (F.abs(point.y) <= _MAX_Y),
    )
    records = elements(
        parse_bodies(
            captures.filter(response_filter.is_feed() & all_not_null("response_ts"))
        ),
        "response_ts",
    )
    return (
        with_column_once(records, "points", valid_points)
        .select(
            "topic", element_id(col("element")).alias("id"), "response_ts", "points"
        )
        .filter(all_not_null("id") & (array_size("points") > 0))
    )


def _segment_cells(jams: DataFrame, radius_m: int, period: timedelta) -> DataFrame:
    """Index jam segments by grid cell, with their ``earliest`` and ``latest`` observation in each period.

    Each segment gets one row per cell that overlaps its bounding box buffered by ``radius_m``.
    """
    end = coalesce(get("points", col("place") + 1), "start")
    segments = (
        jams.groupBy(
            col("id").alias("idjam"),
            "points",
            period_index("response_ts", period).alias("period"),
        )
        .agg(
            F.min("response_ts").alias("earliest"), F.max("response_ts").alias("latest")
        )
        .select("*", posexplode("points").alias("place", "start"))
        .filter(col("place") < greatest(array_size("points") - 1, lit(1)))
        .select("idjam", "period", "earliest", "latest", "start", end.alias("end"))
    )
    buffer_y = (radius_m + 1) / METRES_PER_DEGREE
    max_abs_latitude = least(
        greatest(F.abs("start.y"), F.abs("end.y")) + buffer_y, lit(_MAX_Y)
    )
    bounds = {
        axis: (
            least(f"start.{axis}", f"end.{axis}") - buffer,
            greatest(f"start.{axis}", f"end.{axis}") + buffer,
        )
        for axis, buffer in (
            ("x", buffer_y / cos(radians(max_abs_latitude))),
            ("y", buffer_y),
        )
    }
    extent = greatest(
        *(high - low for low, high in bounds.values()), lit(_MIN_CELL_SIZE)
    )
    segments = segments.withColumn("level", ceil(log2(extent / _MIN_CELL_SIZE)))
    for axis, (low, high) in bounds.items():
        segments = segments.withColumn(
            f"cell_{axis}", explode(sequence(_cell(low), _cell(high)))
        )
    return segments


def _cell(degrees: Column) -> Column:
    return floor(degrees / (_MIN_CELL_SIZE * F.pow(2.0, "level")))
