"""Expressions for short distances and Web Mercator tiles, the square grid used by web maps."""

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    tan,
    try_divide,
)

from tailback.functions.columns import ColumnOrName, as_column

METRES_PER_DEGREE = 111_200

# Web Mercator is clipped just beyond this latitude to make the map square.
_MAX_LATITUDE = 85.05


def is_within_map_bounds(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Check whether the coordinates fall within the tile grid."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= _MAX_LATITUDE)


def tile_x(longitude: ColumnOrName, zoom: int) -> Column:
    """Return the tile's x index out of 2 ** ``zoom`` columns, counted eastward from the antimeridian."""
    return pmod(floor((as_column(longitude) + 180) / 360 * 2**zoom), lit(2**zoom))


def tile_y(latitude: ColumnOrName, zoom: int) -> Column:
    """Return the tile's y index out of 2 ** ``zoom`` rows, counted from the north."""
    return floor((1 - asinh(tan(radians(latitude))) / pi) / 2 * 2**zoom)


def metres_to_segment(point: Column, start: Column, end: Column) -> Column:
    """Return the distance in metres from a point to a line segment.

    Uses an equirectangular projection centred on the point. Each argument is a struct of ``x`` and ``y``.
    """
    scales = {"x": METRES_PER_DEGREE * cos(radians(point["y"])), "y": METRES_PER_DEGREE}
    x, y = ((start[axis] - point[axis]) * scale for axis, scale in scales.items())
    dx, dy = ((end[axis] - start[axis]) * scale for axis, scale in scales.items())
    fraction = least(
        greatest(try_divide(-(x * dx + y * dy), dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    return hypot(x + fraction * dx, y + fraction * dy)
