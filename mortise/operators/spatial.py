"""Radius search around a single centre, on unindexed points or on a grid index."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, get, lit

from mortise.functions.geo import EARTH_RADIUS_M, haversine_distance_m, is_valid_point

Range = tuple[float, float]

# Pads a bounding box by about a metre, so floating-point error cannot exclude boundary points.
_MARGIN_DEGREES = 1e-5


def with_coordinates(df: DataFrame, location_col: str = "location") -> DataFrame:
    """Keep rows with a valid point in ``location_col``, adding ``longitude`` and ``latitude``."""
    coordinates = col(f"{location_col}.coordinates")
    return df.filter(is_valid_point(col(location_col))).withColumns(
        {"longitude": get(coordinates, 0), "latitude": get(coordinates, 1)}
    )


def with_grid_cells(points: DataFrame, cell_degrees: float) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, plus ``cell_degrees`` so a stored index is self-describing.

    A point on an edge belongs to the cell east or north of it.
    """
    return points.withColumns(
        {
            "cell_x": floor(col("longitude") / cell_degrees).cast("int"),
            "cell_y": floor(col("latitude") / cell_degrees).cast("int"),
            "cell_degrees": lit(float(cell_degrees)),
        }
    )


def bounding_box(
    longitude: float, latitude: float, radius_m: float
) -> tuple[list[Range], Range]:
    """Return the longitude ranges and the latitude range that bound a circle.

    A circle that crosses the antimeridian has two longitude ranges, and one that contains a pole
    spans all longitudes.
    """
    if not (abs(longitude) <= 180 and abs(latitude) <= 90 and radius_m >= 0):
        raise ValueError(
            f"No circle has centre ({longitude}, {latitude}) and radius {radius_m}."
        )
    radius_degrees = math.degrees(radius_m / EARTH_RADIUS_M) + _MARGIN_DEGREES
    lat_range = (
        max(latitude - radius_degrees, -90.0),
        min(latitude + radius_degrees, 90.0),
    )
    if abs(latitude) + radius_degrees >= 90:
        return [(-180.0, 180.0)], lat_range
    sin_half_width = math.sin(math.radians(radius_degrees)) / math.cos(
        math.radians(latitude)
    )
    half_width = math.degrees(math.asin(min(sin_half_width, 1.0)))
    west = longitude - half_width
    east = longitude + half_width
    shifted_ranges = ((west + offset, east + offset) for offset in (-360, 0, 360))
    return [
        (low, high) for low, high in shifted_ranges if low <= 180 and high >= -180
    ], lat_range


def _in_bounding_box(x: str, x_ranges: list[Range], y: str, y_range: Range) -> Column:
    return col(y).between(*y_range) & reduce(
        or_, (col(x).between(*span) for span in x_ranges)
    )


def filter_within_radius(
    points: DataFrame, longitude: float, latitude: float, radius_m: float
) -> DataFrame:
    """Keep the points at most ``radius_m`` from the centre, adding ``distance_m``."""
    lon_ranges, lat_range = bounding_box(longitude, latitude, radius_m)
    distance = haversine_distance_m(
        lit(float(longitude)), lit(float(latitude)), col("longitude"), col("latitude")
    )
    return (
        points.filter(_in_bounding_box("longitude", lon_ranges, "latitude", lat_range))
        .withColumn("distance_m", distance)
        .filter(col("distance_m") <= radius_m)
    )


def search_cells(
    index: DataFrame, longitude: float, latitude: float, radius_m: float
) -> DataFrame:
    """Run :func:`filter_within_radius` on a grid index, pruning cells outside the bounding box."""
    (cell_degrees,) = index.select("cell_degrees").first() or (1.0,)

    def to_cell_range(span: Range) -> Range:
        return math.floor(span[0] / cell_degrees), math.floor(span[1] / cell_degrees)

    lon_ranges, lat_range = bounding_box(longitude, latitude, radius_m)
    cell_filter = _in_bounding_box(
        "cell_x",
        [to_cell_range(span) for span in lon_ranges],
        "cell_y",
        to_cell_range(lat_range),
    )
    return filter_within_radius(
        index.filter(cell_filter), longitude, latitude, radius_m
    )
