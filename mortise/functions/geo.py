"""Points and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asin,
    cos,
    get,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_378_100.0


def is_valid_point(location: Column) -> Column:
    """Check that a GeoJSON location is a point with exactly a valid longitude and latitude."""
    coordinates = location["coordinates"]
    return (
        (location["type"] == "Point")
        & (array_size(coordinates) == 2)
        & get(coordinates, 0).between(-180, 180)
        & get(coordinates, 1).between(-90, 90)
    )


def haversine_distance_m(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the distance in metres between two points given in degrees (haversine formula)."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return asin(least(half_chord, lit(1.0))) * (2 * EARTH_RADIUS_M)


def to_cartesian(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Return a point's ``x``, ``y`` and ``z`` in metres from the centre of the Earth."""
    lon = radians(longitude)
    lat = radians(latitude)
    axis_distance = cos(lat) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(lon),
        "y": axis_distance * sin(lon),
        "z": sin(lat) * EARTH_RADIUS_M,
    }
