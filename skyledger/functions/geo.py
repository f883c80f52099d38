"""Positions and distances on a spherical Earth."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

MARGIN_KM = 1e-6
"""Tolerance added to a search radius so that floating-point error cannot exclude points on the boundary."""


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that latitude and longitude are in range. Return false for NaN and null for null."""
    return expr(f"abs({lat}) <= 90 AND abs({lon}) <= 180")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance using the haversine formula, which stays accurate for nearby points."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return expr(
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least(1D, {lat_term} + {lon_term})))"
    )


def bearing_deg(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the initial bearing from point a to point b, where 0 is north and 90 is east."""
    a = f"radians({lat_a})"
    b = f"radians({lat_b})"
    delta_lon = f"radians({lon_b} - {lon_a})"
    east = f"sin({delta_lon}) * cos({b})"
    north = f"cos({a}) * sin({b}) - sin({a}) * cos({b}) * cos({delta_lon})"
    return expr(f"(degrees(atan2({east}, {north})) + 360) % 360")


def cartesian_km(lat: str, lon: str) -> dict[str, Column]:
    """Return Earth-centred ``x, y, z`` columns, which need no special handling at the antimeridian or the poles."""
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return {
        "x": expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }


def chord_km(other: Column) -> Column:
    """Return the Euclidean distance between the row's ``x, y, z`` and those of the struct ``other``."""
    dx, dy, dz = (col(axis) - other[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return Earth-centred unit vectors for use in tasks. Their dot product is the cosine of the central angle."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def destination_point(
    lat: str, lon: str, east_km: str, north_km: str
) -> dict[str, Column]:
    """Return the ``lat, lon`` columns of the point reached by following an east/north offset along a great circle."""
    start_lat = f"radians({lat})"
    arc = f"hypot({east_km}, {north_km}) / {EARTH_RADIUS_KM}D"
    bearing = f"atan2({east_km}, {north_km})"
    z = f"sin({start_lat}) * cos({arc}) + cos({start_lat}) * sin({arc}) * cos({bearing})"
    x = f"cos({start_lat}) * cos({arc}) - sin({start_lat}) * sin({arc}) * cos({bearing})"
    y = f"sin({arc}) * sin({bearing})"
    return {
        "lat": expr(f"degrees(atan2({z}, hypot({x}, {y})))"),
        "lon": expr(f"pmod({lon} + degrees(atan2({y}, {x})) + 180, 360) - 180"),
    }
