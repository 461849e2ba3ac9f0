"""Geocentric (ECEF) positions on the WGS84 ellipsoid, stored as x, y, z structs in metres.

Using 3D coordinates avoids special cases at the poles and the antimeridian.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")

# The WGS84 radii, in metres.
EQUATORIAL_RADIUS = 6378137.0
POLAR_RADIUS = 6356752.314245179

_ECCENTRICITY_SQUARED = 1 - (POLAR_RADIUS / EQUATORIAL_RADIUS) ** 2


def position(
    latitude: str = "latitude",
    longitude: str = "longitude",
    height: Column | float = 0.0,
) -> Column:
    """Convert geodetic coordinates in degrees and ``height`` in metres to an ECEF position."""
    lat_rad, lon_rad = (
        F.radians(F.col(angle).cast("double")) for angle in (latitude, longitude)
    )
    sin_lat = F.sin(lat_rad)
    curvature_radius = EQUATORIAL_RADIUS / F.sqrt(
        1 - _ECCENTRICITY_SQUARED * sin_lat * sin_lat
    )
    axis_distance = (curvature_radius + height) * F.cos(lat_rad)
    return F.struct(
        (axis_distance * F.cos(lon_rad)).alias("x"),
        (axis_distance * F.sin(lon_rad)).alias("y"),
        ((curvature_radius * (1 - _ECCENTRICITY_SQUARED) + height) * sin_lat).alias(
            "z"
        ),
    )


def length(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def distance_km(from_col: str, to_col: str) -> Column:
    """Return the Euclidean (not great-circle) distance in km between two position columns."""
    return (
        length(*(F.col(from_col)[axis] - F.col(to_col)[axis] for axis in AXES)) / 1000
    )


def camera_position(latitude: str, longitude: str, height: str) -> Column:
    """Return a camera's position, or null for invalid coordinates or a non-finite height."""
    is_valid = (
        F.col(latitude).between(-90, 90)
        & F.col(longitude).between(-180, 180)
        & (F.abs(height) < float("inf"))
    )
    return F.when(is_valid, position(latitude, longitude, F.col(height)))
