"""Great-circle distance functions. Input coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null and in range."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def geo_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Build a point struct in radians for ``great_circle_km``; null for invalid coordinates."""
    point = F.struct(
        F.radians(latitude).alias("lat"), F.radians(longitude).alias("lng")
    )
    return F.when(is_valid_coordinate(latitude, longitude), point)


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two points, or null if either is null."""
    sin_half_dlat = F.sin((destination["lat"] - origin["lat"]) / 2)
    sin_half_dlng = F.sin((destination["lng"] - origin["lng"]) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(origin["lat"]) * F.cos(destination["lat"]) * sin_half_dlng**2
    )
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
