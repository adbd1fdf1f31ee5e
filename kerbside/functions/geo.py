"""Zone and distance expressions. Coordinates are passed as column names, with values in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from kerbside.domain import COLOMBO, ServiceArea

EARTH_RADIUS_KM = 6371.0


def zone(latitude: str, longitude: str, area: ServiceArea = COLOMBO) -> Column:
    """Return the quadrant of `area` containing a point. Boundary points count as north or east."""
    northeast, northwest, southeast, southwest = area.zones
    is_east = expr(f"{longitude} >= {area.longitude}D")
    north_zone = when(is_east, northeast).otherwise(northwest)
    south_zone = when(is_east, southeast).otherwise(southwest)
    return when(expr(f"{latitude} >= {area.latitude}D"), north_zone).otherwise(
        south_zone
    )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute great-circle distance with the haversine formula, accurate even at short range."""

    def haversine_sql(a: str, b: str) -> str:
        return f"pow(sin(radians({b} - {a}) / 2), 2)"

    lon_term = (
        f"cos(radians({lat_a})) * cos(radians({lat_b})) * {haversine_sql(lon_a, lon_b)}"
    )
    half_chord = f"sqrt(least({haversine_sql(lat_a, lat_b)} + {lon_term}, 1))"
    return expr(f"{2 * EARTH_RADIUS_KM}D * asin({half_chord})")
