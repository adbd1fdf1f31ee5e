"""Find pickup hotspots where idle vehicles can wait, using k-means initialized from a fixed grid.

Fixed initialization makes the result deterministic and keeps hotspot IDs stable across runs.
Spark ML's DataFrame-based KMeans does not accept initial centroids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, avg, col, count, expr

from kerbside.domain import COLOMBO, ServiceArea
from kerbside.operators import trips
from kerbside.operators.rows import create_literal_df, with_computed
from kerbside.session import cached, materialize

# Extent of the operating area in degrees from the centre. Pickups outside it are GPS errors.
AREA_RADIUS = 0.05
GRID_STEP = 1 / 30
MAX_ITERATIONS = 20

Position = tuple[float, float]


def pickup_points(events: DataFrame, area: ServiceArea = COLOMBO) -> DataFrame:
    """Return the latitude and longitude of each pickup inside the operating area."""
    return (
        trips.get_pickups_and_dropoffs(events, "latitude", "longitude")
        .select("pickup.latitude", "pickup.longitude")
        .filter(F.abs(col("latitude") - area.latitude) < AREA_RADIUS)
        .filter(F.abs(col("longitude") - area.longitude) < AREA_RADIUS)
    )


def initial_centres(area: ServiceArea = COLOMBO) -> list[Position]:
    """Return a 3x3 grid of centroids around the city centre, row by row from the south-west."""
    offsets = (-GRID_STEP, 0, GRID_STEP)
    return [
        (area.latitude + dlat, area.longitude + dlon)
        for dlat in offsets
        for dlon in offsets
    ]


def _nearest_centre(num_centroids: int) -> Column:
    """Return the zero-based index of the nearest centroid in the `centres` column."""
    distance_sql = (
        "pow(latitude - centres[{0}][0], 2) + pow(longitude - centres[{0}][1], 2)"
    )
    distances = expr(
        f"array({', '.join(map(distance_sql.format, range(num_centroids)))})"
    )
    return array_position(distances, array_min(distances)) - 1


def cluster(
    points: DataFrame, centroids: list[Position], max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means to convergence or `max_iterations`, and return centroids with cluster sizes.

    Each iteration scans the cached points once, and each task shuffles at most one row per cluster.
    Ties go to the lowest index, and an empty cluster keeps its previous centroid.
    """
    sizes, cluster_id = [0] * len(centroids), _nearest_centre(len(centroids))
    aggregations = avg("latitude"), avg("longitude"), count("*")
    with cached(materialize(points)) as cached_points:
        for _ in range(max_iterations):
            new_centroids, sizes = list(centroids), [0] * len(centroids)
            # Use a column instead of inlined literals so all iterations reuse the generated code.
            centroids_sql = ", ".join(
                f"array({lat}D, {lon}D)" for lat, lon in centroids
            )
            with_centroids = with_computed(
                cached_points, "centres", expr(f"array({centroids_sql})")
            )
            cluster_stats = with_centroids.groupBy(cluster_id).agg(*aggregations)
            for hotspot, latitude, longitude, size in cluster_stats.collect():
                new_centroids[hotspot], sizes[hotspot] = (latitude, longitude), size
            if new_centroids == centroids:
                break
            centroids = new_centroids
    rows = [
        (index, *centroid, sizes[index]) for index, centroid in enumerate(centroids)
    ]
    schema = "hotspot int, latitude double, longitude double, pickups bigint"
    return create_literal_df(points.sparkSession, rows, schema)
