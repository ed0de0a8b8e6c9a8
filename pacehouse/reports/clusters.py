"""K-means clustering of start points, with deterministic initialization for reproducible maps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc, expr

from pacehouse.functions.geo import grid_cell, has_valid_coordinates
from pacehouse.operators.reuse import cached
from pacehouse.schema import BIGINT, DOUBLE, INT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.warehouse import Warehouse

CLUSTERS_SCHEMA = make_schema(
    cluster_number=INT,
    centre_lat=DOUBLE,
    centre_lng=DOUBLE,
    activity_count=BIGINT,
    avg_kudos=DOUBLE,
)

Centroid = tuple[float, float]


def cluster_start_points(
    activities: DataFrame, k: int = 12, max_iter: int = 10
) -> DataFrame:
    """Run k-means on start points, initialized at the centres of the busiest one-degree cells.

    Each iteration is one map-side aggregation over three cached columns; only the centroids are
    collected. Counts and kudos reflect the cluster assignments before the final centroid update.
    """
    geolocated = activities.filter(has_valid_coordinates()).select(
        "lat", "lng", "kudos_count"
    )
    with cached(geolocated) as points:
        cell_counts = points.groupBy(*grid_cell(1)).count()
        top_cells = cell_counts.orderBy(desc("count"), "cell_y", "cell_x").take(k)
        centroids = [(cell.cell_y + 0.5, cell.cell_x + 0.5) for cell in top_cells]
        aggs = [avg("lat"), avg("lng"), count("*"), avg("kudos_count")]
        cluster_rows = []
        for _ in range(max_iter if centroids else 0):
            stats = (
                points.groupBy(_nearest_centroid(centroids).alias("number"))
                .agg(*aggs)
                .collect()
            )
            stats_by_cluster = {row.number: tuple(row) for row in stats}
            cluster_rows = [
                stats_by_cluster.get(cluster_id, (cluster_id, *centroid, 0, None))
                for cluster_id, centroid in enumerate(centroids, start=1)
            ]
            previous_centroids, centroids = centroids, [
                (lat, lng) for _, lat, lng, *_ in cluster_rows
            ]
            if centroids == previous_centroids:
                break
    return create_small_dataframe(
        activities.sparkSession, cluster_rows, CLUSTERS_SCHEMA
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances = ", ".join(
        f"(lat - {lat!r}D) * (lat - {lat!r}D) + (lng - {lng!r}D) * (lng - {lng!r}D)"
        for lat, lng in centroids
    )
    return expr(f"array_position(array({distances}), array_min(array({distances})))")


def start_point_clusters(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Group all start points into 12 clusters for the map and report mean kudos per cluster."""
    return cluster_start_points(Warehouse(spark, sf_dir, root).activities())
