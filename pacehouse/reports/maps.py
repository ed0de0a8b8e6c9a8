"""Geospatial reports on activity start locations and kudos."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from pacehouse.functions.geo import grid_cell, has_valid_coordinates, distance_km_from
from pacehouse.functions.measures import (
    kudos_partial_aggs,
    mean_kudos_from_partials,
    merge_kudos_partials,
)
from pacehouse.operators.components import connected_components
from pacehouse.operators.joins import lookup
from pacehouse.operators.reuse import materialized
from pacehouse.warehouse import Warehouse

MAP_TABLE = "dashboard_map_tiles"
ZOOM_LEVELS = (1, 16, 256)
LEVEL_COLUMN = "level"

# A cell ID is y * _ROW_STRIDE + x, so IDs sort by y, then x, and are never consecutive across rows.
_ROW_STRIDE = 1 << 32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def map_tiles(activities: DataFrame, levels: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Aggregate activities and kudos for every non-empty grid cell at each zoom level.

    ``levels`` are powers of two, in cells per degree. Activities are pre-aggregated once per
    athlete on the finest grid, then rolled up to the coarser grids.
    """
    finest_level = max(levels)
    rollup_cell_cols = (
        floor(col(axis) * col("cells_per_degree") / finest_level)
        .cast("int")
        .alias(axis)
        for axis in ("cell_y", "cell_x")
    )
    return (
        activities.filter(has_valid_coordinates())
        .groupBy(*grid_cell(finest_level), "athlete_id")
        .agg(*kudos_partial_aggs())
        .withColumn("cells_per_degree", explode(lit(list(levels))))
        .groupBy("cells_per_degree", *rollup_cell_cols)
        .agg(*merge_kudos_partials(), count_distinct("athlete_id").alias("athletes"))
        .select(
            "cells_per_degree",
            "cell_y",
            "cell_x",
            "activity_count",
            "athletes",
            col("kudos_sum").alias("total_kudos"),
            mean_kudos_from_partials().alias("avg_kudos"),
        )
    )


def tiles_by_level(activities: DataFrame) -> DataFrame:
    """Return `map_tiles` with the zoom level added as a partition column."""
    return map_tiles(activities).withColumn(LEVEL_COLUMN, col("cells_per_degree"))


def home_and_away(
    activities: DataFrame, cells_per_degree: int = 8, home_radius_km: float = 50
) -> DataFrame:
    """Compute each athlete's activity count and mean kudos inside and outside their home radius.

    Home is the grid cell in which the athlete has the most activities.
    """
    geotagged_df = activities.filter(has_valid_coordinates())
    cell = struct(col("cell_y").alias("home_y"), col("cell_x").alias("home_x"))
    home_cells_df = (
        geotagged_df.groupBy("athlete_id", *grid_cell(cells_per_degree))
        .count()
        .groupBy("athlete_id")
        .agg(min_by(cell, struct(-col("count"), cell)).alias("home"))
        .select("athlete_id", "home.*")
    )
    home_centre = (
        (col(axis) + 0.5) / cells_per_degree for axis in ("home_y", "home_x")
    )
    is_away = col("away")
    kudos = col("kudos_count")
    return (
        lookup(geotagged_df, home_cells_df, ["athlete_id"])
        .withColumn("away", distance_km_from(*home_centre) > home_radius_km)
        .groupBy("athlete_id", "home_y", "home_x")
        .agg(
            count_if(~is_away).alias("home_rows"),
            count_if(is_away).alias("away_rows"),
            avg(when(~is_away, kudos)).alias("home_avg_kudos"),
            avg(when(is_away, kudos)).alias("away_avg_kudos"),
        )
    )


def find_dense_regions(
    activities: DataFrame, cells_per_degree: int = 64, min_activities: int = 5
) -> DataFrame:
    """Cluster adjacent dense cells into regions and aggregate each region's activities and kudos.

    A region is identified by its southernmost, then westernmost cell. Neighbours are found with an
    equi-join on the IDs of each cell's four forward neighbours.
    """
    y, x = grid_cell(cells_per_degree)
    geotagged_df = activities.filter(has_valid_coordinates()).withColumn(
        "node", y.cast("bigint") * _ROW_STRIDE + x
    )
    dense_cells_df = materialized(
        geotagged_df.groupBy("node")
        .count()
        .filter(col("count") >= min_activities)
        .select("node")
    )
    neighbour_ids = array(
        *(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS)
    )
    edges_df = dense_cells_df.withColumn("neighbour", explode(neighbour_ids)).join(
        dense_cells_df.toDF("neighbour"), "neighbour", "left_semi"
    )
    cell_regions_df = dense_cells_df.join(
        connected_components(edges_df), "node", "left"
    ).select("node", coalesce("root", "node").alias("region"))
    return (
        lookup(geotagged_df, cell_regions_df, ["node"], "inner")
        .groupBy("region", "node", "athlete_id")
        .agg(*kudos_partial_aggs())
        .groupBy(*_decode_cell_id(col("region")))
        .agg(
            count_distinct("node").alias("cell_count"),
            count_distinct("athlete_id").alias("athletes"),
            *merge_kudos_partials(),
        )
        .select(
            "region_y",
            "region_x",
            "cell_count",
            "activity_count",
            "athletes",
            mean_kudos_from_partials().alias("avg_kudos"),
        )
    )


def _decode_cell_id(cell_id: Column) -> list[Column]:
    y = shiftright(cell_id + _ROW_STRIDE // 2, 32)
    return [
        y.cast("int").alias("region_y"),
        (cell_id - y * _ROW_STRIDE).cast("int").alias("region_x"),
    ]


def kudos_map_tiles(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the map's activity and kudos totals at three zoom levels and return the stored table.

    The table is partitioned by zoom level so that each level can be read independently.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    tiles_df = tiles_by_level(warehouse.activities())
    return (
        warehouse.table(MAP_TABLE).replace(tiles_df, partition_by=LEVEL_COLUMN).read()
    )


def kudos_home_and_away(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each athlete's kudos within and beyond 50 km of their most frequent start area."""
    return home_and_away(Warehouse(spark, sf_dir, root).activities())


def hotspot_regions(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster adjacent dense map cells into regions and report kudos per region."""
    return find_dense_regions(Warehouse(spark, sf_dir, root).activities())
