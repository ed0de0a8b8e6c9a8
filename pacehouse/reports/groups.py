"""Detect running partners and groups from runs that start at the same time and place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, minute, struct

from pacehouse.functions.dates import epoch_hours
from pacehouse.functions.geo import grid_cell, has_valid_coordinates
from pacehouse.functions.measures import is_dated, is_run
from pacehouse.operators.components import connected_components
from pacehouse.operators.joins import lookup
from pacehouse.operators.partners import count_distinct_partners, get_shared_groups
from pacehouse.parallel import run_concurrently
from pacehouse.warehouse import Warehouse


def find_runner_groups(activities: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Link athletes who start a group run in the same grid cell and 15-minute bucket.

    Each athlete gets an edge only to the lowest athlete id in that cell and bucket, which yields
    the same connected components as generating all pairwise edges.
    """
    time_bucket = epoch_hours("start_date") * 4 + floor(minute("start_date") / 15)
    group_key = struct(time_bucket.alias("quarter"), *grid_cell(cells_per_degree))
    is_group_run = (
        is_run() & (col("athlete_count") > 1) & is_dated() & has_valid_coordinates()
    )
    shared_groups = get_shared_groups(
        activities.filter(is_group_run).withColumns(
            {"group": group_key, "member": col("athlete_id")}
        )
    )
    partner_counts, components = run_concurrently(
        activities.sparkSession,
        lambda: count_distinct_partners(shared_groups),
        lambda: connected_components(shared_groups.select("member", "first_member")),
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = partner_counts.join(
        components, col("member") == col("node"), "left"
    ).selectExpr(
        "member AS athlete_id",
        "partners AS partner_count",
        "coalesce(root, member) AS group_id",
    )
    return lookup(members, group_sizes, ["group_id"])


def running_groups(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return each athlete's running partner count and group (connected component).

    The group id is the lowest athlete id in the group. Athletes without a partner are excluded.
    """
    return find_runner_groups(Warehouse(spark, sf_dir, root).activities())
