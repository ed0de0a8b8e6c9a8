"""Read multiple versions of a table at once.

Consecutive versions share most of their folders, so each stored row is read once and tagged in
``held_by`` with the comma-separated numbers of the versions that contain it. Aggregate by
``held_by`` first, then explode only the aggregates into individual versions.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    explode,
    lit,
    split,
    substring_index,
)

from pacehouse.operators.joins import union_by_name
from pacehouse.schema import TEXT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.warehouse.table import VersionedTable
from pacehouse.warehouse.versions import Version


def read_version_rows(table: VersionedTable, versions: Sequence[Version]) -> DataFrame:
    """Read the rows of one or more versions, tagged with their version numbers in ``held_by``."""
    dfs, versions_by_folder = [], defaultdict(list)
    for version in versions:
        is_managed = all(
            folder.startswith(f"{table.path}/data/") for folder in version.folders
        )
        if version.folders and is_managed and not version.overlays:
            for folder in version.folders:
                versions_by_folder[folder].append(str(version.number))
        else:
            # Read separately: overlays mask rows in other folders, or the table does not manage the files.
            dfs.append(
                table.rows_of(version).withColumn("held_by", lit(str(version.number)))
            )
    if versions_by_folder:
        lookup_df = create_small_dataframe(
            table.spark,
            (
                (path.rpartition("/data/")[2], ",".join(numbers))
                for path, numbers in versions_by_folder.items()
            ),
            make_schema(folder=TEXT, held_by=TEXT),
        )
        relative_path = substring_index("_metadata.file_path", "/data/", -1)
        df = table.scan(list(versions_by_folder), versions[-1].schema)
        with_folder_df = df.withColumn(
            "folder", substring_index(relative_path, "/part-", 1)
        )
        dfs.append(with_folder_df.join(broadcast(lookup_df), "folder").drop("folder"))
    return union_by_name(*dfs)


def explode_versions() -> Column:
    """Explode ``held_by`` into one row per distinct version number."""
    return explode(array_distinct(split("held_by", ",")).cast("array<int>"))


def decode_versions(held_by: str) -> list[int]:
    """Parse a ``held_by`` value into a list of version numbers."""
    return [int(number) for number in held_by.split(",")]
