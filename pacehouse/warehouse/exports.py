"""Data lake of date-partitioned exports, stored as headerless, pipe-delimited UTF-8 files.

An export is a folder of part files, so it can be written and read in parallel. Each record contains
the 24 activity fields followed by the athlete id. A null is written as an empty field, and an empty
string as a pair of quotes.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType

from pacehouse.schema import ACTIVITY_SCHEMA, TEXT, UTC_TIMESTAMP
from pacehouse.warehouse.table import BATCH, VersionedTable, stored_partition
from pacehouse.warehouse.versions import Batch, parse_partition_value

EXPORT_NAME = "export_name"

# Names may contain line breaks, so files are not splittable; this limit keeps them near 100 MB.
RECORDS_PER_FILE = 500_000

_FILE_SUFFIX = "_export_file.csv"
_UNDATED = "undated"
_CSV_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_name(export_date: Column) -> Column:
    """Build the export name for a date, such as ``2021_04_11_export_file.csv``."""
    date_str = replace(export_date.cast("string"), lit("-"), lit("_"))
    return concat(coalesce(date_str, lit(_UNDATED)), lit(_FILE_SUFFIX))


class ExportPart(NamedTuple):
    """The partition written by one batch for one export date."""

    writer: Batch
    day: date | None
    folder: str

    @property
    def batch(self) -> Batch:
        """The batch identifier for loading this partition separately from the writer's other dates."""
        return Batch(f"{self.writer.name}-of-{self.day}")


class ExportLake(VersionedTable):
    """Exports partitioned by batch and export name.

    A batch's files are committed atomically and replace those of its earlier attempts.
    """

    def export(self, activities: DataFrame, export_date: Column, batch: Batch) -> Self:
        """Write each activity to the batch's partition for its ``export_date``."""
        record = concat_ws("|", *map(_serialize_field, ACTIVITY_SCHEMA)).alias("record")
        records_df = activities.select(
            record, export_name(export_date).alias(EXPORT_NAME)
        )
        new_folders = self.write(records_df, EXPORT_NAME, label=f"{BATCH}={batch.name}")
        base_version = self.latest().shaped_like(ACTIVITY_SCHEMA, BATCH)
        folders = base_version.split({batch.name})[1] + new_folders
        self.publish(
            base_version.followed_by("replace", self.again(batch), folders=folders)
        )
        return self

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the activities exported by a batch's latest attempt, each with its ``export_name``."""
        df = self.read_partitions({batch.name})
        return df.select(stored_partition(EXPORT_NAME).alias(EXPORT_NAME), "*")

    def parts(self, writer_prefix: str) -> list[ExportPart]:
        """List the partitions whose batch name starts with ``writer_prefix``, in write order."""
        all_parts = (
            ExportPart(
                Batch(parse_partition_value(folder, BATCH)),
                _parse_export_date(folder),
                folder,
            )
            for folder in self.latest().folders
        )
        return [
            part for part in all_parts if part.writer.name.startswith(writer_prefix)
        ]

    def read_parts(self, parts: Sequence[ExportPart]) -> DataFrame:
        """Read the given partitions for loading, converting empty strings to null except in ``id``."""
        df = self.scan([part.folder for part in parts], ACTIVITY_SCHEMA)
        return df.replace("", None, [name for name in df.columns if name != "id"])

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(maxRecordsPerFile=RECORDS_PER_FILE).text(path)

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        # The CSV reader would parse empty strings as null, so preserve them with a random sentinel.
        sentinel = uuid.uuid4().hex
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, emptyValue=sentinel
        )
        return reader.csv(list(folders), multiLine=True, mode="FAILFAST").replace(
            sentinel, ""
        )


def _parse_export_date(folder: str) -> date | None:
    date_str = parse_partition_value(folder, EXPORT_NAME).removesuffix(_FILE_SUFFIX)
    return (
        None if date_str == _UNDATED else date.fromisoformat(date_str.replace("_", "-"))
    )


def _serialize_field(field: StructField) -> Column:
    """Serialize a CSV field. A leading U+FEFF is quoted so it is not read as a byte order mark."""
    text = col(field.name).cast("string")
    if field.dataType == UTC_TIMESTAMP:
        text = substring_index(text, ".", 1)
    elif field.dataType == TEXT:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        text = when(text.rlike(r'[|"\r\n\x00]|\A(?:\uFEFF|\z)'), quoted).otherwise(text)
    return coalesce(text, lit(""))
