"""Backfill production with fields that the source has always sent but the extraction ignores.

A backfill reloads production's own rows. Only ids with a source document are read, populated and
upserted, so other rows stay in their buckets or month partitions. The fields are recorded in
production's metadata, and later extracted batches populate them from their own API pages.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from pacehouse.functions.measures import has_id
from pacehouse.operators.joins import lookup
from pacehouse.operators.reuse import materialized, materialized_briefly
from pacehouse.operators.upsert import get_latest_per_key
from pacehouse.plans.extraction import EXTRACTION_PREFIX, get_extracted_pages
from pacehouse.schema import ACTIVITY_COLUMNS
from pacehouse.sources.documents import extract_extra_fields
from pacehouse.sources.extra_fields import ExtraField
from pacehouse.warehouse import Warehouse

DEFAULT_FIELDS = (
    "commute:boolean",
    "average_watts:double",
    "map.summary_polyline:string",
)

_ACTIVITY_KEY = ["athlete_id", "id"]
_FETCH_ORDER = ["fetched_at", "request_id"]


def widen_schema(schema: StructType, fields: Sequence[ExtraField]) -> StructType:
    """Return the schema with a column for each field. Existing columns cannot change type."""
    column_names = [field.column.lower() for field in fields]
    if not column_names or len(set(column_names) - set(ACTIVITY_COLUMNS)) < len(
        column_names
    ):
        raise ValueError("give at least one field, and each a column name of its own")
    columns = {column.name.lower(): column for column in schema}
    for name, field in zip(column_names, fields, strict=True):
        column = columns.setdefault(name, StructField(field.column, field.kind))
        if column.dataType != field.kind:
            raise ValueError(f"production already holds {column.simpleString()}")
    return StructType(list(columns.values()))


def get_latest_extra_fields(
    pages: DataFrame, fields: Sequence[ExtraField]
) -> DataFrame:
    """Return the fields of the last fetched document per athlete and id as an ``extra`` struct."""
    extracted = extract_extra_fields(pages, fields).select(
        *_ACTIVITY_KEY, *_FETCH_ORDER, "extra"
    )
    return get_latest_per_key(
        extracted.filter(has_id()), _ACTIVITY_KEY, _FETCH_ORDER
    ).drop(*_FETCH_ORDER)


def backfill_extra_fields(activities: DataFrame, extra_values: DataFrame) -> DataFrame:
    """Update widened activities with matching values from `get_latest_extra_fields`, if any."""
    source_struct = col("_sent")
    column_updates = {
        name: when(source_struct.isNull(), col(name)).otherwise(source_struct[name])
        for name in extra_values.schema["extra"].dataType.names
    }
    joined = lookup(
        activities, extra_values.withColumnRenamed("extra", "_sent"), _ACTIVITY_KEY
    )
    return joined.withColumns(column_updates).drop("_sent")


def prepare_staged_rows(
    warehouse: Warehouse, pages: DataFrame | None = None
) -> DataFrame:
    """Return the staged rows, adding production's backfilled columns if an extraction wrote them.

    ``pages`` defaults to the landed API pages. Only pages from that extraction's runs are parsed.
    """
    staged = warehouse.staged()
    base = warehouse.production.latest()
    parts = warehouse.exports.parts(EXTRACTION_PREFIX) if base.backfilled else []
    writers_by_batch = {
        batch.name: part.writer for part in parts for batch in (part.batch, part.writer)
    }
    if not (writer := writers_by_batch.get(warehouse.staged_batch().name)):
        return staged
    pages = warehouse.input("api_pages") if pages is None else pages
    fields = list(map(ExtraField.parse, base.backfilled.values()))
    extra_values = get_latest_extra_fields(
        get_extracted_pages(warehouse, pages, writer), fields
    )
    return materialized(backfill_extra_fields(staged.to(base.schema), extra_values))


def backfill_new_fields(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Add columns to production, backfill them from the landed pages, and return the stored table.

    Fields use the format ``[column=][object.]key:type``. Each row takes all its values from the
    last fetched document for its athlete and id, regardless of the watermark. Missing or mistyped
    values become null. Rows without a document get nulls or keep previously backfilled values.
    Columns and values are published atomically, and reruns are idempotent. Later extractions are
    loaded with the fields. Rows from export files or the feed have nulls until the next backfill.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    parsed_fields = list(map(ExtraField.parse, fields))
    production = warehouse.production
    pages = warehouse.input("api_pages")
    with warehouse.lease():
        base = production.latest()
        widened_version = base.shaped_like(
            widen_schema(base.schema, parsed_fields), base.partitioned_by
        )
        field_specs = {
            field.column.lower(): spec
            for field, spec in zip(parsed_fields, fields, strict=True)
        }
        widened_version = replace(
            widened_version, backfilled=base.backfilled | field_specs
        )
        with materialized_briefly(
            get_latest_extra_fields(pages, parsed_fields)
        ) as extra_values:
            matched_rows = production.rows_with_ids(widened_version, extra_values)
            with materialized_briefly(
                backfill_extra_fields(matched_rows, extra_values)
            ) as backfilled_rows:
                production.publish(
                    production.prepare_load(backfilled_rows, base=widened_version)
                )
    return production.read()
