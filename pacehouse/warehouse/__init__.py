"""Versioned tables stored as plain Parquet and CSV folders. Each version is committed atomically."""

from pacehouse.warehouse.layout import Warehouse
from pacehouse.warehouse.lease import WarehouseBusy
from pacehouse.warehouse.production import AlreadyLoaded
from pacehouse.warehouse.table import VersionedTable
from pacehouse.warehouse.versions import Batch, PublishConflict, Version

__all__ = [
    "AlreadyLoaded",
    "Batch",
    "PublishConflict",
    "Version",
    "VersionedTable",
    "Warehouse",
    "WarehouseBusy",
]
