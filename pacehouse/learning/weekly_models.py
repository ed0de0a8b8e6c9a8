"""Stored kudos models, keyed by the production table version they were trained on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacehouse.functions.measures import is_run
from pacehouse.learning.kudos_model import train
from pacehouse.warehouse import Batch, Version, Warehouse
from pacehouse.warehouse.history import decode_versions, read_version_rows

MODEL_TABLE = "weekly_kudos_models"


def retrain(warehouse: Warehouse, versions: Sequence[Version]) -> DataFrame:
    """Train and store a model for each production version without one; return all stored models.

    Rows shared between versions are read only once.
    """
    table = warehouse.table(MODEL_TABLE)
    production = warehouse.production
    trained_versions = {
        number for name in table.latest().applied for number in decode_versions(name)
    }
    if missing := [
        version for version in versions if version.number not in trained_versions
    ]:
        batch_name = ",".join(str(version.number) for version in missing)
        table.append(
            train(read_version_rows(production, missing).filter(is_run())),
            Batch(batch_name),
        )
    return table.read()


def retrain_on_latest(warehouse: Warehouse) -> DataFrame:
    """Run `retrain` on the latest production version."""
    return retrain(warehouse, [warehouse.production.latest()])
