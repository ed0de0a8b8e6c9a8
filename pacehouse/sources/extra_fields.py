"""User-declared document fields to extract in addition to the activity columns."""

import re
from typing import NamedTuple, Self

from pyspark.sql.types import DataType

from pacehouse.schema import BOOLEAN, DOUBLE, INT, TEXT, UTC_TIMESTAMP

FIELD_TYPES = {
    "boolean": BOOLEAN,
    "int": INT,
    "double": DOUBLE,
    "string": TEXT,
    "timestamp": UTC_TIMESTAMP,
}

_NAME_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"
_DECLARATION_PATTERN = re.compile(
    rf"(?:({_NAME_PATTERN})=)?(?:({_NAME_PATTERN})\.)?({_NAME_PATTERN}):({'|'.join(FIELD_TYPES)})"
)


class ExtraField(NamedTuple):
    """Mapping from a document ``key``, optionally nested in the object ``within``, to a column."""

    column: str
    within: str | None
    key: str
    kind: DataType

    @classmethod
    def parse(cls, declaration: str) -> Self:
        """Parse ``[column=][object.]key:type``. The column name defaults to the key."""
        if not (match := _DECLARATION_PATTERN.fullmatch(declaration)):
            supported_types = ", ".join(FIELD_TYPES)
            raise ValueError(
                f"{declaration!r} is not [column=][object.]key:type, of {supported_types}"
            )
        column, parent_key, key, type_name = match.groups()
        return cls(column or key, parent_key, key, FIELD_TYPES[type_name])
