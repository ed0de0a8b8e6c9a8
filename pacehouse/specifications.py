"""Reference SQL queries that specify the expected output of each job.

Each package stores them in its ``sql`` folder, written in DuckDB's dialect against the input tables.
They favour clarity over speed, and the tests compare the Spark jobs with them. A ``${name}``
placeholder includes another file's query as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_specifications() -> set[str]:
    """Return the names of all specifications, including shared subqueries."""
    return {file.stem for file in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_specification(name: str) -> str:
    """Load the named SQL query and recursively expand its includes."""
    files = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if not files:
        raise KeyError(f"no SQL specification is named {name}")
    sql = files[0].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"({load_specification(match[1])})", sql)
