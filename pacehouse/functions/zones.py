"""UTC to local time conversion that tolerates invalid time zone names."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import convert_timezone, expr, lit

# IANA names missing from Java's zone list, mapped to supported zones with the same rules.
_TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def to_local_time(utc_timestamp_col: str, tz_col: str) -> Column:
    """Convert a UTC timestamp to local time, or null if the zone is not an exact IANA name.

    Without this validation, Spark would fail on unknown names and accept offsets and abbreviations.
    """
    timezones_sql = ", ".join(f"'{name}'" for name in _supported_timezones())
    alias_cases = " ".join(
        f"WHEN {tz_col} = '{alias}' THEN '{target}'"
        for alias, target in _TIMEZONE_ALIASES.items()
    )
    valid_tz = expr(
        f"CASE WHEN {tz_col} IN ({timezones_sql}) THEN {tz_col} {alias_cases} END"
    )
    return convert_timezone(lit("UTC"), valid_tz, utc_timestamp_col)


@cache
def _supported_timezones() -> list[str]:
    java = SparkSession.active()._jvm.java
    names = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return sorted(name for name in names if not name.startswith("SystemV/"))
