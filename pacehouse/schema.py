"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DECIMAL_10_1 = DecimalType(10, 1)
DATE = DateType()
UTC_TIMESTAMP = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Activity fields, in the order they appear in export records.
RECORD_SCHEMA = make_schema(
    id=TEXT,
    name=TEXT,
    distance=DOUBLE,
    moving_time=DOUBLE,
    elapsed_time=DOUBLE,
    total_elevation_gain=DECIMAL_10_1,
    type=TEXT,
    workout_type=TEXT,
    location_country=TEXT,
    achievement_count=INT,
    kudos_count=INT,
    comment_count=INT,
    athlete_count=INT,
    average_speed=DOUBLE,
    max_speed=DOUBLE,
    average_cadence=DOUBLE,
    average_temp=DOUBLE,
    average_heartrate=DOUBLE,
    max_heartrate=DOUBLE,
    suffer_score=DOUBLE,
    start_date=UTC_TIMESTAMP,
    timezone=TEXT,
    lat=DOUBLE,
    lng=DOUBLE,
)

ACTIVITY_SCHEMA = StructType([*RECORD_SCHEMA, StructField("athlete_id", BIGINT)])
ACTIVITY_COLUMNS = ACTIVITY_SCHEMA.fieldNames()
MEASURE_COLUMNS = [
    field.name
    for field in RECORD_SCHEMA
    if isinstance(field.dataType, NumericType) and field.name not in ("lat", "lng")
]

# Sort keys that order feed messages and export records from oldest to latest.
FEED_ORDER = ["received_at", "message_id"]
RECORD_ORDER = ["export_date", "line_id"]

WATERMARK_LOG_SCHEMA = make_schema(athlete_id=BIGINT, last_updated=UTC_TIMESTAMP)

INPUT_SCHEMAS = {
    "activities": ACTIVITY_SCHEMA,
    "staged_activities": ACTIVITY_SCHEMA,
    "export_lines": make_schema(
        line_id=BIGINT, export_date=DATE, athlete_id=BIGINT, line=TEXT
    ),
    "api_pages": make_schema(
        request_id=BIGINT,
        athlete_id=BIGINT,
        run_at=UTC_TIMESTAMP,
        page=INT,
        fetched_at=UTC_TIMESTAMP,
        body=TEXT,
    ),
    "last_extracted": WATERMARK_LOG_SCHEMA,
    "activity_feed": StructType(
        [*make_schema(message_id=BIGINT, received_at=UTC_TIMESTAMP), *ACTIVITY_SCHEMA]
    ),
    "validation_checks": make_schema(
        check_name=TEXT, script_1=TEXT, script_2=TEXT, comp_operator=TEXT, severity=TEXT
    ),
    "model_scripts": make_schema(model_name=TEXT, stage=INT, script=TEXT),
}
