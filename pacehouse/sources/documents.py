"""Parse the JSON bodies of landed API pages into typed activity rows.

A page has a document if its body is a valid JSON array whose first element is an object. A missing
key, a null or a type mismatch yields null for that column without affecting the rest of the row.

Documents are parsed with an explicit schema. The few with a possible type mismatch are reparsed as
raw strings and cast field by field.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, MapType, StructType

from pacehouse.operators.reuse import spread, with_derived_columns
from pacehouse.schema import (
    BOOLEAN,
    DOUBLE,
    RECORD_SCHEMA,
    DECIMAL_10_1,
    TEXT,
    UTC_TIMESTAMP,
    make_schema,
)
from pacehouse.sources.extra_fields import ExtraField
from pacehouse.sources.json_limits import (
    LONG_NAME,
    LONG_NAME_VALUE,
    UNLIMITED_JSON_OPTIONS,
    prune_deep_nesting,
    shorten_long_keys,
)
from pacehouse.sources.values import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIME_PATTERN,
    finite_sql,
    matches_sql,
    parse_timestamp_sql,
    tenths_sql,
    cast_field_sql,
)

DOCUMENT = "document"
EMPTY = "empty"
FAILED = "failed"

_SOURCE_TYPES = {DECIMAL_10_1: DOUBLE, UTC_TIMESTAMP: TEXT}
DOCUMENT_SCHEMA = make_schema(
    **{
        field.name: _SOURCE_TYPES.get(field.dataType, field.dataType)
        for field in RECORD_SCHEMA
        if field.name not in ("lat", "lng")
    },
    start_latlng=ArrayType(DOUBLE),
)
_RAW_SCHEMA = make_schema(**{f" {key}": TEXT for key in DOCUMENT_SCHEMA.names})

_SOURCE_TIMESTAMP_PATTERN = f"{DATE_PATTERN}T{TIME_PATTERN}Z"
_CORRUPT_RECORD_COLUMN = "_mismatch"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **UNLIMITED_JSON_OPTIONS,
}
# String columns accept any JSON value, so a match may not have been a JSON string or integer.
_MAYBE_NON_STRING_PATTERN = r'^(?:[\[{"]|true\z|false\z|-?\d++\.)'
# Matches the UTC offset before a time zone name, as in "(GMT+09:00) Asia/Tokyo".
_BRACKETED_PATTERN = r"[(\[][^)\]]*+[)\]]"


def flatten_pages(
    pages_df: DataFrame, fields: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Add ``page_kind`` (document, empty or failed) and the document's activity ``fields``."""
    typed_document = _parse_document(
        "json",
        StructType([*DOCUMENT_SCHEMA, *make_schema(**{_CORRUPT_RECORD_COLUMN: TEXT})]),
    )
    raw_values = when(
        _may_have_type_mismatch("declared"), _parse_raw_values(_RAW_SCHEMA)
    )
    parsed_df = _with_page_kind(pages_df).withColumn("declared", typed_document)
    flattened_df = with_derived_columns(
        parsed_df, raw_values, **{name: _field_sql(name) for name in fields}
    )
    rounded_cols = {
        name: _round_to_tenths(name)
        for name in fields
        if RECORD_SCHEMA[name].dataType == DECIMAL_10_1
    }
    return flattened_df.withColumns(rounded_cols).drop("declared", "json")


def filter_document_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages that contain a document."""
    return pages_df.filter(col("page_kind") == DOCUMENT)


def extract_extra_fields(
    pages_df: DataFrame, fields: Sequence[ExtraField]
) -> DataFrame:
    """Return document pages with the document's ``id`` and the given fields in an ``extra`` struct.

    Each field accepts only the matching JSON type, so a number is never coerced to a string.
    """
    raw_columns = dict.fromkeys(
        [" id", *(f" {field.within or field.key}" for field in fields)], TEXT
    )
    documents_df = filter_document_pages(_with_page_kind(pages_df))
    raw_values = _parse_raw_values(make_schema(**raw_columns))
    parsed_df = with_derived_columns(
        documents_df, raw_values, id=_text_sql("it.` id`"), raw="it"
    )
    field_values = array(*(_raw_field(col("raw"), field) for field in fields))
    casts_sql = ", ".join(
        f"{_strict_cast_sql(f'it[{index}]', field.kind)} AS `{field.column}`"
        for index, field in enumerate(fields)
    )
    return with_derived_columns(
        parsed_df, field_values, extra=f"struct({casts_sql})"
    ).drop("raw", "json")


def extract_document_shapes(pages_df: DataFrame) -> DataFrame:
    """Return each document's original top-level ``keys`` and their JSON types as ``kinds``."""
    json_type_sql = """
        CASE left(coalesce(entry.value, 'null'), 1)
            WHEN ' ' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number' END"""
    key_name_sql = (
        f"substr(if(key = ' {LONG_NAME_VALUE}', map_values(it)[at - 1], key), 2)"
    )
    is_source_key = f"key != ' {LONG_NAME}'"
    return with_derived_columns(
        filter_document_pages(_with_page_kind(pages_df)),
        _parse_raw_values(MapType(TEXT, TEXT)),
        keys=f"array_compact(transform(map_keys(it), (key, at) -> if({is_source_key}, {key_name_sql}, NULL)))",
        kinds=f"array_compact(transform(map_entries(it), entry -> if(entry.{is_source_key}, {json_type_sql}, NULL)))",
    ).select("keys", "kinds")


def _with_page_kind(pages_df: DataFrame) -> DataFrame:
    """Add ``page_kind`` and ``json``: the body rewritten to fit parser limits, null if invalid."""
    body_array = array(shorten_long_keys(col("body")))
    validated_array = transform(
        body_array, lambda text: when(_is_valid_json(text), prune_deep_nesting(text))
    )
    first_token_sql = r"regexp_extract(it, r'^\s*\[\s*(.)')"
    when_clauses = (
        f"WHEN '{{' THEN '{DOCUMENT}' WHEN ']' THEN '{EMPTY}' ELSE '{FAILED}'"
    )
    page_kind_sql = f"CASE {first_token_sql} {when_clauses} END"
    return with_derived_columns(
        spread(pages_df, "request_id"),
        validated_array[0],
        json="it",
        page_kind=page_kind_sql,
    )


def _is_valid_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value.

    Spark's parser ignores anything after the first value, so the text is embedded as a skipped
    field in a wrapper document, followed by a random sentinel. The parser reaches the sentinel in
    both an object and an array context only if the text is a single value.
    """
    sentinel = uuid.uuid4().hex

    def reaches_sentinel(prefix: str, suffix: str) -> Column:
        parts = (
            lit(f'{{"skipped":{prefix}'),
            text,
            lit(f'{suffix},"end":"{sentinel}"}}'),
        )
        return (
            from_json(concat(*parts), "end string", _STRICT_JSON_OPTIONS)["end"]
            == sentinel
        )

    return reaches_sentinel("", "") & reaches_sentinel("[", "]")


def _parse_document(json_sql: str, schema: DataType) -> Column:
    """Parse the body's first array element, or return null if the page has no document."""
    document = from_json(
        expr(f"substr({json_sql}, instr(json, '{{'))"), schema, _STRICT_JSON_OPTIONS
    )
    return when(col("page_kind") == DOCUMENT, document)


def _round_to_tenths(name: str) -> Column:
    """Round a double column to one decimal place, consistent with the original JSON digits.

    Only a double exactly on a rounding midpoint is ambiguous, as the source value could lie on
    either side. Those values are reparsed as decimals.
    """
    is_midpoint = expr(f"abs(try_cast({name} AS decimal(30,20))) % 0.1 = 0.05")
    exact_value = _parse_document("json", make_schema(**{name: DecimalType(20, 1)}))[
        name
    ].try_cast(DECIMAL_10_1)
    return when(is_midpoint, exact_value).otherwise(expr(tenths_sql(name)))


def _parse_raw_values(schema: DataType) -> Column:
    """Parse all document values as text, prefixing JSON strings and keys with a marker space.

    The marker distinguishes "5" from 5. It is inserted after every quote: after a closing quote it
    is insignificant whitespace, and after an escaped quote it is removed again.
    """
    marked_json_sql = r"""replace(replace(json, '"', '" '), r'\" ', r'\"')"""
    return _parse_document(marked_json_sql, schema)


def _raw_field(raw_values: Column, field: ExtraField) -> Column:
    """Extract a field from `_parse_raw_values` output. Nested strings already have the marker."""
    if field.within:
        nested_json = raw_values[f" {field.within}"]
        schema = make_schema(**{f" {field.key}": TEXT})
        raw_values = from_json(
            when(nested_json.startswith("{"), nested_json), schema, _STRICT_JSON_OPTIONS
        )
    return raw_values[f" {field.key}"]


def _string_sql(raw_sql: str) -> str:
    return f"if(startswith({raw_sql}, ' '), substr({raw_sql}, 2), NULL)"


def _text_sql(raw_sql: str) -> str:
    """Build SQL that returns a JSON string or integer as text, and null for other types."""
    return f"if({matches_sql(raw_sql, INTEGER_PATTERN)}, {raw_sql}, {_string_sql(raw_sql)})"


def _strict_cast_sql(raw_sql: str, data_type: DataType) -> str:
    """Build SQL that casts a raw value to ``data_type`` only if its JSON type matches."""
    return {
        BOOLEAN: f"CASE {raw_sql} WHEN 'true' THEN true WHEN 'false' THEN false END",
        TEXT: _string_sql(raw_sql),
        UTC_TIMESTAMP: parse_timestamp_sql(
            _string_sql(raw_sql), _SOURCE_TIMESTAMP_PATTERN
        ),
    }.get(data_type) or cast_field_sql(raw_sql, data_type)


def _may_have_type_mismatch(struct_name: str) -> Column:
    """Check whether the parsed document may contain a value of the wrong JSON type."""
    conditions = [
        f"{struct_name}.{_CORRUPT_RECORD_COLUMN} IS NOT NULL",
        matches_sql(f"{struct_name}.timezone", INTEGER_PATTERN),
    ]
    for field in RECORD_SCHEMA:
        if field.dataType == TEXT:
            conditions.append(
                f"{struct_name}.{field.name} RLIKE r'{_MAYBE_NON_STRING_PATTERN}'"
            )
    return expr(" OR ".join(conditions))


def _value_sql(key: str) -> str:
    """Build SQL for a key's typed value: cast from raw values ``it`` if set, else as parsed."""
    raw_sql = f"it.` {key}`"
    data_type = DOCUMENT_SCHEMA[key].dataType
    if key in ("start_date", "timezone"):
        cast_sql = _string_sql(raw_sql)
    elif key == "start_latlng":
        is_pair = matches_sql(
            raw_sql, rf"\[\s*{NUMBER_PATTERN}\s*,\s*{NUMBER_PATTERN}\s*\]"
        )
        cast_sql = (
            f"if({is_pair}, from_json({raw_sql}, '{data_type.simpleString()}'), NULL)"
        )
    elif data_type == TEXT:
        cast_sql = _text_sql(raw_sql)
    else:
        cast_sql = cast_field_sql(raw_sql, data_type)
    return f"if(it IS NULL, declared.{key}, {cast_sql})"


def _field_sql(name: str) -> str:
    """Build SQL that derives an activity field from its source value."""
    if name in ("lat", "lng"):
        coordinate_sql = finite_sql(f"pair[{('lat', 'lng').index(name)}]")
        validated_sql = f"if(size(pair) = 2 AND pair[0] + pair[1] IS NOT NULL, {coordinate_sql}, NULL)"
        return f"transform(array({_value_sql('start_latlng')}), pair -> {validated_sql})[0]"
    source_sql = _value_sql(name)
    data_type = RECORD_SCHEMA[name].dataType
    if name == "timezone":
        return f"ltrim(regexp_replace({source_sql}, r'{_BRACKETED_PATTERN}', ''))"
    return {
        DOUBLE: finite_sql(source_sql),
        UTC_TIMESTAMP: parse_timestamp_sql(source_sql, _SOURCE_TIMESTAMP_PATTERN),
    }.get(data_type, source_sql)
