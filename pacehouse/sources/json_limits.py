"""Workarounds for valid JSON that exceeds Spark's parser limits.

Most limits are configurable. Two are not: key length, and the nesting depth of a value parsed as a
string. The rare bodies that approach these limits are rewritten before parsing.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    expr,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
)

UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

# Placeholders for an oversized key: the first holds its name and the second holds its value.
LONG_NAME = uuid.uuid4().hex
LONG_NAME_VALUE = uuid.uuid4().hex

_KEY_LENGTH_THRESHOLD = 40_000
_NESTING_DEPTH_THRESHOLD = 900
# Only the outer array, the document and the document's direct values are ever inspected.
_MAX_READ_DEPTH = 3

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY_PATTERN = (
    rf'"(?:[^"\\]|\\.){{{_KEY_LENGTH_THRESHOLD // 2}}}+(?:[^"\\]++|\\.)*+"(?=\s*+:)'
)
_UP_TO_LONG_KEY_PATTERN = (
    rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN})*+)({_LONG_KEY_PATTERN})'
)
_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++'


def shorten_long_keys(body: Column) -> Column:
    """Replace oversized keys with placeholders without changing whether the body is valid JSON."""
    rewritten_body = regexp_replace(
        body, _UP_TO_LONG_KEY_PATTERN, f'$1"{LONG_NAME}":$2,"{LONG_NAME_VALUE}"'
    )
    return when(octet_length(body) > _KEY_LENGTH_THRESHOLD, rewritten_body).otherwise(
        body
    )


def prune_deep_nesting(valid_body: Column) -> Column:
    """Empty arrays and objects beyond ``_MAX_READ_DEPTH`` if a valid body may be deeply nested."""

    def process_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        is_within_depth = least(acc.depth, acc.depth + depth_delta) <= _MAX_READ_DEPTH
        text = when(is_within_depth, concat(acc.text, token)).otherwise(acc.text)
        return struct((acc.depth + depth_delta).alias("depth"), text.alias("text"))

    tokens = regexp_extract_all(valid_body, lit(_TOKEN_PATTERN), 0)
    pruned_body = aggregate(
        tokens, expr("struct(0 AS depth, '' AS text)"), process_token
    ).text
    without_open_brackets = replace(replace(valid_body, lit("[")), lit("{"))
    open_bracket_count = octet_length(valid_body) - octet_length(without_open_brackets)
    return when(open_bracket_count > _NESTING_DEPTH_THRESHOLD, pruned_body).otherwise(
        valid_body
    )
