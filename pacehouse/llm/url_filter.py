"""URL filtering with a sort-merge range join.

Reversing a host's labels makes its key a prefix of all its subdomains' keys, so they form one
interval of the sorted keys. The same holds for the paths under a rule's path. These intervals nest
but never partially overlap, so a sweep over the sorted keys can track the open ones on a stack. One
sweep finds the rule hosts matching each URL, and a second finds the longest matching path per host.

The rules table can be any size and is never broadcast. Only built-in SQL functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    last,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
    struct,
    translate,
    try_element_at,
)

from pacehouse.llm.scratch import Materializer, scratch, stored
from pacehouse.operators.joins import lookup, union_by_name

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its matching ``rule`` and ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``, "allow" or "block". It matches URLs on its
    host or any subdomain whose path starts with the rule's path. The longest rule takes precedence,
    then the longer host, then "block". Host matching is ASCII case-insensitive. An unmatched URL
    gets a null rule and the default verdict.

    A null URL, or one without "://", has an empty host and path. A null rule path is treated as
    empty, and rules without a host or verdict are ignored. Each input row, including duplicates,
    produces one output row. Existing columns with the four output names are replaced, and all
    others are preserved. Either table may be empty.
    """
    host, path = (
        regexp_extract(_coalesce_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("page"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    with scratch() as store:
        matched_rules = stored(
            _resolve_matching_rules(
                parsed_pages.select("host", "path").distinct(), rules, store
            )
        )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return lookup(parsed_pages, matched_rules, ["host", "path"]).select(
        "page.*", "host", "path", "rule", verdict
    )


def _resolve_matching_rules(
    urls: DataFrame, rules: DataFrame, store: Materializer
) -> DataFrame:
    rules = store(_normalize_rules(rules))
    host_matches = _sweep_prefix_matches(
        urls.withColumn("key", _host_key(col("host"))),
        rules.select(col("host_key").alias("prefix")).distinct(),
        store,
    )
    url_host_pairs = host_matches.select(
        "host", "path", explode("stack").alias("host_key")
    )
    path_matches = _sweep_prefix_matches(
        url_host_pairs.select(
            "host", "path", _path_key("host_key", "path").alias("key")
        ),
        rules.select("prefix"),
        store,
    )
    longest_matches = path_matches.select(
        "host", "path", try_element_at("stack", lit(-1)).alias("prefix")
    )
    precedence = struct(length("rule"), length("host_key"))
    return (
        lookup(longest_matches, rules, ["prefix"], "inner")
        .groupBy("host", "path")
        .agg(max_by(struct("rule", "verdict"), precedence).alias("winner"))
        .select("host", "path", "winner.*")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate the rules, adding the URL key ``prefix`` that each one matches."""
    host = _ascii_lower(col("host"))
    path = _coalesce_empty("path")
    return (
        rules.filter((host != "") & col("verdict").isNotNull())
        .groupBy(
            _host_key(host).alias("host_key"),
            _path_key(_host_key(host), path).alias("prefix"),
            concat(host, path).alias("rule"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _sweep_prefix_matches(
    points: DataFrame, prefixes: DataFrame, store: Materializer
) -> DataFrame:
    """Return the points whose ``key`` starts with any ``prefix``, with all matches in ``stack``.

    Events are range-partitioned evenly, splitting a hot key if needed. An interval that spans a
    partition boundary is reopened in the next partition, so each one can be swept independently.
    """
    # The byte 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key with that prefix.
    boundary_events = prefixes.selectExpr(
        "prefix",
        "stack(2, binary(prefix), 1, binary(prefix) || X'FF', -1) AS (at, step)",
    )
    point_events = points.selectExpr(
        "binary(key) AS at", "0 AS step", "struct(*) AS point"
    )
    sort_keys = ["at", desc("step")]
    events = union_by_name(boundary_events, point_events).repartitionByRange(
        *sort_keys, "point"
    )
    events = store(events.withColumn("part", spark_partition_id()))

    boundaries_by_prefix = events.filter("step != 0").groupBy("prefix")
    reopen_events = (
        boundaries_by_prefix.agg(
            F.min("part").alias("opens"), F.max("part").alias("closes")
        )
        .filter("opens < closes")
        .selectExpr("prefix", "explode(sequence(opens + 1, closes)) AS part")
        .selectExpr("*", "binary(prefix) AS at", "1 AS step")
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events = union_by_name(events, reopen_events)
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        events.filter("step != 0")
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
    )
    stack_entries = [
        last(expr(f"if(step = 1 AND depth = {level}, prefix, NULL)"), True).over(
            running_window
        )
        for level in range(1, (max_depth or 1) + 1)
    ]
    return (
        events.withColumn("depth", depth)
        .withColumn("stack", F.slice(array(*stack_entries), 1, "depth"))
        .filter("step = 0 AND depth > 0")
        .select("point.*", "stack")
    )


def _host_key(host: Column) -> Column:
    """Reverse the host's labels, so ``www.example.org`` becomes ``org.example.www.``.

    The trailing dot prevents a prefix from matching part of a label.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column | str, path: Column | str) -> Column:
    return concat(host_key, lit("#"), path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _coalesce_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))
