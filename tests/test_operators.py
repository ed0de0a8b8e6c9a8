"""Test the generic operators against brute-force implementations on random, skewed data."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from pacehouse.operators import components, partners
from pacehouse.operators.ordered import with_balanced_blocks, with_preceding_aggregates
from pacehouse.operators.partners import count_distinct_partners, get_shared_groups
from pacehouse.operators.reuse import iterate_until
from pacehouse.operators.sampling import stratified_sample
from pacehouse.operators.upsert import (
    get_replaced_rows,
    get_retained_rows,
    get_new_rows,
    upsert,
)
from pacehouse.schema import BIGINT, make_schema
from pacehouse.session import create_small_dataframe
from tests.support.compare import values
from tests.support.settings import settings


def numbers(spark, rows, *columns):
    return create_small_dataframe(
        spark, rows, make_schema(**dict.fromkeys(columns, BIGINT))
    )


def test_upsert_never_matches_null_keys_and_preserves_duplicates(spark):
    current_df = numbers(
        spark, [(1, 0), (1, 0), (2, 0), (2, 0), (None, 0)], "id", "version"
    )
    incoming_df = numbers(spark, [(1, 1), (3, 1), (3, 1), (None, 1)], "id", "version")
    assert values(get_replaced_rows(current_df, incoming_df), "id") == [1, 1]
    assert values(get_retained_rows(current_df, incoming_df), "id") == [None, 2, 2]
    assert values(get_new_rows(incoming_df, current_df), "id") == [None, 3, 3]
    assert values(upsert(current_df, incoming_df), "id") == [None, None, 1, 2, 2, 3, 3]


@pytest.mark.parametrize(
    "busy_rows", [1, 50, 10_000], ids=["all cut", "hot key cut", "none cut"]
)
def test_running_aggregates_do_not_depend_on_which_keys_are_split(spark, busy_rows):
    rng = random.Random(1)
    keys = [1] * 60 + [None] * 30 + list(range(2, 32))
    amounts = [None] * 19 + list(range(-9, 10))
    rows = [
        (rng.choice(keys), position, rng.choice(amounts)) for position in range(400)
    ]
    seen, expected = defaultdict(list), []
    for key, position, value in rows:
        expected.append(
            (
                position,
                sum(seen[key]) if seen[key] else None,
                max(seen[key], default=None),
            )
        )
        seen[key] += [] if value is None else [value]

    df = numbers(spark, rows, "key", "at", "value")
    blocks_df = with_balanced_blocks(df, ["key"], ["at"], busy_rows)
    value = col("value")
    result_df = with_preceding_aggregates(
        blocks_df, ["key"], ["at"], total=(F.sum, value), best=(F.max, value)
    )
    assert values(result_df, "at", "total", "best") == expected


def test_rows_with_same_timestamp_are_split_into_balanced_blocks(spark):
    burst_df = spark.range(20_000).selectExpr("1 AS key", "0 AS moment", "id")
    blocks_df = with_balanced_blocks(burst_df, ["key"], ["moment", "id"], busy_rows=200)
    assert max(values(blocks_df.groupBy("block").count(), "count")) < 2000
    result_df = with_preceding_aggregates(
        blocks_df, ["key"], ["moment", "id"], earlier=(F.sum, lit(1))
    )
    assert values(result_df.filter("NOT earlier <=> id"), "id", "earlier") == [
        (0, None)
    ]


@pytest.mark.parametrize("edges_per_chunk", [4, 10_000])
def test_components_are_labeled_by_minimum_node_id(spark, monkeypatch, edges_per_chunk):
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [*zip(chain, chain[1:], strict=False), (500, 500)]
    edges += [(300, neighbor) for neighbor in range(260, 340)]
    edges += [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(60)]
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_chunk}
    ):
        result_df = components.connected_components(numbers(spark, edges, "a", "b"))
    expected = sorted((node, label) for node, label in labels.items() if node != label)
    assert values(result_df, "node", "root") == expected


@pytest.mark.parametrize(
    "small_group", [1, 4, 100], ids=["all crowds", "mixed", "no crowds"]
)
def test_partner_counts_are_exact(spark, small_group):
    rng = random.Random(1)
    groups = [
        rng.sample(range(120), size) for size in [60, 25, 9, 9, 6, 1] + [2, 3, 4] * 12
    ]
    partners_by_member = defaultdict(set)
    for group in groups:
        for member in group:
            partners_by_member[member] |= set(group) - {member}

    rows = [
        (group_id, member)
        for group_id, group in enumerate(groups)
        for member in group * 2
    ]
    counts_df = count_distinct_partners(
        get_shared_groups(numbers(spark, rows, "group", "member")), small_group
    )
    expected = sorted(
        (member, len(others)) for member, others in partners_by_member.items() if others
    )
    assert values(counts_df, "member", "partners") == expected


def test_large_overlapping_groups_avoid_join_explosion(spark, monkeypatch):
    rng = random.Random(1)
    join_sizes = []
    original_lookup = partners.lookup
    groups = [rng.sample(range(8000), 2000) for _ in range(20)]
    partner_masks = defaultdict(int)
    for group in groups:
        group_mask = sum(1 << member for member in group)
        for member in group:
            partner_masks[member] |= group_mask

    def lookup_spy(*args):
        join_sizes.append(original_lookup(*args).count())
        return original_lookup(*args)

    monkeypatch.setattr(partners, "lookup", lookup_spy)
    rows = [
        (group_id, member << 40)
        for group_id, group in enumerate(groups)
        for member in group
    ]
    counts_df = count_distinct_partners(
        get_shared_groups(numbers(spark, rows, "group", "member"))
    )
    expected = sorted(
        (member << 40, mask.bit_count() - 1) for member, mask in partner_masks.items()
    )
    assert values(counts_df, "member", "partners") == expected
    assert max(join_sizes) <= 3 * len(rows)


def test_sampling_is_deterministic_and_selects_duplicates_individually(spark):
    rows = [(1, 0)] * 2000 + [(1, value) for value in range(1, 4001)] + [(None, 5)] * 3
    df = numbers(spark, rows, "stratum", "value")
    sample = values(
        stratified_sample(df, [col("stratum")], 200), "stratum", "value", "weight"
    )
    reordered_sample_df = stratified_sample(
        df.orderBy(desc("value")), [col("stratum")], 200
    )
    assert values(reordered_sample_df, "stratum", "value", "weight") == sample

    sample_counts = Counter(sample)
    assert sample_counts.pop((None, 5, 1.0)) == 3
    assert sample_counts.total() == 200
    assert 45 <= sample_counts.pop((1, 0, 30.0)) <= 90
    assert set(sample_counts.values()) == {1}


def test_sampling_is_uniform_with_skewed_sampling_key(spark):
    df = spark.range(30_000).selectExpr("id % 1000 AS stratum", "id DIV 1000 AS value")
    skewed_df = df.withColumn("key", greatest("value", lit(19)))
    sample_df = stratified_sample(skewed_df, [col("stratum")], 6, dealt_by=["key"])
    sampled_rows = values(sample_df, "stratum", "value")
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(stratum for stratum, _ in sampled_rows) == dict.fromkeys(
        range(1000), 6
    )
    value_counts = Counter(value for _, value in sampled_rows)
    assert all(150 <= value_counts[value] <= 250 for value in range(30))


def test_iterate_until_retains_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/scratch-*"))
    steps = [lambda df: df.selectExpr("id + 1 AS id")]
    result_df = iterate_until(
        spark.range(1), steps, until=lambda df: df.first().id == 3
    )
    assert values(result_df, "id") == [3]
    assert len(set(checkpoint_dir.glob("*/scratch-*")) - existing_dirs) == 1
