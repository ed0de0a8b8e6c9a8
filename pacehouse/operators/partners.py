"""Count each member's distinct co-members exactly, without generating pairs for large groups.

Pair generation is quadratic in group size, so it is limited to small groups, where the cost per
membership is bounded. Partners in large groups are counted as follows:

- Members with the same set of large groups share a fingerprint (``kind``), and the count is
  computed once per fingerprint.
- A fingerprint's largest group (``anchor``) is counted by its size and is never enumerated.
- Its other large groups are unioned as member bitmaps, with up to 32,768 members per bitmap
  bucket (``page``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from pacehouse.operators.joins import lookup, anti_join, union_by_name
from pacehouse.operators.reuse import materialized

SMALL_GROUP_THRESHOLD = 32

# SQL expressions for a member's bitmap bucket, its bit position, and whether that bit is set.
_BITMAP_BUCKET_SQL = "bitmap_bucket_number(number) AS page"
_BIT_POSITION_SQL = "bitmap_bit_position(number)"
_IS_BIT_SET_SQL = (
    "bit_get(int(conv(hex(substring(met, bit DIV 8 + 1, 1)), 16, 10)), bit % 8)"
)


def get_shared_groups(memberships: DataFrame) -> DataFrame:
    """Return the distinct (``group``, ``member``) rows of groups with more than one member.

    Each row includes its group's ``size`` and ``first_member``. The result is materialized.
    """
    distinct_memberships = memberships.select("group", "member").distinct()
    group_stats = distinct_memberships.groupBy("group").agg(
        count("*").alias("size"), F.min("member").alias("first_member")
    )
    return materialized(
        lookup(distinct_memberships, group_stats.filter("size > 1"), ["group"], "inner")
    )


def count_distinct_partners(
    shared_groups: DataFrame, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Count distinct ``partners`` for each ``member`` in the output of `get_shared_groups`."""
    large_groups = shared_groups.filter(col("size") > small_group_threshold)
    small_group_pairs = _small_group_pairs(
        shared_groups.filter(col("size") <= small_group_threshold)
    )
    if large_groups.isEmpty():
        return small_group_pairs.groupBy("member").agg(count("*").alias("partners"))

    kinds = materialized(_fingerprint_memberships(large_groups))
    indexed_memberships = lookup(large_groups, kinds, ["member"])
    bitmap_agg = bitmap_construct_agg(expr(_BIT_POSITION_SQL)).alias("roster")
    group_bitmaps = indexed_memberships.groupBy("group", expr(_BITMAP_BUCKET_SQL)).agg(
        bitmap_agg
    )
    partner_bitmaps = materialized(
        _build_non_anchor_bitmaps(large_groups, kinds, materialized(group_bitmaps))
    )
    non_anchor_counts = partner_bitmaps.groupBy("kind").agg(
        F.sum("extra").alias("extra")
    )
    large_group_counts = lookup(kinds, non_anchor_counts, ["kind"]).selectExpr(
        "member", "anchor_size - 1 + coalesce(extra, 0) AS partners"
    )

    partner_positions = kinds.selectExpr(
        "member AS other", _BITMAP_BUCKET_SQL, f"{_BIT_POSITION_SQL} AS bit"
    )
    uncounted_pairs = lookup(
        lookup(small_group_pairs, kinds, ["member"]), partner_positions, ["other"]
    )
    anchor_members = large_groups.selectExpr("group AS anchor", "member AS other")
    uncounted_pairs = anti_join(uncounted_pairs, anchor_members, ["anchor", "other"])
    uncounted_pairs = lookup(uncounted_pairs, partner_bitmaps, ["kind", "page"]).filter(
        f"NOT {_IS_BIT_SET_SQL} <=> 1"
    )
    return (
        union_by_name(
            large_group_counts, uncounted_pairs.selectExpr("member", "1L AS partners")
        )
        .groupBy("member")
        .agg(F.sum("partners").alias("partners"))
    )


def _small_group_pairs(small_groups: DataFrame) -> DataFrame:
    """Return distinct member pairs in small groups, exploding identical member lists only once."""
    member_lists = small_groups.groupBy("group").agg(
        sort_array(collect_list("member")).alias("roster")
    )
    return (
        member_lists.select("roster")
        .distinct()
        .withColumn("member", explode("roster"))
        .select("member", explode(array_remove("roster", col("member"))).alias("other"))
        .distinct()
    )


def _build_non_anchor_bitmaps(
    large_groups: DataFrame, kinds: DataFrame, group_bitmaps: DataFrame
) -> DataFrame:
    """Build a member bitmap per fingerprint for each bucket its non-anchor groups occupy.

    ``met`` is the union of all the fingerprint's large groups in that bucket, including the
    anchor. ``extra`` counts the members of that union who are not in the anchor.
    """
    representatives = kinds.groupBy("kind", "anchor").agg(
        F.min("member").alias("member")
    )
    non_anchor_groups = lookup(
        large_groups, representatives, ["member"], "inner"
    ).filter("group != anchor")
    non_anchor_bitmaps = (
        lookup(non_anchor_groups, group_bitmaps, ["group"], "inner")
        .groupBy("kind", col("anchor").alias("group"), "page")
        .agg(bitmap_or_agg("roster").alias("others"))
    )
    all_bitmaps = lookup(non_anchor_bitmaps, group_bitmaps, ["group", "page"]).select(
        "kind",
        "page",
        coalesce(bitmap_count("roster"), lit(0)).alias("in_anchor"),
        explode(array("others", "roster")).alias("met"),
    )
    union_bitmap = bitmap_or_agg("met")
    non_anchor_count = bitmap_count(union_bitmap) - F.max("in_anchor")
    return all_bitmaps.groupBy("kind", "page").agg(
        union_bitmap.alias("met"), non_anchor_count.alias("extra")
    )


def _fingerprint_memberships(large_groups: DataFrame) -> DataFrame:
    """Return each member's anchor, 128-bit large-group fingerprint (``kind``) and ID (``number``).

    IDs are consecutive within a partition and ordered by anchor, so each large group spans few
    bitmap buckets.
    """
    hash_halves = (
        bit_xor(xxhash64(lit(seed), "group")).alias(f"half_{seed}") for seed in (1, 2)
    )
    members = large_groups.groupBy("member").agg(
        struct(*hash_halves).alias("kind"),
        max_by("group", struct("size", "group")).alias("anchor"),
        F.max("size").alias("anchor_size"),
    )
    sorted_members = members.orderBy("anchor", "member")
    return sorted_members.withColumn("number", monotonically_increasing_id() + 1)
