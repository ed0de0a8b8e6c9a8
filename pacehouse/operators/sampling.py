"""Deterministic stratified sampling, independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from pacehouse.operators.joins import lookup
from pacehouse.operators.reuse import materialized

BUCKETS_PER_STRATUM = 8192


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[Column],
    sample_size: int,
    seed: int = 0,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, adding ``stratum_rows`` and ``weight`` columns.

    Sampling is without replacement. Each stratum is hashed into buckets, which get quotas in
    proportion to their row counts. Only buckets with a quota, at most ``sample_size`` per stratum,
    are shuffled. Each of their rows gets a sample key from its content hash, and the rows with the
    lowest keys in each bucket are selected.

    ``dealt_by`` lists the bucketing columns (all columns by default) and does not affect a row's
    inclusion probability. Prefer a few high-cardinality columns, since the count reads only those.
    """
    stratum_exprs = {f"_stratum_{index}": expr for index, expr in enumerate(strata)}
    bucket_keys = [*stratum_exprs, "_lot"]
    bucket_id = pmod(
        xxhash64(lit(seed), *dealt_by or rows.columns), lit(BUCKETS_PER_STRATUM)
    )
    bucketed = rows.withColumns({**stratum_exprs, "_lot": bucket_id})
    quotas = materialized(
        _places(
            bucketed.groupBy(*bucket_keys).count(),
            list(stratum_exprs),
            sample_size,
            seed,
        )
    )

    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in rows.columns)
    rank = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket", "_hash")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return (
        lookup(bucketed, quotas, bucket_keys, "inner")
        .groupBy(*quotas.columns, F.expr(f"xxhash64({seed}, {hash_inputs}) AS _hash"))
        .agg(count("*").alias("count"), first(struct(*rows.columns)).alias("row"))
        .withColumn("ticket", _explode_lowest_sample_keys())
        .withColumn("place", rank)
        # The literal rank limit lets each task prune rows outside its top k before the shuffle.
        .filter(f"place <= {sample_size} AND place <= _places")
        .select("row.*", "stratum_rows", weight.alias("weight"))
    )


def _places(
    bucket_counts: DataFrame, stratum_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return the buckets with a quota (``_places``), allocated by seeded systematic sampling."""
    stratum_window = Window.partitionBy(*stratum_cols)
    offset_sql = (
        f"pmod(xxhash64({', '.join([str(seed), *stratum_cols])}), stratum_rows)"
    )

    def cumulative_quota_sql(row_count_sql: str) -> str:
        return f"(({row_count_sql}) * least(stratum_rows, {sample_size}) + {offset_sql}) DIV stratum_rows"

    return (
        bucket_counts.withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("so_far", F.sum("count").over(stratum_window.orderBy("_lot")))
        .withColumn(
            "_places",
            F.expr(
                f"{cumulative_quota_sql('so_far')} - {cumulative_quota_sql('so_far - count')}"
            ),
        )
        .filter("_places > 0")
        .drop("count", "so_far")
    )


def _explode_lowest_sample_keys() -> Column:
    """Generate one row for each of the lowest sample keys among a row's ``count`` duplicates.

    Duplicates must be sampled independently. Keys are exponentially distributed, so the lowest can
    be generated directly: after j of n keys, the gap to the next is Exp(1) / (n - j). Even a row
    with a billion duplicates therefore needs only as many keys as its bucket's quota.
    """

    def gap_sql(j: str) -> str:
        uniform_sql = f"(shiftrightunsigned(xxhash64(_hash, {j}), 11) + 1) / pow(2, 53)"
        return f"-ln({uniform_sql}) / (count - {j})"

    kth_key_sql = f"aggregate(sequence(0L, k), 0D, (sum, j) -> sum + {gap_sql('j')})"
    lowest_keys_sql = (
        f"transform(sequence(0L, least(count, _places) - 1), k -> {kth_key_sql})"
    )
    return explode(F.expr(f"if(count = 1, array({gap_sql('0L')}), {lowest_keys_sql})"))
