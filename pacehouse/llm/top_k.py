"""Exact top-k search by pivot-table elimination (LAESA: Micó, Oncina and Vidal, 1994).

Every vector's distances to a few dozen pivots are computed once, and `pivots` turns them into upper
bounds on inner products. These bounds prune first the shuffle and then the scoring:

1. Vectors are sorted by their nearest pivots and split into *blocks* of nearby vectors.
2. A query's k-th best score among its neighbours is a lower bound (``floor``) on its results.
3. A query is routed only to blocks whose pivot distance ranges allow a score that high.
4. In each block, candidates are scored by descending upper bound, until no remaining bound reaches
   the query's k-th best score.

The savings depend on the data: nearly all query-block pairs are pruned when the vectors are
clustered, and few when they are spread uniformly over many dimensions.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches
from pacehouse.llm.pivots import (
    NO_LOWER_BOUND,
    PivotTable,
    block_upper_bounds,
    pivot_distances,
    select_farthest_pivots,
)
from pacehouse.llm.scratch import Materializer, scratch, stored
from pacehouse.llm.tables import sample_by_hash
from pacehouse.operators.joins import lookup, union_with_source

NUM_PIVOTS = 32
# Number of vectors sampled for pivot selection. Affects performance only, never the result.
PIVOT_SAMPLE_SIZE = 2048
# Number of pivots in a vector's cell, which lists its nearest pivots in order of distance.
CELL_PIVOTS = 4
# Limits on how much a task processes at once.
CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_GROUP = 4096
BLOCKS_PER_GROUP = 512
# Below this squared norm, every inner product fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62

_ITEM_SCHEMA = (
    "is_query boolean, vec_id bigint, vector array<bigint>, distances array<double>"
)


def quantize_embeddings(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` quantized to a ``vector`` of ``floor(scale * x)``.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm large enough
    for a score to overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, pivots: int = NUM_PIVOTS
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs use the output format of `quantize_embeddings`. The score is the inner product,
    ranks start at 1, and ties go to the smaller id. A query never matches its own id, and gets
    fewer than ``k`` rows if there are not enough candidates.

    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, pivots) < 1:
        raise ValueError("k and the number of pivots must be positive")
    queries, candidates = (
        df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        for df in (queries, candidates)
    )
    with scratch() as store:
        items = _assign_blocks(
            queries, _limit_duplicate_vectors(candidates, k), k, pivots, store
        )
        queries, candidates = items.filter("is_query").drop("block"), items.filter(
            "NOT is_query"
        )
        routed_queries = store(
            _route_queries(queries, store(_block_distance_bounds(candidates, pivots)))
        )
        matches = _visited(routed_queries, candidates, k, store)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return stored(
            matches.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)
        )


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids for each distinct vector.

    Identical vectors tie, so only the first k can be results, plus one in case the query is among
    them. Spark also applies the limit before the shuffle, so any number of duplicates is safe.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        candidates.withColumn("copy", row_number)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )


def _assign_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, pivots: int, store: Materializer
) -> DataFrame:
    """Union both inputs, adding ``distances``, a query ``floor`` and a candidate ``block``."""
    with scratch() as store_temp:
        items = store_temp(
            union_with_source("is_query", {True: queries, False: candidates})
        )
        sample = sample_by_hash(
            items.filter("NOT is_query"), PIVOT_SAMPLE_SIZE, "vec_id"
        ).toArrow()
        add_distances = partial(
            _add_pivot_distances,
            pivots=select_farthest_pivots(_to_padded_matrix(sample["vector"]), pivots),
        )
        with_distances = store_temp(
            items.mapInArrow(add_distances, f"{_ITEM_SCHEMA}, cell array<bigint>")
        )

        # A total ordering keeps block assignment deterministic across task retries.
        sort_keys = ["cell", xxhash64("vec_id"), "vec_id", "is_query"]
        sorted_items = (
            with_distances.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("cell")
        )
        add_lower_bounds = partial(
            _set_lower_bounds, k=k, neighbours=CANDIDATES_PER_BLOCK
        )
        block = expr(f"monotonically_increasing_id() DIV {CANDIDATES_PER_BLOCK}")
        with_bounds = sorted_items.mapInArrow(
            add_lower_bounds, f"{_ITEM_SCHEMA}, floor bigint"
        )
        return store(with_bounds.withColumn("block", block))


def _block_distance_bounds(candidates: DataFrame, pivots: int) -> DataFrame:
    """Return each block's min and max distance to every pivot, as ``lows`` and ``highs``."""

    def agg_per_pivot(agg_fn: Callable[[Column], Column]) -> Column:
        return array_compact(
            array([agg_fn(get("distances", i)) for i in range(pivots)])
        )

    return candidates.groupBy("block").agg(
        agg_per_pivot(F.min).alias("lows"), agg_per_pivot(F.max).alias("highs")
    )


def _route_queries(queries: DataFrame, extents: DataFrame) -> DataFrame:
    """Add the ``blocks`` that may contain a result, with one row per query and block group."""
    num_query_groups = lit(math.ceil(queries.count() / QUERIES_PER_GROUP) or 1)
    num_block_groups = lit(math.ceil(extents.count() / BLOCKS_PER_GROUP) or 1)
    return _cogroup(
        queries.withColumn(
            "group", _hash_bucket(num_query_groups, "vec_id")
        ).withColumn("block_group", _explode_buckets(num_block_groups)),
        extents.withColumn("group", _explode_buckets(num_query_groups)).withColumn(
            "block_group", _hash_bucket(num_block_groups, "block")
        ),
        ["group", "block_group"],
    ).applyInArrow(
        _choose_blocks, f"{_ITEM_SCHEMA}, floor bigint, blocks array<bigint>"
    )


def _visited(
    visits: DataFrame, candidates: DataFrame, k: int, store: Materializer
) -> DataFrame:
    """Return each query's top k per routed block, replicating each block once per query group."""
    block_queries = visits.withColumn("block", explode("blocks")).drop("blocks")
    num_groups = ceil(count("*") / QUERIES_PER_GROUP).cast("int").alias("groups")
    group_counts = store(block_queries.groupBy("block").agg(num_groups))
    query_side, candidate_side = (
        lookup(df, group_counts, ["block"], "inner")
        for df in (block_queries, candidates)
    )
    return _cogroup(
        query_side.withColumn("group", _hash_bucket(col("groups"), "vec_id")).drop(
            "groups"
        ),
        candidate_side.withColumn("group", _explode_buckets(col("groups"))).drop(
            "groups"
        ),
        ["group", "block"],
    ).applyInArrow(
        lambda queries, block: _search_block(queries, block, k),
        "query_id bigint, vec_id bigint, score bigint",
    )


def _hash_bucket(num_buckets: Column, key: str) -> Column:
    return pmod(xxhash64(key), num_buckets).cast("int")


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def _cogroup(left: DataFrame, right: DataFrame, keys: list[str]):
    # Set the count explicitly, or AQE would coalesce these small but compute-heavy partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return left.cogroup(right)


def _add_pivot_distances(batches: Batches, pivots: np.ndarray) -> Batches:
    for batch in batches:
        distances = pivot_distances(
            pivots, _to_padded_matrix(batch["vector"], pivots.shape[1])
        )
        cells = distances.argsort(axis=1, kind="stable")[:, :CELL_PIVOTS]
        for name, matrix in (("distances", distances), ("cell", cells)):
            offsets = np.arange(len(batch) + 1) * matrix.shape[1]
            batch = batch.append_column(
                name, arrays.to_list_array(matrix.ravel(), offsets)
            )
        yield batch


def _set_lower_bounds(batches: Batches, k: int, neighbours: int) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), neighbours):
            items = batch[start : start + neighbours]
            is_query = items["is_query"]
            lower_bounds = np.full(len(items), NO_LOWER_BOUND)
            matches = _search_top_k(
                items.filter(is_query), items.filter(pc.invert(is_query)), k
            )
            lower_bounds[np.array(is_query)] = [
                s[-1] if len(s) == k else NO_LOWER_BOUND for _, s in matches
            ]
            yield items.append_column("floor", pa.array(lower_bounds))


def _choose_blocks(queries: pa.Table, extents: pa.Table) -> pa.Table:
    blocks = extents["block"].to_numpy()
    lows = _to_padded_matrix(extents["lows"])
    highs = _to_padded_matrix(extents["highs"])
    selected_blocks = [
        (
            blocks[block_upper_bounds(distances, lows, highs) >= lower_bound]
            if len(blocks)
            else blocks
        )
        for distances, lower_bound in zip(
            _to_padded_matrix(queries["distances"]),
            _get_lower_bounds(queries),
            strict=True,
        )
    ]
    routed_queries = queries.drop_columns(["group", "block_group"])
    return routed_queries.append_column(
        "blocks", pa.array(selected_blocks, pa.list_(pa.int64()))
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = zip(
        queries["vec_id"].to_numpy(), _search_top_k(queries, candidates, k), strict=True
    )
    matches = [np.insert(top_k, 0, query_id, axis=0) for query_id, top_k in results]
    columns = np.hstack([np.zeros((3, 0), np.int64), *matches])
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _search_top_k(
    queries: pa.Table | pa.RecordBatch, candidates: pa.Table | pa.RecordBatch, k: int
) -> list[np.ndarray]:
    """Return the ids and scores of the top k candidates for each query."""
    if not (len(queries) and len(candidates)):
        return [np.zeros((2, 0), np.int64)] * len(queries)
    width = max(
        arrays.list_lengths(items["vector"]).max() for items in (queries, candidates)
    )
    query_arrays, candidate_arrays = (
        (
            items["vec_id"].to_numpy(),
            _to_padded_matrix(items["vector"], width),
            _to_padded_matrix(items["distances"]),
        )
        for items in (queries, candidates)
    )
    table = PivotTable(*candidate_arrays)
    lower_bounds = _get_lower_bounds(queries)
    return [
        table.best(*query, k, lower_bound)
        for *query, lower_bound in zip(*query_arrays, lower_bounds, strict=True)
    ]


def _get_lower_bounds(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
    has_bounds = "floor" in queries.column_names
    return (
        queries["floor"].to_numpy()
        if has_bounds
        else np.full(len(queries), NO_LOWER_BOUND)
    )


def _to_padded_matrix(
    column: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = arrays.list_lengths(column)
    values = column.flatten().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
