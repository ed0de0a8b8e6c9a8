"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block a unique
integer id (the ``name`` column). Adjacent ids are paired and encoded the same way, level by level,
until each document has a single id. Two texts are equal if and only if they end with the same id at
the same level. Hashes only affect partitioning, so collisions cannot cause false matches.

The text is shuffled once, and each level has half as many rows as the previous one. Only built-in
SQL functions are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from pacehouse.llm.corpus import DOC_KEY, Corpus
from pacehouse.llm.scratch import Materializer, scratch, stored
from pacehouse.operators.joins import lookup, union_by_name

BLOCK_BYTES = 1024
# Texts are split into pages first, because extracting a block copies the entire source value.
BLOCKS_PER_PAGE = 64
# To limit skew, symbols above FREQUENT_COPIES get ids from a size-capped broadcast table. Any other
# symbol occurs at most FREQUENT_COPIES times, or in at most 1 / MAX_FREQUENT_SYMBOLS of the rows.
FREQUENT_COPIES = 256
MAX_FREQUENT_SYMBOLS = 16_384


def group_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose texts are byte-for-byte identical.

    Returns one row per document with its ``doc_id``, its group's ``keep_id`` (the largest id), the
    ``group_size``, a ``kept`` flag, and a ``text_sha256`` to identify it in later runs.

    Null and empty texts form one group, and a null id is kept only if its group has no other id.
    Rows with the same id and text are listed once, but each counts towards the group size. See
    `corpus` for other edge cases.
    """
    return _assign_duplicate_groups(Corpus(docs), block_bytes).drop("variant")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, returning the full row that `group_exact_duplicates` marks as kept."""
    corpus = Corpus(docs)
    return corpus.without(
        _assign_duplicate_groups(corpus, block_bytes).filter("NOT kept")
    )


def _assign_duplicate_groups(corpus: Corpus, block_bytes: int) -> DataFrame:
    with scratch() as materialize:
        content_ids = _assign_content_ids(
            _split_into_blocks(corpus.counted_texts, block_bytes), materialize
        )
        groups = content_ids.groupBy("level", "name").agg(
            F.max("doc_id").alias("keep_id"), F.sum("header.rows").alias("group_size")
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        joined = lookup(content_ids, groups, ["level", "name"])
        return stored(
            joined.select(
                *DOC_KEY, "keep_id", "group_size", is_kept, "header.text_sha256"
            )
        )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into ``symbol`` blocks with their ``position`` and the ``last`` block position.

    An empty text yields one empty block. The first block's ``header`` holds the document metadata.
    """
    page_bytes = block_bytes * BLOCKS_PER_PAGE

    def split_sql(column: str, size: int) -> str:
        starts = f"sequence(1, greatest(length({column}), 1), {size})"
        return f"posexplode(transform({starts}, at -> substring({column}, at, {size})))"

    pages = texts.selectExpr(
        *DOC_KEY,
        "struct(rows, sha2(text, 256) AS text_sha256) AS header",
        f"greatest(octet_length(text) - 1, 0) DIV {block_bytes} AS last",
        "binary(text) AS bytes",
    ).selectExpr(
        *DOC_KEY, "header", "last", f"{split_sql('bytes', page_bytes)} AS (page, bytes)"
    )
    return pages.selectExpr(
        "*", f"{split_sql('bytes', block_bytes)} AS (block, symbol)"
    ).selectExpr(
        *DOC_KEY,
        "last",
        f"bigint(page * {BLOCKS_PER_PAGE} + block) AS position",
        "if(page = 0 AND block = 0, header, NULL) AS header",
        "symbol",
    )


def _assign_content_ids(blocks: DataFrame, materialize: Materializer) -> DataFrame:
    """Reduce each document to one content id (``name``) and the ``level`` it was assigned at."""
    levels = [materialize(_encode_symbols(blocks))]
    max_position = levels[0].agg(F.max("last")).first()[0] or 0
    for _ in range(max_position.bit_length()):
        levels.append(
            materialize(
                _encode_symbols(_pair_adjacent_ids(levels[-1].filter("last > 0")))
            )
        )
    final_ids = (df.filter("last = 0") for df in levels)
    return union_by_name(
        *(df.withColumn("level", lit(level)) for level, df in enumerate(final_ids))
    )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols. An unpaired last id is padded with null."""
    parent_positions = [
        expr(f"{column} DIV 2 AS {column}") for column in ("last", "position")
    ]
    left, right = (
        F.max(expr(f"if(position % 2 = {parity}, name, NULL)")) for parity in (0, 1)
    )
    return symbol_ids.groupBy(*DOC_KEY, *parent_positions).agg(
        F.max("header").alias("header"), array(left, right).alias("symbol")
    )


def _encode_symbols(symbols: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with an id (``name``): the id of its first row after sorting.

    Symbols are sorted within each partition, so the ids are deterministic across task retries.
    Frequent symbols already have ids, so their content is dropped and they are salted to avoid skew.
    """
    joined = symbols.join(broadcast(_frequent_symbol_ids(symbols)), "symbol", "left")
    is_frequent = col("name").isNotNull()
    keys = ["symbol", "salt"]
    salted = joined.withColumns(
        {
            "symbol": when(~is_frequent, col("symbol")),
            "salt": when(is_frequent, xxhash64(*DOC_KEY, "position")),
        }
    )
    first_row_id = F.min("row").over(Window.partitionBy(*keys))
    return (
        salted.repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("row", monotonically_increasing_id())
        .withColumn("name", coalesce("name", first_row_id))
        .drop("row", *keys)
    )


def _frequent_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Assign negative ids to the most frequent symbols. Counting hashes avoids shuffling text."""
    hashed = symbols.select("symbol", xxhash64("symbol").alias("hash"))
    counts = hashed.groupBy("hash").count().filter(col("count") > FREQUENT_COPIES)
    frequent = counts.orderBy(desc("count"), "hash").limit(MAX_FREQUENT_SYMBOLS)
    distinct = (
        hashed.join(broadcast(frequent), "hash", "left_semi")
        .select("symbol")
        .distinct()
    )
    symbol_id = -1 - monotonically_increasing_id()
    return distinct.sortWithinPartitions("symbol").withColumn("name", symbol_id)
