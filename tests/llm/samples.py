"""Small synthetic text corpora for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pacehouse.session import create_small_dataframe

Row = tuple[int | None, str | None]

SYLLABLES = "ba do fi gu ké lo mü na pe ri so tu vi za".split()
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "variant row rows start end size length name score predicted notices licenses removed_spans "
    "kept_text kept_bytes kept least shingle count _keyed_doc_id"
).split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def edited(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    tokens = text.split()
    for index in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def edge_case_rows() -> list[Row]:
    """Return nulls, empty, long and repetitive texts, boundary ids, and duplicate ids and rows."""
    shared_text = generate_text(120, "shared")
    long_text = generate_text(40_000, "long")
    return [
        (-(2**63), shared_text),
        (2**63 - 1, shared_text),
        (None, f"{generate_text(30, 'nameless')} {shared_text}"),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "ONE  "),
        (6, long_text),
        (7, f"{long_text} and a little more"),
        (8, generate_text(70, "twin")),
        (8, generate_text(70, "twin")),
        (9, generate_text(70, "first")),
        (9, generate_text(70, "second")),
        (10, "x" * 3000),
        (11, "ha " * 900),
        (12, "ha " * 500 + "😀 日本語 \x00 é" * 40),
        (13, "<|endoftext|> İstanbul's ΣΟΦΟΣ\u00a0e\u0301"),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def read_sample_rows(folder: Path) -> list[Row]:
    columns = pq.read_table(
        folder / "documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    return list(zip(*columns.values(), strict=True))
