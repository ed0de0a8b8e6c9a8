"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words (sequences of Unicode letters and digits)."""
    return array_distinct(
        transform(regexp_extract_all(text, lit(_WORD_PATTERN), 0), lower)
    )
