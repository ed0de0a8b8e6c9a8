"""Operators that turn a web crawl into training data for language models.

They cover filtering (`url_filter`, `toxicity`, `licenses`), deduplication (`exact_dedup`,
`jaccard_join`, `substring_dedup`, `suffix_dedup`), search (`top_k`) and tokenization (`bpe`,
`packing`). Each operates on DataFrames; `queries` applies them to the tables in a source directory.

Documents are rows with a ``doc_id`` and a ``text``. See `corpus` for how edge cases are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
