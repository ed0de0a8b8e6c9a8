"""Vectorized word tokenization and hashing, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacehouse.llm import arrays

SHINGLE_WORDS = 5

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


class Words:
    """Texts tokenized into maximal runs of bytes in ``alphabet``, a mask over all byte values.

    ``starts`` and ``ends`` are word offsets into ``data``, and ``text_starts`` are text offsets.
    ``bounds`` and ``counts`` give each text's range of word indices and its number of words.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray = NOT_SPACE):
        separated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self.data, self.text_starts = arrays.flatten_bytes(separated)
        word_mask = self.data.tobytes().translate(alphabet.tobytes())
        self.starts, self.ends = arrays.true_run_bounds(np.frombuffer(word_mask, bool))
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = arrays.concat_ranges(self.starts, block_counts, 8)
        remaining = np.repeat(self.ends, block_counts) - block_starts
        blocks = arrays.leading_bytes(
            arrays.sliding_uint64(self.data)[block_starts], remaining
        )
        prefix_sums = np.cumsum(
            arrays.mix64(blocks + remaining.view(np.uint64) * arrays.GOLDEN_RATIO)
        )
        return np.diff(prefix_sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offsets into them.

        A shorter text gets a single shingle of all its words, and a text with no words gets none.
        """
        padded_offsets = arrays.lengths_to_offsets(np.maximum(self.counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[arrays.concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes
        shingle_counts = np.maximum(self.counts - width + 1, np.sign(self.counts))
        hashes = arrays.window_hashes(padded, width)[
            arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        return hashes, arrays.lengths_to_offsets(shingle_counts)
