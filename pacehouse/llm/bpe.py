"""Byte-pair encoding and decoding, with the same results as the ``tokenizers`` library.

Each task splits a few megabytes of text at boundaries that no token can span, and encodes each
distinct segment once. Most segments are a single plain word. The library only normalizes and
pre-tokenizes the rest; all merging is done in `merges`. No shuffle is required.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches
from pacehouse.llm.corpus import doc_id, unicode_text
from pacehouse.llm.merges import MergeRules

DEFAULT_FILE = "word_bpe_49k.json"
# Larger chunks have a lower proportion of distinct words to encode.
ENCODE_BYTES = 4 << 20
DECODE_TOKENS = 1 << 19

# The only split pattern `Tokenizer` supports besides the ByteLevel pre-tokenizer's built-in one.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin and Cyrillic letters that are unchanged by normalization and lowercase one-to-one.
_PLAIN_WORD = "[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+"

# Byte-level vocabularies map printable bytes to their Latin-1 characters, the rest to U+0100 on.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 256)
)


class Tokenizer:
    """A byte-level BPE tokenizer loaded from ``tokenizer.json``, with optional end-of-word suffix.

    The file is read on the driver and its contents are serialized with the tasks. The path defaults
    to `DEFAULT_FILE` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | Path | None = None):
        raw_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        config = json.loads(raw_json)
        hf_tokenizer = tokenizers.Tokenizer.from_str(raw_json)
        _check_supported(config)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._lowers_case = self._split("A") == [b"a"]
        self._drops_space = self._split(" a") == [b"a"]

        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._rules = np.array(
            [[vocab[a], vocab[b], vocab[a + b]] for a, b in pairs], np.int32
        )
        alphabet = [chr(code) for code in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        # Without a decoder, the library joins the raw token strings with spaces.
        self._separator = b"" if config["decoder"] else b" "
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {id: to_bytes(token) for token, id in vocab.items()}
        id_to_bytes |= {id: token.encode() for token, id in self._specials.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @cached_property
    def _merges(self) -> MergeRules:
        return MergeRules(self._rules.reshape(-1, 3))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = arrays.flatten_bytes(texts)
        split_points = self._cuts(data, offsets)
        segments = arrays.to_binary_array(data, split_points).dictionary_encode()
        encoded = self._encode_segments(segments.dictionary.view(pa.string()))
        encoded = encoded.take(segments.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, offsets)
        ]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(ids))
        if tokens.null_count:
            is_valid = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = arrays.lengths_to_offsets(is_valid)[offsets]
        joined = pc.binary_join(arrays.to_list_array(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the positions where texts can be split without changing their tokenization.

        These are text and special-token boundaries, the end of a run of letters followed by an
        ASCII character, and the last whitespace character before non-whitespace.
        """
        special_spans = self._special_ranges(data, offsets)
        boundaries = np.concatenate([offsets, special_spans.ravel()])
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        # Lead byte C3 covers the Latin-1 letters, plus the symbols × and ÷.
        is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
        is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
        # Non-ASCII whitespace starts with lead byte C2 or E1 to E3.
        is_non_space = np.append(
            (data > 32) & (data != 0xC2) & (data - np.uint8(0xE1) > 2), False
        )
        is_non_space[boundaries] = False

        is_split = np.append(is_space & is_non_space[1:], True)
        is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_split[
            arrays.concat_ranges(
                special_spans[:, 0], special_spans[:, 1] - special_spans[:, 0]
            )
        ] = False
        is_split[boundaries] = True
        return np.flatnonzero(is_split)

    def _special_ranges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self._specials, key=len, reverse=True)
        pattern = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        matches = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]
        return np.array(matches, np.int64).reshape(-1, 2)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        prefix = r"\s?" if self._drops_space else " ?"
        is_plain = pc.match_substring_regex(segments, f"^{prefix}{_PLAIN_WORD}$")
        is_special = pc.is_in(segments, pa.array(self._specials, pa.string()))
        is_other = pc.invert(pc.or_(is_plain, is_special))

        plain = segments.filter(is_plain)
        plain = pc.ascii_ltrim_whitespace(plain) if self._drops_space else plain
        plain = pc.utf8_lower(plain) if self._lowers_case else plain
        special_ids = [
            [self._specials[token]] for token in segments.filter(is_special).to_pylist()
        ]
        other_words = map(self._split, segments.filter(is_other).to_pylist())
        encoded = [
            self._encode_words(arrays.to_list_array(plain, np.arange(len(plain) + 1))),
            pa.array(special_ids, pa.list_(pa.int32())),
            self._encode_words(pa.array(other_words, pa.list_(pa.binary()))),
        ]
        indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (is_plain, is_special, is_other)]
        )
        return pa.concat_arrays(encoded).take(np.argsort(indices))

    def _encode_words(self, segments: pa.ListArray) -> pa.ListArray:
        """Encode each list of words into a list of token ids."""
        words = segments.values.dictionary_encode()
        data, offsets = arrays.flatten_bytes(words.dictionary)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        encoded = arrays.to_list_array(*self._merges.apply(symbols, offsets)).take(
            words.indices
        )
        return arrays.to_list_array(
            encoded.values, encoded.offsets.take(segments.offsets).to_numpy()
        )

    def _split(self, text: str) -> list[bytes]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            _token_to_bytes(word) for word, _ in self._splitter.pre_tokenize_str(text)
        ]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's full text, returning its ``doc_id`` and token ``ids``.

    No special tokens are added, but those already in the text map to their own ids. A null or empty
    text yields an empty list. Every row is encoded regardless of its id, including duplicates.
    Other columns are dropped.
    """

    def encode_batches(batches: Batches) -> Batches:
        for chunk in arrays.chunk_by_text_size(batches, ENCODE_BYTES):
            ids = arrays.to_list_array(*tokenizer.encode(chunk["text"]))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    texts = docs.select(doc_id(), unicode_text())
    return texts.mapInArrow(encode_batches, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including special tokens.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are dropped.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in arrays.slice_by_size(
                arrays.list_lengths(batch["ids"]), DECODE_TOKENS
            ):
                yield batch[rows].append_column(
                    "text", tokenizer.decode(batch["ids"][rows])
                )

    ids = encoded.select(doc_id(), col("ids").try_cast("array<int>"))
    return ids.mapInArrow(decode_batches, "doc_id bigint, ids array<int>, text string")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _check_supported(config: dict) -> None:
    """Reject a config with any step for which splitting the text could change its tokenization."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    split_words = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
    }
    exact_match = dict.fromkeys(
        ["single_word", "lstrip", "rstrip", "normalized"], False
    )
    plain_bpe = {
        "dropout": None,
        "continuing_subword_prefix": None,
        "ignore_merges": False,
    }
    supported = {
        "normalizer": [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace],
        "pre_tokenizer": [
            {"type": "ByteLevel", "add_prefix_space": False},
            split_words,
        ],
        "added_tokens": [exact_match],
        "model": [{"type": "BPE"} | plain_bpe],
        "decoder": [{"type": "ByteLevel"}],
    }
    for component, specs in supported.items():
        steps = config[component] or []
        if isinstance(steps, dict):
            steps = steps.get("normalizers") or steps.get("pretokenizers") or [steps]
        for step in steps:
            if not any(spec.items() <= step.items() for spec in specs):
                raise ValueError(
                    f"this kind of {component} is not supported: {str(step)[:200]}"
                )
