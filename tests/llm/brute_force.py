"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections.abc import Iterable
from itertools import combinations

from tests.llm.samples import Row


def sorted_distinct_docs(rows: Iterable[Row]) -> list[tuple[int | None, str]]:
    """Return the distinct documents sorted by id and text, with null ids first."""
    distinct = {(doc_id, text or "") for doc_id, text in rows}
    return sorted(distinct, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))


def split(text: str) -> list[re.Match]:
    return list(re.finditer(rb"[^\x20\x09-\x0d]+", text.encode().lower()))


def word_ngrams(text: str, width: int) -> list[tuple[bytes, ...]]:
    words = [word[0] for word in split(text)]
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text: str, width: int = 5) -> frozenset:
    return frozenset(word_ngrams(text, min(width, len(split(text)) or 1)))


def links(shingle_sets: list[frozenset], percent: int = 80) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[i] & shingle_sets[j]))
        and 100 * overlap
        >= percent * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
    ]


def near_duplicate_groups(
    rows: list[Row], percent: int = 80, width: int = 5
) -> list[tuple]:
    docs = sorted_distinct_docs(rows)
    shingle_sets = [shingles(text, width) for _, text in docs]
    groups = [{index} for index in range(len(docs))]
    for i, j in links(shingle_sets, percent):
        if j not in groups[i]:
            groups[i] |= groups[j]
            for member in groups[i]:
                groups[member] = groups[i]
    min_ids = [
        min({docs[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc[0], len(ngrams), min_id)
        for doc, ngrams, min_id in zip(docs, shingle_sets, min_ids, strict=True)
    ]


def repeated_byte_masks(rows: list[Row], width: int = 100) -> dict[Row, bytearray]:
    """Return a byte mask per document, marking ``width``-byte windows that occurred earlier."""
    seen, masks = set(), {}
    for doc in sorted_distinct_docs(rows):
        data = doc[1].encode()
        mask = masks[doc] = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(window)
    return masks


def repeated_passage_masks(rows: list[Row], width: int = 50) -> dict[Row, bytearray]:
    """Return a byte mask per document, marking ``width``-word passages seen in prior documents."""
    seen, masks = set(), {}
    for doc in sorted_distinct_docs(rows):
        words = split(doc[1])
        passages = word_ngrams(doc[1], width)
        mask = masks[doc] = bytearray(len(doc[1].encode()))
        for index, passage in enumerate(passages):
            if passage in seen:
                start = words[index].start()
                end = words[index + width - 1].end()
                mask[start:end] = b"\1" * (end - start)
        seen.update(passages)
    return masks


def mask_to_spans(mask: bytearray) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\1+", mask)]


def remove_masked_bytes(text: str, mask: bytearray) -> bytes:
    return bytes(
        byte for byte, masked in zip(text.encode(), mask, strict=True) if not masked
    )
