"""NumPy and Arrow helpers for use inside Spark tasks.

Variable-length sequences are stored as one flat array plus ``offsets``: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is under a limit."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy()


def chunk_by_text_size(batches: Batches, limit: int = CHUNK_BYTES) -> Batches:
    """Yield chunks with about ``limit`` bytes of ``text`` each, to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), limit):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each flattened value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def equal_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of rows that are equal in all columns."""
    is_run_start = run_start_mask(*columns)
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of values that occur more than once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    return np.sort(order[~(is_run_start & np.roll(is_run_start, -1))])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices for non-negative integers, in linear time if they are small."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def argsort_rows(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the indices that stably sort rows by all columns, with nulls first as in Spark."""
    keys = [(name, "ascending") for name in rows.column_names]
    order = pc.sort_indices(rows, sort_keys=keys, null_placement="at_start")
    return order.to_numpy().view(np.int64)


def true_run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def leading_bytes(values: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Extract the first 1 to 8 bytes of each `sliding_uint64` value."""
    return values >> np.asarray(64 - 8 * np.minimum(counts, 8), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(values: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, where each input value covers ``span`` items."""
    while span < width:
        step = min(span, width - span)
        values = mix64(values[:-step] * GOLDEN_RATIO + values[step:])
        span = span + step
    return values
