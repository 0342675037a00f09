"""Ragged array utilities for vectorized processing of text batches within a task.

Sequences are stored in one flat array. For n sequences, ``offsets`` has n + 1 entries and sequence
i spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Task memory is a small multiple of this or of the longest text, regardless of batch size.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all sequences."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    nonempty = np.flatnonzero(np.diff(offsets))
    totals[nonempty] = np.add.reduceat(values, offsets[nonempty], dtype=np.int64)
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, splitting at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that diffuses each bit across all 64 bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def unpack(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, raw_offsets, data = strings.buffers()
    raw_offsets = np.frombuffer(raw_offsets, np.int64 if is_large else np.int32)
    offsets = raw_offsets[strings.offset : strings.offset + len(strings) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_on_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word bytes, word offsets and word counts per text."""
    data, offsets = unpack(texts)
    mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_true_runs(mask, offsets)
    return (
        data[mask],
        lengths_to_offsets(ends - starts),
        np.diff(np.searchsorted(starts, offsets)),
    )


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    _, offsets = unpack(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the ``text`` column in each batch."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"], max_bytes):
            yield batch[row_slice]
