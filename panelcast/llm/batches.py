"""Utilities for resizing a task's Arrow batches and indexing ragged arrays."""

from __future__ import annotations

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

type BatchTask = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges of similar weight, each exceeding ``limit`` by at most its last item."""
    prefix_sums = lengths_to_offsets(weights)
    num_splits = prefix_sums[-1] // limit + 1
    return itertools.pairwise(
        find_run_bounds(prefix_sums[:-1] * num_splits // (prefix_sums[-1] + 1)).tolist()
    )


def batch_by_weight(
    rows: Iterable[dict], weight_fn: Callable[[dict], int], limit: int
) -> Iterator[list[dict]]:
    """Yield batches of consecutive rows, each exceeding ``limit`` by at most the weight of its last row."""
    batch, batch_weight = [], 0
    for row in rows:
        batch.append(row)
        batch_weight += weight_fn(row)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``text`` to bound a task's memory usage."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for start, end in split_by_weight(sizes, limit):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers and their allocators retain freed memory, so usage would accumulate across task types.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    # NumPy and the tokenizer allocate from the libc heap, which Arrow's memory pools do not trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap a task to release unused memory before and after it runs."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group is split. Yield each table with its group offsets."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        offsets = find_run_bounds(*[table[key].to_numpy() for key in keys])[:-1]
        if len(offsets) > 1:
            yield table.slice(0, offsets[-1]), offsets
        pending_batches = table.slice(offsets[-1]).to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, dtype=np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column to values and offsets, inverting ``pack_binary_column``. Nulls become empty."""
    binary_array = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    _, offsets_buffer, data_buffer = binary_array.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
