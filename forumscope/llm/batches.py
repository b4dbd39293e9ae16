"""Arrow and NumPy helpers for operators that process text batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forumscope.tasks import map_batches

SLICE_BYTES = 2 << 20
# Both the JVM and Python hold each Arrow batch off-heap, and the default limit is 64 MB per batch.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)
}


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, stop)`` ranges that exceed ``limit`` by less than one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about ``max_bytes`` of text each, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)
    _release_unused_memory()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a string or binary array without nulls."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive group of ``values``."""
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack each consecutive group of ``values`` into an Arrow binary, which Spark copies in bulk."""
    offsets = (group_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def sum_over_tasks(
    df: DataFrame,
    compute_vectors: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute_vectors`` yields across all partitions.

    Partial sums are aggregated by vector index, so each reducer receives only part of each vector.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(compute_vectors(batches), np.zeros(size))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": indices, "total": partial_sum[indices]})

    partial_sums_df = map_batches(df, sum_partition, "place bigint, total double")
    indices, sums = partial_sums_df.groupBy("place").sum("total").toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = sums.to_numpy()
    return total
