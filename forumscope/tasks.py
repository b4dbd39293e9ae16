"""Utilities for running NumPy and Arrow code in Spark tasks and submitting concurrent jobs."""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_STEPS = 8

_PACKED_TYPE = np.dtype("<f4")
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    pkg_dir = Path(__file__).parent
    # If the package is not a directory, it came from a --py-files archive that Spark distributes.
    if spark.sparkContext in _contexts_with_package or not pkg_dir.is_dir():
        return
    # Spark serves added files to all executors, including those that register later.
    staging_dir = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
    staging_dir.mkdir()
    zip_path = staging_dir / f"{pkg_dir.name}-{staging_dir.name}.zip"
    with zipfile.ZipFile(zip_path, "x", zipfile.ZIP_DEFLATED) as archive:
        for module in pkg_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(pkg_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_package.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a vectorized Arrow UDF that evaluates each row only once.

    The UDF is marked nondeterministic because Spark would otherwise inline it into every filter on
    its result and evaluate it twice.
    """
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Call ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Call ``applyInArrow`` after shipping this package. The caller must bound group sizes."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def to_values(array: pa.Array) -> list:
    """Convert strings or non-null numbers to a list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Stack one or more equal-length, non-null lists or packed vectors as the rows of a matrix."""
    if vectors.type in (pa.binary(), pa.large_binary()):
        values = np.frombuffer(b"".join(to_values(vectors)), _PACKED_TYPE)
        return values.astype(dtype).reshape(len(vectors), -1)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(vectors), len(vectors[0]))


def pack(vectors: pa.Array) -> pa.Array:
    """Serialize each non-null list to packed float32 bytes.

    Spark converts arrays to and from Parquet and Arrow element by element, but copies binary
    values in bulk. Use :func:`to_matrix` to deserialize them.
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(_PACKED_TYPE)
    list_offsets = vectors.offsets.to_numpy().astype(np.int64)
    byte_offsets = pa.array(
        (list_offsets - list_offsets[0]) * _PACKED_TYPE.itemsize, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(vectors), buffers)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_by(
    data, columns: Sequence[str], then_by: Sequence[str] = ()
) -> Iterator[tuple]:
    """Group an Arrow table or batch by non-null ``columns`` and yield ``(key, group)`` pairs.

    Rows within each group are sorted by ``then_by``.
    """
    if not len(data):
        return
    if columns or then_by:
        data = data.sort_by([(name, "ascending") for name in (*columns, *then_by)])
    is_boundary = np.zeros(len(data) - 1, dtype=bool)
    for name in columns:
        is_boundary |= pc.not_equal(data[name][1:], data[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, stop in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(data)]):
        yield tuple(data[name][start].as_py() for name in columns), data.slice(
            start, stop - start
        )
