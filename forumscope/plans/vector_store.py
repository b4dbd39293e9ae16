"""Vector store holding the latest vector and its norm per model and item, partitioned by model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumscope.operators.keyed import latest_per_key
from forumscope.operators.vector_tables import VECTOR_VERSION
from forumscope.plans.steps import quarantine_unusable_vectors
from forumscope.sources.merge_table import MergeTable
from forumscope.sources.scratch import materialize
from forumscope.sources.upserts import UpsertTable
from forumscope.tasks import batch_udf


def _get_store_table(
    spark: SparkSession, store_path: str, schema: str | None = None
) -> UpsertTable:
    """Return the store's table, keyed on its first two columns: the model ID and the item ID."""
    schema = schema or UpsertTable.stored_schema(spark, store_path)
    keys = StructType.fromDDL(schema).names[:2]
    return UpsertTable(spark, store_path, schema, keys, partition_by=("model_id",))


def _compute_norms(vectors: pa.Array) -> pa.Array:
    """Compute the L2 norm of each valid vector, summing sequentially in double precision."""
    squares = np.square(
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    )
    row_indices = np.repeat(np.arange(len(vectors)), vectors.value_lengths())
    return pa.array(np.sqrt(np.bincount(row_indices, squares, len(vectors))))


def _build_entries(vectors: DataFrame, key: str) -> DataFrame:
    version_columns = [
        name for name in VECTOR_VERSION if name in vectors.columns and name != key
    ]
    # Compute norms before the shuffle: the store samples rows before sorting them, so
    # post-shuffle work runs twice.
    norm = batch_udf(_compute_norms, "double")("embedding").alias("norm")
    entries = vectors.select(
        "model_id", key, *reversed(version_columns), "embedding", norm
    )
    return latest_per_key(
        entries, ["model_id", key], by=version_columns or ["embedding"]
    )


def read_vector_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the store. ``outcome`` records how the latest build or update affected each entry."""
    return _get_store_table(spark, store_path).read()


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a vector store or any Parquet table with ``model_id`` and ``embedding`` columns."""
    is_store = MergeTable.stored_schema(spark, path) is not None
    return read_vector_store(spark, path) if is_store else spark.read.parquet(path)


def build_vector_store(
    vectors: DataFrame,
    store_path: str,
    *,
    key: str = "record_id",
    quarantine_path: str | None = None,
    dimension: int | None = None,
) -> DataFrame:
    """Overwrite the store with the latest valid ``vectors`` and quarantine invalid ones.

    ``key`` is the ID column. Versions are ordered by ``embedded_at`` and ``vector_id``, if present.
    ``dimension`` defaults to each model's most common dimension.
    """
    entries = _build_entries(
        quarantine_unusable_vectors(vectors, [key], dimension, quarantine_path), key
    )
    store = _get_store_table(
        vectors.sparkSession, store_path, entries.schema.toNullable().toDDL()
    )
    store.replace(entries)
    return store.read()


def update_vector_store(
    vectors: DataFrame,
    items: DataFrame,
    store_path: str,
    *,
    dimension: int | None = None,
) -> DataFrame:
    """Upsert new or newer vectors and delete those of removed items in a single commit.

    ``items`` contains the IDs that still exist. Only changed entries are written.
    """
    store = _get_store_table(vectors.sparkSession, store_path)
    key = store.keys[1]
    entries = _build_entries(
        quarantine_unusable_vectors(vectors, [key], dimension), key
    )
    store.upsert(
        materialize(entries.join(items, key, "left_semi"), "new-vectors"),
        newer_by=[
            name for name in VECTOR_VERSION if name in entries.columns and name != key
        ],
        deleted=store.possible_keys().join(items, key, "left_anti"),
    )
    return store.read()
