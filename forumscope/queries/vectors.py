"""Queries that convert, audit and store precomputed vectors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.times import timestamp_ntz_literal
from forumscope.functions.vectors import (
    DIMENSION,
    decode_vector,
    encode_vector,
    is_finite,
)
from forumscope.operators import vector_tables
from forumscope.plans.vector_store import build_vector_store, update_vector_store
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    PROCESSED_ROWS,
    RECORD_VECTORS,
    repartition_small_scan,
)


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each finite vector as a bracketed string for CSV output."""
    return repartition_small_scan(RECORD_VECTORS.load(spark, data_dir)).select(
        "vector_id",
        encode_vector(F.col("embedding")).alias("embs"),
        F.when(is_finite("embedding"), F.array_size("embedding")).alias("n_values"),
    )


def decode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each serialised vector into a numeric array, or null if it is malformed."""
    df = repartition_small_scan(PROCESSED_ROWS.load(spark, data_dir))
    decoded = df.select("row_id", decode_vector("embs").alias("embedding"))
    return decoded.withColumn("n_values", F.array_size("embedding"))


def corpus_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the vector count, dimensions and corpus norm for each model."""
    return vector_tables.summarise_corpus(RECORD_VECTORS.load(spark, data_dir))


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable vectors, orphaned vectors and records without a vector for each model."""
    return vector_tables.compute_embedding_coverage(
        RECORD_VECTORS.load(spark, data_dir), COMMUNITY_RECORDS.load(spark, data_dir)
    )


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each re-embedded record's first and latest vectors."""
    return vector_tables.compute_embedding_drift(RECORD_VECTORS.load(spark, data_dir))


def vector_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest usable vector per model and record, and quarantine unusable vectors."""
    return build_vector_store(
        RECORD_VECTORS.load(spark, data_dir),
        new_scratch_path(spark, "vectors"),
        quarantine_path=new_scratch_path(spark, "quarantine"),
        dimension=DIMENSION,
    ).drop("outcome")


def vector_store_upsert(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Build a store from the vectors embedded before ``built_at``, then upsert the newer ones."""
    vectors = RECORD_VECTORS.load(spark, data_dir)
    store_path = new_scratch_path(spark, "vectors")
    is_before_cutoff = F.col("embedded_at") < timestamp_ntz_literal(built_at)
    build_vector_store(
        vectors.filter(is_before_cutoff), store_path, dimension=DIMENSION
    )
    new_vectors = vectors.filter(~is_before_cutoff)
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    updated = update_vector_store(new_vectors, records, store_path, dimension=DIMENSION)
    return updated.select("model_id", "record_id", "vector_id", "embedding", "outcome")
