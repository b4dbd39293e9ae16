"""Validation, deduplication and data quality metrics for tables of precomputed embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.vectors import (
    DIMENSION,
    cosine,
    get_invalid_reason,
    is_valid_vector,
    is_zero,
    squared_norm,
)
from forumscope.operators.keyed import broadcast_if_small, latest_per_key, lookup

# The model whose precomputed vectors are used wherever only one model is supported.
MAIN_MODEL = "lm-last"
VECTOR_KEY = ("model_id", "record_id")
VECTOR_VERSION = ("embedded_at", "vector_id")


def filter_usable_vectors(
    vectors: DataFrame, dimension: Column | int = DIMENSION
) -> DataFrame:
    """Return the rows whose ``embedding`` is valid for scoring."""
    return vectors.filter(is_valid_vector("embedding", dimension))


def with_defect_reason(vectors: DataFrame, dimension: int | None) -> DataFrame:
    """Add a ``reason`` column stating why a vector is invalid, or null if it is valid.

    If ``dimension`` is None, it is inferred per model as the most common non-zero vector length.
    """
    df, expected_dim = vectors, F.lit(dimension)
    if dimension is None:
        most_common_dim = F.mode(
            F.nullifzero(F.array_size("embedding")), deterministic=True
        )
        model_dims = vectors.groupBy("model_id").agg(most_common_dim.alias("_width"))
        df = lookup(vectors, broadcast_if_small(model_dims), ["model_id"])
        expected_dim = F.coalesce("_width", F.lit(DIMENSION))
    reason = F.when(F.isnull("model_id"), "no_model").otherwise(
        get_invalid_reason("embedding", expected_dim)
    )
    return df.withColumn("reason", reason).drop("_width")


def get_current_vectors(vectors: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the latest valid vector for each model and record."""
    return latest_per_key(
        filter_usable_vectors(vectors, dimension), VECTOR_KEY, by=VECTOR_VERSION
    )


def summarise_corpus(vectors: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Summarise row counts, dimension consistency and the Frobenius norm for each model."""
    length = F.array_size("embedding")
    is_valid = is_valid_vector("embedding", dimension)
    sum_of_squares = F.sum(F.when(is_valid, squared_norm("embedding")).otherwise(0.0))
    return vectors.groupBy("model_id").agg(
        F.count("*").alias("n_rows"),
        F.min(length).alias("min_dim"),
        F.max(length).alias("max_dim"),
        (F.every(length.isNotNull()) & (F.min(length) == F.max(length))).alias(
            "stackable"
        ),
        F.count_if(is_valid).alias("n_usable"),
        F.sqrt(sum_of_squares).alias("corpus_norm"),
    )


def compute_embedding_drift(
    vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Compute the ``cosine`` of the first and last valid vectors of each record a model re-embedded.

    A low value means that the record changed, or that the model changed without being renamed.
    """
    version = F.struct(*VECTOR_VERSION)
    return (
        filter_usable_vectors(vectors, dimension)
        .groupBy(*VECTOR_KEY)
        .agg(
            F.count("*").alias("n_vectors"),
            F.min_by("embedding", version).alias("first"),
            F.max_by("embedding", version).alias("last"),
        )
        .filter("n_vectors > 1")
        .select(*VECTOR_KEY, "n_vectors", cosine("first", "last").alias("cosine"))
    )


def compute_embedding_coverage(
    vectors: DataFrame, records: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Count vectors by quality, orphaned vectors and records without a good vector, per model."""
    quality_labels = ("null", "wrong_length", "not_finite", "zero", "good")
    quality = F.coalesce(
        get_invalid_reason("embedding", dimension),
        F.when(is_zero("embedding"), "zero").otherwise("good"),
    )
    # Pre-aggregate so the join has one row per model and record, even for re-embedded records.
    record_counts = (
        vectors.select(*VECTOR_KEY, quality.alias("quality"))
        .groupBy(*VECTOR_KEY)
        .agg(
            F.count("*").alias("n_vectors"),
            *(
                F.count_if(F.col("quality") == name).alias(f"n_{name}")
                for name in quality_labels
            ),
        )
    )
    record_ids = records.select("record_id", F.lit(True).alias("has_record"))
    model_counts = (
        record_counts.join(record_ids, "record_id", "left")
        .groupBy("model_id")
        .agg(
            *(
                F.sum(f"n_{name}").alias(f"n_{name}")
                for name in ("vectors", *quality_labels)
            ),
            F.sum(F.when(F.col("has_record"), 0).otherwise(F.col("n_vectors"))).alias(
                "n_orphans"
            ),
            F.count_if(F.col("has_record") & (F.col("n_good") > 0)).alias("n_covered"),
        )
    )
    n_records = records.agg(F.count("*")).scalar()
    return model_counts.withColumn("n_uncovered", n_records - F.col("n_covered")).drop(
        "n_covered"
    )
