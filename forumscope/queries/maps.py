"""Queries that cluster vectors and project them to 2D."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.vectors import DIMENSION, is_zero, unit_vector
from forumscope.models import STAND_IN, WIDE_STAND_IN, Model
from forumscope.operators import pca
from forumscope.operators.clustering import (
    cluster_points,
    compute_cost_by_k,
    describe_clusters,
)
from forumscope.operators.posts import current_posts, with_post_embeddings
from forumscope.operators.vector_tables import MAIN_MODEL
from forumscope.plans.item_vectors import embed_and_map
from forumscope.plans.steps import quarantine_unusable_vectors
from forumscope.plans.vector_maps import map_vectors
from forumscope.sources.scratch import materialize, new_scratch_path
from forumscope.sources.tables import COMMUNITY_RECORDS, POSTS, RECORD_VECTORS


def _load_points(
    spark: SparkSession, data_dir: str, model_id: str, dimension: int
) -> DataFrame:
    vectors = RECORD_VECTORS.load(spark, data_dir).filter(F.col("model_id") == model_id)
    return quarantine_unusable_vectors(
        vectors.drop("embedded_at"), ["vector_id"], dimension
    )


def pca_projection(
    spark: SparkSession,
    data_dir: str,
    model_id: str = MAIN_MODEL,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Project one model's vectors onto their first two principal components."""
    projected = pca.project_onto_components(
        _load_points(spark, data_dir, model_id, dimension)
    )
    return projected.select("vector_id", "record_id", "pc1", "pc2")


def pca_variance(
    spark: SparkSession,
    data_dir: str,
    n_components: int = 10,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Compute the variance explained by the leading principal components for each model."""
    vectors = quarantine_unusable_vectors(
        RECORD_VECTORS.load(spark, data_dir), [], dimension
    )
    return pca.compute_explained_variance(vectors, n_components)


def tsne_map(
    spark: SparkSession, data_dir: str, dimension: int = DIMENSION
) -> DataFrame:
    """Compute a t-SNE layout of each model's valid vectors, placing similar ones close together."""
    vectors = RECORD_VECTORS.load(spark, data_dir)
    output_path = new_scratch_path(spark, "map")
    layout = map_vectors(vectors, output_path, key="vector_id", dimension=dimension)
    return vectors.select("vector_id", "record_id").join(layout, "vector_id")


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 12,
    model_id: str = MAIN_MODEL,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each vector's k-means cluster and its distance to the centroid."""
    clustered = cluster_points(
        _load_points(spark, data_dir, model_id, dimension), "vector_id", k
    )
    return clustered.select("vector_id", "record_id", "cluster_id", "distance")


def kmeans_choose_k(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (2, 4, 8, 16, 32),
    model_id: str = MAIN_MODEL,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Compute the k-means cost for each value in ``ks`` to help choose the number of clusters."""
    return compute_cost_by_k(
        _load_points(spark, data_dir, model_id, dimension), "vector_id", ks
    )


def cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    k: int = 12,
    model_id: str = MAIN_MODEL,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the centroid, size and most representative member of each community cluster."""
    clusters = describe_clusters(
        _load_points(spark, data_dir, model_id, dimension), "vector_id", k
    )
    # Materialize the examples (at most k) first so the records are scanned but not shuffled.
    examples = materialize(clusters.select("*", "example.*"), "clusters")
    example_records = COMMUNITY_RECORDS.load(spark, data_dir).join(
        examples, "record_id", "left_semi"
    )
    return examples.join(example_records, "record_id", "left").select(
        "cluster_id",
        "centre",
        "n_members",
        F.col("vector_id").alias("example_vector_id"),
        F.col("name").alias("example_name"),
    )


def post_topics(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN, k: int = 24
) -> DataFrame:
    """Assign topics to posts by running k-means on their L2-normalised embeddings."""
    vectors = with_post_embeddings(current_posts(POSTS.load(spark, data_dir)), model)
    unit_vectors = vectors.filter(~is_zero("embedding")).select(
        "post_id", "community", unit_vector("embedding").alias("embedding")
    )
    return cluster_points(materialize(unit_vectors, "directions"), "post_id", k).drop(
        "embedding"
    )


def embed_cluster_map(
    spark: SparkSession, data_dir: str, model: Model = WIDE_STAND_IN
) -> DataFrame:
    """Embed and store all records and posts, and assign each a cluster and 2D coordinates."""
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    raw_posts = POSTS.load(spark, data_dir)
    return embed_and_map(
        records, raw_posts, new_scratch_path(spark, "items"), model=model
    )
