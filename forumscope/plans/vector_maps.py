"""Clustering and dimensionality reduction for stored vectors of any dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.vectors import unit_vector
from forumscope.operators import pca, tsne
from forumscope.operators.clustering import cluster_points
from forumscope.operators.similarity import VECTOR_COLUMN
from forumscope.plans.steps import quarantine_unusable_vectors
from forumscope.plans.vector_index import find_neighbours_within_models
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import save_table

_NEIGHBOURS_PER_PERPLEXITY = 2
_NEIGHBOUR_RECALL = 0.95


def _prepare_points(
    vectors: DataFrame, keys: Sequence[str], dimension: int | None, by_direction: bool
) -> DataFrame:
    """Materialize the valid vectors. Raise on mixed models, whose vectors are not comparable."""
    points = quarantine_unusable_vectors(vectors, keys, dimension).select(
        "model_id",
        F.struct(*keys).alias("key"),
        (unit_vector(VECTOR_COLUMN) if by_direction else F.col(VECTOR_COLUMN)).alias(
            VECTOR_COLUMN
        ),
    )
    points = materialize(points, "points")
    min_model_id, max_model_id = points.agg(
        F.min("model_id"), F.max("model_id")
    ).first()
    if min_model_id != max_model_id:
        raise ValueError(
            f"Name one model_id; there are vectors of {min_model_id!r} and of {max_model_id!r}."
        )
    return points


def _filter_by_model(vectors: DataFrame, model_id: str | None) -> DataFrame:
    return (
        vectors if model_id is None else vectors.filter(F.col("model_id") == model_id)
    )


def cluster_vectors(
    vectors: DataFrame,
    output: str,
    *,
    keys: Sequence[str] = ("record_id",),
    k: int = 12,
    model_id: str | None = None,
    dimension: int | None = None,
    by_direction: bool = True,
) -> DataFrame:
    """Save each vector's k-means ``cluster_id`` and its ``distance`` to the cluster centroid.

    ``keys`` are the ID columns. If ``by_direction`` is true, vectors are L2-normalized first.
    ``dimension`` defaults to the most common dimension. Invalid vectors are dropped and reported.
    """
    points = _prepare_points(
        _filter_by_model(vectors, model_id), keys, dimension, by_direction
    )
    clustered = cluster_points(points, "key", k)
    return save_table(clustered.select("key.*", "cluster_id", "distance"), output)


def project_vectors(
    vectors: DataFrame,
    output: str,
    *,
    keys: Sequence[str] = ("record_id",),
    n_components: int = 2,
    model_id: str | None = None,
    dimension: int | None = None,
    by_direction: bool = True,
) -> DataFrame:
    """Save each vector's ``dimension`` and its PCA coordinates ``pc1``, ``pc2`` and so on.

    See :func:`cluster_vectors` for the shared arguments.
    """
    points = _prepare_points(
        _filter_by_model(vectors, model_id), keys, dimension, by_direction
    )
    projected = pca.project_onto_components(points, n_components=n_components)
    component_columns = projected.columns[len(points.columns) :]
    dimension_column = F.size(VECTOR_COLUMN).alias("dimension")
    return save_table(
        projected.select("key.*", dimension_column, *component_columns), output
    )


def map_vectors(
    vectors: DataFrame,
    output: str,
    *,
    key: str = "record_id",
    perplexity: float = 10.0,
    dimension: int | None = None,
) -> DataFrame:
    """Save each vector's ``x`` and ``y`` coordinates in its model's t-SNE layout.

    Vectors with high cosine similarity lie close together; large distances are not meaningful.
    ``key`` must be an integer column that is unique across models.
    """
    points = quarantine_unusable_vectors(vectors, [key], dimension).withColumn(
        "id", F.col(key).cast("long")
    )
    points = materialize(points.select("model_id", "id", VECTOR_COLUMN), "points")
    k = round(_NEIGHBOURS_PER_PERPLEXITY * perplexity)
    neighbours = find_neighbours_within_models(points, "id", k, _NEIGHBOUR_RECALL)
    layout = tsne.compute_tsne_layout(points, neighbours, perplexity)
    return save_table(layout.withColumnRenamed("id", key), output)
