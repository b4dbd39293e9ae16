"""Tests for PCA, k-means and t-SNE against NumPy reference implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from forumscope.operators import pca, tsne
from forumscope.operators.clustering import cluster_points
from forumscope.queries import maps
from forumscope.queries.posts_sql import POST_EMBEDDINGS
from tests import plain
from tests.support import (
    assert_same_rows,
    get_shuffle_write_bytes,
    read_rows,
    collect_rows,
    run_sql,
    build_wide_item_vectors,
)


@pytest.fixture(scope="module")
def main_vectors(large_sample_dir):
    rows = plain.filter_valid_vectors(
        read_rows(large_sample_dir, "record_vectors"), "lm-last"
    )
    return sorted(rows, key=lambda row: row["vector_id"])


def assert_good_clusters(points, result: pa.Table, k: int, max_cost_ratio: float):
    labels = np.unique(result["cluster_id"], return_inverse=True)[1]
    assert len(labels) == len(points) and set(result["cluster_id"].to_pylist()) <= set(
        range(k)
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    assert result["distance"].to_numpy() == pytest.approx(distances, abs=1e-9)
    assert (
        plain.squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.95
    labelled_points = np.column_stack([points, labels])
    assert len(np.unique(labelled_points, axis=0)) == len(np.unique(points, axis=0))
    assert (distances**2).sum() <= max_cost_ratio * plain.best_kmeans_cost(points, k)


def test_pca_projection_matches_numpy(spark, data_dir):
    rows = plain.filter_valid_vectors(read_rows(data_dir, "record_vectors"), "lm-last")
    centred = plain.to_embedding_matrix(rows) - plain.to_embedding_matrix(rows).mean(
        axis=0
    )
    components = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    components *= np.sign([[c[np.abs(c).argmax()]] for c in components])
    coordinates = (centred @ components.T).tolist()
    assert_same_rows(
        collect_rows(maps.pca_projection(spark, data_dir)),
        [
            (row["vector_id"], row["record_id"], *xy)
            for row, xy in zip(rows, coordinates)
        ],
    )


def test_pca_explained_variance_matches_numpy(spark, data_dir):
    vectors = plain.filter_valid_vectors(read_rows(data_dir, "record_vectors"))
    expected = []
    for model_id in {row["model_id"] for row in vectors}:
        points = plain.to_embedding_matrix(
            plain.filter_valid_vectors(vectors, model_id)
        )
        if len(np.unique(points, axis=0)) > 1:
            variances = np.linalg.eigvalsh(np.cov(points.T))[::-1]
            ratios = variances / variances.sum()
            component_stats = np.column_stack([variances, ratios, ratios.cumsum()])[
                :10
            ].tolist()
            expected += [
                (model_id, component, *row)
                for component, row in enumerate(component_stats, start=1)
            ]
    assert_same_rows(collect_rows(maps.pca_variance(spark, data_dir)), expected)


def test_collinear_points_with_large_offset_have_zero_second_component(spark):
    collinear_rows = [("m", [1e9 + step, 1e9, -1e9]) for step in range(9)]
    vectors_df = spark.createDataFrame(
        collinear_rows, "model_id string, embedding array<double>"
    )
    actual = sorted(
        (row.pc1, row.pc2)
        for row in pca.project_onto_components(vectors_df, "m").collect()
    )
    assert actual == [(pytest.approx(step - 4, abs=1e-6), 0) for step in range(9)]


def test_kmeans_cluster_quality(spark, large_sample_dir, main_vectors):
    result = (
        maps.kmeans_clusters(spark, large_sample_dir).toArrow().sort_by("vector_id")
    )
    assert_good_clusters(plain.to_embedding_matrix(main_vectors), result, 12, 1.1)


def test_post_topic_cluster_quality(spark, data_dir):
    vectors = plain.to_embedding_matrix(
        run_sql(POST_EMBEDDINGS, data_dir).sort_by("post_id").to_pylist()
    )
    vectors = vectors[vectors.any(axis=1)]
    result = maps.post_topics(spark, data_dir).toArrow().sort_by("post_id")
    assert_good_clusters(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), result, 24, 1.02
    )


def test_rare_outliers_form_separate_clusters(spark):
    points = np.random.default_rng(0).normal(size=(40_000, 2))
    points[:2] = [[1e5, 0], [0, -1e5]]
    df = spark.createDataFrame(
        pa.table({"key": range(len(points)), "embedding": points.tolist()})
    )
    assert max(cluster_points(df, "key", 3).toArrow()["distance"].to_pylist()) < 10


def test_extreme_outliers_do_not_degrade_other_clusters(spark):
    points = [[-1.0, 0.0], [1.0, 0.0]] * 50 + [[1e30 * n, 1e30] for n in range(1, 6)]
    df = spark.createDataFrame(
        list(enumerate(points)), "key int, embedding array<float>"
    )
    assert {row.distance for row in cluster_points(df, "key", 7).collect()} == {0}


def test_fewer_distinct_points_than_clusters(spark):
    df = spark.createDataFrame(
        [(n, [n % 2 * 1.0]) for n in range(6)], "key int, embedding array<float>"
    )
    assignments = cluster_points(df, "key", 12).collect()
    assert len({row.cluster_id for row in assignments}) == 2
    assert {row.distance for row in assignments} == {0}


def test_kmeans_cost_is_close_to_reference_for_each_k(
    spark, large_sample_dir, main_vectors
):
    points = plain.to_embedding_matrix(main_vectors)
    rows = maps.kmeans_choose_k(spark, large_sample_dir).collect()
    assert sorted(row.k for row in rows) == [2, 4, 8, 16, 32]
    for row in rows:
        assert (row.n_points, row.n_clusters) == (len(points), row.k)
        assert row.total_cost == pytest.approx(
            ((points - points.mean(axis=0)) ** 2).sum()
        )
        assert row.cost == pytest.approx(
            plain.best_kmeans_cost(points, row.k), rel=0.15
        )


def test_cluster_profiles_report_size_and_nearest_member(
    spark, large_sample_dir, main_vectors
):
    names_by_id = {
        r["record_id"]: r["name"]
        for r in read_rows(large_sample_dir, "community_records")
    }
    profiles = sorted(maps.cluster_profiles(spark, large_sample_dir).collect())
    squared_distances = plain.squared_distances(
        plain.to_embedding_matrix(main_vectors), np.array([p.centre for p in profiles])
    )
    assert sum(profile.n_members for profile in profiles) == len(main_vectors)
    assert squared_distances.min(axis=1).sum() <= 1.3 * plain.best_kmeans_cost(
        plain.to_embedding_matrix(main_vectors), 12
    )
    for index, profile in enumerate(profiles):
        members = np.flatnonzero(squared_distances.argmin(axis=1) == index)
        nearest = main_vectors[
            members[squared_distances[members, index].round(9).argmin()]
        ]
        assert profile[2:] == (
            len(members),
            nearest["vector_id"],
            names_by_id.get(nearest["record_id"]),
        )


def test_tsne_preserves_nearest_neighbours(spark, large_sample_dir, main_vectors):
    layout = (
        maps.tsne_map(spark, large_sample_dir).filter("model_id = 'lm-last'").toArrow()
    )
    positions = np.column_stack([layout.sort_by("vector_id")[axis] for axis in "xy"])
    points = plain.to_embedding_matrix(main_vectors)
    sample_slice = slice(0, None, 20)
    layout_neighbours = plain.squared_distances(
        positions[sample_slice], positions
    ).argsort(axis=1)[:, 1:11]
    cosine_ranks = (
        (-plain.cosine_similarities(points[sample_slice], points))
        .argsort(axis=1)
        .argsort(axis=1)
    )
    neighbour_ranks = np.take_along_axis(cosine_ranks, layout_neighbours, axis=1)
    assert neighbour_ranks.mean() < 0.02 * len(points)
    assert (neighbour_ranks <= 10).mean() > 0.55


def test_tsne_assigns_finite_coordinates_to_all_valid_vectors(spark, data_dir):
    layout = maps.tsne_map(spark, data_dir).toArrow()
    expected = [
        row["vector_id"]
        for row in plain.filter_valid_vectors(read_rows(data_dir, "record_vectors"))
    ]
    assert sorted(layout["vector_id"].to_pylist()) == sorted(expected)
    assert np.isfinite([layout["x"], layout["y"]]).all()


def test_multi_region_tsne_limits_shuffle_bytes_per_edge(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tsne, "REGION_POINTS", 700)
    centroids = 10 * np.random.default_rng(1).normal(size=(20, 8))
    vectors = centroids.repeat(100, axis=0) + np.random.default_rng(0).normal(
        size=(2_000, 8)
    )
    scores = plain.cosine_similarities(vectors, vectors)
    src_ids = np.arange(len(vectors)).repeat(20)
    dst_ids = (-scores).argsort(axis=1)[:, 1:21].ravel()
    points = {
        "model_id": ["m"] * 2_000,
        "id": range(2_000),
        "embedding": vectors.tolist(),
    }
    edges = {"id": src_ids, "neighbour_id": dst_ids, "score": scores[src_ids, dst_ids]}
    input_dfs = [
        spark.createDataFrame(pa.table(columns)) for columns in (points, edges)
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    layout = tsne.compute_tsne_layout(*input_dfs, perplexity=10).toArrow().sort_by("id")
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 250 * len(src_ids)
    assert layout["id"].to_pylist() == list(range(len(vectors)))
    positions = np.column_stack([layout["x"], layout["y"]])
    squared_distances = plain.squared_distances(positions, positions)
    assert (
        np.median(squared_distances[src_ids, dst_ids])
        < np.median(squared_distances) / 10
    )


def test_embed_cluster_map_assigns_clusters_and_coordinates(spark, data_dir):
    result = maps.embed_cluster_map(spark, data_dir).toArrow().sort_by("item_id")
    for source, (ids, vectors) in build_wide_item_vectors(data_dir).items():
        source_items = result.filter(pc.field("source") == source)
        assert source_items["item_id"].to_pylist() == ids and set(
            source_items["dimension"].to_pylist()
        ) == {128}
        points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
        assert_good_clusters(points, source_items, 12, 1.05)
        left_vectors, singular_values, _ = np.linalg.svd(
            points - points.mean(axis=0), full_matrices=False
        )
        actual = np.column_stack([source_items["pc1"], source_items["pc2"]])
        np.testing.assert_allclose(
            np.abs(actual), np.abs(left_vectors[:, :2] * singular_values[:2]), atol=1e-9
        )
