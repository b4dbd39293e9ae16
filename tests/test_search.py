"""Tests for exact and approximate vector search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from forumscope.functions.vectors import norm
from forumscope.models import HashingModel
from forumscope.operators import cells, pairing
from forumscope.operators.search import create_questions_df
from forumscope.operators.similarity import score_all_pairs, find_nearest
from forumscope.operators.vector_tables import filter_usable_vectors
from forumscope.plans.posts import embed_posts
from forumscope.plans.search import crawl_to_search
from forumscope.plans.vector_index import (
    build_index,
    nearest_neighbours,
    plan_cell_probes,
    search_index,
)
from forumscope.plans.vector_store import build_vector_store, update_vector_store
from forumscope.queries import search, search_sql, vectors_sql
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    CRAWL_RESULTS,
    POSTS,
    RECORD_VECTORS,
    SEARCH_QUERIES,
    SIZE_CLASSES,
)
from forumscope.tasks import pack, to_matrix
from tests import plain
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_shuffle_exchanges,
    get_modification_times,
    get_query_plan,
    read_rows,
    collect_rows,
    run_sql,
    build_wide_item_vectors,
)


def create_vectors_df(spark, key: str, vectors):
    arrow_table = pa.table(
        {key: range(len(vectors)), "embedding": np.asarray(vectors, float).tolist()}
    )
    return spark.createDataFrame(arrow_table).withColumn("model_id", F.lit("m"))


def check_hits_and_get_precision(
    hits: list[tuple], exact_scores: dict[int, dict[int, float]]
) -> float:
    """Validate ``(query_id, rank, hit_id, score)`` rows and return precision@5."""
    hits_by_query = {query_id: [] for query_id in exact_scores}
    for query_id, rank, hit_id, score in sorted(hits):
        assert score == pytest.approx(exact_scores[query_id][hit_id], abs=1e-12)
        hits_by_query[query_id].append((-round(score, 9), hit_id))
        assert rank == len(hits_by_query[query_id])
    n_correct = 0
    for query_id, scores in exact_scores.items():
        top_scores = sorted(scores.values())[-5:]
        assert hits_by_query[query_id] == sorted(set(hits_by_query[query_id])) and len(
            hits_by_query[query_id]
        ) == len(top_scores)
        n_correct += sum(
            scores[hit_id] >= top_scores[0] - 1e-6
            for _, hit_id in hits_by_query[query_id]
        )
    return n_correct / len(hits)


def count_scored_pairs(queries_df, index_path) -> int:
    """Count the query-vector pairs scored by a search at the index's calibrated margin."""
    probes_df = plan_cell_probes(queries_df, str(index_path), 5, 1).withColumn(
        "cell", F.explode("cells")
    )
    leaf_cells_df = queries_df.sparkSession.read.parquet(f"{index_path}/cells").filter(
        "height = 0"
    )
    return (
        probes_df.join(leaf_cells_df, ["model_id", "cell"])
        .agg(F.sum("n_vectors"))
        .first()[0]
    )


def compute_pairwise_scores(
    ids: list[int], vectors: np.ndarray
) -> dict[int, dict[int, float]]:
    return {
        query_id: {
            other_id: score for other_id, score in zip(ids, row) if other_id != query_id
        }
        for query_id, row in zip(
            ids, plain.cosine_similarities(vectors, vectors).tolist()
        )
    }


def test_cosine_and_inner_product_rank_differently(spark):
    query_df = create_vectors_df(spark, "query_id", [[1, 0]])
    corpus_df = create_vectors_df(
        spark, "key", [[1, 0], [3, 4], [0, 2], [0, 0], [2, 0], [-1, -1]]
    )

    def get_ranked_keys(**options):
        hits_df = find_nearest(query_df, corpus_df, ["key"], **options).orderBy(
            "hit_rank"
        )
        return [row.key for row in hits_df.collect()]

    assert get_ranked_keys(k=10) == [0, 4, 1, 2, 3, 5]
    assert get_ranked_keys(k=3, cosine=False) == [1, 4, 0]


def test_cosine_is_numerically_stable_at_extreme_magnitudes(spark):
    corpus_df = create_vectors_df(spark, "key", [[3e300, 4e300], [3e-300, 4e-300]])
    hits_df = find_nearest(
        create_vectors_df(spark, "query_id", [[1, 0]]), corpus_df, ["key"]
    )
    assert [row.score for row in hits_df.collect()] == pytest.approx([0.6, 0.6])


def test_dimension_mismatch_raises(spark):
    hits_df = find_nearest(
        create_vectors_df(spark, "query_id", [[1, 0]]),
        create_vectors_df(spark, "key", [[1, 0, 0]]),
        ["key"],
    )
    with pytest.raises(PythonException, match="2 dimensions"):
        hits_df.collect()


def test_small_query_set_does_not_shuffle_corpus(spark, sample_dir):
    plan = get_query_plan(search.topk_cosine(spark, sample_dir))
    assert "Exchange" not in plan.split("MapInArrow")[1] and "Join" not in plan


def test_scoring_agreement_scans_corpus_once(spark, data_dir):
    agreement_df = search.scoring_agreement(spark, data_dir)
    assert get_query_plan(agreement_df).count("MapInArrow") == 1
    assert_same_table(
        agreement_df.toArrow(), run_sql(search_sql.SCORING_AGREEMENT, data_dir)
    )


def test_search_matches_sql_when_queries_exceed_broadcast_limit(spark, data_dir):
    input_dfs = [
        filter_usable_vectors(table.load(spark, data_dir))
        for table in (SEARCH_QUERIES, RECORD_VECTORS)
    ]
    hits_df = find_nearest(*input_dfs, ["vector_id"], on=["model_id"], block_rows=20)
    assert "CoGroup" in get_query_plan(hits_df)
    expected = run_sql(search_sql.TOP_K_BY_COSINE, data_dir)
    assert_same_table(hits_df.select(*expected.schema.names).toArrow(), expected)
    assert_same_table(
        score_all_pairs(
            *input_dfs, "vector_id", on=["model_id"], block_rows=20
        ).toArrow(),
        run_sql(search_sql.ALL_SCORES, data_dir),
    )


def test_tiled_and_broadcast_self_joins_return_same_hits(spark):
    vectors = np.random.default_rng(0).integers(-1, 2, size=(200, 3))
    corpus_df = create_vectors_df(spark, "key", vectors)
    queries_df = corpus_df.withColumnRenamed("key", "query_id")
    tiled_df, broadcast_df = (
        find_nearest(queries_df, corpus_df, ["key"], block_rows=n) for n in (30, 200)
    )
    assert "CoGroup" in get_query_plan(tiled_df) and "CoGroup" not in get_query_plan(
        broadcast_df
    )
    assert_same_rows(collect_rows(tiled_df), collect_rows(broadcast_df))


def test_approximate_search_meets_precision_target(spark, data_dir):
    vectors = read_rows(data_dir, "record_vectors")
    exact_scores = {}
    for query in plain.filter_valid_vectors(read_rows(data_dir, "search_queries")):
        if query["model_id"] is not None:
            model_vectors = plain.filter_valid_vectors(vectors, query["model_id"])
            scores = plain.cosine_similarities(
                plain.to_embedding_matrix([query]),
                plain.to_embedding_matrix(model_vectors),
            )[0]
            exact_scores[query["query_id"]] = dict(
                zip((row["vector_id"] for row in model_vectors), scores)
            )
    assert (
        check_hits_and_get_precision(
            search.approx_search(spark, data_dir).collect(), exact_scores
        )
        >= 0.95
    )


def test_similar_communities_meets_precision_target(spark, data_dir):
    current_vectors = plain.filter_valid_vectors(
        run_sql(vectors_sql.VECTOR_STORE, data_dir).to_pylist(), "lm-last"
    )
    exact_scores = compute_pairwise_scores(
        [row["record_id"] for row in current_vectors],
        plain.to_embedding_matrix(current_vectors),
    )
    assert (
        check_hits_and_get_precision(
            search.similar_communities(spark, data_dir).collect(), exact_scores
        )
        >= 0.95
    )


def test_nearest_neighbours_handles_unclustered_and_duplicate_vectors(spark):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(1_500, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3], vectors[1] = vectors[0], 0
    hits = nearest_neighbours(
        create_vectors_df(spark, "key", vectors), "key", dimension=16
    ).collect()
    assert (
        check_hits_and_get_precision(
            hits, compute_pairwise_scores(list(range(len(vectors))), vectors)
        )
        >= 0.95
    )


def test_nearest_neighbours_does_not_replicate_vectors_in_large_parent_cell(
    spark, written
):
    vectors = np.random.default_rng(0).normal(size=(pairing.BLOCK_ROWS + 1, 4))
    hits_df = nearest_neighbours(
        create_vectors_df(spark, "key", vectors), "key", dimension=4
    )
    (tile_counts_df,) = (df for df in written if "_n_small" in df.columns)
    assert tile_counts_df.select("_n_small", "_n_large").collect() == [(1, 1)]
    assert hits_df.count() == 5 * len(vectors)


@pytest.mark.parametrize("noise", [0, 1e-5])
def test_near_duplicates_do_not_increase_probe_count(spark, tmp_path, noise):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_500, 3)) @ rng.normal(size=(3, 64))
    near_duplicates = vectors[0] + noise * rng.normal(size=(500, 64))
    vectors[::3] = near_duplicates * rng.uniform(1, 2, size=(500, 1))
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = create_vectors_df(spark, "vector_id", vectors)
    build_index(vectors_df, str(tmp_path))
    queries_df = vectors_df.filter("vector_id % 3 > 0").withColumnRenamed(
        "vector_id", "query_id"
    )
    assert (
        plan_cell_probes(queries_df, str(tmp_path), 5, 1)
        .agg(F.max(F.size("cells")))
        .first()[0]
        <= 5
    )
    exact_scores = compute_pairwise_scores(list(range(len(vectors))), vectors)
    assert (
        check_hits_and_get_precision(
            nearest_neighbours(vectors_df, "vector_id").collect(), exact_scores
        )
        >= 0.95
    )


def test_index_prunes_cells_for_clustered_vectors(spark, large_sample_dir, tmp_path):
    vectors_df = filter_usable_vectors(RECORD_VECTORS.load(spark, large_sample_dir))
    build_index(vectors_df, str(tmp_path))
    for model_id, n_vectors in vectors_df.groupBy("model_id").count().collect():
        model_queries_df = vectors_df.filter(
            vectors_df.model_id == model_id
        ).withColumnRenamed("vector_id", "query_id")
        assert count_scored_pairs(model_queries_df, tmp_path) <= n_vectors**2 / 5
    queries_df = filter_usable_vectors(
        SEARCH_QUERIES.load(spark, large_sample_dir)
    ).limit(1)
    assert (
        "cell"
        in get_query_plan(search_index(queries_df, str(tmp_path))).split(
            "PushedFilters"
        )[1][:60]
    )


def test_index_partitions_many_models_with_different_dimensions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_VECTORS", 8)
    monkeypatch.setattr(cells, "FAN_OUT", 3)
    rng = np.random.default_rng(0)
    vectors = [
        rng.normal(size=2 + n % 20).astype("f4").astype(float) for n in range(3_000)
    ]
    scores = [
        plain.cosine_similarities(vectors[n][None], np.array(vectors[n % 20 :: 20]))
        for n in range(200)
    ]
    columns = {"key": range(3_000), "model_id": [f"m{n % 20}" for n in range(3_000)]}
    vectors_df = spark.createDataFrame(pa.table({**columns, "embedding": vectors}))
    build_index(vectors_df, str(tmp_path), key="key")
    cell_counts_df = (
        spark.read.parquet(str(tmp_path / "cells"))
        .groupBy("model_id", "height")
        .count()
    )
    assert cell_counts_df.filter("count >= pow(2, 3 - height)").count() == 20 * 3
    hits_df = search_index(
        vectors_df.filter("key < 200").withColumnRenamed("key", "query_id"),
        str(tmp_path),
    )
    exact_scores = {
        n: dict(zip(range(n % 20, 3_000, 20), query_scores[0]))
        for n, query_scores in enumerate(scores)
    }
    assert (
        check_hits_and_get_precision(
            hits_df.select("query_id", "hit_rank", "key", "score").collect(),
            exact_scores,
        )
        >= 0.95
    )


def test_scored_pairs_grow_subquadratically_for_weakly_clustered_posts(
    spark, large_sample_dir, tmp_path
):
    vectors_df = embed_posts(
        spark, POSTS.path_in(large_sample_dir), str(tmp_path / "vectors")
    )
    queries_df = vectors_df.filter("post_id % 200 = 1").withColumnRenamed(
        "post_id", "query_id"
    )
    query_rows = queries_df.orderBy("query_id").collect()
    pair_counts = []
    for step in (4, 1):
        corpus_df = vectors_df.filter(f"post_id % {step} = 0 and post_id % 200 != 1")
        index_path = tmp_path / str(step)
        build_index(corpus_df, str(index_path), key="post_id", recall=0.95)
        pair_counts.append(
            count_scored_pairs(queries_df, index_path) * corpus_df.count()
        )
        exact_scores = plain.cosine_similarities(
            plain.to_embedding_matrix(query_rows),
            plain.to_embedding_matrix(collect_rows(corpus_df)),
        )
        top_k_cutoffs = dict(
            zip((row.query_id for row in query_rows), np.sort(exact_scores)[:, -5])
        )
        hits = search_index(queries_df, str(index_path), effort=1).collect()
        assert sum(
            hit.score >= top_k_cutoffs[hit.query_id] - 1e-6 for hit in hits
        ) >= 0.9 * 5 * len(query_rows)
    assert pair_counts[1] < 13 * pair_counts[0]


def test_embed_index_search_indexes_all_items_and_meets_precision_target(
    spark, data_dir
):
    hits = search.embed_index_search(spark, data_dir).collect()
    query_rows = [
        row for row in read_rows(data_dir, "search_queries") if row["text"] is not None
    ]
    query_vectors = np.array(
        [plain.stub_embedding(row["text"], 128) for row in query_rows]
    )
    for source, (ids, vectors) in build_wide_item_vectors(data_dir).items():
        scores = plain.cosine_similarities(query_vectors, vectors)
        exact_scores = {
            row["query_id"]: dict(zip(ids, query_scores))
            for row, query_scores in zip(query_rows, scores)
        }
        source_hits = [hit for hit in hits if hit.source == source]
        assert {hit.n_indexed for hit in source_hits} == {len(ids)}
        assert (
            check_hits_and_get_precision(
                [(hit.query_id, *hit[2:5]) for hit in source_hits], exact_scores
            )
            >= 0.95
        )


def test_multilevel_index_build_writes_vectors_as_binary(
    spark, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(cells, "CELL_VECTORS", 8)
    monkeypatch.setattr(cells, "FAN_OUT", 4)
    vectors_df = create_vectors_df(
        spark, "key", np.random.default_rng(0).normal(size=(100, 6))
    )
    build_index(vectors_df, str(tmp_path), key="key")
    embedding_types = [
        dict(df.dtypes)["embedding"] for df in written if "key" in df.columns
    ]
    assert embedding_types == ["binary"] * 3


def test_packed_vectors_round_trip_as_float32():
    vectors = [[9.0], [0.1, 0.0, -3e38], [0.0, 0.0, 0.0], [1e-40, 2.0]]
    packed = pack(pa.array(vectors)[1:])
    assert to_matrix(packed[:2]).tolist() == np.float32(vectors[1:3]).tolist()
    assert (
        to_matrix(pa.chunked_array([packed[2:]])).tolist()
        == np.float32(vectors[3:]).tolist()
    )


def test_vector_store_computes_exact_norms_without_higher_order_functions(
    spark, tmp_path, written
):
    vectors = np.random.default_rng(0).normal(size=(300, 128))
    vectors[0] = 0
    store_df = build_vector_store(
        create_vectors_df(spark, "key", vectors), str(tmp_path), key="key"
    )
    assert store_df.filter(store_df.norm == norm("embedding")).count() == len(vectors)
    assert written and not any("lambda" in get_query_plan(df) for df in written)


@pytest.mark.parametrize("max_broadcast_groups", [1, 0])
def test_tiling_never_shuffles_embeddings_by_group_key_alone(
    spark, settings, monkeypatch, max_broadcast_groups
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pairing, "MAX_BROADCAST_GROUPS", max_broadcast_groups)
    corpus_df = create_vectors_df(
        spark, "key", np.random.default_rng(0).normal(size=(100, 3))
    )
    hits_df = find_nearest(
        corpus_df.withColumnRenamed("key", "query_id"),
        corpus_df,
        ["key"],
        k=1,
        block_rows=30,
    )
    assert sorted((hit.query_id, hit.key) for hit in hits_df.collect()) == [
        (n, n) for n in range(100)
    ]
    for keys, columns in get_shuffle_exchanges(hits_df):
        assert "embedding" not in columns or {"_salt", "_small"} & keys


def test_vector_store_update_is_idempotent(spark, data_dir, tmp_path):
    vectors_df = RECORD_VECTORS.load(spark, data_dir)
    records_df = COMMUNITY_RECORDS.load(spark, data_dir)
    store_path = str(tmp_path / "store")
    quarantine_path = str(tmp_path / "quarantine")
    store_df = build_vector_store(
        vectors_df, store_path, quarantine_path=quarantine_path
    )
    quarantined_df = spark.read.parquet(quarantine_path)
    assert (
        quarantined_df.count()
        == vectors_df.count() - filter_usable_vectors(vectors_df).count()
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "null",
        "wrong_length",
        "not_finite",
    }
    assert (tmp_path / "store" / "commit=1" / "model_id=lm-last").is_dir()

    expected_df = store_df.join(records_df, "record_id", "left_semi").withColumn(
        "outcome", F.lit("kept")
    )
    updated_df = update_vector_store(vectors_df, records_df, store_path)
    assert_same_rows(
        collect_rows(updated_df), collect_rows(expected_df.select(*updated_df.columns))
    )


def test_crawl_to_search_pipeline_skips_completed_stages(spark, sample_dir, tmp_path):
    queries_df = create_questions_df(spark, ["ber ken ro", "dush"])

    def run_pipeline(crawl_path, **options):
        size_classes_path = SIZE_CLASSES.path_in(sample_dir)
        return collect_rows(
            crawl_to_search(
                spark,
                crawl_path,
                size_classes_path,
                queries_df,
                str(tmp_path),
                **options,
            )
        )

    full_run_hits = run_pipeline(CRAWL_RESULTS.path_in(sample_dir))
    records_mtimes = get_modification_times(tmp_path / "records")
    (tmp_path / "vectors" / "stand-in" / "_SUCCESS").unlink()
    assert_same_rows(run_pipeline("/not/read/again"), full_run_hits)
    assert (
        len(
            run_pipeline(
                "/not/read/again", model=HashingModel("other/model:1", dimension=8), k=2
            )
        )
        == 4
    )
    assert get_modification_times(tmp_path / "records") == records_mtimes
