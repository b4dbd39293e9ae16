"""Search queries that answer the saved questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.vectors import DIMENSION
from forumscope.models import STAND_IN, WIDE_STAND_IN, Model
from forumscope.operators import search
from forumscope.operators.posts import current_posts, with_post_embeddings
from forumscope.operators.similarity import DEFAULT_TOP_K, score_all_pairs
from forumscope.operators.vector_tables import (
    MAIN_MODEL,
    get_current_vectors,
    filter_usable_vectors,
)
from forumscope.plans import search as search_plans
from forumscope.plans.item_vectors import embed_and_search
from forumscope.plans.vector_index import build_index, nearest_neighbours, search_index
from forumscope.records import RECORD_COLUMNS
from forumscope.sources.csv_files import write_csv
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    CRAWL_RESULTS,
    POSTS,
    PROCESSED_ROWS,
    RECORD_VECTORS,
    SEARCH_QUERIES,
    SIZE_CLASSES,
    repartition_small_scan,
)

GROWTH_QUESTION = "Subreddit that grew the most monthly in absolute terms"

_HIT_COLUMNS = ("query_id", "hit_rank")


def _load_questions_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SEARCH_QUERIES.load(spark, data_dir), RECORD_VECTORS.load(spark, data_dir)


def _load_questions_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SEARCH_QUERIES.load(spark, data_dir), repartition_small_scan(
        COMMUNITY_RECORDS.load(spark, data_dir)
    )


def semantic_search(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` community records most similar to each question's text."""
    hits = search.search_records(
        *_load_questions_and_records(spark, data_dir), model, k
    )
    return hits.select(*_HIT_COLUMNS, "record_id", "score", *RECORD_COLUMNS)


def rag_answer(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Generate an answer to each question, using the most similar communities as context."""
    return search.answer_from_records(
        *_load_questions_and_records(spark, data_dir), model
    )


def growth_question_check(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Evaluate search on a numeric question by comparing hits with their actual growth rank."""
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    question = search.create_questions_df(spark, [GROWTH_QUESTION])
    return search.compare_with_true_growth(
        search.search_records(question, repartition_small_scan(records), model), records
    )


def post_search(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Return the posts and comments most similar to each question's text."""
    questions = SEARCH_QUERIES.load(spark, data_dir)
    raw_posts = POSTS.load(spark, data_dir)
    hits = search.search_posts(questions, raw_posts, model)
    return hits.select(*_HIT_COLUMNS, "post_id", "score", "community", "text")


def community_search_by_posts(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Return the communities most similar to each question, using aggregated post embeddings."""
    posts = current_posts(POSTS.load(spark, data_dir)).dropna(subset="community")
    corpus = search.aggregate_community_vectors(with_post_embeddings(posts, model))
    hits = search.search_by_text(
        SEARCH_QUERIES.load(spark, data_dir), corpus, ["community"], model
    )
    return hits.select(*_HIT_COLUMNS, "community", "n_posts", "score")


def crawl_to_search(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Store crawl results as records, embed their prompts and return each question's hits."""
    hits = search_plans.crawl_to_search(
        spark,
        CRAWL_RESULTS.path_in(data_dir),
        SIZE_CLASSES.path_in(data_dir),
        SEARCH_QUERIES.load(spark, data_dir),
        new_scratch_path(spark, "chain"),
        model=model,
    )
    return hits.select(
        *_HIT_COLUMNS, "listing_url", "item_pos", "name", "subscribers", "score"
    )


def search_processed_file(
    spark: SparkSession, data_dir: str, model_id: str = MAIN_MODEL
) -> DataFrame:
    """Write the processed rows to CSV and search that file with the questions for ``model_id``."""
    csv_path = new_scratch_path(spark, "processed")
    write_csv(repartition_small_scan(PROCESSED_ROWS.load(spark, data_dir)), csv_path)
    questions = SEARCH_QUERIES.load(spark, data_dir).filter(
        F.col("model_id") == model_id
    )
    hits = search_plans.search_csv(
        questions,
        csv_path,
        schema=PROCESSED_ROWS.schema,
        key="row_id",
        vector_column="embs",
    )
    return hits.select(*_HIT_COLUMNS, "row_id", "score", "name", "prompt")


def query_corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dot product, norms and cosine for all question-vector pairs within each model."""
    questions, vectors = _load_questions_and_vectors(spark, data_dir)
    return score_all_pairs(
        filter_usable_vectors(questions),
        filter_usable_vectors(vectors),
        "vector_id",
        on=["model_id"],
    )


def topk_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k vectors per question by cosine similarity."""
    hits = search.search_vectors(*_load_questions_and_vectors(spark, data_dir))
    return hits.select(*_HIT_COLUMNS, "vector_id", "record_id", "score")


def topk_scaled_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k vectors per question by dot product, scaled by the corpus norm."""
    hits = search.search_vectors_by_scaled_dot(
        *_load_questions_and_vectors(spark, data_dir)
    )
    return hits.select(*_HIT_COLUMNS, "vector_id", "record_id", "score")


def scoring_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cosine and dot product rankings to show where vector magnitude affects the hits."""
    return search.compute_scoring_agreement(
        *_load_questions_and_vectors(spark, data_dir)
    )


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records most similar to each question, filtered by its size class if set."""
    hits = search.search_within_size_class(
        *_load_questions_and_vectors(spark, data_dir),
        COMMUNITY_RECORDS.load(spark, data_dir),
    )
    return hits.select(
        *_HIT_COLUMNS, "record_id", "score", "size_class", *RECORD_COLUMNS
    )


def approx_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an index of all vectors, then probe a few of its cells for each question."""
    questions, vectors = _load_questions_and_vectors(spark, data_dir)
    index_path = new_scratch_path(spark, "index")
    build_index(vectors, index_path, dimension=DIMENSION)
    return search_index(questions, index_path).select(
        *_HIT_COLUMNS, "vector_id", "score"
    )


def similar_communities(
    spark: SparkSession, data_dir: str, model_id: str = MAIN_MODEL
) -> DataFrame:
    """Find each record's nearest neighbours, excluding itself, using a vector index."""
    vectors = RECORD_VECTORS.load(spark, data_dir).filter(F.col("model_id") == model_id)
    return nearest_neighbours(
        get_current_vectors(vectors), "record_id", dimension=DIMENSION
    )


def embed_index_search(
    spark: SparkSession, data_dir: str, model: Model = WIDE_STAND_IN
) -> DataFrame:
    """Embed, store and index all records and posts, then search the indexes for each question."""
    inputs = (
        table.load(spark, data_dir)
        for table in (COMMUNITY_RECORDS, POSTS, SEARCH_QUERIES)
    )
    return embed_and_search(*inputs, new_scratch_path(spark, "items"), model=model)
