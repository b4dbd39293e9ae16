"""Similarity search over text or precomputed vectors, plus question answering and evaluation."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.numbers import growth_count
from forumscope.functions.prompts import clean_prompt, render_prompt
from forumscope.functions.vectors import DIMENSION, norm
from forumscope.models import STAND_IN, Model
from forumscope.operators.inference import complete, embed
from forumscope.operators.keyed import broadcast_if_small, lookup
from forumscope.operators.posts import current_posts, with_post_embeddings
from forumscope.operators.similarity import (
    DEFAULT_TOP_K,
    find_nearest,
    find_nearest_by_both_scores,
)
from forumscope.operators.vector_tables import (
    summarise_corpus,
    get_current_vectors,
    filter_usable_vectors,
)


def create_questions_df(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Create a DataFrame of questions with a zero-based ``query_id``."""
    return spark.createDataFrame(
        pa.table({"query_id": range(len(texts)), "text": texts})
    )


def search_by_text(
    questions: DataFrame,
    corpus: DataFrame,
    key: Sequence[str],
    model: Model = STAND_IN,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` rows nearest each question's ``text`` in a corpus embedded by ``model``."""
    query_vectors = questions.dropna(subset="text").select(
        "query_id", embed("text", model).alias("embedding")
    )
    return find_nearest(query_vectors, corpus, key, k=k)


def search_records(
    questions: DataFrame,
    records: DataFrame,
    model: Model = STAND_IN,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Search community records by text, embedding each record's cleaned prompt."""
    corpus = records.withColumn(
        "embedding", embed(clean_prompt(render_prompt()), model)
    )
    return search_by_text(questions, corpus, ["record_id"], model, k)


def search_posts(
    questions: DataFrame,
    dump: DataFrame,
    model: Model = STAND_IN,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Search current posts by text, ranking only IDs and vectors before joining the posts back."""
    corpus = with_post_embeddings(current_posts(dump), model).select(
        "post_id", "embedding"
    )
    hits = broadcast_if_small(search_by_text(questions, corpus, ["post_id"], model, k))
    return current_posts(lookup(dump, hits, ["post_id"], "left_semi")).join(
        hits, "post_id"
    )


def aggregate_community_vectors(post_vectors: DataFrame) -> DataFrame:
    """Sum ``embedding`` and count ``n_posts`` per community, using map-side partial aggregation."""
    vector_sum = Summarizer.sum(array_to_vector(F.col("embedding")))
    return (
        post_vectors.dropna(subset="community")
        .groupBy("community")
        .agg(
            F.count("*").alias("n_posts"),
            vector_to_array(vector_sum).alias("embedding"),
        )
    )


def _collect_in_rank_order(value: Column) -> Column:
    """Collect ``value`` from one question's hits (at most ``k``) into an array ordered by rank."""
    return F.sort_array(F.collect_list(F.struct("hit_rank", value.alias("value"))))[
        "value"
    ]


def answer_from_records(
    questions: DataFrame,
    records: DataFrame,
    model: Model = STAND_IN,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Retrieve each question's nearest records and generate an ``answer`` from that context."""
    hits = search_records(questions, records, model, k).fillna(
        "", ["name", "description"]
    )
    passages = _collect_in_rank_order(F.concat_ws(": ", "name", "description"))
    contexts = hits.groupBy("query_id").agg(
        _collect_in_rank_order(F.col("record_id")).alias("record_ids"),
        F.array_join(passages, "\n").alias("context"),
    )
    answer = complete(F.concat_ws("\n", "text", "context"), model)["completion"]
    return contexts.join(questions.select("query_id", "text"), "query_id").select(
        *contexts.columns, answer.alias("answer")
    )


def compare_with_true_growth(
    hits: DataFrame, records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add the rank by absolute monthly growth (``true_place``) to one question's top ``k`` hits.

    The hits' growth values are thresholds in a single aggregation, which avoids sorting or joining
    the records.
    """
    growth = growth_count("growth_absolute_month").alias("abs_month")
    hit_growth = hits.select("hit_rank", "record_id", "name", "score", growth)
    top_hits = hit_growth.orderBy("hit_rank").limit(k).toArrow()
    thresholds = map(F.lit, top_hits["abs_month"].to_pylist())
    ranks = [1 + F.count_if(F.col("abs_month") > threshold) for threshold in thresholds]
    ground_truth = records.select(growth).agg(
        F.struct(
            F.array(*ranks).cast("array<bigint>").alias("places"),
            F.max("abs_month").alias("largest"),
        )
    )
    true_rank = F.when(
        F.isnotnull("abs_month"), F.element_at("truth.places", F.col("hit_rank"))
    )
    return (
        records.sparkSession.createDataFrame(top_hits, hit_growth.schema)
        .withColumn("truth", ground_truth.scalar())
        .select(
            *hit_growth.columns,
            true_rank.alias("true_place"),
            F.col("truth.largest").alias("max_abs_month"),
        )
    )


def search_vectors(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimension: int = DIMENSION,
    cosine: bool = True,
) -> DataFrame:
    """Return the top ``k`` precomputed vectors from the same model for each question embedding."""
    corpus = filter_usable_vectors(vectors, dimension).select(
        "model_id", "vector_id", "record_id", "embedding"
    )
    return find_nearest(
        filter_usable_vectors(questions, dimension),
        corpus,
        ["vector_id"],
        k=k,
        on=["model_id"],
        cosine=cosine,
    )


def search_vectors_by_scaled_dot(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Rank by dot product, dividing the score by the norms of the question and the whole corpus.

    The scale is the same for all of a question's candidates, so this favours high-norm vectors.
    """
    scales = lookup(
        questions.select("query_id", "model_id", norm("embedding").alias("query_norm")),
        summarise_corpus(vectors, dimension).select("model_id", "corpus_norm"),
        ["model_id"],
    ).select("query_id", (F.col("query_norm") * F.col("corpus_norm")).alias("scale"))
    return (
        search_vectors(questions, vectors, k, dimension, cosine=False)
        .join(scales, "query_id")
        .withColumn("score", F.zeroifnull(F.try_divide("score", "scale")))
        .drop("scale")
    )


def compute_scoring_agreement(
    questions: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Measure agreement between the cosine and dot product rankings for each question."""
    query_vectors = filter_usable_vectors(questions, dimension)
    corpus = filter_usable_vectors(vectors, dimension)
    corpus = corpus.select("model_id", "vector_id", "embedding")
    is_cosine, ids = F.col("is_cosine"), F.col("ids")
    rankings = (
        find_nearest_by_both_scores(
            query_vectors, corpus, "vector_id", k=k, on=["model_id"]
        )
        .groupBy("query_id", "is_cosine")
        .agg(_collect_in_rank_order(F.col("vector_id")).alias("ids"))
        .groupBy("query_id")
        .agg(
            F.max(F.when(is_cosine, ids)).alias("by_cosine"),
            F.max(F.when(~is_cosine, ids)).alias("by_dot"),
        )
    )
    return rankings.select(
        "query_id",
        F.array_size("by_cosine").alias("n_hits"),
        F.array_size(F.array_intersect("by_cosine", "by_dot")).alias("n_shared"),
        F.get("by_cosine", 0).alias("best_cosine_id"),
        F.get("by_dot", 0).alias("best_dot_id"),
        (F.col("by_cosine") == F.col("by_dot")).alias("same_order"),
    )


def search_within_size_class(
    questions: DataFrame,
    vectors: DataFrame,
    records: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Search the records' current vectors, within the question's ``size_class`` if it has one.

    Each record is exploded into two scopes: all records, and its own size class. This turns the
    optional filter into an equi-join condition that applies before top-k selection.
    """
    class_scope = F.concat(F.lit("class "), "size_class")
    global_scope = F.lit("any")
    candidates = (
        get_current_vectors(vectors, dimension)
        .join(records.select("record_id", "size_class"), "record_id")
        .withColumn("scope", F.explode(F.array(global_scope, class_scope)))
        .select("model_id", "scope", "record_id", "embedding")
    )
    query_vectors = filter_usable_vectors(questions, dimension).withColumn(
        "scope", F.coalesce(class_scope, global_scope)
    )
    hits = find_nearest(
        query_vectors, candidates, ["record_id"], k=k, on=["model_id", "scope"]
    )
    return lookup(
        broadcast_if_small(hits.drop("scope")), records, ["record_id"], "inner"
    )
