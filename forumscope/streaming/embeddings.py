"""Streaming jobs for prompt embedding and vector search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.prompts import clean_prompt
from forumscope.functions.vectors import DIMENSION
from forumscope.models import STAND_IN, Model
from forumscope.operators.inference import embed
from forumscope.operators.keyed import top_k_per_key
from forumscope.operators.search import search_vectors
from forumscope.operators.similarity import DEFAULT_TOP_K, score_ordering
from forumscope.sources.merge_table import MergeTable
from forumscope.sources.tables import PROCESSED_ROWS, RECORD_VECTORS
from forumscope.streaming.feed import Feed, RunningJob

_HITS_SCHEMA = (
    "query_id bigint, hit_rank int, vector_id bigint, record_id bigint, score double"
)


def embed_arriving_prompts(
    feed: Feed, store_path: str, *, model: Model = STAND_IN
) -> RunningJob:
    """Clean and embed incoming prompts, and append the vectors to the store.

    The file sink's commit log guarantees exactly-once output.
    """
    vectors = (
        feed.read(PROCESSED_ROWS)
        .dropna(subset="prompt")
        .select(
            "row_id",
            F.lit(model.model_id).alias("model_id"),
            embed(clean_prompt("prompt"), model).alias("embedding"),
        )
    )
    query = feed.start(vectors.writeStream.format("parquet").option("path", store_path))
    return RunningJob(
        query, lambda: feed.spark.read.schema(vectors.schema).parquet(store_path)
    )


def keep_best_hits(
    feed: Feed,
    questions: DataFrame,
    table_path: str,
    *,
    k: int = DEFAULT_TOP_K,
    dimension: int = DIMENSION,
) -> RunningJob:
    """Maintain the top ``k`` hits per query, ranking each batch against only the stored hits."""

    def select_top_hits(hits: DataFrame) -> DataFrame:
        unique_hits = hits.dropDuplicates(["query_id", "vector_id"])
        return top_k_per_key(
            unique_hits, ["query_id"], score_ordering("vector_id"), k, "hit_rank"
        )

    table = MergeTable(feed.spark, table_path, _HITS_SCHEMA, select_top_hits)
    query = feed.for_each_batch(
        feed.read(RECORD_VECTORS),
        lambda batch_df: table.merge(search_vectors(questions, batch_df, k, dimension)),
    )
    return RunningJob(query, table.read)
