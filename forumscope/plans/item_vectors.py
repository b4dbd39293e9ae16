"""Search, cluster and project records and posts, using one vector store per source.

Completed stores are reused on restart, so their embeddings are computed only once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.prompts import render_prompt
from forumscope.models import STAND_IN, Model
from forumscope.operators.inference import embed
from forumscope.operators.posts import current_posts
from forumscope.operators.similarity import DEFAULT_TOP_K
from forumscope.plans.vector_index import (
    MODELS,
    build_index,
    describe_index,
    search_index,
)
from forumscope.plans.vector_maps import cluster_vectors, project_vectors
from forumscope.plans.vector_store import build_vector_store, read_vector_store
from forumscope.sources import files
from forumscope.sources.merge_table import MergeTable
from forumscope.sources.scratch import materialize, new_scratch_path
from forumscope.sources.tables import require_columns, repartition_small_scan
from forumscope.tasks import run_concurrently

KEY = "item_id"


def _embed_texts(texts: DataFrame, key: str, model: Model) -> DataFrame:
    return texts.dropna(subset="text").select(
        key,
        F.lit(model.model_id).alias("model_id"),
        embed("text", model).alias("embedding"),
    )


def _for_each_source(
    records: DataFrame,
    dump: DataFrame,
    output: str,
    model: Model,
    transform: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Apply ``transform(vectors, folder)`` to each source's vector store and union the results."""
    require_columns(records, ["record_id"], "The table of records")
    require_columns(dump, ["post_id"], "The table of posts")
    texts_by_source = {
        "record": repartition_small_scan(records)
        .select("record_id", render_prompt())
        .toDF(KEY, "text"),
        "post": current_posts(dump).select("post_id", "text").toDF(KEY, "text"),
    }
    spark = records.sparkSession

    def process_source(source: str) -> DataFrame:
        folder = files.join(output, files.sanitize_file_name(model.model_id), source)
        store_path = files.join(folder, "store")
        quarantine_path = files.join(folder, "quarantine")
        if MergeTable.stored_schema(spark, store_path) is None:
            vectors = materialize(
                _embed_texts(texts_by_source[source], KEY, model), "embedded"
            )
            build_vector_store(
                vectors, store_path, key=KEY, quarantine_path=quarantine_path
            )
        return transform(read_vector_store(spark, store_path), folder).withColumn(
            "source", F.lit(source)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(process_source, name) for name in texts_by_source]
        ),
    )


def _get_or_build_index(vectors: DataFrame, folder: str, k: int) -> str:
    """Return the path of an index of ``vectors``, building it unless one is already committed."""
    for attempt in count():
        index_path = files.join(folder, f"index-{attempt}")
        if not files.exists(vectors.sparkSession, index_path):
            build_index(vectors, index_path, key=KEY, k=k)
            return index_path
        if files.is_committed(vectors.sparkSession, files.join(index_path, MODELS)):
            return index_path


def embed_and_search(
    records: DataFrame,
    dump: DataFrame,
    questions: DataFrame,
    output: str,
    *,
    model: Model = STAND_IN,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Embed, store and index records and posts, and return the top ``k`` per query and source."""
    spark = records.sparkSession
    query_vectors = materialize(_embed_texts(questions, "query_id", model), "questions")

    def search(vectors: DataFrame, folder: str) -> DataFrame:
        index_path = _get_or_build_index(vectors, folder, k)
        n_indexed = describe_index(spark, index_path).agg(F.sum("n_vectors")).scalar()
        return search_index(query_vectors, index_path, k=k).withColumn(
            "n_indexed", n_indexed
        )

    hits = _for_each_source(records, dump, output, model, search)
    return hits.select("query_id", "source", "hit_rank", KEY, "score", "n_indexed")


def embed_and_map(
    records: DataFrame,
    dump: DataFrame,
    output: str,
    *,
    model: Model = STAND_IN,
    k: int = 12,
) -> DataFrame:
    """Embed and store all records and posts, and assign each a cluster and 2D PCA coordinates."""
    spark = records.sparkSession

    def project_and_cluster(vectors: DataFrame, _folder: str) -> DataFrame:
        jobs = [
            partial(
                project_vectors,
                vectors,
                new_scratch_path(spark, "coordinates"),
                keys=[KEY],
            ),
            partial(
                cluster_vectors,
                vectors,
                new_scratch_path(spark, "clusters"),
                keys=[KEY],
                k=k,
            ),
        ]
        coordinates, clusters = run_concurrently(spark, jobs)
        return coordinates.join(clusters, KEY)

    points = _for_each_source(records, dump, output, model, project_and_cluster)
    return points.select("source", *points.drop("source").columns)
