"""Incrementally update the table of current posts and their embeddings from the dump."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.vectors import norm
from forumscope.models import STAND_IN, Model
from forumscope.operators.inference import embed
from forumscope.operators.keyed import lookup
from forumscope.operators.posts import current_posts, with_post_embeddings
from forumscope.sources.chunks import CHUNK_NAME, load_chunks
from forumscope.sources.merge_table import MergeTable, last_write_wins
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import POSTS, save_table

_VECTOR_SOURCE = ("model_id", "text_digest")
_EMBEDDING_SCHEMA = "post_id bigint, model_id string, text_digest binary, embedded_in int, embedding array<float>"


def merge_chunks(dump: DataFrame, table_path: str) -> DataFrame:
    """Upsert chunks into the table of current posts. Idempotent and order-independent."""
    table = MergeTable(dump.sparkSession, table_path, POSTS.schema, current_posts)
    table.merge(dump)
    return table.read()


def merge_chunk_range(
    spark: SparkSession,
    folder: str,
    start: int,
    stop: int,
    table_path: str,
    *,
    name: str = CHUNK_NAME,
) -> DataFrame:
    """Upsert the dump chunks numbered ``start`` to ``stop`` into the table of current posts."""
    return merge_chunks(
        load_chunks(spark, folder, start, stop, name=name).rows, table_path
    )


def import_chunks(
    spark: SparkSession,
    folder: str,
    start: int,
    stop: int,
    output: str,
    *,
    rename: Mapping[str, str] | None = None,
    name: str = CHUNK_NAME,
) -> DataFrame:
    """Save the latest version of each post from numbered chunks with differing schemas.

    Columns are matched by name after ``rename``, and every chunk must then have a ``post_id``. Each
    post is taken from its highest-numbered chunk, with nulls for columns missing from that chunk.
    """
    chunks = load_chunks(
        spark,
        folder,
        start,
        stop,
        name=name,
        schema=None,
        rename=rename,
        required=["post_id"],
    )
    if not chunks.loaded:
        raise FileNotFoundError(f"{folder} holds no chunk from {start} to {stop}.")
    return save_table(current_posts(chunks.rows), output)


def embed_posts(
    spark: SparkSession, posts_path: str, output: str, *, model: Model = STAND_IN
) -> DataFrame:
    """Embed every current post and comment, and save the vectors with their ``model_id``."""
    vectors = with_post_embeddings(
        current_posts(POSTS.read(spark, posts_path)), model
    ).drop("text")
    with_metadata = vectors.withColumns(
        {"norm": norm("embedding"), "model_id": F.lit(model.model_id)}
    )
    return save_table(with_metadata, output)


def _find_stale_posts(dump: DataFrame, store: DataFrame) -> DataFrame:
    """Return the ``post_id`` and ``chunk`` of current posts with a missing or stale embedding."""
    current = current_posts(dump.select("post_id", "chunk", *_VECTOR_SOURCE))
    embedded = store.select("post_id", F.struct(*_VECTOR_SOURCE).alias("source"))
    return (
        current.join(embedded, "post_id", "left")
        .filter(~F.col("source").eqNullSafe(F.struct(*_VECTOR_SOURCE)))
        .select("post_id", "chunk")
    )


def refresh_embeddings(
    dump: DataFrame, store_path: str, *, run: int, model: Model = STAND_IN
) -> DataFrame:
    """Embed only the posts that are missing from the store or whose text or model has changed.

    Changes are detected by comparing digests, and new vectors are tagged with ``run`` and upserted.
    Nothing is rewritten in place, so an interruption loses only the current run. Returns the store.
    """
    store = MergeTable(
        dump.sparkSession, store_path, _EMBEDDING_SCHEMA, last_write_wins("post_id")
    )
    hashed_posts = dump.withColumns(
        {"model_id": F.lit(model.model_id), "text_digest": F.unhex(F.sha2("text", 256))}
    )

    def embed_current_posts(posts: DataFrame) -> DataFrame:
        # A post without text gets a null embedding, which acts as a tombstone for any earlier one.
        embedding_columns = {
            "embedded_in": F.lit(run),
            "embedding": embed("text", model),
        }
        return current_posts(posts).withColumns(embedding_columns)

    if store.exists():
        stale_posts = materialize(
            _find_stale_posts(hashed_posts, store.read()), "outdated"
        )
        if not stale_posts.isEmpty():
            store.merge(
                embed_current_posts(
                    lookup(hashed_posts, stale_posts, stale_posts.columns, "left_semi")
                )
            )
    else:
        store.replace(embed_current_posts(hashed_posts))
    return store.read().dropna(subset="embedding")
