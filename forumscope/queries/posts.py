"""Queries on the dump of posts and comments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.models import STAND_IN, Model
from forumscope.operators import posts
from forumscope.operators.size_classes import assign_size_class
from forumscope.plans import posts as post_plans
from forumscope.plans.classify import predict_sentiment, predict_virality
from forumscope.sources.chunks import load_chunks, write_chunks
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    POST_LABELS,
    POST_METRICS,
    POSTS,
    SIZE_CLASSES,
)

# First chunk of the dump's second (incremental) batch.
INCREMENTAL_CHUNK = 375
# Classifiers train on posts before this timestamp and score the rest.
TRAINING_CUTOFF = datetime(2025, 4, 10)


def _load_current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.current_posts(POSTS.load(spark, data_dir))


def load_post_chunks(
    spark: SparkSession,
    data_dir: str,
    start: int = INCREMENTAL_CHUNK,
    stop: int = INCREMENTAL_CHUNK,
) -> DataFrame:
    """Write the dump as numbered chunks and load chunks ``start`` through ``stop``."""
    chunks_dir = new_scratch_path(spark, "chunks")
    write_chunks(POSTS.load(spark, data_dir), chunks_dir)
    return load_chunks(spark, chunks_dir, start, stop).rows


def merge_post_chunks(
    spark: SparkSession, data_dir: str, split: int = INCREMENTAL_CHUNK
) -> DataFrame:
    """Merge the later chunks once, then the earlier chunks twice, and return the current posts."""
    raw_posts = POSTS.load(spark, data_dir)
    table_path = new_scratch_path(spark, "posts")
    earlier = raw_posts.filter(F.col("chunk") < split)
    later = raw_posts.filter(F.col("chunk") >= split)
    for batch in (later, earlier, earlier):
        merged = post_plans.merge_chunks(batch, table_path)
    return merged


def embed_posts(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Save the embedding and its norm for every current post and comment."""
    output_path = new_scratch_path(spark, "post-vectors")
    embeddings = post_plans.embed_posts(
        spark, POSTS.path_in(data_dir), output_path, model=model
    )
    return embeddings.select("post_id", "community", "embedding", "norm")


def embed_refresh(
    spark: SparkSession,
    data_dir: str,
    model: Model = STAND_IN,
    split: int = INCREMENTAL_CHUNK,
) -> DataFrame:
    """Refresh embeddings incrementally and report which run computed each one.

    Run 1 covers the chunks before ``split``; runs 2 and 3 cover all chunks.
    """
    raw_posts = POSTS.load(spark, data_dir)
    store_path = new_scratch_path(spark, "post-vectors")
    for run, snapshot in enumerate(
        (raw_posts.filter(F.col("chunk") < split), raw_posts, raw_posts), start=1
    ):
        store = post_plans.refresh_embeddings(
            snapshot, store_path, run=run, model=model
        )
    return store.select("post_id", "embedded_in", "embedding")


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build length, format, posting time and community size features for each post."""
    raw_posts = POSTS.load(spark, data_dir)
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    return posts.build_post_features(raw_posts, records).select(
        "post_id", "community", *posts.FEATURE_COLUMNS
    )


def community_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each community's activity, votes and replies alongside its subscriber count."""
    return posts.summarise_engagement(
        _load_current_posts(spark, data_dir),
        POST_METRICS.load(spark, data_dir),
        COMMUNITY_RECORDS.load(spark, data_dir),
    )


def virality_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each post gains votes over its lifetime."""
    return posts.compute_vote_rates(
        POST_METRICS.load(spark, data_dir), _load_current_posts(spark, data_dir)
    )


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per community and week."""
    return posts.estimate_weekly_authors(POSTS.load(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending terms per day across all communities."""
    return posts.find_trending_terms(_load_current_posts(spark, data_dir)).select(
        "post_date", "place", "term", "n_posts", "n_communities", "n_before", "lift"
    )


def virality_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viral rate and lift by posting time, length, format, sentiment and community size."""
    raw_posts = POSTS.load(spark, data_dir)
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    return posts.compute_viral_rates(
        posts.build_post_features(raw_posts, records),
        POST_LABELS.load(spark, data_dir),
        assign_size_class(F.col("subscribers"), SIZE_CLASSES.load(spark, data_dir)),
    )


def virality_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model on posts before ``cutoff``; predict viral probability for the rest."""
    predictions = predict_virality(
        POSTS.load(spark, data_dir),
        POST_LABELS.load(spark, data_dir),
        COMMUNITY_RECORDS.load(spark, data_dir),
        new_scratch_path(spark, "virality"),
        cutoff=cutoff,
    )
    return predictions.rows.select("post_id", "p_viral")


def sentiment_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model on texts before ``cutoff``; predict sentiment for the rest."""
    predictions = predict_sentiment(
        POSTS.load(spark, data_dir),
        POST_LABELS.load(spark, data_dir),
        new_scratch_path(spark, "sentiment"),
        cutoff=cutoff,
    )
    return predictions.rows.select("post_id", "community", "predicted")
