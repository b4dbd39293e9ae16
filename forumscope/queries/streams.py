"""Queries that replay a table through a streaming job and return the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumscope.models import STAND_IN, Model
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import (
    CRAWL_RESULTS,
    POST_METRICS,
    POSTS,
    PROCESSED_ROWS,
    RECORD_VECTORS,
    SEARCH_QUERIES,
    SIZE_CLASSES,
)
from forumscope.streaming.crawl import track_community_stats, track_fetch_health
from forumscope.streaming.embeddings import embed_arriving_prompts, keep_best_hits
from forumscope.streaming.feed import replay
from forumscope.streaming.ingest import ingest_continuously
from forumscope.streaming.posts import alert_on_viral_posts, track_activity


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update community records as crawl results arrive, possibly out of order."""
    feed = replay(spark, CRAWL_RESULTS, data_dir)
    size_classes = SIZE_CLASSES.load(spark, data_dir)
    return ingest_continuously(
        feed, size_classes, new_scratch_path(spark, "ingest")
    ).wait()


def stream_community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest subscriber count and ranking for each page during a crawl."""
    feed = replay(spark, CRAWL_RESULTS, data_dir)
    return track_community_stats(feed, new_scratch_path(spark, "stats")).wait()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly fetch count, failure count and failure rate during a crawl."""
    feed = replay(spark, CRAWL_RESULTS, data_dir)
    return track_fetch_health(feed, new_scratch_path(spark, "health")).wait()


def stream_embed_prompts(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Embed prompts as they arrive and append each vector to a store once."""
    feed = replay(spark, PROCESSED_ROWS, data_dir)
    job = embed_arriving_prompts(feed, new_scratch_path(spark, "vectors"), model=model)
    return job.wait().select("row_id", "embedding")


def stream_standing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each saved question's top hits as vectors arrive."""
    feed = replay(spark, RECORD_VECTORS, data_dir)
    questions = SEARCH_QUERIES.load(spark, data_dir)
    return keep_best_hits(feed, questions, new_scratch_path(spark, "hits")).wait()


def stream_community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming posts and comments per community over a one-day sliding window."""
    return track_activity(
        replay(spark, POSTS, data_dir), new_scratch_path(spark, "activity")
    ).wait()


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts that go viral soon after posting, based on incoming vote metrics."""
    feed = replay(spark, POST_METRICS, data_dir)
    raw_posts = POSTS.load(spark, data_dir)
    return alert_on_viral_posts(
        feed, raw_posts, new_scratch_path(spark, "alerts")
    ).wait()
