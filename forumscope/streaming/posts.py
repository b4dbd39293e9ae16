"""Streaming post and vote metrics. Rows are processed by event time, even if they arrive late."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.times import DAY, HOUR, elapsed, timestamp_to_ntz
from forumscope.operators.keyed import first_per_key, hot_keys, lookup
from forumscope.operators.posts import current_posts
from forumscope.sources.merge_table import MergeTable
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import POST_METRICS, POSTS
from forumscope.streaming.feed import Feed, RunningJob
from forumscope.streaming.windows import with_window

_ALERT_SCHEMA = (
    "post_id bigint, community string, posted_at timestamp_ntz, "
    "observed_at timestamp_ntz, upvotes bigint"
)


def track_activity(
    feed: Feed,
    table_path: str,
    *,
    window: timedelta = DAY,
    slide: timedelta = 6 * HOUR,
    max_lateness: timedelta | None = None,
) -> RunningJob:
    """Maintain distinct post and comment counts per community and sliding window.

    Deduplication keeps one key per post and window in state, because a redelivered post may fall
    into different windows. Set ``max_lateness`` to bound the state size.
    """
    posts = (
        feed.read(POSTS)
        .dropna(subset=["community", "posted_at"])
        .filter(F.col("kind").isin("post", "comment"))
        .select(
            "community",
            "post_id",
            "posted_at",
            (F.col("kind") == "post").alias("is_post"),
        )
    )
    activity = (
        with_window(posts, "posted_at", window, slide, max_lateness)
        .dropDuplicates()
        .groupBy("community", "window")
        .agg(
            F.count_if("is_post").alias("n_posts"),
            F.count_if(~F.col("is_post")).alias("n_comments"),
        )
        .withColumn("window_start", timestamp_to_ntz("window.start"))
        .select("community", "window_start", "n_posts", "n_comments")
    )
    return feed.keep_totals(activity, table_path, "community", "window_start")


def alert_on_viral_posts(
    feed: Feed,
    dump: DataFrame,
    table_path: str,
    *,
    min_upvotes: int = 100,
    within: timedelta = 6 * HOUR,
) -> RunningJob:
    """Store one alert per post that reaches ``min_upvotes`` at most ``within`` after posting.

    Each alert holds the earliest qualifying observation.
    """
    posts = materialize(
        current_posts(dump).select("post_id", "community", "posted_at"), "posts"
    )
    resolver = partial(first_per_key, keys=["post_id"], order=["observed_at"])
    table = MergeTable(feed.spark, table_path, _ALERT_SCHEMA, resolver)

    def process_batch(batch_df: DataFrame) -> None:
        is_within_limit = elapsed("posted_at", "observed_at", within).between(0, 1)
        joined_df = lookup(
            batch_df, posts, ["post_id"], "inner", hot=hot_keys(batch_df, "post_id")
        )
        table.merge(joined_df.filter(is_within_limit))

    high_upvote_metrics = feed.read(POST_METRICS).filter(
        F.col("upvotes") >= min_upvotes
    )
    return RunningJob(
        feed.for_each_batch(high_upvote_metrics, process_batch), table.read
    )
