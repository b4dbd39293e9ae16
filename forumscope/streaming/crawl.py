"""Streaming crawl metrics. Fetch time is the event time, including for late-arriving rows."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import functions as F

from forumscope.functions.times import HOUR, timestamp_to_ntz
from forumscope.operators.fetches import extract_subscriber_readings
from forumscope.operators.keyed import latest_per_key
from forumscope.sources.tables import CRAWL_RESULTS
from forumscope.streaming.feed import Feed, RunningJob
from forumscope.streaming.windows import with_window


def track_community_stats(feed: Feed, table_path: str) -> RunningJob:
    """Maintain the latest subscriber count, creation date and ranking for each page."""
    resolver = partial(latest_per_key, keys=["url"], by=["fetched_at", "result_id"])
    return feed.merge_into(
        extract_subscriber_readings(feed.read(CRAWL_RESULTS)), table_path, resolver
    )


def track_fetch_health(
    feed: Feed, table_path: str, *, max_lateness: timedelta | None = None
) -> RunningJob:
    """Maintain hourly fetch counts, failure counts and failure rates.

    Deduplication keeps one ID per result in state. Set ``max_lateness`` to bound the state size.
    """
    results = feed.read(CRAWL_RESULTS).select("result_id", "success", "fetched_at")
    hourly_stats = (
        with_window(results, "fetched_at", HOUR, HOUR, max_lateness)
        .dropDuplicates(["window", "result_id"])
        .groupBy("window")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(~F.col("success")).alias("n_failed"),
        )
        .select(
            timestamp_to_ntz("window.start").alias("hour_start"),
            "n_fetches",
            "n_failed",
        )
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_fetches"))
    )
    return feed.keep_totals(hourly_stats, table_path, "hour_start")
