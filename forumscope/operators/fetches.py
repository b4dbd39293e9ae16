"""Reports on fetch attempts: status per URL, failure summaries and page history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.page_figures import profile_columns
from forumscope.functions.text import squeeze_whitespace
from forumscope.functions.times import DAY, elapsed
from forumscope.operators.keyed import broadcast_if_small, latest_per_key, lookup
from forumscope.operators.timeline import Timeline


def resolve_urls(requested_urls: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Return one row per distinct ``url`` in ``requested_urls``, with its fetch ``status``.

    ``ok`` rows hold the latest successfully fetched page and ``failed`` rows the latest error.
    ``missing`` means that the URL has no fetch attempts.
    """
    success = F.col("success")
    attempt = F.struct(
        F.when(success, "ok").otherwise("failed").alias("status"),
        "fetch_id",
        "fetched_at",
        F.when(success, F.col("html")).alias("html"),
        F.when(~success, F.col("error_message")).alias("error_message"),
    )
    urls = broadcast_if_small(requested_urls.select("url").dropna().distinct())
    attempts = lookup(fetched_pages, urls, ["url"], "left_semi")
    best_attempts = attempts.groupBy("url").agg(
        F.count("*").alias("n_attempts"),
        F.max_by(attempt, F.struct("success", "fetched_at", "fetch_id")).alias("best"),
    )
    return (
        urls.join(best_attempts, "url", "left")
        .select("url", "n_attempts", "best.*")
        .fillna({"status": "missing", "n_attempts": 0})
    )


def summarise_failures(fetches: DataFrame) -> DataFrame:
    """Aggregate failed fetches by error message.

    ``n_recovered`` counts the URLs fetched successfully after their last occurrence of the error.
    """
    error = F.coalesce(squeeze_whitespace("error_message"), F.lit(""))
    failures = (
        fetches.filter(~F.col("success"))
        .groupBy("url", error.alias("error"))
        .agg(
            F.count("*").alias("n_fetches"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    successes = (
        fetches.filter("success")
        .groupBy("url")
        .agg(F.max("fetched_at").alias("loaded_at"))
    )
    return (
        lookup(failures, successes, ["url"])
        .groupBy("error")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            F.count("*").alias("n_urls"),
            F.count_if(F.col("loaded_at") > F.col("last_at")).alias("n_recovered"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def filter_pages_with_text(crawl_results: DataFrame) -> DataFrame:
    return crawl_results.filter(F.col("success") & F.col("markdown").isNotNull())


def extract_subscriber_readings(crawl_results: DataFrame) -> DataFrame:
    """Extract the profile fields from every crawl result whose page has a subscriber count."""
    return (
        filter_pages_with_text(crawl_results)
        .select("url", "result_id", "fetched_at", *profile_columns("markdown"))
        .filter(F.col("subscribers").isNotNull())
    )


def build_community_history(
    crawl_results: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return one row per URL and fetch time, with the changes since the previous reading."""
    timeline = timeline or Timeline.of(crawl_results, "url", "fetched_at")
    readings = latest_per_key(
        extract_subscriber_readings(crawl_results),
        ["url", "fetched_at"],
        by=["result_id"],
    )
    subscriber_change = F.col("subscribers") - F.col("previous.subscribers")
    return timeline.with_previous(readings, ["subscribers", "ranking"]).select(
        "url",
        "fetched_at",
        "subscribers",
        "ranking",
        subscriber_change.alias("subscriber_change"),
        (F.col("ranking") - F.col("previous.ranking")).alias("ranking_change"),
        (subscriber_change / elapsed("previous.fetched_at", "fetched_at", DAY)).alias(
            "per_day"
        ),
    )
