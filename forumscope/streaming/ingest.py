"""Streaming ingestion of crawl results.

A stream-stream join cannot retract a record when a newer page supersedes it. Instead, the best
attempt per URL is stored in parsed form, and each micro-batch recomputes the outcomes it may affect.
Attempts are bucketed by URL and outcomes by detail page URL, so each batch reads only the affected
buckets.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from forumscope.functions.site import DEFAULT_SITE, Site
from forumscope.operators.ingest import (
    OUTCOME_SCHEMA,
    best_attempts,
    explode_listings,
    parse_crawl_attempts,
    select_records,
    resolve_item_outcomes,
)
from forumscope.sources import files
from forumscope.sources.merge_table import MergeTable, last_write_wins
from forumscope.sources.tables import CRAWL_RESULTS
from forumscope.streaming.feed import Feed, RunningJob


def _cache_for_batch(df: DataFrame, stack: ExitStack) -> DataFrame:
    """Cache ``df`` for one batch. Lineage is preserved, so Spark can recover from executor loss."""
    stack.callback(df.unpersist)
    return df.persist()


def _get_affected_outcomes(
    batch_df: DataFrame,
    attempts: MergeTable,
    outcomes: MergeTable,
    site: Site,
    stack: ExitStack,
) -> DataFrame:
    """Recompute outcomes for listings whose listing page or detail pages are in the batch."""
    referrers = outcomes.read_unresolved(only=batch_df.select("url").toDF("detail_url"))
    urls = (
        batch_df.dropna(subset="size_class")
        .select("url")
        .union(referrers.select("listing_url"))
    )
    listings = _cache_for_batch(attempts.read(only=urls), stack)
    pages = attempts.read(
        only=explode_listings(listings, site).select("detail_url").toDF("url")
    )
    return resolve_item_outcomes(listings, pages.drop("size_class", "items"), site)


def ingest_continuously(
    feed: Feed, size_classes: DataFrame, output: str, *, site: Site = DEFAULT_SITE
) -> RunningJob:
    """Incrementally update community records. Listing and detail pages may arrive in any order."""
    parsed = parse_crawl_attempts(feed.read(CRAWL_RESULTS), size_classes, site)
    attempts = MergeTable.for_rows(
        parsed, files.join(output, "attempts"), best_attempts, "url"
    )
    outcomes = MergeTable(
        feed.spark,
        files.join(output, "outcomes"),
        OUTCOME_SCHEMA,
        last_write_wins("listing_url"),
        bucket_by="detail_url",
    )

    def process_batch(batch_df: DataFrame) -> None:
        with ExitStack() as stack:
            attempts.merge(_cache_for_batch(batch_df, stack))
            outcomes.merge(
                _get_affected_outcomes(batch_df, attempts, outcomes, site, stack)
            )

    return RunningJob(
        feed.for_each_batch(parsed, process_batch),
        lambda: select_records(outcomes.read()),
    )
