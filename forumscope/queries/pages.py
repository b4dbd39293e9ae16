"""Queries on raw HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions import html
from forumscope.functions.site import DEFAULT_SITE
from forumscope.operators.fetches import summarise_failures, resolve_urls
from forumscope.operators.html_items import LISTING_SCHEMA, ItemSchema, extract_items
from forumscope.plans.crawl import crawl_site
from forumscope.plans.ingest import ingest_html
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    FETCHED_PAGES,
    SIZE_CLASSES,
    repartition_small_scan,
)
from forumscope.sources.web import ArchiveFetcher, Fetcher


def _load_successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(FETCHED_PAGES.load(spark, data_dir).filter("success"))


def live_crawl(
    spark: SparkSession, data_dir: str, fetch: Fetcher | None = None
) -> DataFrame:
    """Crawl all listings and their detail pages, saving each page with its status and error.

    Replays stored pages by default. Pass an ``HttpFetcher`` as ``fetch`` to crawl the live site.
    """
    pages = crawl_site(
        spark,
        SIZE_CLASSES.path_in(data_dir),
        new_scratch_path(spark, "crawl"),
        fetch=fetch or ArchiveFetcher(FETCHED_PAGES.load(spark, data_dir)),
    )
    return pages.select("url", "success", "error_message", "html")


def page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch status of each known community's page: ok, failed or missing."""
    url = DEFAULT_SITE.community_url(F.col("name")).alias("url")
    community_urls = COMMUNITY_RECORDS.load(spark, data_dir).select(url)
    return resolve_urls(community_urls, FETCHED_PAGES.load(spark, data_dir)).select(
        "url", "status", "n_attempts", "fetch_id", "html", "error_message"
    )


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fetch error with its count, time range and number of recovered URLs."""
    return summarise_failures(FETCHED_PAGES.load(spark, data_dir))


def listing_items(
    spark: SparkSession, data_dir: str, schema: ItemSchema = LISTING_SCHEMA
) -> DataFrame:
    """Extract one row per item from each fetched page, with the fields defined by ``schema``."""
    items = F.posexplode(extract_items("html", schema)).alias("item_pos", "item")
    exploded = _load_successful_pages(spark, data_dir).select("fetch_id", items)
    return exploded.select("fetch_id", "item_pos", "item.*")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fetched page to lines of plain text from which its stats can be parsed."""
    return _load_successful_pages(spark, data_dir).select(
        "fetch_id", html.page_text("html").alias("text")
    )


def first_external_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched page's first external link, which is the community's own URL."""
    link = html.first_external_link("html", "url").alias("external_link")
    return _load_successful_pages(spark, data_dir).select("fetch_id", link)


def ingest_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save community records directly from the raw HTML pages."""
    return ingest_html(
        spark,
        FETCHED_PAGES.path_in(data_dir),
        SIZE_CLASSES.path_in(data_dir),
        new_scratch_path(spark, "ingest"),
    )
