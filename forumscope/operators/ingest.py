"""Build community records from a crawl by joining listing items to their detail pages.

The input is either crawler results (JSON items and page text) or raw HTML. Before the join, both
formats are normalized to the same two tables, deduplicated by URL:

* listings: ``url, size_class, success, error_message, items``
* pages: ``url, success, error_message`` and the metrics parsed from the page

The result is an outcomes table that accounts for every listing and item. Records, rejects and the
ingest funnel are derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.functions.html import first_external_link, page_text
from forumscope.functions.json_text import decode_objects
from forumscope.functions.page_figures import growth_columns, profile_columns
from forumscope.functions.site import DEFAULT_SITE, Site
from forumscope.operators.html_items import LISTING_SCHEMA, extract_items
from forumscope.operators.keyed import HOT_KEY_ROWS, hot_keys, latest_per_key, lookup
from forumscope.operators.size_classes import list_size_classes
from forumscope.records import RECORD_COLUMNS, RECORD_SCHEMA
from forumscope.sources.scratch import materialize

# Listing-level outcomes. These rows have the item position NO_ITEM.
LISTING_FAILED = "listing_failed"
BAD_JSON = "bad_json"
NO_HTML = "no_html"
EMPTY_LISTING = "empty_listing"
NO_ITEM = -1
# Item-level outcomes.
NO_LINK = "no_link"
NOT_FETCHED = "not_fetched"
FETCH_FAILED = "fetch_failed"
NO_GROWTH = "no_growth"
RECORD = "record"

ITEM_COLUMNS = ("listing_url", "item_pos", "size_class", "detail_url")
LISTED_RECORD_SCHEMA = f"listing_url string, item_pos int, size_class string, detail_url string, {RECORD_SCHEMA}"
OUTCOME_SCHEMA = f"{LISTED_RECORD_SCHEMA}, outcome string, error_message string"

_ATTEMPT_COLUMNS = ("url", "fetched_at", "success", "error_message")


def best_attempts(attempts: DataFrame, attempt_id: str = "result_id") -> DataFrame:
    """Return each URL's latest successful attempt, or its latest failure if none succeeded."""
    return latest_per_key(attempts, ["url"], by=["success", "fetched_at", attempt_id])


def _parse_size_class(size_classes: DataFrame, site: Site) -> Column:
    labels = [entry.label for entry in list_size_classes(size_classes)]
    return site.listed_class(F.col("url"), labels).alias("size_class")


def _filter_listing_attempts(
    attempts: DataFrame, size_classes: DataFrame, site: Site
) -> DataFrame:
    # The prefix filter is redundant, but unlike a regex it is pushed down to the Parquet scan.
    return (
        attempts.filter(F.col("url").startswith(site.listing_prefix))
        .select("*", _parse_size_class(size_classes, site))
        .dropna(subset="size_class")
    )


def _parse_json_items() -> Column:
    items = decode_objects("extracted_content", LISTING_SCHEMA.names)
    return F.when(F.col("success"), items).alias("items")


def _metric_columns(text: str, thousands: str | None) -> list[Column]:
    return [*profile_columns(text, thousands), *growth_columns(text)]


def _crawled_page_columns(thousands: str | None) -> list[Column | str]:
    link = F.get("links.external.href", 0).alias("external_link")
    return [
        "result_id",
        *_ATTEMPT_COLUMNS,
        *_metric_columns("markdown", thousands),
        link,
    ]


def parse_crawled_listings(
    crawl_results: DataFrame, size_classes: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse crawled listings. ``items`` is null unless the JSON is an array of objects."""
    attempts = best_attempts(
        _filter_listing_attempts(crawl_results, size_classes, site)
    )
    return attempts.select(*_ATTEMPT_COLUMNS, "size_class", _parse_json_items())


def parse_crawled_pages(
    crawl_results: DataFrame, thousands: str | None = None
) -> DataFrame:
    """Parse metrics from crawled pages, then deduplicate, so page text is never shuffled."""
    return best_attempts(crawl_results.select(*_crawled_page_columns(thousands)))


def parse_crawl_attempts(
    crawl_results: DataFrame, size_classes: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse both page and listing columns from every crawler result. Supports streaming input.

    Only listings have a ``size_class``.
    """
    listing_columns = [_parse_size_class(size_classes, site), _parse_json_items()]
    return crawl_results.select(*_crawled_page_columns(None), *listing_columns)


def parse_html_listings(
    fetched_pages: DataFrame, size_classes: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse listings from raw HTML. ``items`` is null if the fetch failed or returned no HTML."""
    attempts = best_attempts(
        _filter_listing_attempts(fetched_pages, size_classes, site), "fetch_id"
    )
    items = extract_items(F.when(F.col("success"), F.col("html")))
    return attempts.select(*_ATTEMPT_COLUMNS, "size_class", items.alias("items"))


def parse_html_pages(
    fetched_pages: DataFrame, thousands: str | None = None
) -> DataFrame:
    """Parse metrics from raw HTML pages, then deduplicate, so HTML is never shuffled."""
    html = F.when(F.col("success"), F.col("html"))
    page_texts = fetched_pages.select(
        "fetch_id",
        *_ATTEMPT_COLUMNS,
        first_external_link(html, "url").alias("external_link"),
        page_text(html).alias("text"),
    )
    return best_attempts(
        page_texts.select("*", *_metric_columns("text", thousands)).drop("text"),
        "fetch_id",
    )


def explode_listings(listings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Explode to one row per item. An itemless listing gets one row at position :data:`NO_ITEM`."""
    exploded = listings.select(
        F.col("url").alias("listing_url"),
        "size_class",
        F.col("success").alias("listing_loaded"),
        F.col("error_message").alias("listing_error"),
        F.col("items").isNotNull().alias("listing_readable"),
        F.posexplode_outer("items").alias("item_pos", "item"),
    )
    return (
        exploded.select("*", "item.*", site.detail_url("item.link").alias("detail_url"))
        .drop("item")
        .fillna({"item_pos": NO_ITEM})
    )


def extract_listed_items(listings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per item, with its fields and the URL of its detail page."""
    return (
        explode_listings(listings, site)
        .filter(F.col("item_pos") != NO_ITEM)
        .select(
            "listing_url", "item_pos", "size_class", *LISTING_SCHEMA.names, "detail_url"
        )
    )


def resolve_item_outcomes(
    listings: DataFrame,
    pages: DataFrame,
    site: Site = DEFAULT_SITE,
    unreadable_outcome: str = BAD_JSON,
) -> DataFrame:
    """Join items to their detail pages by URL and assign each an ``outcome``.

    ``unreadable_outcome`` is assigned to listings that were fetched but have null ``items``.
    """
    items = materialize(explode_listings(listings, site), "items")
    # Frequently listed pages and null links can both skew the join.
    hot_urls = (None, *hot_keys(items, "detail_url", HOT_KEY_ROWS))
    joined = lookup(
        items,
        pages.withColumnRenamed("url", "detail_url"),
        ["detail_url"],
        hot=hot_urls,
    )
    listing_failed = ~F.col("listing_loaded")
    page_failed = ~F.col("success")
    derived_columns = {
        "outcome": F.when(listing_failed, LISTING_FAILED)
        .when(~F.col("listing_readable"), unreadable_outcome)
        .when(F.col("item_pos") == NO_ITEM, EMPTY_LISTING)
        .when(F.isnull("link"), NO_LINK)
        .when(F.isnull("success"), NOT_FETCHED)
        .when(page_failed, FETCH_FAILED)
        .when(F.isnull("growth_day") | F.isnull("growth_absolute_day"), NO_GROWTH)
        .otherwise(RECORD),
        "error_message": F.when(listing_failed, F.col("listing_error")).when(
            page_failed, F.col("error_message")
        ),
        "description": F.coalesce("short_description", F.lit("")),
        "name": F.coalesce("link_name", F.lit("")),
        "external_link": F.coalesce("external_link", F.lit("")),
    }
    return joined.withColumns(derived_columns).select(
        *ITEM_COLUMNS, *RECORD_COLUMNS, "outcome", "error_message"
    )


def build_crawl_outcomes(
    crawl_results: DataFrame,
    size_classes: DataFrame,
    site: Site = DEFAULT_SITE,
    thousands: str | None = None,
) -> DataFrame:
    """Return the outcome of every listing and item in crawler results."""
    listings = parse_crawled_listings(crawl_results, size_classes, site)
    return resolve_item_outcomes(
        listings, parse_crawled_pages(crawl_results, thousands), site
    )


def build_html_outcomes(
    fetched_pages: DataFrame,
    size_classes: DataFrame,
    site: Site = DEFAULT_SITE,
    thousands: str | None = None,
) -> DataFrame:
    """Return the outcome of every listing and item in raw HTML pages."""
    listings = parse_html_listings(fetched_pages, size_classes, site)
    return resolve_item_outcomes(
        listings, parse_html_pages(fetched_pages, thousands), site, NO_HTML
    )


def select_records(outcomes: DataFrame) -> DataFrame:
    """Select the items that produced valid community records."""
    return outcomes.filter(F.col("outcome") == RECORD).select(
        *ITEM_COLUMNS, *RECORD_COLUMNS
    )


def select_rejects(outcomes: DataFrame) -> DataFrame:
    """Select rejected listings and items, with the rejection ``reason``."""
    rejects = outcomes.filter(~F.col("outcome").isin(RECORD, EMPTY_LISTING))
    return rejects.select(
        *ITEM_COLUMNS, F.col("outcome").alias("reason"), "error_message"
    )


def build_retry_queue(outcomes: DataFrame) -> DataFrame:
    """Return the URLs to retry, with the ``reason`` and the number of rejects each caused."""
    return (
        select_rejects(outcomes)
        .filter(F.col("reason") != NO_LINK)
        .groupBy(
            F.coalesce("detail_url", "listing_url").alias("url"),
            "reason",
            "error_message",
        )
        .agg(F.count("*").alias("n_lost"))
    )


def build_ingest_funnel(outcomes: DataFrame, size_classes: DataFrame) -> DataFrame:
    """Return counts per size class at each ingest stage, from listings to distinct communities."""
    outcome = F.col("outcome")
    position = F.col("item_pos")
    counts = outcomes.groupBy("size_class").agg(
        F.count_if(position.isin(NO_ITEM, 0)).alias("n_listings"),
        F.count_if(position != NO_ITEM).alias("n_items"),
        F.count("detail_url").alias("n_linked"),
        F.count_if(outcome.isin(NO_GROWTH, RECORD)).alias("n_fetched"),
        F.count_if(outcome == RECORD).alias("n_records"),
        F.count_distinct(F.when(outcome == RECORD, F.col("detail_url"))).alias(
            "n_communities"
        ),
    )
    return (
        size_classes.select("size_class").join(counts, "size_class", "left").fillna(0)
    )
