"""Crawl the listing pages of every size class, then the detail pages they link to.

The output folder is a ``fetched_pages`` table made of numbered, immutable partitions that are
committed one at a time. The number of listing pages is unknown, so some requests go past the last
page. All listing requests are therefore staged in a hidden folder, and only those for pages that
turn out to exist are copied into the table.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.site import DEFAULT_SITE, Site
from forumscope.operators.html_items import extract_items
from forumscope.operators.ingest import best_attempts
from forumscope.operators.size_classes import list_size_classes, create_size_class_table
from forumscope.sources import files
from forumscope.sources.scratch import materialize, new_scratch_path
from forumscope.sources.tables import FETCHED_PAGES, SIZE_CLASSES, save_table
from forumscope.sources.web import Fetcher, HttpFetcher, is_final_response

FIRST_WAVE_PAGES = 32
# Stop paginating once this many pages after the last new link are missing, empty or duplicates.
CLOSING_PAGES = 8
PAGES_PER_COMMIT = 20_000
PROBES = "_probes"

log = logging.getLogger(__name__)


def write_size_classes(spark: SparkSession, output: str) -> DataFrame:
    """Save the site's default size classes, which seed the initial crawl."""
    return save_table(create_size_class_table(spark).coalesce(1), output)


class _AttemptLog:
    """Append-only log of fetch attempts in numbered partitions. Uncommitted ones are ignored."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._n_begun = sum(
            name.startswith("part=") for name in files.list_names(spark, folder)
        )
        started_parts = map(self._part, range(self._n_begun))
        self.parts = [part for part in started_parts if files.is_committed(spark, part)]

    def _part(self, index: int) -> str:
        return files.join(self._folder, f"part={index}")

    def read(self) -> DataFrame:
        return self._spark.read.schema(FETCHED_PAGES.schema).parquet(*self.parts)

    def unanswered(self, urls: DataFrame) -> DataFrame:
        if not self.parts:
            return urls
        return urls.join(self.read().filter(is_final_response()), "url", "left_anti")

    def add(self, attempts: DataFrame) -> None:
        part = self._part(self._n_begun)
        self._n_begun += 1
        save_table(
            attempts.withColumn("fetch_id", F.xxhash64("url", F.lit(part))), part
        )
        self.parts.append(part)


class _ListingBounds(NamedTuple):
    """Pagination bounds of a size class, inferred from the responses received so far."""

    last_answered: int
    last_with_new_link: int | None
    first_past_end: int | None
    n_past_end: int


def _infer_listing_bounds(responses: DataFrame) -> dict[str, _ListingBounds]:
    """Infer each size class's pagination bounds from the pages and ``links`` in ``responses``."""
    last_new_pages = (
        responses.select("size_class", "page", F.explode("links").alias("link"))
        .groupBy("size_class", "link")
        .agg(F.min("page").alias("first_seen"))
        .groupBy("size_class")
        .agg(F.max("first_seen").alias("last_new"))
    )
    page_past_end = F.when(F.col("page") > F.zeroifnull("last_new"), F.col("page"))
    bounds = (
        responses.join(F.broadcast(last_new_pages), "size_class", "left")
        .groupBy("size_class")
        .agg(
            F.max("page"),
            F.max("last_new"),
            F.min(page_past_end),
            F.count(page_past_end),
        )
    )
    return {label: _ListingBounds(*values) for label, *values in bounds.collect()}


def _crawl_listings(
    size_classes: DataFrame,
    probe_log: _AttemptLog,
    fetch: Fetcher,
    site: Site,
    follow_pages: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the best attempt per existing listing page, and the links found. Log any failures."""

    def build_listing_urls(
        labels: list[str], first_page: int, last_page: int
    ) -> DataFrame:
        page = F.explode(F.sequence(F.lit(first_page), F.lit(last_page))).alias("page")
        pages = size_classes.filter(F.col("size_class").isin(labels)).select(
            "size_class", page
        )
        return pages.withColumn("url", site.listing_url("size_class", F.col("page")))

    active_classes = [entry.label for entry in list_size_classes(size_classes)]
    first_page, last_page = 1, FIRST_WAVE_PAGES if follow_pages else 1
    is_restart = bool(probe_log.parts)
    requested = None
    responses = None
    while active_classes or requested is None:
        batch = build_listing_urls(active_classes, first_page, last_page)
        pending = probe_log.unanswered(batch) if is_restart else batch
        if not (is_restart and pending.isEmpty()):
            probe_log.add(fetch(pending))
        links = F.array_compact(
            extract_items(F.when(F.col("success"), F.col("html")))["link"]
        )
        completed = probe_log.read().filter(is_final_response()).join(batch, "url")
        parsed = materialize(
            completed.select("size_class", "page", links.alias("links")), "links"
        )
        requested, responses = (
            (requested.union(batch), responses.union(parsed))
            if first_page > 1
            else (batch, parsed)
        )
        bounds_by_class = _infer_listing_bounds(responses)
        # If a whole batch fails, stop that size class for this run and report the pages as failed.
        active_classes = [
            label
            for label, bounds in bounds_by_class.items()
            if follow_pages
            and bounds.last_answered >= first_page
            and bounds.n_past_end < CLOSING_PAGES
        ]
        first_page, last_page = last_page + 1, 2 * last_page

    def lookup_bound(field_name: str, default: int) -> Column:
        size_class = F.col("size_class")
        cases = (
            F.when(size_class == label, getattr(bounds, field_name))
            for label, bounds in bounds_by_class.items()
        )
        return F.coalesce(*cases, F.lit(default))

    expected_pages = requested.filter(
        F.col("page") < lookup_bound("first_past_end", first_page)
    )
    if n_failed := probe_log.unanswered(expected_pages).count():
        log.warning(
            "The crawl is incomplete: %d listing pages failed. Run it again.", n_failed
        )
    valid_pages = requested.filter(
        F.col("page") <= lookup_bound("last_with_new_link", 1)
    )
    listings = best_attempts(
        probe_log.read().join(valid_pages, "url", "left_semi"), "fetch_id"
    )
    return listings, responses.select(F.explode("links").alias("link"))


def _crawl_details(
    urls: DataFrame, page_log: _AttemptLog, fetch: Fetcher, pages_per_commit: int
) -> None:
    pending = materialize(page_log.unanswered(urls.distinct()), "detail-urls")
    n_buckets = math.ceil(pending.count() / pages_per_commit)
    pending = pending.withColumn("bucket", F.pmod(F.xxhash64("url"), F.lit(n_buckets)))
    if n_buckets > 1:
        path = new_scratch_path(urls.sparkSession, "detail-buckets")
        pending = save_table(pending.hint("rebalance", "bucket"), path, "bucket")
    for bucket in range(n_buckets):
        page_log.add(fetch(pending.filter(F.col("bucket") == bucket)))


def crawl_site(
    spark: SparkSession,
    size_classes_path: str,
    output: str,
    *,
    fetch: Fetcher = HttpFetcher(),
    site: Site = DEFAULT_SITE,
    follow_pages: bool = True,
    pages_per_commit: int = PAGES_PER_COMMIT,
) -> DataFrame:
    """Crawl the site and save each page, with its status and error, to a ``fetched_pages`` table.

    Listing pages are requested in batches of doubling size until the site has no more pages. An
    outage is never treated as the end of a listing: the pages are reported as failed, and a restart
    fetches them along with any other missing pages. If ``follow_pages`` is false, only the first
    page of each listing is fetched.
    """
    size_classes = SIZE_CLASSES.read(spark, size_classes_path)
    probe_log = _AttemptLog(spark, files.join(output, PROBES))
    page_log = _AttemptLog(spark, output)
    listings, links = _crawl_listings(
        size_classes, probe_log, fetch, site, follow_pages
    )
    page_log.add(page_log.unanswered(listings))
    urls = links.select(site.detail_url("link").alias("url"))
    _crawl_details(urls, page_log, fetch, pages_per_commit)
    return FETCHED_PAGES.read(spark, output).drop("part")
