"""Queries on crawler results: from listings and page text to community records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumscope.functions.page_figures import growth_columns, profile_columns
from forumscope.operators import fetches, ingest
from forumscope.operators.union import union_tables
from forumscope.plans.community_table import load_communities, merge_crawl
from forumscope.plans.ingest import (
    ingest_crawl,
    quarantine_rejects,
    read_outcomes,
    compute_crawl_outcomes,
)
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import COMMUNITY_RECORDS, CRAWL_RESULTS, SIZE_CLASSES


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return CRAWL_RESULTS.path_in(data_dir), SIZE_CLASSES.path_in(data_dir)


def decode_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract items and their detail page URLs from each listing's latest successful fetch."""
    crawl = CRAWL_RESULTS.load(spark, data_dir)
    size_classes = SIZE_CLASSES.load(spark, data_dir)
    return ingest.extract_listed_items(
        ingest.parse_crawled_listings(crawl, size_classes)
    )


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subscriber count, creation date and ranking from each fetched detail page."""
    pages = fetches.filter_pages_with_text(CRAWL_RESULTS.load(spark, data_dir))
    return pages.select("result_id", *profile_columns("markdown")).distinct()


def growth_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract relative and absolute daily, weekly and monthly growth from each detail page."""
    pages = fetches.filter_pages_with_text(CRAWL_RESULTS.load(spark, data_dir))
    return pages.select("result_id", *growth_columns("markdown")).distinct()


def ingest_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawled community records to one CSV output per size class and return them."""
    output_path = new_scratch_path(spark, "ingest")
    ingest_crawl(spark, *_get_input_paths(data_dir), output_path)
    return ingest.select_records(read_outcomes(spark, output_path))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listings and items that produce no record, with the rejection reason."""
    return quarantine_rejects(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "rejects")
    )


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing and detail page URLs to retry, with the number of rejects each caused."""
    return ingest.build_retry_queue(
        compute_crawl_outcomes(spark, *_get_input_paths(data_dir))
    )


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items remaining at each ingest stage, from listings to records, per size class."""
    return ingest.build_ingest_funnel(
        compute_crawl_outcomes(spark, *_get_input_paths(data_dir)),
        SIZE_CLASSES.load(spark, data_dir),
    )


def community_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing records into a table, upsert the crawl and return each community's outcome."""
    table_path = new_scratch_path(spark, "communities")
    load_communities(spark, COMMUNITY_RECORDS.path_in(data_dir), table_path)
    return merge_crawl(spark, *_get_input_paths(data_dir), table_path)


def union_record_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing and crawled records. Columns missing from either source are null."""
    crawled_records = ingest.select_records(
        compute_crawl_outcomes(spark, *_get_input_paths(data_dir))
    )
    return union_tables(
        spark, [COMMUNITY_RECORDS.load(spark, data_dir), crawled_records]
    )


def community_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's subscriber and ranking changes between consecutive fetches."""
    return fetches.build_community_history(CRAWL_RESULTS.load(spark, data_dir))
