"""Load and update the community table, which holds one current record per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.site import DEFAULT_SITE, Site
from forumscope.operators.communities import get_current_records
from forumscope.operators.ingest import select_records
from forumscope.operators.keyed import first_per_key
from forumscope.plans.ingest import compute_crawl_outcomes
from forumscope.records import RECORD_COLUMNS, RECORD_SCHEMA
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import COMMUNITY_RECORDS
from forumscope.sources.upserts import UpsertTable


def get_community_table(spark: SparkSession, table_path: str) -> UpsertTable:
    """Return the community table. Its ``outcome`` column holds each record's latest merge result."""
    return UpsertTable(
        spark, table_path, f"{RECORD_SCHEMA}, size_class string", ["name"]
    )


def load_communities(spark: SparkSession, records_path: str, table_path: str) -> None:
    """Initialise the table from historical records, keeping the latest record for each name."""
    named_records = COMMUNITY_RECORDS.read(spark, records_path).filter(
        F.col("name") != ""
    )
    get_community_table(spark, table_path).replace(get_current_records(named_records))


def merge_crawl(
    spark: SparkSession,
    crawl_path: str,
    size_classes_path: str,
    table_path: str,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Upsert a crawl's communities, keeping the first listing per name, and return the updated table."""
    records = select_records(
        compute_crawl_outcomes(spark, crawl_path, size_classes_path, site)
    )
    updates = first_per_key(
        records.filter(F.col("name") != ""), ["name"], ["listing_url", "item_pos"]
    ).select(*RECORD_COLUMNS, "size_class")
    table = get_community_table(spark, table_path)
    table.upsert(materialize(updates, "crawled-communities"))
    return table.read()
