"""Queries on community records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumscope.operators import communities
from forumscope.records import RECORD_COLUMNS
from forumscope.sources.tables import COMMUNITY_RECORDS, SIZE_CLASSES


def growth_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's six growth strings as numbers and count the parse failures."""
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    return communities.with_parsed_growth(records).drop("size_class", *RECORD_COLUMNS)


def best_ranked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records tied for the best ranking."""
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    return communities.get_top_ranked(records).select("record_id", *RECORD_COLUMNS)


def max_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records tied for the largest monthly subscriber gain."""
    fastest_growing = communities.get_fastest_growing(
        COMMUNITY_RECORDS.load(spark, data_dir)
    )
    return fastest_growing.select(
        "record_id", "name", "growth_absolute_month", "abs_month"
    )


def growth_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by relative monthly growth within their size class."""
    return communities.build_growth_leaderboard(
        COMMUNITY_RECORDS.load(spark, data_dir), SIZE_CLASSES.load(spark, data_dir)
    ).select("size_class", "place", "name", "record_id", "subscribers", "pct_month")


def size_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, median subscribers and best ranking per size class.

    ``n_moved`` counts the records that were listed under a different size class.
    """
    return communities.summarise_size_classes(
        COMMUNITY_RECORDS.load(spark, data_dir), SIZE_CLASSES.load(spark, data_dir)
    ).select(
        "size_class",
        "n_records",
        "n_names",
        "n_moved",
        "median_subscribers",
        "best_ranking",
    )


def growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of monthly growth per size class."""
    return communities.estimate_growth_quantiles(
        COMMUNITY_RECORDS.load(spark, data_dir)
    )
