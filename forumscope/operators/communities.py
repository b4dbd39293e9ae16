"""Reports on community records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.functions.numbers import growth_count, growth_percent
from forumscope.operators.keyed import latest_per_key
from forumscope.operators.numbering import number_rows_within_groups
from forumscope.operators.quantiles import compute_medians
from forumscope.operators.size_classes import assign_size_class

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_PERIODS = ("day", "week", "month")


def get_current_records(records: DataFrame) -> DataFrame:
    """Return the record with the highest ``record_id`` for each non-null name."""
    return latest_per_key(records.dropna(subset="name"), ["name"], by=["record_id"])


def with_parsed_growth(records: DataFrame) -> DataFrame:
    """Parse growth strings into ``pct_*`` and ``abs_*``, counting failures in ``n_unreadable``."""
    parsers = {
        **{
            f"pct_{period}": (growth_percent, f"growth_{period}") for period in _PERIODS
        },
        **{
            f"abs_{period}": (growth_count, f"growth_absolute_{period}")
            for period in _PERIODS
        },
    }
    parsed_cols = {
        name: parse(source_col) for name, (parse, source_col) in parsers.items()
    }
    failure_flags = [
        (F.isnotnull(source_col) & F.isnull(name)).cast("int")
        for name, (_, source_col) in parsers.items()
    ]
    return records.withColumns(parsed_cols).withColumn(
        "n_unreadable", sum(failure_flags)
    )


def _filter_to_extreme(df: DataFrame, column: str, agg_expr: Column) -> DataFrame:
    return df.filter(F.col(column) == df.agg(agg_expr).scalar())


def get_top_ranked(records: DataFrame) -> DataFrame:
    """Return all records with the minimum ``ranking``."""
    return _filter_to_extreme(records, "ranking", F.min("ranking"))


def get_fastest_growing(records: DataFrame) -> DataFrame:
    """Return all records with the maximum absolute monthly growth, added as ``abs_month``."""
    with_growth = records.withColumn("abs_month", growth_count("growth_absolute_month"))
    return _filter_to_extreme(with_growth, "abs_month", F.max("abs_month"))


def build_growth_leaderboard(records: DataFrame, size_classes: DataFrame) -> DataFrame:
    """Rank communities by relative monthly growth within each size class, as ``place``.

    Size classes are recomputed from subscriber counts.
    """
    eligible_communities = (
        get_current_records(records.filter(F.col("name") != ""))
        .select(
            assign_size_class(F.col("subscribers"), size_classes).alias("size_class"),
            "name",
            "record_id",
            "subscribers",
            growth_percent("growth_month").alias("pct_month"),
        )
        .dropna(subset=["size_class", "pct_month"])
    )
    return number_rows_within_groups(
        eligible_communities,
        ["size_class"],
        [F.desc("pct_month"), "record_id"],
        "place",
    )


def summarise_size_classes(records: DataFrame, size_classes: DataFrame) -> DataFrame:
    """Aggregate records by size class, recomputed from subscriber counts.

    ``n_moved`` counts the records that were listed under a different class.
    """
    classified = records.withColumns(
        {
            "listed_under": F.col("size_class"),
            "size_class": assign_size_class(F.col("subscribers"), size_classes),
        }
    )
    counts = classified.groupBy("size_class").agg(
        F.count("*").alias("n_records"),
        F.count_distinct(F.nullif("name", F.lit(""))).alias("n_names"),
        F.count_if(F.col("listed_under") != F.col("size_class")).alias("n_moved"),
        F.min("ranking").alias("best_ranking"),
    )
    medians = compute_medians(
        classified, ["size_class"], "subscribers", "median_subscribers"
    )
    return (
        size_classes.select("size_class")
        .join(counts, "size_class", "left")
        .join(medians, "size_class", "left")
        .fillna(0, ["n_records", "n_names", "n_moved"])
    )


def estimate_growth_quantiles(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate relative monthly growth quantiles per listed size class with mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        records.dropna(subset="size_class")
        .select("size_class", growth_percent("growth_month").alias("growth"))
        .groupBy("size_class")
        .agg(
            F.count("growth").alias("n_values"),
            F.percentile_approx("growth", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .filter("n_values > 0")
        .select(
            "size_class",
            "n_values",
            *(
                F.get("quantiles", i).alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
