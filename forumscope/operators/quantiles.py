"""Exact quantiles of integer columns, computed from a distributed histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_BITS = 16


def compute_cumulative_counts(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Build a cumulative histogram with one row per non-null group and value.

    ``n`` is the value's count, ``n_up_to`` the inclusive cumulative count, and ``n_total`` the
    group's non-null count. Running sums are computed within bands of 65,536 consecutive integers,
    then offset by band totals that are accumulated separately.
    """
    # Drop nulls by their zero count. A value filter would be pushed down and evaluate it twice.
    histogram = (
        df.groupBy(*group_keys, value_column)
        .agg(F.count(value_column).alias("n"))
        .filter("n > 0")
        .withColumn("_band", F.zeroifnull(F.shiftright(value_column, _BAND_BITS)))
    )
    group_window = Window.partitionBy(*group_keys)
    band_window = Window.partitionBy(*group_keys, "_band")
    band_offsets = (
        histogram.groupBy(*group_keys, "_band")
        .agg(F.sum("n").alias("n"))
        .select(
            *group_keys,
            "_band",
            (F.sum("n").over(group_window.orderBy("_band")) - F.col("n")).alias(
                "_n_before"
            ),
            F.sum("n").over(group_window).alias("n_total"),
        )
    )
    cumulative_count = F.col("_n_before") + F.sum("n").over(
        band_window.orderBy(value_column)
    )
    return histogram.join(band_offsets, [*group_keys, "_band"]).select(
        *group_keys, value_column, "n", cumulative_count.alias("n_up_to"), "n_total"
    )


def percentile_from_counts(value_column: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over :func:`compute_cumulative_counts` output."""
    return F.min(
        F.when(
            100 * F.col("n_up_to") >= percent * F.col("n_total"), F.col(value_column)
        )
    )


def compute_medians(
    df: DataFrame, group_keys: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values for even counts."""
    lower = percentile_from_counts(value_column, 50)
    upper = F.min(F.when(2 * F.col("n_up_to") > F.col("n_total"), F.col(value_column)))
    median = (lower.cast("double") + upper) / 2
    return (
        compute_cumulative_counts(df, group_keys, value_column)
        .groupBy(*group_keys)
        .agg(median.alias(name))
    )
