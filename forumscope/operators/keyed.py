"""Skew-tolerant ranking, deduplication and joins by key."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 10_000
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000

_SALTS_PER_CORE = 4


def hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> tuple:
    """Return the non-null values of ``key`` with more than ``min_rows`` rows, for skew handling.

    Only the :data:`MAX_HOT_KEYS` most frequent are returned. Any value beyond that limit accounts
    for at most 0.1% of the rows.
    """
    counts = (
        rows.dropna(subset=key).groupBy(key).count().filter(F.col("count") > min_rows)
    )
    return tuple(row[key] for row in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS))


def top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, ranked from 1 in ``rank_column``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit before the shuffle. Each task then shuffles at most ``k`` rows, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``."""
    return top_k_per_key(rows, keys, order, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the ``by`` columns."""
    return first_per_key(rows, keys, [F.desc(column) for column in by])


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence = (),
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with one row per key.

    Values of the first join key listed in ``hot`` are salted: their fact rows are distributed
    across all cores, and their dimension rows are replicated per salt. Null is salted if listed.

    Remaining skew is left to adaptive query execution (AQE). AQE can only split a partition when
    both sides come directly from a shuffle that later steps do not rely on, which is not the case
    for a dimension just grouped by the key. Adding a salt to the join keys forces fresh shuffles.
    """
    fact_salt = dimension_salt = F.hash(
        *_cast_keys_to_common_type(facts, dimension, keys)
    )
    if hot:
        is_hot = F.col(keys[0]).isin(*(value for value in hot if value is not None))
        is_hot |= F.isnull(keys[0]) & F.lit(None in hot)
        n_salts = facts.sparkSession.sparkContext.defaultParallelism * _SALTS_PER_CORE
        all_salts = F.sequence(F.lit(0), F.lit(n_salts - 1))
        dimension_salt = F.explode(
            F.when(is_hot, all_salts).otherwise(F.array(dimension_salt))
        )
        fact_salt = F.when(is_hot, F.pmod(F.hash("*"), F.lit(n_salts))).otherwise(
            fact_salt
        )
    salted = dimension.withColumn("_salt", dimension_salt)
    return (
        facts.withColumn("_salt", fact_salt)
        .join(salted, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _cast_keys_to_common_type(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to a common type so that equal values hash the same on both sides."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows``, or return None if over ``max_rows``. Fetches at most one extra row."""
    head = rows.limit(max_rows + 1).toArrow()
    return head if len(head) <= max_rows else None


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if within ``max_rows``. Otherwise joins shuffle."""
    collected = collect_if_small(rows, max_rows)
    return (
        rows
        if collected is None
        else F.broadcast(rows.sparkSession.createDataFrame(collected, rows.schema))
    )
