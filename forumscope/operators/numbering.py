"""Assign consecutive row numbers without moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.operators.keyed import broadcast_if_small, lookup
from forumscope.sources.scratch import materialize

# monotonically_increasing_id() uses these low bits for the row position, below the partition ID.
_POSITION_BITS = 33


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Number the rows from 0 in their current order, for example after ``orderBy``.

    Each row number is a partition offset plus the position within the partition, so only one count
    per partition is collected. Positions are materialized first, because a sort recomputed after
    executor loss could produce different partition boundaries.
    """
    with_ids = materialize(
        df.withColumn("_id", F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright("_id", _POSITION_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    partition_sizes = [counts.get(index, 0) for index in range(max(counts, default=0))]
    # Encode the offsets as JSON so they form a single literal regardless of the partition count.
    offsets = F.from_json(
        F.lit(str(np.cumsum([0, *partition_sizes]).tolist())), "array<bigint>"
    )
    position = F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return with_ids.select(
        (F.get(offsets, partition_id) + position).alias(name), "*"
    ).drop("_id")


def number_rows_within_groups(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Compute ``row_number`` per non-null group, sorting large groups across multiple tasks."""
    numbered = number_rows(df.orderBy(*group_keys, *order), name)
    offsets = broadcast_if_small(
        numbered.groupBy(*group_keys).agg(F.min(name).alias("_first"))
    )
    row_number = F.col(name) - F.col("_first") + 1
    return lookup(numbered, offsets, group_keys).select(
        *df.columns, row_number.alias(name)
    )
