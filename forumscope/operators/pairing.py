"""Block-wise joins for workloads that compute a matrix product in each task.

Rows are only paired when they match on the ``on`` columns. Two strategies co-locate matching rows
in the same task:

* If one side is small enough, it is broadcast and the other side is not shuffled.
* Otherwise both sides are split into blocks of bounded size and cogrouped, so that even a heavily
  skewed group is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumscope.operators.keyed import collect_if_small
from forumscope.sources.scratch import materialize
from forumscope.tasks import map_batches, ship_package, split_by

BLOCK_ROWS = 4_096
MAX_BROADCAST_GROUPS = 100_000

_REPLICATION_THRESHOLD = 16

#: Takes one group's rows from the small side and returns a function that maps any of that group's
#: rows from the large side to output batches.
Kernel = Callable[
    [pa.RecordBatch], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
]


class JoinSide(NamedTuple):
    """A join input and the columns that uniquely identify a row within a group."""

    rows: DataFrame
    key: Sequence[str]


def match_groups(
    small: JoinSide,
    large: JoinSide,
    on: Sequence[str],
    kernel: Kernel,
    schema: StructType,
    *,
    block_rows: int = BLOCK_ROWS,
    many: bool = False,
) -> DataFrame:
    """Apply ``kernel`` so that each pair of ``small`` and ``large`` rows in a group is seen once.

    Rows of ``large`` are passed to the kernel sorted by key. A group of ``small`` with at most
    ``block_rows`` rows is never split. Set ``many`` to skip the size check when ``small`` is known
    to be too large to broadcast.
    """
    if on:
        small, large = (
            JoinSide(df.dropna(subset=list(on)), key) for df, key in (small, large)
        )
    small_table = None if many else collect_if_small(small.rows, block_rows)
    if small_table is None:
        return _match_in_blocks(small, large, on, kernel, schema, block_rows)
    small_broadcast = large.rows.sparkSession.sparkContext.broadcast(small_table)
    sort_keys = large.key

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernels = {
            group: kernel(_to_record_batch(rows))
            for group, rows in split_by(small_broadcast.value, on)
        }
        for batch in batches:
            for group, rows in split_by(batch, on, then_by=sort_keys):
                if group in kernels:
                    yield from kernels[group](rows)

    return map_batches(large.rows, process_partition, schema)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _match_in_blocks(
    small: JoinSide,
    large: JoinSide,
    on: Sequence[str],
    kernel: Kernel,
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    """Cogroup a grid of block pairs per group, replicating each row per block of the other side."""
    # The constant column puts all rows in one group when ``on`` is empty.
    group_keys = ["_all", *on]

    def with_constant_key(side: JoinSide) -> DataFrame:
        return side.rows.withColumn("_all", F.lit(0))

    def count_blocks(side: JoinSide, name: str) -> DataFrame:
        n_blocks = F.ceil(F.count("*") / block_rows)
        return (
            with_constant_key(side)
            .groupBy(*group_keys)
            .agg(n_blocks.alias(f"_n_{name}"))
        )

    grid = count_blocks(small, "small").join(count_blocks(large, "large"), group_keys)
    grid = materialize(grid, "grid")
    max_block_counts = (F.max(f"_n_{name}").alias(name) for name in ("small", "large"))
    grid_stats = grid.agg(F.count("*").alias("n_groups"), *max_block_counts).first()
    parallelism = grid.sparkSession.sparkContext.defaultParallelism

    def with_block_counts(side: JoinSide) -> DataFrame:
        if grid_stats.n_groups <= MAX_BROADCAST_GROUPS:
            return with_constant_key(side).join(F.broadcast(grid), group_keys)
        # Replicate each grid row only for the salts that occur in its group.
        salted = with_constant_key(side).withColumn(
            "_salt", F.pmod(F.hash(*side.key), F.lit(parallelism))
        )
        salted_grid = (
            salted.select(*group_keys, "_salt").distinct().join(grid, group_keys)
        )
        return salted.join(salted_grid, [*group_keys, "_salt"])

    def group_by_block_pair(side: JoinSide, name: str, other_name: str) -> GroupedData:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.col(f"_n_{other_name}") - 1))
        df = with_block_counts(side)
        if (grid_stats[other_name] or 0) > _REPLICATION_THRESHOLD:
            # Repartition so that a few rows with high fan-out are not all exploded in one task.
            df = df.repartition(parallelism, *side.key)
        return (
            df.withColumn(f"_{name}", F.pmod(F.xxhash64(*side.key), f"_n_{name}"))
            .withColumn(f"_{other_name}", other_block_ids)
            # Re-alias the columns to avoid ambiguous references in a self-join.
            .select(
                *(F.col(f"`{c}`").alias(c) for c in side.rows.columns),
                "_small",
                "_large",
            )
            .groupBy(*on, "_small", "_large")
        )

    small_columns = small.rows.columns
    large_columns = large.rows.columns
    sort_keys = [(name, "ascending") for name in large.key]

    def process_block_pair(small_block: pa.Table, large_block: pa.Table) -> pa.Table:
        batches = []
        if len(small_block) and len(large_block):
            process = kernel(_to_record_batch(small_block.select(small_columns)))
            batches = list(
                process(
                    _to_record_batch(
                        large_block.select(large_columns).sort_by(sort_keys)
                    )
                )
            )
        return (
            pa.Table.from_batches(batches).combine_chunks() if batches else pa.table({})
        )

    ship_package(large.rows.sparkSession)
    cogrouped = group_by_block_pair(small, "small", "large").cogroup(
        group_by_block_pair(large, "large", "small")
    )
    return cogrouped.applyInArrow(process_block_pair, schema)
