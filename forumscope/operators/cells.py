"""A spherical k-means tree over each model's vectors (Nistér and Stewénius, 2006).

Every cell with more than :data:`CELL_VECTORS` vectors is split, regardless of model. Centroids are
stored in a table, and vectors are assigned to cells with the same block-wise join as exact search.

A query's *gap* to a cell is its similarity to the best sibling centroid minus its similarity to the
centroid on the path to that cell, summed over all levels. A query probes every cell whose gap is
within a margin, so it probes few cells inside a well-separated cluster and many near a cluster
boundary. The margin is calibrated to a target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumscope.operators.clustering import deterministic_uniform
from forumscope.operators.keyed import broadcast_if_small, lookup
from forumscope.operators.pairing import JoinSide, match_groups
from forumscope.operators.similarity import VECTOR_COLUMN, find_nearest, normalise_rows
from forumscope.sources.scratch import materialize
from forumscope.tasks import from_matrix, map_groups, to_matrix

CELL_VECTORS = 64
FAN_OUT = 128
# A cell id is its parent's id followed by this many bits of child index. The root id is 0.
CHILD_BITS = 10
PARENT_KEY_COLUMNS = ("model_id", "parent")

_TRAINING_POINTS_PER_CELL = 48
_TRAINING_PASSES = 8
_CALIBRATION_QUERIES = 200
_NEAR_DUPLICATE_COSINE = 1 - 2e-7
_MATMUL_BATCH_ROWS = 2_048
_PROBES_SCHEMA = "cells array<bigint>, gaps array<double>"


def _train_centroids(sample: pa.Table) -> pa.Table:
    """Train a cell's child centroids. Seeding from random vectors gives dense regions more."""
    sample = sample.sort_by("draw")
    points = normalise_rows(to_matrix(sample[VECTOR_COLUMN]))
    centres = np.unique(points[: sample["n_children"][0].as_py()].round(6), axis=0)
    for _ in range(_TRAINING_PASSES):
        labels = (points @ centres.T).argmax(axis=1)
        centres = normalise_rows(
            np.array([points[labels == n].sum(axis=0) for n in np.unique(labels)])
        )
    cell_ids = (sample["parent"][0].as_py() << CHILD_BITS) + np.arange(len(centres))
    children = (
        sample.select(PARENT_KEY_COLUMNS)
        .slice(0, len(centres))
        .append_column("cell", [cell_ids])
    )
    return children.append_column("centre", from_matrix(centres))


def _build_child_centroids(
    vectors: DataFrame, key: str, remaining_levels: int
) -> DataFrame:
    """Build the next level's centroids from a bounded sample of each parent cell."""
    target_fan_out = F.ceil(F.pow(F.col("count") / CELL_VECTORS, 1 / remaining_levels))
    parents = vectors.groupBy(*PARENT_KEY_COLUMNS).count()
    parents = parents.withColumn(
        "n_children", F.least(target_fan_out, F.lit(1 << CHILD_BITS))
    )
    sample = (
        lookup(vectors, broadcast_if_small(parents), PARENT_KEY_COLUMNS, "inner")
        .withColumn("draw", deterministic_uniform(key, remaining_levels))
        .filter(
            F.col("draw") * F.col("count")
            < _TRAINING_POINTS_PER_CELL * F.col("n_children")
        )
    )
    schema = "model_id string, parent bigint, cell bigint, centre array<double>"
    return materialize(
        map_groups(sample, PARENT_KEY_COLUMNS, _train_centroids, schema), "centres"
    )


def _probe_children(
    rows: DataFrame, key: str, children: DataFrame, k: int
) -> DataFrame:
    """Add the child ``cells`` of each row's ``parent`` that are within ``margin``, and their gaps.

    The nearest cells are always included, regardless of margin, until they cover ``k`` vectors.
    """

    def kernel(siblings: pa.RecordBatch):
        centres = to_matrix(siblings["centre"]).T
        ids = siblings["cell"].to_numpy()
        sizes = siblings["n_vectors"].to_numpy()

        def probe_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
                scores = normalise_rows(to_matrix(chunk[VECTOR_COLUMN])) @ centres
                gaps = (chunk["gap"].to_numpy() + scores.max(axis=1))[:, None] - scores
                mask = gaps <= chunk["margin"].to_numpy()[:, None]
                while len(
                    rows_below_k := np.flatnonzero(mask @ sizes < min(k, sizes.sum()))
                ):
                    mask[
                        rows_below_k,
                        np.where(mask, np.inf, gaps)[rows_below_k].argmin(axis=1),
                    ] = True
                offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
                for name, values in (
                    ("cells", ids[mask.nonzero()[1]]),
                    ("gaps", gaps[mask]),
                ):
                    chunk = chunk.append_column(
                        name, pa.ListArray.from_arrays(offsets, values)
                    )
                yield chunk

        return probe_batch

    schema = StructType([*rows.schema, *StructType.fromDDL(_PROBES_SCHEMA)])
    return match_groups(
        JoinSide(children, ["cell"]),
        JoinSide(rows, [key]),
        PARENT_KEY_COLUMNS,
        kernel,
        schema,
    )


def build_tree(
    vectors: DataFrame, key: str, max_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Assign valid ``vectors`` a ``parent`` and ``cell``, and return them with all the centroids.

    Tree depth is sized for a model with ``max_vectors`` vectors; smaller models get a lower fan-out.
    """
    n_levels = max(1, math.ceil(math.log(max(1, max_vectors) / CELL_VECTORS, FAN_OUT)))
    assignments = vectors.withColumn("cell", F.lit(0).cast("long"))
    centres = None
    for level in range(n_levels):
        rows = assignments.select(*vectors.columns, F.col("cell").alias("parent"))
        rows = materialize(rows, "placed") if level else rows
        children = _build_child_centroids(rows, key, n_levels - level).withColumn(
            "level", F.lit(level)
        )
        greedy_queries = rows.withColumns({"gap": F.lit(0.0), "margin": F.lit(-1.0)})
        probes = _probe_children(
            greedy_queries, key, children.withColumn("n_vectors", F.lit(1)), k=1
        )
        assignments = probes.select(*rows.columns, F.get("cells", 0).alias("cell"))
        centres = centres.union(children) if level else children
    return assignments, centres.withColumn(
        "height", n_levels - 1 - F.col("level")
    ).drop("level")


def with_cell_sizes(centres: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``n_vectors``, the vector count of each centroid's subtree, and drop empty cells."""
    heights = F.explode(F.sequence(F.lit(0), centres.agg(F.max("height")).scalar()))
    sizes = (
        assignments.groupBy("model_id", "cell")
        .count()
        .withColumn("height", heights)
        .withColumn("cell", F.expr(f"shiftright(cell, {CHILD_BITS} * height)"))
        .groupBy("model_id", "height", "cell")
        .agg(F.sum("count").alias("n_vectors"))
    )
    return centres.join(sizes, ["model_id", "height", "cell"])


def route_queries(questions: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Return one row per query and leaf ``parent``, with the leaf ``cells`` to probe.

    Each query must have a ``margin``. Queries are replicated once per parent rather than per cell.
    """
    rows = questions.withColumns({"parent": F.lit(0).cast("long"), "gap": F.lit(0.0)})
    for height in range(cells.agg(F.max("height")).first()[0] or 0, -1, -1):
        probes = _probe_children(
            rows, "query_id", cells.filter(F.col("height") == height), k
        )
        next_level = F.arrays_zip(
            F.col("cells").alias("parent"), F.col("gaps").alias("gap")
        )
        rows = probes.select(*questions.columns, F.inline(next_level))
    return probes


def calibrate_margins(
    assignments: DataFrame,
    key: str,
    cells: DataFrame,
    models: DataFrame,
    k: int,
    recall: float,
) -> DataFrame:
    """Return ``models`` with the ``margin`` needed to reach the target nearest-neighbour ``recall``.

    Runs an exact search for a sample of the indexed vectors. The margin is the ``recall`` quantile
    of the gaps to the cells containing their true nearest neighbours.
    """
    sample_queries = (
        lookup(assignments, models, ["model_id"], "inner")
        .filter(
            deterministic_uniform(key, 0) * F.col("n_vectors") < _CALIBRATION_QUERIES
        )
        .select(
            F.xxhash64("model_id", key).alias("query_id"), "model_id", VECTOR_COLUMN
        )
    )
    sample_queries = materialize(sample_queries, "trial")
    neighbours = find_nearest(
        sample_queries, assignments, [key], k=k + 1, on=["model_id"]
    )
    all_probes = route_queries(
        sample_queries.withColumn("margin", F.lit(math.inf)), cells, k
    )
    neighbour_gap = F.element_at(
        "gaps", F.array_position("cells", F.col("cell")).cast("int")
    )
    # Near-duplicates need no margin: they are interchangeable, and the query's own cell has some.
    required_margin = F.when(F.col("score") >= _NEAR_DUPLICATE_COSINE, 0).otherwise(
        neighbour_gap
    )
    margins = (
        neighbours.filter(F.xxhash64("model_id", key) != F.col("query_id"))
        .join(
            all_probes.select("query_id", "parent", "cells", "gaps"),
            ["query_id", "parent"],
        )
        .groupBy("model_id")
        .agg(F.percentile(required_margin, recall).alias("margin"))
    )
    return models.join(margins, "model_id", "left").fillna({"margin": 0.0})
