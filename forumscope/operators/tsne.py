"""Two-dimensional t-SNE fitted on all vectors (van der Maaten and Hinton, 2008).

Attractive forces come from a sparse neighbour graph. The layout is initialised by random projection
and refined in sweeps. Each sweep splits it into blocks of nearby points, and a task runs many
gradient steps on one block at a time. Repulsion is exact within a block; for all other points it is
approximated from a grid aggregated by Spark. Only that grid, of fixed size per model, is collected
to the driver.

Consecutive blocks form a region of bounded size. Each required position is shuffled to a region
once, however many of its points reference it, rather than once per edge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.operators.keyed import broadcast_if_small, lookup, top_k_per_key
from forumscope.operators.similarity import VECTOR_COLUMN, normalise_rows
from forumscope.sources.scratch import materialize
from forumscope.tasks import batch_udf, map_batches, map_groups, split_by, to_matrix

BLOCK_POINTS = 500
REGION_POINTS = 50_000
GRID_SIDE = 24
# Attraction multiplier for each sweep. Early exaggeration helps clusters form.
EXAGGERATIONS = (8, 2, 1, 1)

_SMOOTHING_STEPS = 3
_STEPS_PER_SWEEP = 50
_MOMENTUM = 0.8
_MAX_STEP_SIZE = 1.0
# Caps edges per point: a hub attracts all its neighbours, but is attracted only by the closest.
_EDGES_PER_PERPLEXITY = 6
_CURVE_BITS = 24
_POSITIONS_SCHEMA = "model_id string, id bigint, x double, y double"


class _Grid(NamedTuple):
    """One model's non-empty grid cells, each with its point count and sums of x and y."""

    pitch: float
    squares: np.ndarray
    totals: np.ndarray

    def without(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and centroid of each non-empty cell after excluding ``points``."""
        cells = np.vstack(
            [self.squares, np.floor(points / self.pitch).astype(np.int64)]
        )
        totals = np.vstack(
            [self.totals, -np.column_stack([np.ones(len(points)), points])]
        )
        cell_indices = np.unique(cells, axis=0, return_inverse=True)[1]
        remaining = np.column_stack(
            [np.bincount(cell_indices, column) for column in totals.T]
        )
        remaining = remaining[remaining[:, 0] > 0]
        return remaining[:, 0], remaining[:, 1:] / remaining[:, :1]


class _Regions(NamedTuple):
    """The points with their ``region`` and edges, and the ids whose positions each region needs."""

    members: DataFrame
    needed: DataFrame
    n_regions: int


class _Positions(NamedTuple):
    """Position lookup for one region, sorted by id."""

    ids: np.ndarray
    points: np.ndarray

    def of(self, ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return self.points[np.searchsorted(self.ids, np.asarray(ids))]


def _compute_affinities(scores: pa.ListArray, perplexity: float) -> pa.ListArray:
    """Convert each list of cosine scores to Gaussian affinities, finding the bandwidth by bisection."""
    values = scores.flatten().to_numpy()
    rows = pc.list_parent_indices(scores).to_numpy()
    offsets = np.append(0, scores.value_lengths().to_numpy().cumsum()).astype(np.int32)
    shifted_distances = np.maximum.reduceat(values, offsets[:-1])[rows] - values
    log_precision = np.full(len(scores), 6.0)
    step = 6.0
    for _ in range(16):
        exponents = shifted_distances * np.exp(log_precision)[rows]
        weights = np.exp(-exponents)
        totals = np.bincount(rows, weights)
        entropy = np.log(totals) + np.bincount(rows, weights * exponents) / totals
        log_precision += np.where(entropy > np.log(perplexity), step, -step)
        step /= 2
    return pa.ListArray.from_arrays(offsets, weights / totals[rows])


def _build_affinity_graph(neighbours: DataFrame, perplexity: float) -> DataFrame:
    """Build an adjacency list per ``id``, with neighbour ids (``others``) and symmetric ``weights``."""
    affinities_udf = batch_udf(
        lambda scores: _compute_affinities(scores, perplexity), "array<double>"
    )
    neighbour_list = F.collect_list(F.struct("neighbour_id", "score")).alias("n")
    weighted_neighbours = F.arrays_zip(
        F.col("n.neighbour_id"), affinities_udf("n.score")
    )
    pairs = (
        neighbours.groupBy("id")
        .agg(neighbour_list)
        .select("id", F.inline(weighted_neighbours))
    )
    both_directions = (
        F.struct(F.col(src).alias("id"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    edges = (
        pairs.toDF("a", "b", "weight")
        .dropna(subset=["a", "b"])
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg((F.sum("weight") / 2).cast("float").alias("weight"))
        .select(F.inline(F.array(*both_directions)), "weight")
    )
    max_edges = math.ceil(_EDGES_PER_PERPLEXITY * perplexity)
    return (
        top_k_per_key(edges, ["id"], [F.desc("weight"), "other"], max_edges, "place")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("other", "weight"))).alias("pulls"))
        .select(
            "id",
            F.col("pulls.other").alias("others"),
            F.col("pulls.weight").alias("weights"),
        )
    )


def _compute_repulsion(
    points: np.ndarray, sources: np.ndarray, counts: np.ndarray, softening: float
):
    """Return the unnormalised repulsion on each point from weighted sources, and the total kernel sum."""
    dx, dy = (points[:, [axis]] - sources[:, axis].copy() for axis in (0, 1))
    kernel = 1 / (dx * dx + dy * dy + (1 + softening))
    weighted_sums = (kernel * kernel) @ np.column_stack(
        [counts, sources * counts[:, None]]
    )
    return weighted_sums[:, :1] * points - weighted_sums[:, 1:], float(
        (kernel @ counts).sum()
    )


def _optimise_block(
    block: pa.Table, known: _Positions, grid: _Grid, exaggeration: float
) -> np.ndarray:
    """Return the block's positions after gradient descent, with all other points held fixed."""
    initial_points = known.of(block["id"])
    neighbour_lists = block["others"].combine_chunks()
    origin = initial_points.mean(axis=0)
    neighbour_ids = neighbour_lists.flatten()
    rows = pc.list_parent_indices(neighbour_lists).to_numpy()
    weights = pc.list_flatten(block["weights"]).to_numpy()
    local_indices = (
        pc.index_in(neighbour_ids, block["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    # Neighbours in other blocks also move, so both ends of a cross-block edge target its midpoint.
    midpoints = (initial_points[rows] + known.of(neighbour_ids)) / 2 - origin
    counts, centroids = grid.without(initial_points)
    far_field = (
        (centroids - origin).astype(np.float32),
        counts.astype(np.float32),
        grid.pitch**2 / 6,
    )
    points, velocity = (initial_points - origin).astype(np.float32), 0
    for _ in range(_STEPS_PER_SWEEP):
        src_points = points[rows]
        offsets = np.where(
            local_indices[:, None] >= 0,
            src_points - points[local_indices],
            2 * (src_points - midpoints),
        )
        strengths = (
            exaggeration * weights / (1 + np.einsum("ij,ij->i", offsets, offsets))
        )
        attraction = np.column_stack(
            [np.bincount(rows, strengths * d, len(points)) for d in offsets.T]
        )
        near_repulsion, near_kernel_sum = _compute_repulsion(
            points, points, np.ones_like(points[:, 0]), 0
        )
        far_repulsion, far_kernel_sum = _compute_repulsion(points, *far_field)
        # Approximate the global mean kernel sum with the block's mean.
        normaliser = max((near_kernel_sum + far_kernel_sum) / len(points) - 1, 1e-3)
        force = (near_repulsion + far_repulsion) / normaliser - attraction
        velocity = _MOMENTUM * velocity + force / exaggeration
        points += velocity.clip(-_MAX_STEP_SIZE, _MAX_STEP_SIZE)
    return points + origin


def _z_order_index(angle: float) -> Column:
    """Return each point's Z-order index. Rotating by ``angle`` shifts the block boundaries."""
    rotated_exprs = (
        f"int((x * {a:f} + y * {b:f}) / radius * {1 << _CURVE_BITS - 2} + {1 << _CURVE_BITS - 1})"
        for a, b in (
            (math.cos(angle), math.sin(angle)),
            (-math.sin(angle), math.cos(angle)),
        )
    )
    # Parsing a binary string as base 4 inserts a zero between its bits, ready for interleaving.
    x_bits, y_bits = (
        F.conv(F.bin(F.expr(expr)), 4, 10).cast("long") for expr in rotated_exprs
    )
    return 2 * x_bits + y_bits


def _build_grids(framed: DataFrame) -> dict[str, _Grid]:
    cell_size = 2 * F.col("radius") / GRID_SIDE
    cell = F.array(
        F.floor(F.col("x") / cell_size), F.floor(F.col("y") / cell_size)
    ).alias("square")
    totals = F.array(F.count("*"), F.sum("x"), F.sum("y")).alias("totals")
    cells = (
        framed.groupBy("model_id", cell_size.alias("pitch"), cell).agg(totals).toArrow()
    )
    return {
        model_id: _Grid(
            width,
            to_matrix(model_cells["square"], np.int64),
            to_matrix(model_cells["totals"]),
        )
        for (model_id, width), model_cells in split_by(cells, ["model_id", "pitch"])
    }


def _with_radius(positions: DataFrame) -> DataFrame:
    radius = F.max(F.greatest(F.abs("x"), F.abs("y"), F.lit(1e-9))).alias("radius")
    extents = broadcast_if_small(positions.groupBy("model_id").agg(radius))
    return lookup(positions, extents, ["model_id"])


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Unlike a scratch table, this preserves partitioning."""
    try:
        # The planner only knows a cache's partitioning once it has been materialized.
        rows.cache().count()
        yield rows
    finally:
        rows.unpersist()


def _get_required_ids(region: pa.Table) -> pa.Table:
    ids = pa.chunked_array(
        region["id"].chunks + pc.list_flatten(region["others"]).chunks
    ).unique()
    return pa.table(
        {"region": pa.repeat(region["region"][0], len(ids)), "needed": ids.sort()}
    )


@contextmanager
def _partition_into_regions(
    framed: DataFrame, pulls: DataFrame, n_regions: int, angle: float
) -> Iterator[_Regions]:
    """Range-partition the points by model and Z-order index into regions of roughly equal size."""
    indexed = framed.select("model_id", _z_order_index(angle).alias("place"), "id")
    partitioned = indexed.repartitionByRange(n_regions, *indexed.columns)
    regions = materialize(
        partitioned.withColumn("region", F.spark_partition_id()), "regions"
    )
    with _cached(
        regions.join(pulls, "id", "left").repartitionById(n_regions, "region")
    ) as members:
        required_ids = map_groups(
            members, ["region"], _get_required_ids, "region int, needed bigint"
        )
        yield _Regions(members, required_ids, n_regions)


def _update_positions(
    regions: _Regions,
    positions: DataFrame,
    update_block: Callable[[pa.Table, _Positions], np.ndarray],
) -> DataFrame:
    """Apply ``update_block`` to each block of points and return the new positions."""

    def update_region(region: pa.Table, region_positions: pa.Table) -> pa.Table:
        region_positions = region_positions.sort_by("needed")
        updated_blocks = []
        known = _Positions(
            np.asarray(region_positions["needed"]),
            np.column_stack([region_positions["x"], region_positions["y"]]),
        )
        for _, rows in split_by(region, ["model_id"], then_by=["place", "id"]):
            n_blocks = math.ceil(len(rows) / BLOCK_POINTS)
            for block in map(rows.take, np.array_split(np.arange(len(rows)), n_blocks)):
                x, y = update_block(block, known).T
                ids = block.select(["model_id", "id"])
                updated_blocks.append(
                    ids.append_column("x", [x]).append_column("y", [y])
                )
        return pa.concat_tables(updated_blocks).combine_chunks()

    required_positions = (
        regions.needed.join(positions, F.col("needed").eqNullSafe(F.col("id")))
        .select("region", "needed", "x", "y")
        .repartitionById(regions.n_regions, "region")
    )
    cogrouped = regions.members.groupBy("region").cogroup(
        required_positions.groupBy("region")
    )
    return cogrouped.applyInArrow(update_region, _POSITIONS_SCHEMA)


def _run_sweep(
    positions: DataFrame,
    pulls: DataFrame,
    n_regions: int,
    exaggeration: float,
    angle: float,
) -> DataFrame:
    positions_with_radius = _with_radius(positions)
    grids = positions.sparkSession.sparkContext.broadcast(
        _build_grids(positions_with_radius)
    )

    def optimise(block: pa.Table, known: _Positions) -> np.ndarray:
        return _optimise_block(
            block, known, grids.value[block["model_id"][0].as_py()], exaggeration
        )

    with _partition_into_regions(
        positions_with_radius, pulls, n_regions, angle
    ) as regions:
        return materialize(_update_positions(regions, positions, optimise), "positions")


def _smooth_positions(block: pa.Table, known: _Positions) -> np.ndarray:
    """Return the mean position of each point and its neighbours."""
    neighbour_lists = block["others"].combine_chunks()
    rows = np.append(np.arange(len(block)), pc.list_parent_indices(neighbour_lists))
    coords = np.vstack([known.of(block["id"]), known.of(neighbour_lists.flatten())])
    return np.column_stack(
        [np.bincount(rows, axis) / np.bincount(rows) for axis in coords.T]
    )


def _init_positions(
    points: DataFrame, pulls: DataFrame, n_regions: int, seed: int
) -> DataFrame:
    """Initialise positions by random projection, averaged over neighbours so clusters start compact."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in (
            group for batch in batches for group in split_by(batch, ["model_id"])
        ):
            unit_vectors = normalise_rows(to_matrix(rows[VECTOR_COLUMN]))
            x, y = (
                np.random.default_rng(seed).normal(size=(2, unit_vectors.shape[1]))
                @ unit_vectors.T
            )
            yield rows.drop_columns([VECTOR_COLUMN]).append_column(
                "x", x
            ).append_column("y", y)

    projected = map_batches(
        points.select("model_id", "id", VECTOR_COLUMN), project, _POSITIONS_SCHEMA
    )
    positions = projected.groupBy("model_id", "id").agg(
        *(F.avg(axis).alias(axis) for axis in "xy")
    )
    positions = materialize(positions, "positions")
    with _partition_into_regions(
        _with_radius(positions), pulls.drop("weights"), n_regions, angle=0
    ) as regions:
        for _ in range(_SMOOTHING_STEPS):
            positions = _update_positions(regions, positions, _smooth_positions)
        return materialize(positions, "positions")


def compute_tsne_layout(
    points: DataFrame, neighbours: DataFrame, perplexity: float, seed: int = 0
) -> DataFrame:
    """Compute ``x`` and ``y`` for each valid vector, with a separate layout per ``model_id``.

    ``points`` must have a unique bigint ``id``; ``neighbours`` must have ``id``, ``neighbour_id``
    and the cosine similarity ``score``.
    """
    n_points = points.count()
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_regions = 1 + n_points // REGION_POINTS
    n_regions = max(min_regions, min(1 + n_points // BLOCK_POINTS, n_partitions))
    graph = materialize(_build_affinity_graph(neighbours, perplexity), "pulls")
    # Cache the graph partitioned by id to avoid reshuffling it for the region join in each sweep.
    with _cached(graph.repartition(n_regions, "id")) as cached_graph:
        positions = _init_positions(points, cached_graph, min_regions, seed)
        for sweep, exaggeration in enumerate(EXAGGERATIONS):
            positions = _run_sweep(
                positions, cached_graph, n_regions, exaggeration, angle=sweep
            )
    return positions
