"""Distributed k-means that minimises the number of table scans.

Initial centres come from several k-means++ runs on a small weighted sample of the points (a
lightweight coreset; Bachem, Lucic and Krause, 2018). Lloyd iterations over the full table then
refine them until few points are reassigned. Good initialisation keeps the iteration count low, and
all values of k share each scan, whereas separate MLlib fits would each need about twenty scans.
"""

from __future__ import annotations

import logging
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.functions.vectors import squared_norm
from forumscope.operators.similarity import SCORE_DECIMALS, VECTOR_COLUMN
from forumscope.tasks import (
    batch_udf,
    from_matrix,
    map_batches,
    map_groups,
    split_by,
    to_matrix,
)

CORESET_POINTS = 4_096
CORESET_POINTS_PER_CLUSTER = 64
RESTARTS = 8
MAX_ITERATIONS = 30
# Refinement stops when an iteration reassigns at most this fraction of the points.
REASSIGNMENT_TOLERANCE = 0.02

_DISTANCES_PER_BLOCK = 1 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Clustering:
    """Cluster statistics from assigning each point to the nearest of ``centres``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    #: The sum of squared distances from the points to their cluster's mean.
    cost: float
    #: The number of points reassigned since the previous iteration.
    n_moved: int


def deterministic_uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(1 << 53)


def iter_centre_distances(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of squared point-to-centre distances, minus a per-point constant."""
    # Use the centre nearest zero as the origin to keep precision when some or all are far from zero.
    origin = centres[np.abs(centres).sum(axis=1).argmin()]
    shifted = centres - origin
    squared_norms = np.einsum("ij,ij->i", shifted, shifted)
    weights = -2 * shifted.T
    block_size = max(1, _DISTANCES_PER_BLOCK // len(centres))
    for start in range(0, len(points), block_size):
        distances = (points[start : start + block_size] - origin) @ weights
        distances += squared_norms
        yield distances


def find_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre.

    Near-ties resolve to the lowest index, so identical points always get the same label.
    """
    labels = []
    for distances in iter_centre_distances(points, centres):
        min_distance = distances.min(axis=1, keepdims=True)
        labels.append(
            (distances <= min_distance + 1e-12 * np.abs(min_distance)).argmax(axis=1)
        )
    return np.concatenate(labels)


def _compute_cluster_stats(
    points: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
) -> np.ndarray:
    """Return one row per centre: size, reassignment count, squared distance sum and offset sums."""
    labels = find_nearest_centre(points, centres)
    reassigned = labels != (
        labels if prev_centres is None else find_nearest_centre(points, prev_centres)
    )
    offsets = points - centres[labels]
    sq_distances = np.einsum("ij,ij->i", offsets, offsets)
    values = np.column_stack([np.ones(len(points)), reassigned, sq_distances, offsets])
    width = values.shape[1]
    flat_indices = labels[:, None] * width + np.arange(width)
    return np.bincount(
        flat_indices.ravel(), values.ravel(), len(centres) * width
    ).reshape(-1, width)


def run_lloyd_iteration(
    points: DataFrame,
    centres: Mapping[Hashable, np.ndarray],
    prev_centres: Mapping[Hashable, np.ndarray] | None = None,
    by: str | None = None,
) -> dict[Hashable, Clustering]:
    """Run one Lloyd iteration for every set of ``centres`` in a single scan.

    If ``by`` is given, each point is assigned only within the set keyed by that column's value.
    Each task computes partial aggregates per cluster, which Spark then sums.
    """
    fit_keys = list(centres)
    centres_broadcast = points.sparkSession.sparkContext.broadcast(
        (dict(centres), dict(prev_centres or {}))
    )
    group_cols = [by] if by else []

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = centres_broadcast.value
        totals: dict[Hashable, np.ndarray] = {}
        for batch in batches:
            for group, rows in split_by(batch, group_cols):
                matrix = to_matrix(rows[VECTOR_COLUMN])
                for fit_key in current.keys() & (group or fit_keys):
                    sums = _compute_cluster_stats(
                        matrix, current[fit_key], previous.get(fit_key)
                    )
                    totals[fit_key] = totals.get(fit_key, 0) + sums
        for fit_key, sums in totals.items():
            flat_indices = np.flatnonzero(sums)
            fit_ids = np.full(len(flat_indices), fit_keys.index(fit_key))
            yield pa.record_batch(
                {
                    "fit": fit_ids,
                    "slot": flat_indices,
                    "total": sums.ravel()[flat_indices],
                }
            )

    aggregated = (
        map_batches(
            points.select(*group_cols, VECTOR_COLUMN),
            aggregate_partition,
            "fit bigint, slot bigint, total double",
        )
        .groupBy("fit", "slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    return {
        fit_keys[fit_id]: _build_clustering(centres[fit_keys[fit_id]], totals)
        for (fit_id,), totals in split_by(aggregated, ["fit"])
    }


def _build_clustering(centres: np.ndarray, totals: pa.Table) -> Clustering:
    sums = np.zeros((len(centres), centres.shape[1] + 3))
    sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    sizes, n_reassigned, sq_distance_sums = sums[:, :3].T
    shifts = sums[:, 3:] / np.maximum(sizes, 1)[:, None]
    cost = max(0.0, float(sq_distance_sums.sum() - sizes @ (shifts**2).sum(axis=1)))
    return Clustering(
        centres, centres + shifts, sizes.astype(np.int64), cost, int(n_reassigned.sum())
    )


def _fit_coreset(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the cost and at most ``k`` centres."""
    initial_centres = []
    sq_distances = np.inf
    sampling_weights = weights
    while len(initial_centres) < k and sampling_weights.sum() > 0:
        initial_centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, ((points - initial_centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * sq_distances
    centres, labels = np.array(initial_centres), None
    for _ in range(2 * MAX_ITERATIONS):
        prev_labels = labels
        labels = find_nearest_centre(points, centres)
        if np.array_equal(prev_labels, labels):
            break
        member_weights = (labels == np.arange(len(centres))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        np.divide(
            member_weights @ points,
            cluster_weights,
            out=centres,
            where=cluster_weights > 0,
        )
    return float(weights @ ((points - centres[labels]) ** 2).sum(axis=1)), centres


def _init_centres(
    points: DataFrame, key: str, k_values: Sequence[int], seed: int
) -> dict[int, np.ndarray]:
    n_points, total_squared_norm = points.agg(
        F.count("*"), F.sum(squared_norm(VECTOR_COLUMN))
    ).first()
    if not n_points:
        return {}
    # Outliers can dominate the cost, so oversample them and apply inverse probability weights.
    importance = 0.5 / n_points + 0.5 * squared_norm(VECTOR_COLUMN) / (
        total_squared_norm or 1.0
    )
    coreset_size = max(CORESET_POINTS, CORESET_POINTS_PER_CLUSTER * max(k_values))
    coreset = (
        points.select(
            key,
            VECTOR_COLUMN,
            F.least(coreset_size * importance, F.lit(1.0)).alias("chance"),
        )
        .filter(deterministic_uniform(key, seed) < F.col("chance"))
        .withColumn("restart", F.explode(F.sequence(F.lit(0), F.lit(RESTARTS - 1))))
        .repartitionById(RESTARTS, "restart")
    )

    def fit_restart(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(key)
        rng = np.random.default_rng([seed, rows["restart"][0].as_py()])
        matrix = to_matrix(rows[VECTOR_COLUMN])
        weights = 1 / rows["chance"].to_numpy()
        costs, centres = zip(*(_fit_coreset(matrix, weights, k, rng) for k in k_values))
        return pa.table(
            {
                "k": list(k_values),
                "cost": costs,
                "centres": [c.tolist() for c in centres],
            }
        )

    schema = "k bigint, cost double, centres array<array<double>>"
    runs = map_groups(coreset, ["restart"], fit_restart, schema).collect()
    return {
        k: np.array(min(run for run in runs if run.k == k).centres) for k in k_values
    }


def fit_kmeans(
    points: DataFrame, key: str, k_values: Sequence[int], seed: int = 0
) -> dict[int, Clustering]:
    """Fit k-means for each of ``k_values``. Return an empty dict if there are no points.

    The points are scanned several times, so persist them first if they are expensive to compute.
    """
    initial_centres = _init_centres(points, key, k_values, seed)
    fits = run_lloyd_iteration(points, initial_centres) if initial_centres else {}
    unconverged = [k for k, fit in fits.items() if len(fit.centres) > 1]
    for _ in range(MAX_ITERATIONS):
        if not unconverged:
            break
        refined = run_lloyd_iteration(
            points,
            {k: fits[k].means for k in unconverged},
            {k: fits[k].centres for k in unconverged},
        )
        # Few reassignments mean that the previous clustering had already converged, so keep it.
        unconverged = [
            k
            for k, fit in refined.items()
            if fit.n_moved > REASSIGNMENT_TOLERANCE * fit.sizes.sum()
        ]
        fits.update({k: refined[k] for k in unconverged})
    if unconverged:
        log.warning(
            "K-means has not converged in %d passes for k in %s.",
            MAX_ITERATIONS,
            unconverged,
        )
    return fits


def _assign_clusters(
    points: DataFrame, centres: np.ndarray, targets: np.ndarray
) -> DataFrame:
    """Add the nearest centre as ``cluster_id``, and the ``distance`` to ``targets[cluster_id]``."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        labels = find_nearest_centre(matrix, centres).astype(np.int32)
        distances = np.linalg.norm(matrix - targets[labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels, distances], ["cluster_id", "distance"]
        )

    assignment = batch_udf(assign_batch, "struct<cluster_id: int, distance: double>")(
        VECTOR_COLUMN
    )
    return points.withColumn("_assigned", assignment).select(
        *points.columns, "_assigned.*"
    )


_EMPTY_CLUSTERING = Clustering(
    np.empty((0, 0)), np.empty((0, 0)), np.empty(0, np.int64), 0.0, 0
)


def cluster_points(points: DataFrame, key: str, k: int, seed: int = 0) -> DataFrame:
    """Add each point's ``cluster_id`` and its ``distance`` to the mean of that cluster."""
    fit = fit_kmeans(points, key, [k], seed).get(k, _EMPTY_CLUSTERING)
    return _assign_clusters(points, fit.centres, fit.means)


def describe_clusters(points: DataFrame, key: str, k: int, seed: int = 0) -> DataFrame:
    """Return each cluster's ``centre``, ``n_members`` and most central member as ``example``."""
    centres = fit_kmeans(points, key, [k], seed).get(k, _EMPTY_CLUSTERING).means
    member = F.struct(*points.drop(VECTOR_COLUMN).columns)
    sort_key = F.struct(F.rint(F.col("distance") * 10.0**SCORE_DECIMALS), key)
    cluster_stats = (
        _assign_clusters(points, centres, centres)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_members"), F.min_by(member, sort_key).alias("example")
        )
    )
    centres_table = pa.table(
        {
            "cluster_id": np.arange(len(centres), dtype=np.int32),
            "centre": from_matrix(centres),
        }
    )
    return cluster_stats.join(
        points.sparkSession.createDataFrame(centres_table), "cluster_id"
    )


def compute_cost_by_k(
    points: DataFrame, key: str, k_values: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return the ``cost`` for each of ``k_values``, with the k=1 baseline as ``total_cost``."""
    fits = fit_kmeans(points, key, sorted({1, *k_values}), seed)
    fitted_k_values = [k for k in k_values if k in fits]
    columns = {
        "k": fitted_k_values,
        "n_points": [fits[1].sizes[0] for _ in fitted_k_values],
        "total_cost": [fits[1].cost for _ in fitted_k_values],
        "n_clusters": [np.count_nonzero(fits[k].sizes) for k in fitted_k_values],
        "cost": [min(fits[k].cost, fits[1].cost) for k in fitted_k_values],
    }
    schema = "k int, n_points bigint, total_cost double, n_clusters int, cost double"
    return points.sparkSession.createDataFrame(pa.table(columns), schema)
