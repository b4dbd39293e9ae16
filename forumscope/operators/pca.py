"""Single-pass principal component analysis (PCA) per model.

Each task reduces its vectors to a count, a mean and a centred scatter matrix. These partial
aggregates merge exactly (Chan, Golub and LeVeque, 1979), avoiding the catastrophic cancellation of
raw sums of squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.operators.similarity import VECTOR_COLUMN
from forumscope.tasks import (
    batch_udf,
    from_matrix,
    map_batches,
    map_groups,
    split_by,
    to_matrix,
)

# Variance below this fraction of the total is numerical noise and is treated as zero.
NOISE_VARIANCE_RATIO = 1e-9

_MERGE_GROUPS = 512
_MOMENTS_SCHEMA = "model_id string, n bigint, mean array<double>, scatter array<double>"
_VARIANCE_SCHEMA = "model_id string, component int, explained double, share double, cumulative_share double"


class _Moments(NamedTuple):
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray) -> _Moments:
        mean = points[0] + (points - points[0]).mean(axis=0)
        centred = points - mean
        return cls(len(points), mean, centred.T @ centred)

    @classmethod
    def of_rows(cls, rows: pa.Table) -> _Moments:
        means = to_matrix(rows["mean"])
        scatters = to_matrix(rows["scatter"]).reshape(*means.shape, -1)
        return cls.merged(*map(cls, rows["n"].to_pylist(), means, scatters))

    @classmethod
    def merged(cls, *partials: _Moments) -> _Moments:
        counts, means, scatters = map(np.array, zip(*partials))
        mean = means[0] + counts @ (means - means[0]) / counts.sum()
        between_scatter = (means - mean).T * counts @ (means - mean)
        return cls(int(counts.sum()), mean, scatters.sum(axis=0) + between_scatter)

    def as_row(self, model_id: str) -> pa.Table:
        mean, scatter = (
            from_matrix(array.reshape(1, -1)) for array in (self.mean, self.scatter)
        )
        return pa.table(
            {"model_id": [model_id], "n": [self.n], "mean": mean, "scatter": scatter}
        )

    def components(self, n_components: int) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the leading variances, their eigenvectors as columns, and the total variance."""
        covariance = self.scatter / max(self.n - 1, 1)
        total_variance = float(np.trace(covariance))
        variances, eigenvectors = np.linalg.eigh(covariance)
        variances = variances[::-1][:n_components]
        eigenvectors = eigenvectors[:, ::-1][:, :n_components]
        is_signal = (variances >= NOISE_VARIANCE_RATIO * total_variance) & (
            total_variance > 0
        )
        # An eigenvector's sign is arbitrary, so make its first largest-magnitude entry positive.
        magnitudes = np.abs(eigenvectors)
        max_indices = (magnitudes >= magnitudes.max(axis=0) - 1e-12).argmax(axis=0)
        signs = np.sign(eigenvectors[max_indices, np.arange(len(variances))])
        return (
            np.where(is_signal, variances, 0.0),
            eigenvectors * signs * is_signal,
            total_variance,
        )


def _aggregate_moments_by_model(
    vectors: DataFrame, finalize: Callable[[_Moments, str], pa.Table], schema: str
) -> DataFrame:
    """Merge partial moments per model in two stages, then apply ``finalize(moments, model_id)``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_model: dict[str, _Moments] = {}
        for batch in batches:
            for (model_id,), rows in split_by(batch, ["model_id"]):
                partial = _Moments.of_points(to_matrix(rows[VECTOR_COLUMN]))
                acc = moments_by_model.get(model_id)
                moments_by_model[model_id] = (
                    _Moments.merged(acc, partial) if acc else partial
                )
        for model_id, moments in moments_by_model.items():
            yield from moments.as_row(model_id).to_batches()

    def merge_by_key(
        df: DataFrame, keys: list[str], to_table: Callable, result_schema: str
    ) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            return to_table(_Moments.of_rows(group), group["model_id"][0].as_py())

        return map_groups(df, keys, merge_group, result_schema)

    partials = map_batches(
        vectors.select("model_id", VECTOR_COLUMN), aggregate_partition, _MOMENTS_SCHEMA
    )
    salted = partials.withColumn(
        "group", F.pmod(F.xxhash64("mean"), F.lit(_MERGE_GROUPS))
    )
    merged_partials = merge_by_key(
        salted, ["model_id", "group"], _Moments.as_row, _MOMENTS_SCHEMA
    )
    return merge_by_key(merged_partials, ["model_id"], finalize, schema)


def compute_explained_variance(vectors: DataFrame, n_components: int) -> DataFrame:
    """Return the variance of each model's leading components, omitting zero-variance models."""

    def build_variance_table(moments: _Moments, model_id: str) -> pa.Table:
        variances, _, total_variance = moments.components(n_components)
        if total_variance == 0:
            return pa.table({})
        return pa.table(
            {
                "model_id": [model_id] * len(variances),
                "component": np.arange(1, len(variances) + 1, dtype=np.int32),
                "explained": variances,
                "share": variances / total_variance,
                "cumulative_share": np.cumsum(variances / total_variance),
            }
        )

    return _aggregate_moments_by_model(vectors, build_variance_table, _VARIANCE_SCHEMA)


def project_onto_components(
    vectors: DataFrame, model_id: str | None = None, n_components: int = 2
) -> DataFrame:
    """Return one model's vectors with their centred PCA coordinates ``pc1``, ``pc2``, ...

    ``model_id`` may be omitted if ``vectors`` contains only one model.
    """
    model_vectors = (
        vectors if model_id is None else vectors.filter(F.col("model_id") == model_id)
    )
    summary = _aggregate_moments_by_model(
        model_vectors, _Moments.as_row, _MOMENTS_SCHEMA
    ).toArrow()
    component_columns = [f"pc{number}" for number in range(1, n_components + 1)]
    if not len(summary):
        return model_vectors.withColumns(dict.fromkeys(component_columns, F.lit(0.0)))
    moments = _Moments.of_rows(summary)
    mean = moments.mean
    eigenvectors = moments.components(n_components)[1]

    def project_batch(batch: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(batch) - mean) @ eigenvectors)

    projected = model_vectors.withColumn(
        "_coordinates", batch_udf(project_batch, "array<double>")(VECTOR_COLUMN)
    )
    return projected.select(
        *model_vectors.columns,
        *(
            F.get("_coordinates", index).alias(name)
            for index, name in enumerate(component_columns)
        ),
    )
