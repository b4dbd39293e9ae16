"""Approximate nearest neighbour (ANN) search over a persisted index.

Each query is scored exactly, but only against the vectors in nearby cells. The search margin is
calibrated at build time to meet the target recall, rather than configured directly.

An index consists of three Parquet tables: ``vectors`` (sorted by cell), ``cells`` and ``models``.
Vectors are packed into binary once, which keeps the repeated passes of a build cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.vectors import unit_vector
from forumscope.operators.cells import (
    PARENT_KEY_COLUMNS,
    route_queries,
    build_tree,
    calibrate_margins,
    with_cell_sizes,
)
from forumscope.operators.keyed import (
    broadcast_if_small,
    collect_if_small,
    lookup,
    top_k_per_key,
)
from forumscope.operators.pairing import BLOCK_ROWS
from forumscope.operators.similarity import (
    DEFAULT_TOP_K,
    VECTOR_COLUMN,
    score_ordering,
    find_nearest_in_cells,
)
from forumscope.operators.vector_tables import filter_usable_vectors
from forumscope.plans.steps import quarantine_unusable_vectors
from forumscope.sources import files
from forumscope.sources.scratch import materialize, new_scratch_path
from forumscope.sources.tables import save_table
from forumscope.tasks import batch_udf, pack

TARGET_RECALL = 0.98
VECTORS = "vectors"
CELLS = "cells"
MODELS = "models"

# Rescaling a float vector changes each normalized coordinate by far less than this tolerance.
_COORDINATE_TOLERANCE = 1e-6
# Only probed cells are scored, so block size is limited by memory rather than pair count. A parent
# cell that fits in one block needs no replication of its vectors or queries.
_BLOCK_ELEMENTS = 1 << 21


def _read(spark: SparkSession, index_path: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(index_path, table))


def describe_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Return the ``dimension``, ``n_vectors`` and search ``margin`` per indexed ``model_id``."""
    return _read(spark, index_path, MODELS)


def _save_index(
    vectors: DataFrame, index_path: str, key: str, k: int, recall: float
) -> None:
    packed_vector = batch_udf(pack, "binary")(VECTOR_COLUMN).alias(VECTOR_COLUMN)
    dimension = F.size(VECTOR_COLUMN).alias("width")
    packed = materialize(
        vectors.select("model_id", key, packed_vector, dimension), "packed"
    )
    aggregations = F.max("width").alias("dimension"), F.count("*").alias("n_vectors")
    models = broadcast_if_small(packed.groupBy("model_id").agg(*aggregations))
    vectors = packed.drop("width")
    assigned, centroids = build_tree(
        vectors, key, models.agg(F.max("n_vectors")).first()[0] or 0
    )
    sorted_vectors = assigned.hint(
        "rebalance", *PARENT_KEY_COLUMNS
    ).sortWithinPartitions("model_id", "cell")
    assigned = save_table(sorted_vectors, files.join(index_path, VECTORS))
    cells = save_table(
        with_cell_sizes(centroids, assigned), files.join(index_path, CELLS)
    )
    margins = calibrate_margins(assigned, key, cells, models, k, recall)
    save_table(margins, files.join(index_path, MODELS))


def build_index(
    vectors: DataFrame,
    index_path: str,
    *,
    key: str = "vector_id",
    k: int = DEFAULT_TOP_K,
    recall: float = TARGET_RECALL,
    dimension: int | None = None,
) -> None:
    """Build and save an index of each model's valid vectors, tuned for about ``k`` hits per query.

    ``key`` is the ID column. ``dimension`` defaults to each model's most common dimension.
    """
    _save_index(
        quarantine_unusable_vectors(vectors, [key], dimension),
        index_path,
        key,
        k,
        recall,
    )


def plan_cell_probes(
    questions: DataFrame, index_path: str, k: int, effort: float
) -> DataFrame:
    """Return the ``cells`` to probe, with one row per valid query and parent cell."""
    spark = questions.sparkSession
    models = broadcast_if_small(describe_index(spark, index_path))
    matched_queries = lookup(
        questions.select("query_id", "model_id", VECTOR_COLUMN),
        models,
        ["model_id"],
        "inner",
    )
    valid_queries = filter_usable_vectors(matched_queries, F.col("dimension")).select(
        "query_id",
        "model_id",
        VECTOR_COLUMN,
        (effort * F.col("margin")).alias("margin"),
    )
    probes = route_queries(valid_queries, _read(spark, index_path, CELLS), k)
    return probes.select("query_id", *PARENT_KEY_COLUMNS, "cells", VECTOR_COLUMN)


def search_index(
    questions: DataFrame,
    index_path: str,
    *,
    k: int = DEFAULT_TOP_K,
    effort: float = 2.0,
) -> DataFrame:
    """Return each valid query's approximate top ``k`` within its model, with exact cosine scores.

    ``effort`` scales the calibrated margin. The default allows for queries that are less similar
    to the indexed vectors than those vectors are to each other.
    """
    spark = questions.sparkSession
    indexed = _read(spark, index_path, VECTORS)
    probes = materialize(plan_cell_probes(questions, index_path, k, effort), "visits")
    probed_cells = collect_if_small(
        probes.select(F.explode("cells").alias("cell")).distinct(), BLOCK_ROWS
    )
    if probed_cells:
        # Push the cell filter down to the scan so that it skips the rest of the index.
        indexed = indexed.filter(
            f"cell in ({', '.join(map(str, probed_cells['cell'].to_pylist()))})"
        )
    (key,) = indexed.drop(*PARENT_KEY_COLUMNS, "cell", VECTOR_COLUMN).columns
    return find_nearest_in_cells(probes, indexed, key, k=k, on=PARENT_KEY_COLUMNS).drop(
        "parent"
    )


def _self_search_index(
    points: DataFrame, index_path: str, key: str, k: int
) -> DataFrame:
    """Like :func:`search_index`, but use the indexed ``points`` themselves as the queries."""
    spark = points.sparkSession
    probes = plan_cell_probes(
        points.withColumnRenamed(key, "query_id"), index_path, k, effort=1
    )
    max_dimension = (
        describe_index(spark, index_path).agg(F.max("dimension")).first()[0] or 1
    )
    block_rows = max(BLOCK_ROWS, _BLOCK_ELEMENTS // max_dimension)
    search_inputs = materialize(probes, "visits"), _read(spark, index_path, VECTORS)
    return find_nearest_in_cells(
        *search_inputs,
        key,
        k=k,
        on=PARENT_KEY_COLUMNS,
        block_rows=block_rows,
        many=True,
    )


def find_neighbours_within_models(
    points: DataFrame, key: str, k: int, recall: float
) -> DataFrame:
    """Like :func:`nearest_neighbours`, for vectors that are already materialized and validated."""
    # Vectors with the same direction tie, and ties go to the smallest ID, so only the first k + 1
    # can be neighbours. Indexing only these avoids a quadratic self-join on large duplicate groups.
    direction_hash = F.xxhash64(
        F.transform(
            unit_vector(VECTOR_COLUMN), lambda x: F.rint(x / _COORDINATE_TOLERANCE)
        )
    )
    candidates = top_k_per_key(
        points.withColumn("direction", direction_hash),
        ["direction", "model_id"],
        [key],
        k + 1,
        "copy",
    )
    index_path = new_scratch_path(points.sparkSession, "index")
    _save_index(candidates, index_path, key, k, recall)
    hits = _self_search_index(points, index_path, key, k + 1)
    neighbours = hits.filter(F.col(key) != F.col("query_id"))
    return top_k_per_key(
        neighbours, ["query_id"], score_ordering(key), k, "hit_rank"
    ).select(
        F.col("query_id").alias(key),
        "hit_rank",
        F.col(key).alias("neighbour_id"),
        "score",
    )


def nearest_neighbours(
    vectors: DataFrame,
    key: str,
    *,
    k: int = DEFAULT_TOP_K,
    recall: float = TARGET_RECALL,
    dimension: int | None = None,
) -> DataFrame:
    """Return each valid vector's approximate ``k`` nearest other vectors as ``neighbour_id``."""
    points = materialize(vectors.select("model_id", key, VECTOR_COLUMN), "points")
    return find_neighbours_within_models(
        quarantine_unusable_vectors(points, [key], dimension), key, k, recall
    )
