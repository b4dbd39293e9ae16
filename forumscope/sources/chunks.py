"""Read and write dumps as numbered Parquet chunks. Chunk numbers are stored in paths, not rows."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumscope.operators.union import union_tables
from forumscope.sources import files
from forumscope.sources.tables import POSTS, require_columns
from forumscope.tasks import run_concurrently

log = logging.getLogger(__name__)

CHUNK_NAME = "chunk={}"


@dataclass(frozen=True)
class LoadedChunks:
    rows: DataFrame
    loaded: list[int]
    missing: list[int]


def write_chunks(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder, partitioned by ``chunk``. Large chunks span multiple files."""
    df.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(folder)


def _group_paths_by_schema(
    spark: SparkSession, paths: list[str], schema: str | None
) -> dict[str, list[str]]:
    """Group paths by read schema, so that chunks with the same schema share one scan."""
    if schema is not None:
        return {schema: paths}
    paths_by_schema = defaultdict(list)
    dfs = run_concurrently(spark, [partial(spark.read.parquet, path) for path in paths])
    for path, df in zip(paths, dfs):
        paths_by_schema[df.schema.toNullable().toDDL()].append(path)
    return paths_by_schema


def load_chunks(
    spark: SparkSession,
    folder: str,
    start: int,
    stop: int,
    *,
    name: str = CHUNK_NAME,
    schema: str | None = POSTS.schema,
    rename: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> LoadedChunks:
    """Load chunks ``start`` to ``stop`` inclusive into one DataFrame, without opening other chunks.

    ``name`` is a template for a chunk's file or folder name, with ``{}`` for the number that
    populates the ``chunk`` column. Missing chunks are reported and do not raise an error.

    With ``schema=None``, each chunk's schema is inferred. Columns are matched by name after
    applying ``rename``, and missing columns are filled with nulls. Raises an error if a chunk
    lacks a ``required`` column.
    """
    existing_names = set(files.list_names(spark, folder))
    chunk_ids = range(start, stop + 1)
    loaded = [
        chunk_id for chunk_id in chunk_ids if name.format(chunk_id) in existing_names
    ]
    missing = [
        chunk_id
        for chunk_id in chunk_ids
        if name.format(chunk_id) not in existing_names
    ]
    level = logging.WARNING if missing else logging.INFO
    log.log(level, "Chunks loaded: %s; missing: %s", loaded, missing)

    prefix, suffix = map(re.escape, name.split("{}"))
    chunk_col = F.regexp_extract(
        F.input_file_name(), f".*/{prefix}(-?[0-9]+){suffix}(?:/|$)", 1
    )
    paths = [files.join(folder, name.format(chunk_id)) for chunk_id in loaded]
    dfs = []
    for schema_ddl, group_paths in _group_paths_by_schema(spark, paths, schema).items():
        df = spark.read.schema(schema_ddl).parquet(*group_paths)
        columns = dict.fromkeys([*StructType.fromDDL(schema_ddl).names, "chunk"])
        df = df.withColumn("chunk", chunk_col.cast("int")).select(
            *(f"`{c}`" for c in columns)
        )
        dfs.append(df.withColumnsRenamed(dict(rename or {})))
        require_columns(dfs[-1], required, ", ".join(group_paths[:1]))
    return LoadedChunks(union_tables(spark, dfs), loaded, missing)
