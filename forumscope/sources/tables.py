"""Schemas for the standard Parquet tables, and helpers to read and write them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.records import RECORD_SCHEMA
from forumscope.sources import files

# Spark's default range of file split sizes.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20
# Below this much compressed text per task, startup overhead outweighs the added parallelism.
_MIN_TASK_BYTES = 128 << 10


def require_columns(
    rows: DataFrame, columns: Iterable[str], source: str = "The input"
) -> None:
    """Raise a ``ValueError`` if ``rows`` is missing any of the required columns."""
    present = set(rows.columns)
    if missing := [name for name in columns if name not in present]:
        raise ValueError(
            f"{source} lacks the column {', '.join(missing)}; it has {rows.columns}."
        )


@dataclass(frozen=True)
class Table:
    """A table name and schema. The first column is the ID column."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        return files.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read from ``path``. The ID column is required; other missing columns are read as null."""
        require_columns(spark.read.parquet(path), self.schema.split()[:1], path)
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return spark.read.schema(self.schema).parquet(self.path_in(data_dir))


_FETCH_FIELDS = (
    "url string, fetched_at timestamp_ntz, success boolean, error_message string"
)
_LINKS_TYPE = "array<struct<href: string, text: string>>"

SIZE_CLASSES = Table("size_classes", "size_class string, lo bigint, hi bigint")
CRAWL_RESULTS = Table(
    "crawl_results",
    f"result_id bigint, {_FETCH_FIELDS}, extracted_content string, markdown string, "
    f"links struct<internal: {_LINKS_TYPE}, external: {_LINKS_TYPE}>",
)
FETCHED_PAGES = Table("fetched_pages", f"fetch_id bigint, {_FETCH_FIELDS}, html string")
EXPORT_FILES = Table(
    "export_files", "file_id bigint, run_id bigint, file_name string, content string"
)
COMMUNITY_RECORDS = Table(
    "community_records", f"record_id bigint, size_class string, {RECORD_SCHEMA}"
)
PROCESSED_ROWS = Table(
    "processed_rows", "row_id bigint, name string, prompt string, embs string"
)
RECORD_VECTORS = Table(
    "record_vectors",
    "vector_id bigint, record_id bigint, model_id string, embedded_at timestamp_ntz, "
    "embedding array<float>",
)
SEARCH_QUERIES = Table(
    "search_queries",
    "query_id bigint, text string, size_class string, model_id string, embedding array<float>",
)
POSTS = Table(
    "posts",
    "post_id bigint, chunk int, community string, kind string, author string, "
    "posted_at timestamp_ntz, text string",
)
POST_METRICS = Table(
    "post_metrics",
    "post_id bigint, observed_at timestamp_ntz, upvotes bigint, n_comments bigint",
)
POST_LABELS = Table("post_labels", "post_id bigint, viral int, sentiment string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
DOCUMENTS = Table("documents", "doc_id bigint, text string")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with low parallelism before expensive per-row processing.

    Spark reads a small file or a single row group in one task, even if it needs seconds of pattern
    matching or minutes of inference. Inputs that already saturate the cluster are never shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = files.list_input_files_within_limit(df, n_cores // 2)
    total_bytes = sum(files.get_size_in_bytes(spark, path) for path in paths)
    if not paths or total_bytes > n_cores * _MAX_SPLIT_BYTES:
        return df
    current_tasks = len(paths)
    if total_bytes > _MIN_SPLIT_BYTES:
        current_tasks = df.select(F.spark_partition_id()).distinct().count()
    target_tasks = min(n_cores, total_bytes // _MIN_TASK_BYTES)
    return df.repartition(target_tasks) if 0 < 2 * current_tasks <= target_tasks else df


def save_table(
    rows: DataFrame, path: str, *partition_by: str, replace: bool = False
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Set ``replace`` to overwrite."""
    spark = rows.sparkSession
    rows.write.mode(files.resolve_save_mode(spark, path, replace)).partitionBy(
        *partition_by
    ).parquet(path)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select(*(f"`{c}`" for c in rows.columns))
    )
