"""Queries on CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumscope.operators import size_classes
from forumscope.operators.exports import audit_files, infer_column_types
from forumscope.plans.exports import export_records, merge_exports
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    EXPORT_FILES,
    SIZE_CLASSES,
    repartition_small_scan,
)


def pending_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size classes not yet exported by each crawl run, with start URL and file name."""
    return size_classes.find_pending_classes(
        EXPORT_FILES.load(spark, data_dir), SIZE_CLASSES.load(spark, data_dir)
    )


def merge_class_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all CSV files by header name, renumber the rows and write them as one table."""
    return merge_exports(
        spark, EXPORT_FILES.path_in(data_dir), new_scratch_path(spark, "exports")
    )


def export_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the community records through CSV, overwriting an earlier export."""
    source_path = COMMUNITY_RECORDS.path_in(data_dir)
    output_path = new_scratch_path(spark, "records")
    export_records(spark, source_path, output_path)
    return export_records(spark, source_path, output_path)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file for missing or extra columns, malformed rows and unparseable numbers."""
    return audit_files(repartition_small_scan(EXPORT_FILES.load(spark, data_dir)))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type across all CSV files and count files whose inferred type differs."""
    return infer_column_types(
        repartition_small_scan(EXPORT_FILES.load(spark, data_dir))
    )
