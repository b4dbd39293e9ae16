"""Export and import records as CSV, and merge the exports of multiple runs into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.operators.exports import find_malformed_records, merge_files
from forumscope.operators.numbering import number_rows
from forumscope.plans.steps import report_losses
from forumscope.sources import files
from forumscope.sources.csv_files import write_and_read_csv
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    EXPORT_FILES,
    save_table,
    repartition_small_scan,
)
from forumscope.tasks import run_concurrently

MERGED = "merged"
MALFORMED = "malformed"


def export_records(spark: SparkSession, records_path: str, output: str) -> DataFrame:
    """Write community records to CSV, overwriting any previous export, and read them back."""
    return write_and_read_csv(COMMUNITY_RECORDS.read(spark, records_path), output)


def collect_exports(
    spark: SparkSession, folder: str, output: str, *, run_id: int = 0
) -> DataFrame:
    """Load the CSV files under ``folder`` into an ``export_files`` table, numbered in path order.

    Each part file of a Spark output gets its own row, named after the output directory.
    """
    raw_files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    contents = raw_files.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
    export_files = number_rows(contents.orderBy("path"), "file_id").select(
        "file_id",
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.regexp_extract("path", r"([^/]+\.csv)(?:/part-[^/]*)?\z", 1).alias(
            "file_name"
        ),
        "content",
    )
    return save_table(export_files, output)


def merge_and_quarantine(
    spark: SparkSession, exports_path: str, output: str
) -> DataFrame:
    """Return the merged records of all files. Quarantine malformed ones in ``output/malformed``."""
    export_files = EXPORT_FILES.read(spark, exports_path)

    def quarantine_malformed() -> None:
        malformed = find_malformed_records(repartition_small_scan(export_files))
        path = files.join(output, MALFORMED)
        report_losses(
            save_table(malformed, path, replace=True), "CSV records", "defect"
        )

    return run_concurrently(
        spark, [lambda: merge_files(export_files), quarantine_malformed]
    )[0]


def merge_exports(spark: SparkSession, exports_path: str, output: str) -> DataFrame:
    """Overwrite the ``merged`` and ``malformed`` tables and return the merged records."""
    merged = merge_and_quarantine(spark, exports_path, output)
    return save_table(merged, files.join(output, MERGED), replace=True)
