"""Convert a stored crawl into community records, and track all rejected listings and items."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.site import DEFAULT_SITE, Site
from forumscope.operators.ingest import (
    OUTCOME_SCHEMA,
    build_crawl_outcomes,
    build_html_outcomes,
    select_records,
    select_rejects,
)
from forumscope.operators.size_classes import list_size_classes
from forumscope.plans.steps import is_pending, report_losses
from forumscope.sources import files
from forumscope.sources.csv_files import write_records_csv
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import (
    CRAWL_RESULTS,
    FETCHED_PAGES,
    SIZE_CLASSES,
    save_table,
    repartition_small_scan,
)
from forumscope.tasks import run_concurrently

OUTCOMES = "outcomes"
RECORDS = "records"
REJECTS = "rejects"


@dataclass(frozen=True)
class IngestReport:
    """The size classes written by a run, with counts of rejected listings and items by reason."""

    written: list[str] = field(default_factory=list)
    losses: dict[str, int] = field(default_factory=dict)


def compute_crawl_outcomes(
    spark: SparkSession,
    crawl_path: str,
    size_classes_path: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the outcome of every listing and item in a stored crawl."""
    crawl = CRAWL_RESULTS.read(spark, crawl_path)
    return build_crawl_outcomes(
        crawl, SIZE_CLASSES.read(spark, size_classes_path), site
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the outcomes saved by all runs of :func:`ingest_crawl`."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(files.join(output, OUTCOMES))


def ingest_crawl(
    spark: SparkSession,
    crawl_path: str,
    size_classes_path: str,
    output: str,
    *,
    site: Site = DEFAULT_SITE,
    thousands: str | None = None,
    write: Callable[[DataFrame, str], None] = write_records_csv,
) -> IngestReport:
    """Write one CSV output of records per size class, such as ``results_0_100.csv``.

    Classes whose output is complete are left alone, and a half-written one is replaced. The crawl
    is read once for all pending classes. Its outcomes are saved beside the CSV outputs, so every
    failed page and dropped item can be looked up.
    """
    size_classes = SIZE_CLASSES.read(spark, size_classes_path)
    classes = list_size_classes(size_classes)
    paths = {entry.label: files.join(output, entry.file_name) for entry in classes}
    pending = [label for label, path in paths.items() if is_pending(spark, path)]
    if not pending:
        return IngestReport()

    crawl = CRAWL_RESULTS.read(spark, crawl_path)
    size_class = F.col("size_class")
    new_outcomes = build_crawl_outcomes(
        crawl, size_classes.filter(size_class.isin(pending)), site, thousands
    )
    # Dynamic partition overwrite preserves the outcomes of completed size classes.
    writer = new_outcomes.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("size_class").parquet(files.join(output, OUTCOMES))

    outcomes = read_outcomes(spark, output).filter(size_class.isin(pending))
    records = select_records(outcomes)
    write_jobs = [
        partial(write, records.filter(size_class == label), paths[label])
        for label in pending
    ]
    report_job = partial(report_losses, select_rejects(outcomes), "Listings and items")
    return IngestReport(pending, run_concurrently(spark, [report_job, *write_jobs])[0])


def quarantine_rejects(
    spark: SparkSession,
    crawl_path: str,
    size_classes_path: str,
    output: str,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Save rejected listings and items with their rejection reason, so they can be retried."""
    return save_table(
        select_rejects(
            compute_crawl_outcomes(spark, crawl_path, size_classes_path, site)
        ),
        output,
    )


def save_records_and_rejects(outcomes: DataFrame, output: str) -> DataFrame:
    """Write ``rejects``, then ``records`` partitioned by size class, and return the records."""
    outcomes = materialize(outcomes, "outcomes")
    rejects = save_table(
        select_rejects(outcomes), files.join(output, REJECTS), replace=True
    )
    records = select_records(outcomes)
    records_path = files.join(output, RECORDS)
    jobs = [
        partial(save_table, records, records_path, "size_class", replace=True),
        partial(report_losses, rejects, "Listings and items"),
    ]
    return run_concurrently(outcomes.sparkSession, jobs)[0]


def ingest_html(
    spark: SparkSession,
    pages_path: str,
    size_classes_path: str,
    output: str,
    *,
    site: Site = DEFAULT_SITE,
    thousands: str | None = None,
) -> DataFrame:
    """Build the ``records`` and ``rejects`` tables from raw HTML pages and return the records."""
    pages = repartition_small_scan(FETCHED_PAGES.read(spark, pages_path))
    outcomes = build_html_outcomes(
        pages, SIZE_CLASSES.read(spark, size_classes_path), site, thousands
    )
    return save_records_and_rejects(outcomes, output)
