"""Shared helpers for pipeline jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forumscope.operators.vector_tables import with_defect_reason
from forumscope.sources import files
from forumscope.sources.tables import require_columns, save_table

log = logging.getLogger(__name__)


def is_pending(spark: SparkSession, output: str) -> bool:
    """Return whether ``output`` still needs to be written. Partial output counts as pending."""
    if files.is_committed(spark, output):
        log.info("Skipping the finished output %s", output)
        return False
    return True


def report_losses(
    rejects: DataFrame, what: str, reason: str = "reason"
) -> dict[str, int]:
    """Log and return rejected row counts, grouped by the low-cardinality ``reason`` column."""
    counts = dict(sorted(rejects.groupBy(reason).count().collect()))
    log.log(
        logging.WARNING if counts else logging.INFO,
        "%s set aside: %s",
        what,
        counts or "none",
    )
    return counts


def quarantine_unusable_vectors(
    vectors: DataFrame,
    keys: Sequence[str],
    dimension: int | None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Return valid vectors. Log counts of the rest and save them to ``quarantine_path``, if set.

    Raises an error if any of the ID columns in ``keys`` is missing.
    """
    require_columns(vectors, [*keys, "model_id", "embedding"], "The table of vectors")
    validated = with_defect_reason(vectors, dimension)
    invalid = validated.dropna(subset="reason")
    if quarantine_path:
        invalid = save_table(invalid, quarantine_path, replace=True)
    report_losses(invalid, "Vectors")
    return validated.filter("reason is null").drop("reason")
