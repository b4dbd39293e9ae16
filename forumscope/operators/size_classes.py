"""Size classes: the subscriber-count buckets that the site uses to list communities."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.site import DEFAULT_SITE, Site

# The size classes used in the site's listings, as inclusive subscriber-count ranges.
STANDARD_LABELS = (
    "0-100",
    "101-1000",
    "1001-10000",
    "10001-50000",
    "50001-100000",
    "100001-1000000",
    "1000001-100000000",
)
MAX_SIZE_CLASSES = 1_000


class SizeClass(NamedTuple):
    label: str
    lo: int
    hi: int

    @property
    def file_name(self) -> str:
        """The name of the class's CSV output, such as ``results_0_100.csv``."""
        return f"results_{self.label.replace('-', '_')}.csv"


def create_size_class_table(
    spark: SparkSession, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Create a ``size_classes`` table from labels of the form ``lo-hi``."""
    bounds = F.split("size_class", "-").cast("array<bigint>")
    labels_df = spark.createDataFrame(pa.table({"size_class": labels}))
    return labels_df.select("size_class", bounds[0].alias("lo"), bounds[1].alias("hi"))


def list_size_classes(size_classes: DataFrame) -> list[SizeClass]:
    """Collect the size classes in ascending order. They are configuration, so a large table is an error."""
    rows = size_classes.select("size_class", "lo", "hi").take(MAX_SIZE_CLASSES + 1)
    if len(rows) > MAX_SIZE_CLASSES:
        raise ValueError(f"Expected at most {MAX_SIZE_CLASSES} size classes.")
    return sorted(
        (SizeClass(*row) for row in rows),
        key=lambda size_class: (size_class.lo, size_class.label),
    )


def assign_size_class(subscribers: Column, size_classes: DataFrame) -> Column:
    """Return the label of the size class whose inclusive range contains ``subscribers``, or null.

    Uses a column expression to avoid the shuffle or nested loop of a range join.
    """
    matches = [
        F.when(subscribers.between(size_class.lo, size_class.hi), size_class.label)
        for size_class in list_size_classes(size_classes)
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def find_pending_classes(
    saved_files: DataFrame, size_classes: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the size classes with no saved output file for each ``run_id`` in ``saved_files``."""
    classes = list_size_classes(size_classes)
    labels = F.lit([size_class.label for size_class in classes]).cast("array<string>")
    file_names = F.lit([size_class.file_name for size_class in classes]).cast(
        "array<string>"
    )
    # Collect only expected file names, so each run's set is bounded by the number of classes.
    expected_name = F.when(
        F.array_contains(file_names, F.col("file_name")), F.col("file_name")
    )
    expected_outputs = F.arrays_zip(
        labels.alias("size_class"), file_names.alias("file_name")
    )
    return (
        saved_files.groupBy("run_id")
        .agg(F.collect_set(expected_name).alias("saved"))
        .select("run_id", "saved", F.inline(expected_outputs))
        .filter(~F.array_contains("saved", F.col("file_name")))
        .select(
            "run_id",
            "size_class",
            site.listing_url("size_class").alias("url"),
            "file_name",
        )
    )
