"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. All but the
last preserve the input columns. Null and empty texts pass every filter and are packed as an end
token. Duplicate rows are deduplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.llm.decontamination import drop_contaminated
from forumscope.llm.near_duplicates import drop_near_duplicates
from forumscope.llm.pseudonyms import pseudonymise
from forumscope.llm.queries import (
    fit_toxicity_from_labels,
    compute_packed_checksums,
    get_surrogate_key,
)
from forumscope.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from forumscope.llm.toxicity import drop_toxic
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import repartition_small_scan


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus in ``sf_dir``."""
    model = fit_toxicity_from_labels(
        repartition_small_scan(DOCUMENTS.load(spark, sf_dir)),
        LABELS.load(spark, sf_dir),
    )
    return drop_toxic(repartition_small_scan(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(repartition_small_scan(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(
        repartition_small_scan(docs), BENCHMARK.load(spark, sf_dir)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present."""
    pseudonymised_df = pseudonymise(
        repartition_small_scan(docs), get_surrogate_key(spark)
    )
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    return pseudonymised_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens."""
    return compute_packed_checksums(repartition_small_scan(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
