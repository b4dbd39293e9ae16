"""Run similarity search over saved files, or over a crawl in a single restartable pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.prompts import clean_prompt, render_prompt
from forumscope.functions.site import DEFAULT_SITE, Site
from forumscope.functions.vectors import DIMENSION, decode_vector, get_invalid_reason
from forumscope.models import STAND_IN, Model
from forumscope.operators.inference import embed
from forumscope.operators.ingest import LISTED_RECORD_SCHEMA
from forumscope.operators.numbering import number_rows
from forumscope.operators.search import create_questions_df, search_by_text
from forumscope.operators.similarity import DEFAULT_TOP_K, VECTOR_COLUMN, find_nearest
from forumscope.operators.vector_tables import filter_usable_vectors
from forumscope.plans.ingest import (
    RECORDS,
    save_records_and_rejects,
    compute_crawl_outcomes,
)
from forumscope.plans.steps import is_pending, report_losses
from forumscope.sources import files
from forumscope.sources.csv_files import read_csv
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import save_table
from forumscope.tasks import run_concurrently

VECTORS = "vectors"

_VECTORS_SCHEMA = f"{LISTED_RECORD_SCHEMA}, embedding array<float>"


def ask(
    spark: SparkSession,
    embedded_path: str,
    texts: Sequence[str],
    *,
    key: str = "record_id",
    model: Model = STAND_IN,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` nearest rows to each text from a table of embedded records or posts."""
    corpus = spark.read.parquet(embedded_path).filter(
        F.col("model_id") == model.model_id
    )
    if corpus.isEmpty():
        raise ValueError(
            f"{embedded_path} holds no vectors of the model {model.model_id!r}."
        )
    hits = search_by_text(create_questions_df(spark, texts), corpus, [key], model, k)
    return hits.orderBy("query_id", "hit_rank")


def search_csv(
    questions: DataFrame,
    csv_path: str,
    *,
    schema: str | None = None,
    key: str = "row_no",
    vector_column: str = "embedding",
    k: int = DEFAULT_TOP_K,
    dimension: int = DIMENSION,
    model: Model | None = None,
) -> DataFrame:
    """Return the ``k`` nearest rows to each query from a CSV file of text-encoded vectors.

    Queries must have an ``embedding``, unless a ``model`` is given to embed their ``text``. Only
    vectors of the given ``dimension`` are compared, and all others are reported. If the file has no
    ``key`` column, row numbers are used as the key.
    """
    spark = questions.sparkSession
    if model:
        questions = materialize(
            questions.withColumn(VECTOR_COLUMN, embed("text", model)), "questions"
        )
    corpus = read_csv(spark, csv_path, schema).withColumnRenamed(
        vector_column, VECTOR_COLUMN
    )
    corpus = corpus.withColumn(VECTOR_COLUMN, decode_vector(VECTOR_COLUMN))
    corpus = (
        materialize(corpus, "decoded")
        if key in corpus.columns
        else number_rows(corpus, key)
    )

    def report_invalid(df: DataFrame, label: str) -> None:
        report_losses(
            df.select(
                get_invalid_reason(VECTOR_COLUMN, dimension).alias("reason")
            ).dropna(),
            label,
        )

    run_concurrently(
        spark,
        [
            partial(report_invalid, questions, "Questions"),
            partial(report_invalid, corpus, "Rows"),
        ],
    )
    return find_nearest(
        filter_usable_vectors(questions, dimension),
        filter_usable_vectors(corpus, dimension),
        [key],
        k=k,
    )


def crawl_to_search(
    spark: SparkSession,
    crawl_path: str,
    size_classes_path: str,
    questions: DataFrame,
    output: str,
    *,
    model: Model = STAND_IN,
    k: int = DEFAULT_TOP_K,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Ingest a crawl, embed its records and search them using each query's ``text``.

    The stages write ``rejects``, ``records`` and ``vectors`` under ``output``, and completed stages
    are skipped on restart. Vectors are stored per model, so changing the queries or the model
    reruns only the affected stages.
    """
    records_path = files.join(output, RECORDS)
    vectors_path = files.join(output, VECTORS, files.sanitize_file_name(model.model_id))
    if is_pending(spark, records_path):
        save_records_and_rejects(
            compute_crawl_outcomes(spark, crawl_path, size_classes_path, site), output
        )
    if is_pending(spark, vectors_path):
        records = spark.read.schema(LISTED_RECORD_SCHEMA).parquet(records_path)
        prompts = records.withColumn("prompt", render_prompt())
        vectors = prompts.withColumn("embedding", embed(clean_prompt("prompt"), model))
        save_table(vectors, vectors_path, replace=True)
    corpus = spark.read.schema(_VECTORS_SCHEMA).parquet(vectors_path)
    return search_by_text(questions, corpus, ["listing_url", "item_pos"], model, k)
