"""Embed records and prompts and save the vectors. Each job returns the rows it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.prompts import clean_prompt, render_prompt
from forumscope.functions.vectors import decode_vector, encode_vector
from forumscope.models import STAND_IN, Model
from forumscope.operators.exports import MERGED_SCHEMA
from forumscope.operators.inference import SEQUENCE_LENGTH, embed, token_states
from forumscope.plans.exports import merge_and_quarantine
from forumscope.plans.steps import is_pending
from forumscope.sources import files
from forumscope.sources.csv_files import read_csv, write_csv
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    PROCESSED_ROWS,
    SEARCH_QUERIES,
    save_table,
    repartition_small_scan,
)

PROMPTS_FILE = "prompts.csv"
EMBEDDINGS_FILE = "embeddings.csv"
# Schema of the columns that the embedding stage appends to a prompts CSV.
EMBEDDED_COLUMNS = "prompt_clean string, embedding string"

_STATES_PER_TASK = 1_000_000


def embed_records(
    spark: SparkSession, records_path: str, output: str, *, model: Model = STAND_IN
) -> DataFrame:
    """Save each community record with its prompt and the embedding of the uncleaned prompt."""
    records = repartition_small_scan(COMMUNITY_RECORDS.read(spark, records_path))
    prompts = records.withColumn("prompt", render_prompt())
    embedding_columns = {
        "model_id": F.lit(model.model_id),
        "embedding": embed("prompt", model),
    }
    return save_table(prompts.withColumns(embedding_columns), output)


def embed_questions(
    spark: SparkSession, questions_path: str, output: str, *, model: Model = STAND_IN
) -> DataFrame:
    """Save each query with the embedding of its text, for use in index searches."""
    embedding_columns = {
        "model_id": F.lit(model.model_id),
        "embedding": embed("text", model),
    }
    return save_table(
        SEARCH_QUERIES.read(spark, questions_path).withColumns(embedding_columns),
        output,
    )


def _write_embedded_csv(prompts: DataFrame, path: str, model: Model) -> None:
    embedded = prompts.withColumn("prompt_clean", clean_prompt("prompt")).withColumn(
        "embedding", embed("prompt_clean", model)
    )
    write_csv(embedded.withColumn("embedding", encode_vector(F.col("embedding"))), path)


def _read_embedded_csv(spark: SparkSession, path: str, input_schema: str) -> DataFrame:
    # CSV reads empty strings as null. Only null prompts lack an embedding, so restore the rest.
    prompt_clean = F.coalesce("prompt_clean", F.when(F.isnotnull("embedding"), ""))
    return read_csv(spark, path, f"{input_schema}, {EMBEDDED_COLUMNS}").withColumns(
        {
            "prompt_clean": prompt_clean,
            "embedding": decode_vector("embedding").cast("array<float>"),
        }
    )


def embed_prompts(
    spark: SparkSession, rows_path: str, output: str, *, model: Model = STAND_IN
) -> DataFrame:
    """Write processed rows to CSV with the cleaned prompt and its embedding as bracketed text."""
    _write_embedded_csv(
        repartition_small_scan(PROCESSED_ROWS.read(spark, rows_path)), output, model
    )
    return _read_embedded_csv(spark, output, PROCESSED_ROWS.schema)


def embed_exports(
    spark: SparkSession, exports_path: str, output: str, *, model: Model = STAND_IN
) -> DataFrame:
    """Merge CSV exports into ``prompts.csv``, then embed the prompts into ``embeddings.csv``.

    On restart, stages with committed output are skipped.
    """
    prompts_path = files.join(output, PROMPTS_FILE)
    embeddings_path = files.join(output, EMBEDDINGS_FILE)
    prompts_schema = f"{MERGED_SCHEMA}, prompt string"
    if is_pending(spark, prompts_path):
        merged = merge_and_quarantine(spark, exports_path, output)
        write_csv(merged.withColumn("prompt", render_prompt()), prompts_path)
    if is_pending(spark, embeddings_path):
        prompts = repartition_small_scan(read_csv(spark, prompts_path, prompts_schema))
        _write_embedded_csv(prompts, embeddings_path, model)
    return _read_embedded_csv(spark, embeddings_path, prompts_schema)


def save_token_states(
    spark: SparkSession,
    rows_path: str,
    output: str,
    *,
    model: Model = STAND_IN,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Save the hidden state at each of the ``length`` token positions of every cleaned prompt."""
    df = PROCESSED_ROWS.read(spark, rows_path)
    # Hidden states are much larger than their prompts, so size the partitions by output volume.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, df.count() * length // _STATES_PER_TASK
    )
    df = df.repartition(n_partitions, "row_id")
    return save_table(
        token_states(df, "row_id", clean_prompt("prompt"), model, length), output
    )
