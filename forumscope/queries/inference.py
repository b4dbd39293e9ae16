"""Model inference queries. Each accepts a ``model``, which defaults to the hash-based stub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumscope.functions.prompts import clean_prompt
from forumscope.models import STAND_IN, Model
from forumscope.operators import inference
from forumscope.operators.chat import chat
from forumscope.plans import embed
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    CONVERSATIONS,
    DOCUMENTS,
    EXPORT_FILES,
    PROCESSED_ROWS,
    SEARCH_QUERIES,
    repartition_small_scan,
)


def embed_records(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Save each community record with its prompt and the prompt's embedding."""
    output_path = new_scratch_path(spark, "embedded")
    embeddings = embed.embed_records(
        spark, COMMUNITY_RECORDS.path_in(data_dir), output_path, model=model
    )
    return embeddings.select("record_id", "prompt", "embedding")


def embed_last_token(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Clean each stored prompt and write it to CSV with its last-token hidden state."""
    output_path = new_scratch_path(spark, "embedded")
    embeddings = embed.embed_prompts(
        spark, PROCESSED_ROWS.path_in(data_dir), output_path, model=model
    )
    return embeddings.select("row_id", "prompt_clean", "embedding")


def embed_exports(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Merge the per-class CSV files, render a prompt per record and save the embeddings."""
    output_path = new_scratch_path(spark, "embedded")
    embeddings = embed.embed_exports(
        spark, EXPORT_FILES.path_in(data_dir), output_path, model=model
    )
    return embeddings.select("row_no", "name", "prompt_clean", "embedding")


def embed_queries(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Embed each saved search query and count its tokens, without templating or cleaning."""
    return SEARCH_QUERIES.load(spark, data_dir).select(
        "query_id",
        inference.embed("text", model).alias("embedding"),
        inference.count_tokens("text", model).alias("n_tokens"),
    )


def tokenize_fixed(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Encode each cleaned prompt as a fixed-length token ID sequence with an attention mask."""
    tokens = inference.fixed_tokens(clean_prompt("prompt"), model).alias("tokens")
    prompts = repartition_small_scan(PROCESSED_ROWS.load(spark, data_dir))
    return prompts.select("row_id", tokens).select("row_id", "tokens.*")


def token_states(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Save the last-layer hidden state at every token position of each fixed-length prompt."""
    output_path = new_scratch_path(spark, "states")
    return embed.save_token_states(
        spark, PROCESSED_ROWS.path_in(data_dir), output_path, model=model
    )


def pooled_states(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Pool each prompt's hidden states by last non-padding token and by masked mean."""
    pooled = inference.pooled_states(clean_prompt("prompt"), model).alias("pooled")
    prompts = repartition_small_scan(
        PROCESSED_ROWS.load(spark, data_dir).dropna(subset="prompt")
    )
    return prompts.select("row_id", pooled).select("row_id", "pooled.*")


def chat_generate(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Generate the next assistant message for each conversation."""
    return chat(CONVERSATIONS.load(spark, data_dir), model)


def complete_text(
    spark: SparkSession, data_dir: str, model: Model = STAND_IN
) -> DataFrame:
    """Generate a completion for each document."""
    generated = inference.complete("text", model).alias("generated")
    documents = repartition_small_scan(DOCUMENTS.load(spark, data_dir))
    return documents.select("doc_id", generated).select("doc_id", "generated.*")
