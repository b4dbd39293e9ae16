"""Queries that render, clean and inspect prompt text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.functions.prompts import (
    clean_prompt,
    decode_prompt_list,
    render_prompt,
    split_prompt,
)
from forumscope.functions.text import word_count
from forumscope.operators.inference import summarise_token_lengths
from forumscope.sources.tables import COMMUNITY_RECORDS, PROCESSED_ROWS


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each community record as a tagged prompt for embedding."""
    records = COMMUNITY_RECORDS.load(spark, data_dir)
    return records.select("record_id", "name", render_prompt().alias("prompt"))


def clean_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored prompt to plain text for model input."""
    df = PROCESSED_ROWS.load(spark, data_dir)
    return df.select("row_id", clean_prompt("prompt").alias("prompt_clean"))


def split_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored prompt into its tagged lines for inspection."""
    lines = F.posexplode(split_prompt("prompt")).alias("pos", "piece")
    return PROCESSED_ROWS.load(spark, data_dir).select("row_id", lines)


def decode_prompt_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prompts stored as stringified lists back into their original texts."""
    df = PROCESSED_ROWS.load(spark, data_dir)
    decoded = df.select("row_id", decode_prompt_list("prompt").alias("texts"))
    return decoded.withColumn("n_texts", F.array_size("texts"))


def first_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prompt with the lowest id, as a spot check before a long run."""
    df = PROCESSED_ROWS.load(spark, data_dir)
    return df.select("row_id", "name", "prompt").orderBy("row_id").limit(1)


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prompt truncation and padding at a fixed sequence length, measured in words."""
    return summarise_token_lengths(
        PROCESSED_ROWS.load(spark, data_dir), word_count(clean_prompt("prompt"))
    )
