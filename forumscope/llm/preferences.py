"""Format pairs of chosen and rejected conversations for preference training.

Methods such as DPO (Rafailov et al., 2023) expect a pair's common prefix as the prompt, plus the
two completions with loss masks that select only the assistant's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.llm.batches import (
    SLICE_BYTES,
    group_offsets,
    chunk_ranges,
    to_list_array,
)
from forumscope.llm.corpus import broadcast_if_small, sanitize_text
from forumscope.llm.tokens import Encoder, SharedTokenizer
from forumscope.operators.keyed import lookup
from forumscope.operators.numbering import number_rows_within_groups
from forumscope.sources.scratch import materialize
from forumscope.tasks import map_batches

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1_000

_SCHEMA = (
    "conv_id bigint, part int, n_prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, role, ``after_role``, text and ``end``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    default_role: str = "user"

    def segments(self, turns: Column) -> Column:
        """Render each turn as a header and a body, each with ``text`` and a ``trained`` flag."""

        def make_segment(is_trained: Column, *texts: Column) -> Column:
            return F.struct(F.concat(*texts).alias("text"), is_trained.alias("trained"))

        def render_turn(turn: Column) -> Column:
            return F.array(
                make_segment(
                    F.lit(False),
                    F.lit(self.start),
                    turn["role"],
                    F.lit(self.after_role),
                ),
                make_segment(
                    turn["role"] == self.trained_role, turn["text"], F.lit(self.end)
                ),
            )

        return F.flatten(F.transform(turns, render_turn))


def _build_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render both sides' segments for each ``conv_id`` and ``part``.

    ``differs_after`` is the common prefix length in segments, or null if the sides are identical.
    """
    turn = F.struct(F.isnull("turn"), "turn", "role", "text")
    grouped_turns = turns.groupBy("conv_id", "part").agg(
        *(
            F.collect_set(F.when(F.col("side") == side, turn)).alias(side)
            for side in SIDES
        )
    )
    rendered = grouped_turns.withColumns(
        {side: template.segments(F.sort_array(side)) for side in SIDES}
    )
    first_difference = F.array_position(
        F.zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False
    )
    return rendered.withColumn(
        "differs_after", (F.nullifzero(first_difference) - 1).cast("int")
    )


def _build_long_conversation_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Apply :func:`_build_parts` to conversations of any length, sorted and split across tasks."""
    order = [F.asc_nulls_last("turn"), "role", "text"]
    numbered = number_rows_within_groups(
        turns.distinct(), ["conv_id", "side"], order, "place"
    )
    part = F.floor((F.col("place") - 1) / turns_per_part).cast("int")
    parts = materialize(
        _build_parts(numbered.withColumn("part", part), template), "conversation-parts"
    )
    divergence_points = (
        parts.dropna(subset="differs_after")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    differs_after = F.when(F.col("part") > F.col("fork"), 0).otherwise(
        F.col("differs_after")
    )
    return (
        lookup(parts, divergence_points, ["conv_id"])
        .withColumn("differs_after", differs_after)
        .drop("fork")
    )


def _encode_segments(segments: pa.ListArray, encoder: Encoder) -> list[pa.Array]:
    """Return the text, token ids and loss mask of each segment list. Tokens never span segments."""
    texts, is_trained = segments.flatten().flatten()
    n_segments = segments.value_lengths().to_numpy()
    ids, sizes = encoder(texts)
    n_tokens = np.diff(group_offsets(sizes)[group_offsets(n_segments)])
    mask = np.repeat(is_trained.to_numpy(zero_copy_only=False), sizes)
    joined_texts = pc.binary_join(to_list_array(texts, n_segments), "")
    return [
        joined_texts,
        to_list_array(ids.astype(np.int32), n_tokens),
        to_list_array(mask, n_tokens),
    ]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one preference row per ``conv_id`` from the chosen and rejected turns.

    Both inputs have the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``prompt`` contains the ``n_prompt_turns`` leading turns that match in role and text, plus the
    next header if both sides continue with the same role. ``chosen`` and ``rejected`` contain the
    completions. All three have token ``_ids``; the last two have a ``_mask`` that is true for the
    assistant's text and end markers.

    A pair longer than ``turns_per_part`` turns is split into multiple rows, numbered by ``part``;
    concatenate the parts to recover each column. No task needs to hold more than one part at once.

    Turns are ordered by ``turn``, nulls last, then by role and text. Rows are deduplicated, a null
    role uses the template's default, a null text is treated as empty, and rows with a null
    ``conv_id`` are dropped. Identical conversations go entirely into the prompt, and a missing side
    has an empty completion.
    """
    columns = [
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce(F.make_valid_utf8("role"), F.lit(template.default_role)).alias(
            "role"
        ),
        sanitize_text().alias("text"),
    ]
    turns = chosen.select(*columns, F.lit(SIDES[0]).alias("side"))
    turns = turns.union(rejected.select(*columns, F.lit(SIDES[1]))).dropna(
        subset="conv_id"
    )
    long_sides = (
        turns.groupBy("conv_id", "side").count().filter(F.col("count") > turns_per_part)
    )
    long_conv_ids = materialize(long_sides.select("conv_id"), "long-conversations")
    has_long_convs = not long_conv_ids.isEmpty()
    long_conv_ids = broadcast_if_small(long_conv_ids)
    short_conv_turns = turns.join(long_conv_ids, "conv_id", "left_anti")
    parts = _build_parts(short_conv_turns.withColumn("part", F.lit(0)), template)
    if has_long_convs:
        long_conv_turns = turns.join(long_conv_ids, "conv_id", "left_semi")
        parts = parts.unionByName(
            _build_long_conversation_parts(long_conv_turns, template, turns_per_part)
        )

    prefix_length = F.coalesce("differs_after", F.size("chosen"))
    examples = parts.select(
        "conv_id",
        "part",
        F.shiftright(prefix_length, 1).alias("n_prompt_turns"),
        F.slice("chosen", 1, prefix_length).alias("prompt"),
        *(F.slice(side, prefix_length + 1, F.size(side)).alias(side) for side in SIDES),
        F.octet_length(F.concat_ws("", "chosen.text", "rejected.text")).alias(
            "n_bytes"
        ),
    )
    tokenizer = SharedTokenizer(chosen.sparkSession, tokenizer_path)
    field_names = [field.split()[0] for field in _SCHEMA.split(",")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_ranges(batch["n_bytes"].to_numpy(), SLICE_BYTES):
                rows, encoder = batch.slice(start, stop - start), tokenizer.encoder()
                prompt, *completions = (
                    _encode_segments(rows[name], encoder) for name in ("prompt", *SIDES)
                )
                yield pa.record_batch(
                    [*rows.columns[:3], *prompt[:2], *completions[0], *completions[1]],
                    field_names,
                )

    return map_batches(examples, encode, _SCHEMA)
