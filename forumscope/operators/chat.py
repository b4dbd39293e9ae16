"""Generate the next message of each conversation.

Spark sorts the messages and streams them to the model, so conversations are never collected in
memory. The model needs the full history, so each conversation is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.models import STAND_IN, Message, Model
from forumscope.operators.inference import MAX_NEW_TOKENS
from forumscope.tasks import map_batches, to_values

_GENERATION_BATCH_SIZE = 1_000


def chat(
    conversations: DataFrame,
    model: Model = STAND_IN,
    max_new_tokens: int = MAX_NEW_TOKENS,
) -> DataFrame:
    """Generate a ``reply`` for each ``conv_id`` from rows of ``turn``, ``role`` and ``text``.

    Rows are deduplicated. Incomplete rows are skipped, but their conversation is still processed.
    """
    is_valid = F.isnotnull("turn") & F.isnotnull("role") & F.isnotnull("text")
    message_cols = [
        F.when(is_valid, F.col(name)).alias(name) for name in ("turn", "role", "text")
    ]
    messages = conversations.select("conv_id", *message_cols).distinct()
    counts = messages.groupBy("conv_id").agg(F.count("turn").alias("n_messages"))

    def generate_reply(rows: Iterator[tuple]) -> str | None:
        history = (Message(role, text) for _, role, text in rows if role is not None)
        return model.chat(history, max_new_tokens)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(to_values, batch.columns)))
        results = (
            (conv_id, generate_reply(group))
            for conv_id, group in groupby(rows, itemgetter(0))
        )
        result_type = pa.struct({"conv_id": pa.int64(), "reply": pa.string()})
        while chunk := list(islice(results, _GENERATION_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))

    ordered = messages.repartition("conv_id").sortWithinPartitions(*messages.columns)
    replies = map_batches(
        ordered.drop("turn"), process_partition, "conv_id bigint, reply string"
    )
    return counts.join(replies, "conv_id", "left").select(
        *counts.columns, F.lit("assistant").alias("reply_role"), "reply"
    )
