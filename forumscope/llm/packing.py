"""Pack documents into training sequences, splitting only those longer than a sequence.

Motivated by Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only the histogram
of piece lengths is collected to the driver. The resulting packing plan is a small slot table, and
each piece is joined to its slot by its global rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.llm.batches import (
    SMALL_BATCH_CONFIG,
    group_offsets,
    group_indices,
    positions_in_group,
    slice_text_batches,
    to_binary_array,
)
from forumscope.llm.corpus import sanitize_text
from forumscope.llm.packing_plan import plan_sequences
from forumscope.llm.tokens import SharedTokenizer
from forumscope.operators.numbering import number_rows
from forumscope.session import temporary_settings
from forumscope.sources.scratch import materialize
from forumscope.tasks import map_batches

SEQUENCE_TOKENS = 2_048

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "n_ranks",
    "uses",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Each row has ``doc_id``, the ``piece`` index, the ``start`` and ``length`` of its tokens, and
    their ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the
    EOS token. The input is not deduplicated, so duplicate rows produce duplicate pieces.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, sizes = tokenizer.encoder()(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), eos_id)
            sizes = sizes + 1
            n_pieces = -(-sizes // capacity)
            doc_indices = group_indices(n_pieces)
            piece_indices = positions_in_group(n_pieces)
            lengths = np.minimum(
                sizes[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, chunk_texts, schema)


def _build_slot_table(demand: np.ndarray) -> pa.Table:
    """Map rank ranges to sequences and offsets, with one row per configuration and length."""
    next_rank = group_offsets(demand).tolist()
    next_sequence = 0
    slots = []
    for configuration, n_sequences in plan_sequences(demand).items():
        offset = 0
        for length, count in Counter(configuration).items():
            n_ranks = n_sequences * count
            slots.append(
                (length, next_rank[length], n_ranks, count, next_sequence, offset)
            )
            next_rank[length] += n_ranks
            offset += length * count
        next_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack pieces, assigning each a zero-based ``sequence_id`` and a contiguous ``offset``.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are
    preserved. Pieces of equal length are placed in id order. Empty input returns no rows.
    """
    with temporary_settings(pieces.sparkSession, SMALL_BATCH_CONFIG):
        pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in pieces.groupBy(length_or_zero).count().collect():
        demand[length] = n_pieces
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}.")

    # Range partitioning avoids skew by spreading even the most frequent length across many tasks.
    sorted_pieces = pieces.orderBy("length", "doc_id", "piece").select(
        F.struct("*").alias("piece")
    )
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(demand)))
    length = F.col("piece.length")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    join_condition = (
        (length == F.col("slot_length"))
        & (rank_in_slot >= 0)
        & (rank_in_slot < F.col("n_ranks"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("uses")
    )
    offset = F.col("first_offset") + rank_in_slot % F.col("uses") * length
    return (
        number_rows(sorted_pieces, "rank")
        .join(slots, join_condition)
        .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``."""
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
