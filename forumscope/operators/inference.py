"""Batch inference on columns. Spark distributes the rows and each task calls the model in batches.

Null text is never passed to the model and produces a null result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.models import STAND_IN, Model
from forumscope.operators.quantiles import (
    compute_cumulative_counts,
    percentile_from_counts,
)
from forumscope.tasks import batch_udf, from_matrix, map_batches, to_values

SEQUENCE_LENGTH = 160
STATE_BATCH_SIZE = 64
MAX_NEW_TOKENS = 256


def _call_model(
    text: Column | str,
    batch_size: int,
    predict_fn: Callable[[list[str]], pa.Array],
    data_type: str,
) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        non_null_texts = texts.drop_null()
        if not len(non_null_texts):
            return pa.nulls(len(texts))
        results = [
            predict_fn(to_values(non_null_texts[start : start + batch_size]))
            for start in range(0, len(non_null_texts), batch_size)
        ]
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        return pa.concat_arrays(results).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    return batch_udf(predict_batch, data_type)(text)


def embed(text: Column | str, model: Model = STAND_IN) -> Column:
    """The model's vector for the whole text, as ``array<float>``."""

    def embed_batch(texts: list[str]) -> pa.Array:
        return from_matrix(np.asarray(model.embed(texts), dtype=np.float32))

    return _call_model(text, model.batch_size, embed_batch, "array<float>")


def count_tokens(text: Column | str, model: Model = STAND_IN) -> Column:
    def count_batch_tokens(texts: list[str]) -> pa.Array:
        return pa.array(map(len, model.tokenize(texts)), pa.int32())

    return _call_model(text, model.batch_size, count_batch_tokens, "int")


def _tokenize_and_pad(
    model: Model, texts: list[str], length: int
) -> tuple[np.ndarray, np.ndarray]:
    input_ids = np.full((len(texts), length), model.pad_id, dtype=np.int32)
    mask = np.zeros_like(input_ids)
    for row, ids in enumerate(model.tokenize(texts)):
        input_ids[row, : len(ids)] = ids[:length]
        mask[row, : len(ids)] = 1
    return input_ids, mask


def fixed_tokens(
    text: Column | str, model: Model = STAND_IN, length: int = SEQUENCE_LENGTH
) -> Column:
    """Tokenize text into a struct of ``input_ids`` and ``attention_mask``.

    Both arrays are truncated or right-padded to ``length``.
    """

    def tokenize_batch(texts: list[str]) -> pa.Array:
        arrays = [
            from_matrix(matrix) for matrix in _tokenize_and_pad(model, texts, length)
        ]
        return pa.StructArray.from_arrays(arrays, ["input_ids", "attention_mask"])

    data_type = "struct<input_ids: array<int>, attention_mask: array<int>>"
    return _call_model(text, model.batch_size, tokenize_batch, data_type)


def token_states(
    df: DataFrame,
    key: str,
    text: Column,
    model: Model = STAND_IN,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the hidden ``state`` at each ``pos`` of every non-null text, including padding."""
    texts = df.select(key, text.alias("text")).dropna(subset="text")
    batch_size = min(model.batch_size, STATE_BATCH_SIZE)

    def compute_partition_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                minibatch = batch.slice(start, batch_size)
                input_ids, mask = _tokenize_and_pad(
                    model, to_values(minibatch["text"]), length
                )
                states = np.asarray(
                    model.token_states(input_ids, mask), dtype=np.float32
                )
                row_indices, positions = np.indices(input_ids.shape, dtype=np.int32)
                yield pa.record_batch(
                    {
                        key: minibatch[key].take(row_indices.ravel()),
                        "pos": positions.ravel(),
                        "token_id": input_ids.ravel(),
                        "attention": mask.ravel(),
                        "state": from_matrix(states.reshape(input_ids.size, -1)),
                    }
                )

    token_schema = "pos int, token_id int, attention int, state array<float>"
    return map_batches(
        texts,
        compute_partition_states,
        f"{texts.select(key).schema.toDDL()}, {token_schema}",
    )


def pooled_states(
    text: Column | str, model: Model = STAND_IN, length: int = SEQUENCE_LENGTH
) -> Column:
    """Return a struct of ``n_tokens``, ``last_state`` and ``mean_state`` over non-padding tokens.

    Padding is identified by the attention mask, since the padding id may also end a text. Pooling
    runs in the same UDF as the model, so the much larger per-token states never leave the worker.
    """

    def pool_batch(texts: list[str]) -> pa.Array:
        input_ids, mask = _tokenize_and_pad(model, texts, length)
        states = np.asarray(model.token_states(input_ids, mask), dtype=np.float32)
        n_tokens = mask.sum(axis=1, dtype=np.int32)
        last_state = np.where(
            n_tokens[:, None] > 0, states[np.arange(len(texts)), n_tokens - 1], 0
        )
        state_sum = states.sum(axis=1, dtype=np.float64, where=mask[..., None] == 1)
        mean_state = state_sum / np.maximum(n_tokens, 1)[:, None]
        return pa.StructArray.from_arrays(
            [n_tokens, from_matrix(last_state), from_matrix(mean_state)],
            ["n_tokens", "last_state", "mean_state"],
        )

    data_type = (
        "struct<n_tokens: int, last_state: array<float>, mean_state: array<double>>"
    )
    return _call_model(
        text, min(model.batch_size, STATE_BATCH_SIZE), pool_batch, data_type
    )


def summarise_token_lengths(
    df: DataFrame, n_tokens: Column, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row of token count, truncation and padding statistics for a fixed ``length``."""
    tokens, n = F.col("tokens"), F.col("n")
    totals = {
        "n_prompts": n,
        "n_truncated": F.when(tokens > length, n),
        "lost_tokens": F.when(tokens > length, n * (tokens - length)),
        "padding_tokens": F.when(tokens < length, n * (length - tokens)),
    }
    return compute_cumulative_counts(
        df.select(n_tokens.alias("tokens")), [], "tokens"
    ).agg(
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in totals.items()),
        percentile_from_counts("tokens", 50).alias("p50_tokens"),
        percentile_from_counts("tokens", 99).alias("p99_tokens"),
        F.max(tokens).alias("max_tokens"),
    )


def complete(
    prompt: Column | str, model: Model = STAND_IN, max_new_tokens: int = MAX_NEW_TOKENS
) -> Column:
    """Return a struct of the model's ``completion`` and its token count ``n_new_tokens``."""

    def complete_batch(prompts: list[str]) -> pa.Array:
        fields = pa.struct([("completion", pa.string()), ("n_new_tokens", pa.int32())])
        return pa.array(
            [tuple(result) for result in model.complete(prompts, max_new_tokens)],
            fields,
        )

    data_type = "struct<completion: string, n_new_tokens: int>"
    return _call_model(prompt, model.batch_size, complete_batch, data_type)
