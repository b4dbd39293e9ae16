"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forumscope.llm.batches import get_bytes_and_offsets, group_offsets
from forumscope.tasks import to_values

DEFAULT_FILE = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_TEXTS_PER_CALL = 2_000
_PROBE_TEXT = "  It's 12 o'clock,\tsaid\r\n\nZoë ...  ́twice\x0b\x0c 's "


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    Many tokenizers discard whitespace and encode each word independently. For those, token ids are
    cached per word, so about 90% of the text bypasses the tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable parallelism: a task has one core, and each extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Store the cache as two Arrow arrays, which use a quarter of the memory of a dict.
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        self.by_word = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    def _encode_words(self, unique_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_misses = np.setdiff1d(
            np.arange(len(unique_words)), input_indices[cache_hits], assume_unique=True
        )
        new_words = unique_words.take(cache_misses)
        new_ids = pa.array(self._encode(to_values(new_words)), pa.large_binary())
        if len(self._words) < _MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)])
        order = np.concatenate([input_indices[cache_hits], cache_misses]).argsort()
        return pa.concat_arrays([self._ids.take(cache_hits), new_ids]).take(order)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of non-null ``texts`` and the token count per text."""
        if self.by_word:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            ids_by_word = self._encode_words(words.dictionary.cast(pa.string()))
            data, offsets = get_bytes_and_offsets(ids_by_word.take(words.indices))
            offsets = offsets[group_offsets(word_lists.value_lengths().to_numpy())]
        else:
            data, offsets = get_bytes_and_offsets(
                pa.array(self._encode(to_values(texts)), pa.large_binary())
            )
        return data.view(ID_TYPE), np.diff(offsets) // ID_TYPE.itemsize


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


class SharedTokenizer:
    """Broadcasts a tokenizer file so that executors do not need a local copy.

    ``path`` is local to the driver and defaults to :data:`DEFAULT_FILE` in ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = spark.sparkContext.broadcast(
            file.read_text(encoding="utf-8")
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder, whose word cache is reused across tasks."""
        return _get_cached_encoder(self._definition.value)
