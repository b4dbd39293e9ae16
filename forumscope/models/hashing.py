"""A deterministic stub language model that lets every job run without model weights."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumscope.models.base import Completion, Message, Model


@lru_cache(maxsize=1 << 18)
def _hash_word(word: str) -> int:
    return int.from_bytes(
        hashlib.md5(word.encode(), usedforsecurity=False).digest()[:4], "big"
    )


@dataclass(frozen=True)
class HashingModel(Model):
    """Signed feature hashing of words (Weinberger et al., 2009).

    Texts are split on ASCII whitespace. Each token adds +1 or -1 to one dimension of a cumulative
    sum, which serves as the hidden state. Generation echoes its input. Texts that share words get
    similar embeddings, but the similarity is lexical, not semantic.
    """

    model_id: str = "stand-in"
    dimension: int = 64
    vocabulary_size: int = 50_000
    batch_size: int = 10_000

    def tokenize(self, texts: list[str]) -> list[np.ndarray]:
        text_indices, ids = self._tokens(texts)
        return np.split(ids, np.searchsorted(text_indices, np.arange(1, len(texts))))

    def embed(self, texts: list[str]) -> np.ndarray:
        text_indices, ids = self._tokens(texts)
        flat_indices = text_indices * self.dimension + ids % self.dimension
        sums = np.bincount(
            flat_indices, self._signs(ids), minlength=len(texts) * self.dimension
        )
        return sums.reshape(len(texts), self.dimension)

    def token_states(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> np.ndarray:
        deltas = np.zeros((*input_ids.shape, self.dimension), dtype=np.float32)
        signs = self._signs(input_ids) * attention_mask
        np.put_along_axis(
            deltas, input_ids[..., None] % self.dimension, signs[..., None], axis=2
        )
        return np.cumsum(deltas, axis=1, out=deltas)

    def complete(self, prompts: list[str], max_new_tokens: int) -> list[Completion]:
        # bytes.split uses only ASCII whitespace; str.split would also split on Unicode whitespace.
        token_lists = (
            prompt.encode().split(None, max_new_tokens)[:max_new_tokens]
            for prompt in prompts
        )
        return [
            Completion(b" ".join(tokens).decode(), len(tokens))
            for tokens in token_lists
        ]

    def chat(self, messages: Iterable[Message], max_new_tokens: int) -> str | None:
        last_prompt = deque(
            (message.content for message in messages if message.role == "user"),
            maxlen=1,
        )
        return (
            self.complete(list(last_prompt), max_new_tokens)[0].text
            if last_prompt
            else None
        )

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and token id of every token, in order."""
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(_hash_word, distinct_words), dtype=np.int64)
        # Leading or trailing whitespace produces empty strings, which are not tokens.
        distinct_ids = np.where(
            distinct_words == "", 0, 1 + hashes % self.vocabulary_size
        )
        ids = distinct_ids.astype(np.int32)[words.indices.to_numpy()]
        is_token = ids > 0
        return pc.list_parent_indices(word_lists).to_numpy()[is_token], ids[is_token]

    def _signs(self, ids: np.ndarray) -> np.ndarray:
        return 1 - 2 * (ids // self.dimension % 2)


STAND_IN = HashingModel()
WIDE_STAND_IN = HashingModel("stand-in-128", dimension=128)
