"""The language model interface used by jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np


class Message(NamedTuple):
    role: str
    content: str


class Completion(NamedTuple):
    text: str
    n_tokens: int


class Model:
    """Base class for models. Override the methods that your jobs use.

    Instances are pickled into every task, so they should hold only configuration. Load weights or
    open connections lazily, and cache them for the lifetime of the worker process.
    """

    #: Stored with every embedding, because embeddings from different models are not comparable.
    model_id: str
    #: Maximum number of texts per call. Texts are never null.
    batch_size: int = 64
    #: Token id used to right-pad sequences.
    pad_id: int = 0

    def tokenize(self, texts: list[str]) -> Sequence[Sequence[int]]:
        """Return the token ids of each text, without truncation."""
        raise NotImplementedError(f"{type(self).__name__} does not tokenise.")

    def embed(self, texts: list[str]) -> np.ndarray:
        """Return a matrix with one embedding per text."""
        raise NotImplementedError(f"{type(self).__name__} does not embed.")

    def token_states(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> np.ndarray:
        """Return the last layer's hidden states, with shape (batch, sequence, dimension)."""
        raise NotImplementedError(
            f"{type(self).__name__} does not expose token states."
        )

    def complete(self, prompts: list[str], max_new_tokens: int) -> Sequence[Completion]:
        """Generate a completion for each prompt."""
        raise NotImplementedError(f"{type(self).__name__} does not complete text.")

    def chat(self, messages: Iterable[Message], max_new_tokens: int) -> str | None:
        """Generate a conversation's next message. ``messages`` is ordered and single-pass."""
        raise NotImplementedError(f"{type(self).__name__} does not chat.")
