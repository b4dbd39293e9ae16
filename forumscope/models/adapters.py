"""Adapters for model backends. Their libraries are imported lazily on the executors."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np

from forumscope.models.base import Completion, Message, Model


@cache
def _load_tokenizer_file(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class TokenizerFile(Model):
    """A ``tokenizer.json`` file that is present on every executor. It pads with ``end_token``."""

    path: str
    end_token: str = "<|endoftext|>"
    batch_size: int = 1_024

    @property
    def pad_id(self) -> int:
        return _load_tokenizer_file(self.path).token_to_id(self.end_token)

    def tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in _load_tokenizer_file(self.path).encode_batch(texts)
        ]


@cache
def _load_transformer(model_id: str):
    import torch
    import transformers

    tokenizer = transformers.AutoTokenizer.from_pretrained(model_id)
    tokenizer.pad_token = tokenizer.eos_token
    model = transformers.AutoModelForCausalLM.from_pretrained(
        model_id, torch_dtype=torch.bfloat16, device_map="auto"
    )
    return tokenizer, model.eval().requires_grad_(False)


@dataclass(frozen=True)
class TransformersModel(Model):
    """A causal language model that runs on the executors. Embeddings use last-token pooling."""

    model_id: str
    batch_size: int = 64

    @property
    def pad_id(self) -> int:
        return _load_transformer(self.model_id)[0].eos_token_id

    def tokenize(self, texts: list[str]) -> list[list[int]]:
        return _load_transformer(self.model_id)[0](texts)["input_ids"]

    def embed(self, texts: list[str]) -> np.ndarray:
        tokenizer, _ = _load_transformer(self.model_id)
        # Some tokenizers return no tokens for an empty string, leaving no hidden state to pool.
        texts = [text or tokenizer.eos_token for text in texts]
        batch = tokenizer(
            texts, padding=True, padding_side="right", return_tensors="np"
        )
        hidden_states = self._last_layer(batch["input_ids"], batch["attention_mask"])
        last_positions = (batch["attention_mask"].sum(axis=1) - 1).tolist()
        return (
            hidden_states[list(range(len(texts))), last_positions].float().cpu().numpy()
        )

    def token_states(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> np.ndarray:
        return self._last_layer(input_ids, attention_mask).float().cpu().numpy()

    def complete(self, prompts: list[str], max_new_tokens: int) -> list[Completion]:
        tokenizer, _ = _load_transformer(self.model_id)
        prompts = [prompt or tokenizer.eos_token for prompt in prompts]
        batch = tokenizer(
            prompts, padding=True, padding_side="left", return_tensors="pt"
        )
        return self._generate(batch, max_new_tokens)

    def chat(self, messages: Iterable[Message], max_new_tokens: int) -> str | None:
        turns = [message._asdict() for message in messages]
        if not turns:
            return None
        batch = _load_transformer(self.model_id)[0].apply_chat_template(
            turns, add_generation_prompt=True, return_dict=True, return_tensors="pt"
        )
        return self._generate(batch, max_new_tokens)[0].text

    def _last_layer(self, input_ids: np.ndarray, attention_mask: np.ndarray):
        import torch

        _, model = _load_transformer(self.model_id)
        ids, mask = (
            torch.tensor(array, dtype=torch.long, device=model.device)
            for array in (input_ids, attention_mask)
        )
        return model.base_model(input_ids=ids, attention_mask=mask).last_hidden_state

    def _generate(self, batch, max_new_tokens: int) -> list[Completion]:
        tokenizer, model = _load_transformer(self.model_id)
        # Use greedy decoding so that task retries produce the same output.
        sequences = model.generate(
            **batch.to(model.device),
            max_new_tokens=max_new_tokens,
            do_sample=False,
            pad_token_id=self.pad_id,
        )
        return [
            Completion(
                tokenizer.decode(ids, skip_special_tokens=True),
                int((ids != self.pad_id).sum()),
            )
            for ids in sequences[:, batch["input_ids"].shape[1] :]
        ]


def post_json(url: str, request: dict, timeout_seconds: float = 600) -> dict:
    http_request = urllib.request.Request(
        url, json.dumps(request).encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(http_request, timeout=timeout_seconds) as response:
        return json.load(response)


@dataclass(frozen=True)
class OllamaModel(Model):
    """A model served by the Ollama HTTP API, by default on each executor's localhost."""

    model_id: str
    url: str = "http://localhost:11434"
    batch_size: int = 64
    post: Callable[[str, dict], dict] = post_json

    def embed(self, texts: list[str]) -> np.ndarray:
        return np.array(self._call("embed", input=texts, truncate=False)["embeddings"])

    def complete(self, prompts: list[str], max_new_tokens: int) -> list[Completion]:
        results = (
            self._generate("generate", max_new_tokens, prompt=prompt)
            for prompt in prompts
        )
        return [
            Completion(result["response"], result.get("eval_count", 0))
            for result in results
        ]

    def chat(self, messages: Iterable[Message], max_new_tokens: int) -> str | None:
        turns = [message._asdict() for message in messages]
        if not turns:
            return None
        return self._generate("chat", max_new_tokens, messages=turns)["message"][
            "content"
        ]

    def _generate(self, endpoint: str, max_new_tokens: int, **request) -> dict:
        options = {"num_predict": max_new_tokens, "temperature": 0}
        return self._call(endpoint, stream=False, options=options, **request)

    def _call(self, endpoint: str, **request) -> dict:
        return self.post(
            f"{self.url}/api/{endpoint}", {"model": self.model_id, **request}
        )
