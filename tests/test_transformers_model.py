"""Tests for the in-process model adapter, using fake torch and transformers modules."""

import sys
from types import SimpleNamespace

import numpy as np
import pytest

from forumscope.models import Message, TransformersModel, adapters

EOS_TOKEN_ID = 99


class FakeTensor(np.ndarray):
    def float(self):
        return self.astype(np.float32)

    def cpu(self):
        return self

    def numpy(self):
        return np.asarray(self)


class FakeBatch(dict):
    def to(self, device):
        return self


class FakeTokenizer:
    """Tokenizer that parses whitespace-separated integers as token IDs."""

    eos_token, eos_token_id, pad_token = str(EOS_TOKEN_ID), EOS_TOKEN_ID, None

    def __call__(self, texts, padding=False, padding_side=None, return_tensors=None):
        sequences = [[int(word) for word in text.split()] for text in texts]
        if not padding:
            return FakeBatch(input_ids=sequences)
        mask = np.arange(max(map(len, sequences))) < np.array(
            [[len(seq)] for seq in sequences]
        )
        mask = {"right": mask, "left": mask[:, ::-1]}[padding_side]
        token_ids = np.full(mask.shape, int(self.pad_token))
        token_ids[mask] = sum(sequences, [])
        return FakeBatch(input_ids=token_ids, attention_mask=mask.astype(int))

    def apply_chat_template(
        self, messages, add_generation_prompt, return_dict, return_tensors
    ):
        return self(
            [" ".join(message["content"] for message in messages)], True, "left"
        )

    def decode(self, token_ids, skip_special_tokens):
        return " ".join(
            str(token_id) for token_id in token_ids if token_id != EOS_TOKEN_ID
        )


class FakeModel:
    """Model that uses cumulative ID sums as hidden states and generates last ID + 1, then EOS."""

    device = "cpu"

    def eval(self):
        return self

    def requires_grad_(self, requires_grad):
        return self

    def base_model(self, input_ids, attention_mask):
        return SimpleNamespace(
            last_hidden_state=input_ids.cumsum(axis=1)[..., None].view(FakeTensor)
        )

    def generate(
        self, input_ids, attention_mask, max_new_tokens, do_sample, pad_token_id
    ):
        assert not do_sample
        return np.column_stack(
            [input_ids, input_ids[:, -1] + 1, [pad_token_id] * len(input_ids)]
        )


@pytest.fixture
def model(monkeypatch):
    torch = SimpleNamespace(
        long=int, bfloat16=float, tensor=lambda data, **_: np.array(data)
    )
    transformers = SimpleNamespace(
        AutoTokenizer=SimpleNamespace(from_pretrained=lambda _: FakeTokenizer()),
        AutoModelForCausalLM=SimpleNamespace(
            from_pretrained=lambda _, **options: FakeModel()
        ),
    )
    monkeypatch.setitem(sys.modules, "torch", torch)
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    yield TransformersModel("made-up")
    adapters._load_transformer.cache_clear()


def test_embedding_is_hidden_state_of_last_non_padding_token(model):
    assert model.embed(["1 2 3", "4", f"5 {EOS_TOKEN_ID}", ""]).tolist() == [
        [6],
        [4],
        [5 + EOS_TOKEN_ID],
        [EOS_TOKEN_ID],
    ]


def test_returns_token_ids_and_hidden_states(model):
    assert (model.tokenize(["1 2", ""]), model.pad_id) == ([[1, 2], []], EOS_TOKEN_ID)
    assert model.token_states(np.array([[1, 2]]), np.array([[1, 1]])).tolist() == [
        [[1], [3]]
    ]


def test_generation_continues_from_last_token_of_each_prompt(model):
    assert model.complete(["1 2 3", "7", ""], 5) == [
        ("4", 1),
        ("8", 1),
        (str(EOS_TOKEN_ID + 1), 1),
    ]
    assert model.chat(iter([Message("system", "1"), Message("user", "5")]), 5) == "6"
    assert model.chat(iter([]), 5) is None
