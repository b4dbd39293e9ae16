"""Tests for model inference in jobs and for model adapters. Texts and chat turns are synthetic."""

import os

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from forumscope.models import HashingModel, Message, Model, OllamaModel, TokenizerFile
from forumscope.operators import inference
from forumscope.operators.chat import chat
from forumscope.plans.posts import embed_posts, refresh_embeddings
from forumscope.queries.posts_sql import POST_EMBEDDINGS
from forumscope.sources.tables import POSTS
from tests import plain
from tests.odd_rows import TEXTS
from tests.support import assert_same_table, evaluate, run_sql


@pytest.mark.parametrize("batch_size", [1, 3, 1_000])
def test_embeddings_are_independent_of_batch_size(spark, batch_size):
    model = HashingModel(batch_size=batch_size)
    texts = TEXTS * 10
    assert evaluate(spark, lambda text: inference.embed(text, model), texts) == [
        None if text is None else plain.stub_embedding(text) for text in texts
    ]


@pytest.mark.parametrize(
    "call",
    [
        inference.embed,
        inference.fixed_tokens,
        inference.pooled_states,
        inference.complete,
    ],
)
def test_model_is_not_called_for_null_text(spark, call):
    assert evaluate(spark, lambda text: call(text, Model()), [None, None]) == [
        None,
        None,
    ]


def test_token_states_are_computed_in_batches_of_64(spark):
    class BatchSizeModel(HashingModel):
        def token_states(self, input_ids, attention_mask):
            return len(input_ids) * attention_mask[..., None]

    df = spark.range(0, 65, 1, 1)
    states = inference.token_states(
        df, "id", F.lit("word"), BatchSizeModel(), length=2
    ).collect()
    assert [row.state for row in states] == [[64], [0]] * 64 + [[1], [0]]


def test_pooling_uses_attention_mask_instead_of_pad_id(spark):
    class EndTokenModel(Model):
        def tokenize(self, texts):
            return [[5, self.pad_id] if text else [] for text in texts]

        def token_states(self, input_ids, attention_mask):
            return np.where(attention_mask, attention_mask.cumsum(axis=1), np.nan)[
                ..., None
            ]

    pooled = evaluate(
        spark, lambda text: inference.pooled_states(text, EndTokenModel()), ["a", ""]
    )
    assert pooled == [
        {"n_tokens": 2, "last_state": [2.0], "mean_state": [1.5]},
        {"n_tokens": 0, "last_state": [0.0], "mean_state": [0.0]},
    ]


def test_chat_passes_full_conversation_in_order(spark):
    class TranscriptModel(HashingModel):
        def chat(self, messages, max_new_tokens):
            return " ".join(f"{role}:{content}" for role, content in messages)

    class FirstMessageModel(Model):
        def chat(self, messages, max_new_tokens):
            return next(iter(messages)).content

    turns = [(1, turn, "ab"[turn % 2], str(turn)) for turn in range(10_001)]
    turns_df = spark.createDataFrame(
        turns[::-1], "conv_id long, turn long, role string, text string"
    )
    transcript = " ".join(f"{role}:{text}" for _, _, role, text in turns)
    for model, expected_reply in (
        (TranscriptModel(), transcript),
        (FirstMessageModel(), "0"),
    ):
        assert chat(turns_df, model).collect() == [
            (1, 10_001, "assistant", expected_reply)
        ]


def test_incremental_refresh_embeds_only_new_and_updated_posts(spark, tmp_path):
    def refresh(run, texts, allowed_texts, model_id="m"):
        class AllowlistModel(HashingModel):
            def embed(self, batch):
                if not set(batch) <= allowed_texts:
                    raise ValueError(f"Unexpected call for {batch}")
                return super().embed(batch)

        rows = [
            (post_id, run, None, None, None, None, text)
            for post_id, text in enumerate(texts)
        ]
        posts_df = spark.createDataFrame(rows, POSTS.schema)
        embeddings_df = refresh_embeddings(
            posts_df, str(tmp_path), run=run, model=AllowlistModel(model_id)
        )
        return {row.post_id: row.embedded_in for row in embeddings_df.collect()}

    updated_texts = ["same", "edited", None, "new"]
    assert refresh(1, ["same", "draft", "lost"], {"same", "draft", "lost"}) == {
        0: 1,
        1: 1,
        2: 1,
    }
    with pytest.raises(PythonException, match="Unexpected call"):
        refresh(2, updated_texts, {"edited"})
    assert refresh(3, updated_texts, {"edited", "new"}) == {0: 1, 1: 3, 3: 3}
    assert refresh(4, updated_texts, set()) == {0: 1, 1: 3, 3: 3}
    assert refresh(5, updated_texts, set(updated_texts), model_id="another") == {
        0: 5,
        1: 5,
        3: 5,
    }


def test_embed_posts_recovers_from_worker_crashes(spark, sample_dir, tmp_path):
    max_batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))

    class CrashingModel(HashingModel):
        def embed(self, texts):
            # A partial batch is the last in its task, so the task has already produced rows.
            if TaskContext.get().attemptNumber() == 0 and len(texts) < max_batch_size:
                os._exit(1)
            return super().embed(texts)

    embeddings_df = embed_posts(
        spark, POSTS.path_in(sample_dir), str(tmp_path / "out"), model=CrashingModel()
    )
    assert_same_table(
        embeddings_df.drop("model_id").toArrow(), run_sql(POST_EMBEDDINGS, sample_dir)
    )


def test_tokenizer_file_pads_with_end_token(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "moss": 1, "fern": 2, "</s>": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    model = TokenizerFile(str(tmp_path / "tokenizer.json"), end_token="</s>")
    texts = ["fern oak", "moss " * 4]
    assert evaluate(
        spark, lambda text: inference.fixed_tokens(text, model, 3), texts
    ) == [
        {"input_ids": [2, 0, 3], "attention_mask": [1, 1, 0]},
        {"input_ids": [1, 1, 1], "attention_mask": [1, 1, 1]},
    ]


def test_ollama_model_builds_requests_and_parses_responses():
    requests_by_url = {}

    def fake_post(url, request):
        requests_by_url[url] = request
        return {
            "embeddings": [[0.5]],
            "response": "more",
            "eval_count": 1,
            "message": {"content": "hi"},
        }

    model = OllamaModel("small", url="http://models.example", post=fake_post)
    assert model.embed(["text"]).tolist() == [[0.5]]
    assert model.complete([""], 7) == [("more", 1)]
    assert model.chat(iter([Message("user", "hello")]), 7) == "hi"
    embed_request, generate_request, chat_request = (
        requests_by_url[f"{model.url}/api/{endpoint}"]
        for endpoint in ("embed", "generate", "chat")
    )
    assert embed_request == {"model": "small", "input": ["text"], "truncate": False}
    assert (generate_request["options"]["num_predict"], generate_request["stream"]) == (
        7,
        False,
    )
    assert chat_request["messages"] == [{"role": "user", "content": "hello"}]
