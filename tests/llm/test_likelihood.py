import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from forumscope.llm import gru
from forumscope.llm.gru import END_SYMBOL, GruNetwork, NetworkShape
from forumscope.llm.likelihood import fit_word_model, score_documents
from forumscope.llm.queries import document_likelihoods
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    reference_words,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows

SMALL_SHAPE = NetworkShape(hidden=5, n_classes=3, class_size=4)


def create_random_network():
    size = sum(map(math.prod, SMALL_SHAPE.matrices))
    return GruNetwork(SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.7, size))


def reference_log10_likelihood(network, symbols):
    """Compute the log10 likelihood one symbol at a time using the standard GRU equations."""
    state = np.zeros(SMALL_SHAPE.hidden)
    previous = END_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = np.split(
            network.input @ np.append(network.embedding[:, previous], 1), 3
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[i] - hidden_proj[i])) for i in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_SHAPE.class_size)
        for weights, target in (
            (network.classes, class_id),
            (network.members[class_id], member_id),
        ):
            exp_logits = np.exp(weights @ np.append(state, 1))
            total += math.log10(exp_logits[target] / exp_logits.sum())
        previous = symbol
    return total


def reference_base_scores(train_rows, rows):
    counts = Counter(
        token for _, text in train_rows for token in [*reference_words(text), None]
    )
    n_tokens = counts.total()
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*reference_words(text), None]]
        score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in frequencies
        )
        yield doc_id, len(frequencies), sum(
            count > 0 for count in frequencies
        ), n_tokens, score


def test_gradients_match_finite_differences():
    network = create_random_network()
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, SMALL_SHAPE.n_symbols, (2, 6, 4))
    state = rng.normal(size=(SMALL_SHAPE.hidden, 4))
    loss, gradient, _ = network.backpropagate(inputs, targets, state)
    perturbed_networks = (
        GruNetwork(SMALL_SHAPE, network.parameters + step)
        for step in 1e-7 * np.eye(len(gradient))
    )
    numerical_gradient = [
        (net.backpropagate(inputs, targets, state)[0] - loss) / 1e-7
        for net in perturbed_networks
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def test_state_is_carried_across_windows_but_not_across_documents(monkeypatch):
    monkeypatch.setattr(gru, "_TOKENS_PER_SCORING_WINDOW", 20)
    network = create_random_network()
    rng = np.random.default_rng(2)
    sizes = np.array([1, 300, 2, 40, 40, 1, 7])
    docs = [
        [*rng.integers(1, SMALL_SHAPE.n_symbols, size - 1), END_SYMBOL]
        for size in sizes
    ]
    expected = [reference_log10_likelihood(network, symbols) for symbols in docs]
    np.testing.assert_allclose(
        network.log10_likelihoods(np.concatenate(docs), sizes), expected
    )


def test_counts_are_exact_beyond_broadcast_limit(spark):
    vocabulary = generate_words("words", 300)
    rows = [
        (i, generate_prose(i, 50, vocabulary)) for i in range(40)
    ] + EDGE_CASE_DOCUMENTS
    train_rows = rows[10:-7]
    model = fit_word_model(
        create_documents_df(spark, train_rows),
        SMALL_SHAPE,
        schedule=(),
        max_broadcast_words=25,
    )
    scores = collect_rows(score_documents(create_documents_df(spark, rows), model))
    base_scores = [tuple(row.values())[:-1] for row in scores]
    assert_same_rows(base_scores, reference_base_scores(train_rows, rows))
    # The untrained model is the unigram model, except it has one unknown token per suffix.
    assert all(
        row["score"] == pytest.approx(row["base_score"], rel=1e-3) for row in scores
    )


def test_model_learns_word_order(spark):
    cycle = generate_words("cycle", 7)
    train_rows = [(i, " ".join((cycle * 30)[i % 7 :])) for i in range(60)]
    model = fit_word_model(
        create_documents_df(spark, train_rows, partitions=2), SMALL_SHAPE
    )
    rows = [
        (0, " ".join(cycle * 10)),
        (1, " ".join(random.Random(0).sample(cycle * 10, 70))),
    ]
    ordered, shuffled = (
        score_documents(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score


def test_empty_tables(spark):
    model = fit_word_model(create_documents_df(spark, []), SMALL_SHAPE)
    assert score_documents(create_documents_df(spark, []), model).count() == 0
    (row,) = score_documents(
        create_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert tuple(row) == (
        1,
        3,
        0,
        0,
        0.0,
        pytest.approx(-3 * math.log10(SMALL_SHAPE.n_symbols)),
    )


def test_model_beats_unigram_baseline_on_held_out_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = document_likelihoods(spark, sample_dir)
    assert_same_rows(
        collect_rows(scores.drop("held_out", "score")),
        reference_base_scores(train_rows, rows),
    )
    held_out = scores.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_rows)
    assert (
        np.mean([(row.score - row.base_score) / row.n_tokens for row in held_out]) > 0.2
    )
