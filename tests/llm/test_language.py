import numpy as np
import pytest
from pyspark.sql import functions as F

from forumscope.llm.language import (
    fit_language_classifier,
    identify_languages,
    compute_ngram_presence,
    normalize_rows,
)
from forumscope.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_words
from tests.support import read_rows, collect_rows

# Three synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "aeioklmn", "bb": "aeiorstv", "cc": "аеиоклмн"}


def generate_text(doc_id: int) -> str:
    return " ".join(generate_words(doc_id, 12, list(ALPHABETS.values())[doc_id % 3]))


def create_labelled_df(spark, rows):
    language = F.get(F.lit(list(ALPHABETS)), (F.col("doc_id") % 3).cast("int"))
    return create_documents_df(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") < 9004, language)
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["The cat sat", "the hat SAT down"]
    left, right = (
        {
            f" {text.lower()} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        }
        for text in texts
    )
    features = normalize_rows(compute_ngram_presence(texts))
    assert features[0] @ features[1] == pytest.approx(
        len(left & right) / (len(left) * len(right)) ** 0.5
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    texts = [generate_text(doc_id) for doc_id in range(45)]
    model = fit_language_classifier(
        create_labelled_df(spark, enumerate(texts[:30])), ridge=0.1
    )
    features = normalize_rows(compute_ngram_presence(texts)).astype(float)
    targets = np.eye(3)[np.arange(30) % 3]
    dual = np.linalg.solve(features[:30] @ features[:30].T + 0.1 * np.eye(30), targets)
    np.testing.assert_allclose(
        features @ model.weights.T, features @ features[:30].T @ dual, atol=1e-4
    )


def test_classifies_unseen_texts_and_edge_cases_with_few_landmarks(spark):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(400)]
    model = fit_language_classifier(
        create_labelled_df(spark, rows[:300] + EDGE_CASE_DOCUMENTS), 50, n_landmarks=18
    )
    results = collect_rows(
        identify_languages(
            create_documents_df(spark, rows[300:] + EDGE_CASE_DOCUMENTS), model
        )
    )
    assert len(results) == 100 + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["score"] <= 1 for row in results)
    predicted = {row["doc_id"]: row["lang_pred"] for row in results}
    assert all(
        predicted[doc_id] == list(ALPHABETS)[doc_id % 3] for doc_id in range(300, 400)
    )
    assert {i for i, lang in predicted.items() if lang == "und"} == {
        9001,
        9002,
        9003,
        -5,
    }


def test_language_is_undetermined_without_training_examples(spark):
    model = fit_language_classifier(
        create_labelled_df(spark, [(1, "123"), (9999, "no label")])
    )
    assert identify_languages(
        create_documents_df(spark, [(1, "a")]), model
    ).collect() == [(1, "und", 0.0)]
    assert (
        identify_languages(
            create_documents_df(spark, []),
            fit_language_classifier(create_labelled_df(spark, [])),
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    held_out = document_languages(spark, sample_dir).filter("held_out").collect()
    assert len(held_out) > len(labels) / 5
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.99
