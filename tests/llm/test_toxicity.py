import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumscope.llm.corpus import held_out
from forumscope.llm.queries import (
    CLASSIFIER_FOLDS,
    fit_toxicity_from_labels,
    toxicity_scores,
)
from forumscope.llm.tables import DOCUMENTS, LABELS
from forumscope.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    minimise_pu_risk,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows

VOCABULARY = generate_words("polite", 500)
# Synthetic toxic words: two stems that can take any suffix.
TOXIC_STEMS = ("zrrkwy", "xyzzyt")


def generate_text(seed: int) -> str:
    """Generate a deterministic text that is toxic when ``seed`` is a multiple of five."""
    words = generate_prose(seed, 60, VOCABULARY).split()
    if seed % 5 == 0:
        words += [
            stem + suffix for stem, suffix in zip(TOXIC_STEMS, generate_words(seed, 2))
        ]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def get_flagged_ids(docs, model) -> set[int]:
    return {
        row.doc_id
        for row in score_toxicity(docs, model).filter("predicted = 1").collect()
    }


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark, [(n, generate_text(n)) for n in range(1_000)] + EDGE_CASE_DOCUMENTS
    )
    return fit_toxicity(docs.filter("doc_id % 20 = 0"), docs, prior=0.2)


def test_detects_toxic_texts_when_most_positives_are_unlabelled(spark, model):
    docs = create_documents_df(
        spark, [(n, generate_text(n).upper() + "!") for n in range(900, 1_200)]
    )
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs, model).filter("predicted = 1").collect()
    }
    assert flagged_ids == set(range(900, 1_200, 5))


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (5, generate_text(5)), (None, generate_text(10))]
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())
    assert_same_rows(
        collect_rows(drop_toxic(docs, model)),
        collect_rows(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = " ".join([generate_prose(1, 20_000, VOCABULARY), *TOXIC_STEMS * 150])
    assert (
        score_toxicity(create_documents_df(spark, [(1, text)]), model).first().predicted
        == 1
    )


def test_class_prior_corrects_for_unlabelled_positives():
    # One term occurs in all 20 labelled positives and in 300 of the 1,000 unlabelled texts.
    row_indices = np.arange(320)
    is_positive = np.arange(1_020) < 20
    features = row_indices, np.zeros_like(row_indices), np.ones(len(row_indices))
    (weight,), bias = minimise_pu_risk(features, 1, is_positive, prior=0.3)
    assert bias < -2 and bias + weight > 2
    (weight,), bias = minimise_pu_risk(features, 1, is_positive, prior=0.02)
    assert bias + weight < -2


@pytest.mark.parametrize("n_toxic, n_unlabelled", [(0, 50), (50, 0), (0, 0)])
def test_flags_nothing_when_either_training_set_is_empty(spark, n_toxic, n_unlabelled):
    docs = create_documents_df(spark, [(n, generate_text(n)) for n in range(50)])
    model = fit_toxicity(docs.limit(n_toxic), docs.limit(n_unlabelled), prior=0.2)
    assert drop_toxic(docs, model).count() == 50
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs = DOCUMENTS.load(spark, sample_dir)
    labels = LABELS.load(spark, sample_dir)
    flipped_label = F.when(held_out(CLASSIFIER_FOLDS), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    baseline_model = fit_toxicity_from_labels(docs, labels)
    flipped_model = fit_toxicity_from_labels(
        docs, labels.withColumn("toxic", flipped_label)
    )
    np.testing.assert_array_equal(
        baseline_model.lexicon.terms, flipped_model.lexicon.terms
    )
    np.testing.assert_allclose(baseline_model.weights, flipped_model.weights, atol=0.1)


def test_held_out_precision_and_recall_on_sample_data(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).filter("held_out")
    predictions = dict(scores.select("doc_id", "predicted").collect())
    labels = [
        row
        for row in read_rows(large_sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], predictions[row["doc_id"]]) for row in labels], bool
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.9


def test_detects_words_that_are_toxic_only_in_combination(spark):
    # Every tenth text has all ten synthetic toxic words; the rest have four and are non-toxic.
    toxic_words = [letter * 3 for letter in "qrstuvwxyz"]
    texts = [
        random.Random(n).sample(toxic_words, 4 if n % 10 else 10) + [str(n)]
        for n in range(2_000)
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    model = fit_toxicity(docs.filter("doc_id % 20 = 0"), docs, prior=0.1)
    assert get_flagged_ids(docs, model) == set(range(0, 2_000, 10))


@pytest.mark.parametrize("toxic, share", [(0, 0.4), (1, 1 / 3)])
def test_per_language_recall_is_robust_to_duplicates(
    spark, large_sample_dir, toxic, share
):
    docs = DOCUMENTS.load(spark, large_sample_dir)
    labels = LABELS.load(spark, large_sample_dir)
    labelled_docs = docs.join(labels, "doc_id")
    text = (
        labelled_docs.filter(f"toxic = {toxic} AND n_chars < 500")
        .orderBy("doc_id")
        .first()
        .text
    )
    duplicate_ids = spark.range(-round(docs.count() * share / (1 - share)), 0).toDF(
        "doc_id"
    )
    model = fit_toxicity_from_labels(
        docs.unionByName(
            duplicate_ids.withColumn("text", F.lit(text)), allowMissingColumns=True
        ),
        labels.unionByName(
            duplicate_ids.withColumn("toxic", F.lit(toxic)), allowMissingColumns=True
        ),
    )
    is_toxic = F.col("toxic") == 1
    is_flagged = F.col("score") >= THRESHOLD
    counts = (
        labelled_docs.filter(held_out(CLASSIFIER_FOLDS))
        .withColumn("score", model.score())
        .groupBy("lang")
        .agg(*map(F.count_if, (is_toxic & is_flagged, is_toxic, is_flagged)))
    )
    n_true_positives, n_toxic, n_flagged = np.array(counts.drop("lang").collect()).T
    assert (n_true_positives >= 0.8 * n_toxic).all()
    assert n_true_positives.sum() > 0.9 * max(n_toxic.sum(), n_flagged.sum())


def test_duplicates_do_not_dominate_training_sample(spark):
    texts = [generate_text(n) for n in range(500)] + [generate_text(0)] * 5_000
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity(
        docs.filter("doc_id % 10 = 0 OR doc_id >= 500"), docs, 0.2, max_toxic=50
    )
    assert get_flagged_ids(docs.filter("doc_id < 500"), model) == set(range(0, 500, 5))


def test_detects_every_word_in_large_toxic_vocabulary(spark):
    # 300 synthetic toxic words of five terms each, one in every fifth text. The last 80 are rarest.
    toxic_words = [f"z{n:03}rkwyx" for n in range(300)]
    texts = [
        f"{n:x} {'fine' if n % 5 else toxic_words[n // 5 % 300]}" for n in range(19_100)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity(docs.filter("doc_id % 5 = 0"), docs, prior=0.2)
    assert get_flagged_ids(docs, model) == set(range(0, 19_100, 5))


def test_flags_toxic_passage_at_any_position_but_not_scattered_toxic_words(
    spark, model
):
    def generate_text_with_toxic_words(start, stride):
        words = generate_prose(1, 20_000, VOCABULARY).split()
        words[start : start + 6 * stride : stride] = TOXIC_STEMS * 3
        return " ".join(words)

    toxic_texts = [
        generate_text_with_toxic_words(start, 49) for start in (0, 10_075, 19_754)
    ]
    docs = create_documents_df(
        spark,
        enumerate([*toxic_texts, generate_text_with_toxic_words(0, 3_000)]),
        partitions=1,
    )
    assert get_flagged_ids(docs, model) == {0, 1, 2}
