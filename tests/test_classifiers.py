"""The classifiers, by their quality on posts that they were not trained on."""

from datetime import timedelta

import numpy as np
import pytest

from forumscope.operators.classifiers import fit_classifier, build_sentiment_examples
from forumscope.plans.classify import predict_sentiment, predict_virality
from forumscope.queries.posts import (
    TRAINING_CUTOFF,
    sentiment_classifier,
    virality_classifier,
)
from forumscope.queries.posts_sql import MERGED_POSTS
from forumscope.sources.tables import COMMUNITY_RECORDS, POST_LABELS, POSTS
from tests.support import assert_same_rows, read_rows, collect_rows, run_sql


def test_virality_auc_and_calibration_on_held_out_posts(
    spark, large_sample_dir, tmp_path
):
    tables = [
        table.load(spark, large_sample_dir)
        for table in (POSTS, POST_LABELS, COMMUNITY_RECORDS)
    ]
    predictions = predict_virality(*tables, str(tmp_path), cutoff=TRAINING_CUTOFF)
    labels = {
        row["post_id"]: row["viral"]
        for row in read_rows(large_sample_dir, "post_labels")
    }
    scored_rows = predictions.rows.collect()
    negative_scores, positive_scores = (
        np.array([r.p_viral for r in scored_rows if labels.get(r.post_id) == v])
        for v in (0, 1)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc > 0.74 and predictions.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    assert np.mean([*negative_scores, *positive_scores]) == pytest.approx(
        len(positive_scores) / (len(negative_scores) + len(positive_scores)), abs=0.02
    )
    assert (tmp_path / "model" / "metadata").is_dir()


def test_sentiment_accuracy_on_held_out_texts(spark, large_sample_dir, tmp_path):
    tables = [table.load(spark, large_sample_dir) for table in (POSTS, POST_LABELS)]
    predictions = predict_sentiment(*tables, str(tmp_path), cutoff=TRAINING_CUTOFF)
    labels = {
        row["post_id"]: row["sentiment"]
        for row in read_rows(large_sample_dir, "post_labels")
    }
    labelled_rows = [
        row for row in predictions.rows.collect() if labels.get(row.post_id)
    ]
    accuracy = np.mean([row.predicted == labels[row.post_id] for row in labelled_rows])
    assert accuracy > 0.72 and predictions.quality["accuracy"] == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (virality_classifier, "kind = 'post'"),
        (sentiment_classifier, "text IS NOT NULL"),
    ],
)
def test_scores_all_held_out_posts_without_label_leakage(
    spark, data_dir, make_tables, query, condition
):
    statement = f"{MERGED_POSTS} WHERE posted_at >= '{TRAINING_CUTOFF}' AND {condition}"
    held_out_ids = set(run_sql(statement, data_dir)["post_id"].to_pylist())
    scored_rows = collect_rows(query(spark, data_dir))
    assert sorted(row["post_id"] for row in scored_rows) == sorted(held_out_ids)
    no_held_out_labels_dir = make_tables(
        posts=read_rows(data_dir, "posts"),
        community_records=read_rows(data_dir, "community_records"),
        post_labels=[
            r
            for r in read_rows(data_dir, "post_labels")
            if r["post_id"] not in held_out_ids
        ],
    )
    assert_same_rows(collect_rows(query(spark, no_held_out_labels_dir)), scored_rows)


@pytest.mark.parametrize(
    ("labels", "p_viral", "sentiment"),
    [
        ({}, 0.1, "neutral"),
        ({"viral": 0, "sentiment": "negative"}, 0.0, "negative"),
        ({"viral": 1, "sentiment": "positive"}, 1.0, "positive"),
    ],
)
def test_handles_single_class_or_unlabelled_training_data(
    spark, make_tables, labels, p_viral, sentiment
):
    base_post = {"chunk": 1, "kind": "post", "text": "made up"}
    posts = [
        {**base_post, "post_id": n, "posted_at": TRAINING_CUTOFF + timedelta(days=n)}
        for n in (-1, 0)
    ]
    input_dir = make_tables(posts=posts, post_labels=[{"post_id": -1, **labels}])
    assert virality_classifier(spark, input_dir).collect() == [(0, p_viral)]
    assert sentiment_classifier(spark, input_dir).collect() == [(0, None, sentiment)]


@pytest.mark.parametrize(
    "options, message", [({}, "converged in"), ({"max_iterations": 2}, "has not")]
)
def test_fit_logs_convergence_status(spark, sample_dir, caplog, options, message):
    caplog.set_level("INFO", "forumscope")
    posts = POSTS.load(spark, sample_dir)
    labels = POST_LABELS.load(spark, sample_dir)
    examples = build_sentiment_examples(posts, labels)
    fit_classifier(examples.dropna(subset="label"), **options)
    assert f"The classifier {message}" in caplog.text
