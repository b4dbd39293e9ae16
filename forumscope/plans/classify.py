"""Train a classifier on posts before a cutoff, save it, and score later posts with the saved model."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.functions.times import timestamp_ntz_literal
from forumscope.operators.classifiers import (
    SENTIMENTS,
    fit_classifier,
    build_sentiment_examples,
    build_virality_examples,
)
from forumscope.sources import files
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import save_table

log = logging.getLogger(__name__)

MODEL = "model"
PREDICTIONS = "predictions"
# Fallback predictions for when there is no training data.
DEFAULT_VIRAL_RATE = 0.1
DEFAULT_SENTIMENT = "neutral"


@dataclass(frozen=True)
class Predictions:
    """Scored posts, with evaluation metrics for the labelled subset."""

    rows: DataFrame
    quality: dict[str, float]


def _train_and_score(
    examples: DataFrame,
    cutoff: datetime,
    output: str,
    name: str,
    prediction: Column,
    default_prediction: float | str,
) -> DataFrame:
    """Train and save a model, then write ``prediction`` as ``name`` for examples from ``cutoff`` on."""
    is_train = F.col("posted_at") < timestamp_ntz_literal(cutoff)
    examples = materialize(
        examples.filter(F.isnotnull("label") | ~is_train), "examples"
    )
    test_examples = examples.filter(~is_train)
    model = fit_classifier(examples.filter(is_train))
    if model is None:
        scored = test_examples.withColumn(name, F.lit(default_prediction))
    else:
        model_path = files.join(output, MODEL)
        model.save(model_path)
        loaded_model = LogisticRegressionModel.load(model_path)
        scored = loaded_model.transform(test_examples).withColumn(name, prediction)
    return save_table(
        scored.select("post_id", "community", name, "label"),
        files.join(output, PREDICTIONS),
    )


def _compute_metrics(predictions: DataFrame, **metrics: Column) -> dict[str, float]:
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        predictions.agg(F.count("label").alias("n_labelled"), *agg_exprs)
        .first()
        .asDict()
    )


def predict_virality(
    dump: DataFrame,
    labels: DataFrame,
    records: DataFrame,
    output: str,
    *,
    cutoff: datetime,
) -> Predictions:
    """Train on posts before ``cutoff`` and predict the probability ``p_viral`` for those at or after it."""
    predictions = _train_and_score(
        build_virality_examples(dump, labels, records),
        cutoff,
        output,
        "p_viral",
        vector_to_array(F.col("probability"))[1],
        DEFAULT_VIRAL_RATE,
    )
    labelled = predictions.dropna(subset="label")
    metrics = _compute_metrics(
        labelled, viral_share=F.avg("label"), mean_p_viral=F.avg("p_viral")
    )
    if metrics["n_labelled"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_viral")
        metrics["area_under_roc"] = evaluator.evaluate(labelled)
    log.info("Virality of posts from %s on: %s", cutoff, metrics)
    return Predictions(predictions, metrics)


def predict_sentiment(
    dump: DataFrame, labels: DataFrame, output: str, *, cutoff: datetime
) -> Predictions:
    """Train on texts before ``cutoff`` and add the ``predicted`` sentiment to those at or after it."""

    def decode_sentiment(index_col: str) -> Column:
        return F.get(F.lit(list(SENTIMENTS)), F.col(index_col).cast("int"))

    examples = build_sentiment_examples(dump, labels)
    predictions = _train_and_score(
        examples,
        cutoff,
        output,
        "predicted",
        decode_sentiment("prediction"),
        DEFAULT_SENTIMENT,
    )
    is_correct = F.col("predicted") == decode_sentiment("label")
    metrics = _compute_metrics(predictions, accuracy=F.avg(is_correct.cast("int")))
    log.info("Sentiment of posts from %s on: %s", cutoff, metrics)
    return Predictions(predictions, metrics)
