"""Features and classifiers for predicting post virality and sentiment.

Example DataFrames have ``post_id``, ``community``, ``posted_at``, ``features`` and a ``label`` that
is null for unlabelled posts. Feature extraction is stateless, so scoring requires only the saved
classifier.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.text import terms
from forumscope.operators.posts import current_posts, build_post_features

SENTIMENTS = ("negative", "neutral", "positive")
NUM_HASH_FEATURES = 1 << 15

# L2 penalty weight, as a number of examples, so regularisation weakens as the training set grows.
_PRIOR_WEIGHT = 5.0
_ID_COLUMNS = ("post_id", "community", "posted_at")

log = logging.getLogger(__name__)


def build_virality_examples(
    dump: DataFrame, labels: DataFrame, records: DataFrame
) -> DataFrame:
    """Build community size, length, content and time features. The label is 1 if viral, else 0."""
    hour_angle = F.col("hour_of_day") * (2 * math.pi / 24)
    features = [
        F.log10(F.greatest("subscribers", F.lit(1))),
        F.isnull("subscribers"),
        F.log1p("n_words"),
        F.zeroifnull("n_words") < 2,
        F.col("has_question"),
        F.col("has_link"),
        F.sin(hour_angle),
        F.cos(hour_angle),
        F.col("day_of_week") > 5,
    ]
    vector = array_to_vector(
        F.array(*(F.zeroifnull(value.cast("double")) for value in features))
    )
    valid_labels = labels.filter(F.col("viral").isin(0, 1))
    return (
        build_post_features(dump, records)
        .dropna(subset="posted_at")
        .join(valid_labels, "post_id", "left")
        .select(
            *_ID_COLUMNS,
            vector.alias("features"),
            F.col("viral").cast("double").alias("label"),
        )
    )


def build_sentiment_examples(dump: DataFrame, labels: DataFrame) -> DataFrame:
    """Build hashed term features for posts and comments. The label indexes :data:`SENTIMENTS`."""
    valid_labels = labels.filter(F.col("sentiment").isin(*SENTIMENTS))
    label = F.array_position(F.lit(list(SENTIMENTS)), F.col("sentiment")) - 1.0
    texts = (
        current_posts(dump)
        .dropna(subset=["text", "posted_at"])
        .join(valid_labels, "post_id", "left")
        .select(*_ID_COLUMNS, terms("text").alias("terms"), label.alias("label"))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(texts).drop("terms")


def fit_classifier(
    examples: DataFrame, tolerance: float = 1e-3, max_iterations: int = 1_000
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on labelled examples, or return None if there are none.

    Training stops once the loss or its gradient converges to within ``tolerance``. A warning is
    logged if it reaches ``max_iterations``.
    """
    n_examples = examples.count()
    if not n_examples:
        return None
    model = LogisticRegression(
        regParam=_PRIOR_WEIGHT / n_examples,
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations,
    ).fit(examples)
    n_iterations = model.summary.totalIterations
    if n_iterations < max_iterations:
        log.info("The classifier converged in %d iterations.", n_iterations)
    else:
        log.warning("The classifier has not converged in %d iterations.", n_iterations)
    return model
