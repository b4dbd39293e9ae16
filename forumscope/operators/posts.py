"""Post and vote analytics: deduplication, features, engagement and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumscope.functions.text import terms, word_count
from forumscope.functions.times import HOUR, elapsed
from forumscope.models import STAND_IN, Model
from forumscope.operators.communities import get_current_records
from forumscope.operators.inference import embed
from forumscope.operators.keyed import (
    broadcast_if_small,
    hot_keys,
    latest_per_key,
    lookup,
    top_k_per_key,
)
from forumscope.operators.quantiles import compute_medians
from forumscope.operators.timeline import Timeline
from forumscope.sources.scratch import materialize

FEATURE_COLUMNS = (
    "n_chars",
    "n_words",
    "has_question",
    "has_link",
    "hour_of_day",
    "day_of_week",
    "subscribers",
)

# 2^14 registers give a standard error below 1%. Small groups use far less memory and are exact.
_SKETCH_BITS = 14


def current_posts(dump: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping each post's version from the latest dump chunk."""
    return latest_per_key(dump, ["post_id"], by=["chunk"])


def with_post_embeddings(posts: DataFrame, model: Model = STAND_IN) -> DataFrame:
    """Compute an ``embedding`` of each post's text, dropping posts with null text."""
    return posts.dropna(subset="text").select(
        "post_id", "community", "text", embed("text", model).alias("embedding")
    )


def with_subscribers(
    df: DataFrame, records: DataFrame, hot: Sequence[str] = ()
) -> DataFrame:
    """Add the ``subscribers`` count from the current record of each row's ``community``."""
    subscriber_counts = get_current_records(records).select(
        F.col("name").alias("community"), "subscribers"
    )
    return lookup(df, subscriber_counts, ["community"], hot=hot)


def build_post_features(dump: DataFrame, records: DataFrame) -> DataFrame:
    """Build the features known at posting time for current posts, excluding comments."""
    is_post = F.col("kind") == "post"
    text = F.when(is_post, F.col("text"))
    # Extract features first to keep the raw text out of the deduplication shuffle.
    features = dump.withColumns(
        {
            "n_chars": F.length(text),
            "n_words": word_count(text),
            "has_question": text.contains("?"),
            "has_link": text.contains("http://") | text.contains("https://"),
            "hour_of_day": F.hour("posted_at"),
            "day_of_week": F.weekday("posted_at") + 1,
        }
    )
    posts = current_posts(features.drop("text")).filter(is_post)
    return with_subscribers(posts, records, hot=hot_keys(dump, "community"))


def summarise_engagement(
    posts: DataFrame, metrics: DataFrame, records: DataFrame
) -> DataFrame:
    """Aggregate activity, votes and replies per community, using each post's latest metrics."""
    latest_metrics = latest_per_key(
        metrics.dropna(subset="upvotes"), ["post_id"], by=["observed_at"]
    )
    post_metrics = materialize(
        posts.dropna(subset="community")
        .join(latest_metrics, "post_id", "left")
        .select(
            "community",
            "kind",
            "author",
            "upvotes",
            F.col("n_comments").alias("replies"),
        ),
        "tracked",
    )
    totals = post_metrics.groupBy("community").agg(
        F.count_if(F.col("kind") == "post").alias("n_posts"),
        F.count_if(F.col("kind") == "comment").alias("n_comments"),
        F.count_distinct("author").alias("n_authors"),
        F.count("upvotes").alias("n_tracked"),
        F.max("upvotes").alias("max_upvotes"),
        F.avg("replies").alias("mean_replies"),
    )
    medians = compute_medians(post_metrics, ["community"], "upvotes", "median_upvotes")
    return with_subscribers(totals.join(medians, "community", "left"), records).select(
        "community",
        "n_posts",
        "n_comments",
        "n_authors",
        "n_tracked",
        "median_upvotes",
        "max_upvotes",
        "mean_replies",
        "subscribers",
    )


def compute_vote_rates(
    metrics: DataFrame, posts: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Compute post age, votes per hour and the running peak rate for each vote observation."""
    valid_metrics = metrics.dropna(subset="upvotes")
    timeline = timeline or Timeline.of(valid_metrics, "post_id", "observed_at")
    observations = valid_metrics.select("post_id", "observed_at", "upvotes").distinct()
    # Cast to decimal so that subtracting extreme counts cannot overflow.
    vote_delta = (
        F.col("upvotes").cast("decimal(20, 0)") - F.col("previous.upvotes")
    ).cast("double")
    rates = timeline.with_previous(observations, ["upvotes"]).select(
        *observations.columns,
        (vote_delta / elapsed("previous.observed_at", "observed_at", HOUR)).alias(
            "votes_per_hour"
        ),
    )
    peak_rates = timeline.with_running_max(rates, "votes_per_hour", "peak_per_hour")
    post_times = posts.select("post_id", "posted_at")
    return lookup(peak_rates, post_times, ["post_id"], hot=timeline.hot_keys).select(
        *observations.columns,
        elapsed("posted_at", "observed_at", HOUR).alias("age_hours"),
        "votes_per_hour",
        "peak_per_hour",
    )


def estimate_weekly_authors(dump: DataFrame) -> DataFrame:
    """Estimate the number of distinct authors per community and week using HyperLogLog."""
    # Hash the author first, because the sketch ignores empty keys.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), _SKETCH_BITS)
    return (
        dump.dropna(subset=["community", "author", "posted_at"])
        .groupBy(
            "community",
            F.trunc(F.col("posted_at").cast("date"), "week").alias("week_start"),
        )
        .agg(F.hll_sketch_estimate(sketch).alias("n_authors"))
    )


def find_trending_terms(
    posts: DataFrame, n_terms: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Return each day's top ``n_terms`` terms by ``lift`` over the lookback window.

    Lift is the day's number of posts containing the term, divided by (lookback daily mean + 1).
    """
    post_terms = posts.dropna(subset=["text", "posted_at"]).select(
        F.col("posted_at").cast("date").alias("post_date"),
        "community",
        F.array_distinct(terms("text")).alias("terms"),
    )
    occurrences = (
        materialize(post_terms, "terms")
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )
    # The window runs after aggregation, so even the most frequent term has only one row per day.
    lookback_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-lookback_days, -1)
    )
    scored = (
        occurrences.groupBy("post_date", "term")
        .agg(F.count("*").alias("n_posts"))
        .withColumn("n_before", F.zeroifnull(F.sum("n_posts").over(lookback_window)))
        .withColumn(
            "lift",
            lookback_days * F.col("n_posts") / (F.col("n_before") + lookback_days),
        )
    )
    top_terms = top_k_per_key(
        scored, ["post_date"], [F.desc("lift"), "term"], n_terms, "place"
    )
    # Count communities for the top terms only, to avoid shuffling nearly every word of every post.
    top_occurrences = lookup(
        occurrences, broadcast_if_small(top_terms), ["post_date", "term"], "inner"
    )
    return top_occurrences.groupBy(*top_terms.columns).agg(
        F.count_distinct("community").alias("n_communities")
    )


def compute_viral_rates(
    features: DataFrame, labels: DataFrame, size_class: Column
) -> DataFrame:
    """Compute the viral rate of labelled posts per ``factor`` and ``level``.

    ``lift`` is relative to the overall rate. ``features`` come from :func:`build_post_features`.
    Word counts are rounded down to a power of two.
    """
    n_bits = F.length(F.bin("n_words"))
    factors = {
        "hour_of_day": F.col("hour_of_day"),
        "day_of_week": F.col("day_of_week"),
        "has_question": F.col("has_question"),
        "has_link": F.col("has_link"),
        "length": F.least("n_words", F.pow(2, n_bits - 1).cast("long")),
        "size_class": size_class,
        "sentiment": F.col("sentiment"),
    }
    levels = (
        F.struct(
            F.lit(name).alias("factor"),
            F.coalesce(value.cast("string"), F.lit("unknown")).alias("level"),
        )
        for name, value in factors.items()
    )
    # Every post has exactly one level per factor, so each factor's totals equal the overall totals.
    factor_window = Window.partitionBy("factor")
    overall_rate = F.sum("n_viral").over(factor_window) / F.sum("n_posts").over(
        factor_window
    )
    return (
        features.join(labels.filter(F.col("viral").isin(0, 1)), "post_id")
        .select("viral", F.inline(F.array(*levels)))
        .groupBy("factor", "level")
        .agg(F.count("*").alias("n_posts"), F.sum("viral").alias("n_viral"))
        .withColumn("viral_rate", F.col("n_viral") / F.col("n_posts"))
        .withColumn("lift", F.try_divide("viral_rate", overall_rate))
    )
