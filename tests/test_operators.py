"""Tests for the generic operators, with a focus on skewed keys."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumscope.operators import fetches, ingest, posts
from forumscope.operators.keyed import (
    broadcast_if_small,
    hot_keys,
    latest_per_key,
    lookup,
)
from forumscope.operators.numbering import number_rows_within_groups
from forumscope.operators.quantiles import compute_medians
from forumscope.operators.timeline import Timeline
from forumscope.operators.union import union_tables
from forumscope.queries import communities, crawl_sql, posts_sql
from forumscope.queries.common_sql import percent
from forumscope.queries.posts import approx_active_authors, trending_terms
from forumscope.sources.tables import CRAWL_RESULTS, POST_METRICS, POSTS, SIZE_CLASSES
from tests.odd_rows import DST_GAP_TIMESTAMP, make_listing_attempt
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_shuffle_exchanges,
    get_query_plan,
    collect_rows,
    run_sql,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 30_000, 1, 8).select(
        "id", key.alias("key"), F.md5(F.bin("id")).alias("text")
    )


def test_latest_per_key_applies_group_limit_before_shuffle(skewed):
    latest_df = latest_per_key(skewed, ["key"], by=["id"])
    pre_shuffle_plan = get_query_plan(latest_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert latest_df.filter("key = 0").first().id == 29_997


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    joined_df = (
        lookup(skewed, key_counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.max("text"))
    )
    assert max(row[1] for row in joined_df.collect()) == 10_000
    assert "skew=true" in get_query_plan(joined_df)


def test_lookup_salts_known_hot_keys_without_aqe(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_counts_df = skewed.filter("key < 100").groupBy("key").count()
    joined_df = lookup(
        skewed, key_counts_df, ["key"], hot=hot_keys(skewed, "key", 1_000)
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(key_counts_df, "key", "left"))
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("count")
    )
    assert max(row[1] for row in partition_counts_df.collect()) < 8_000


@pytest.mark.parametrize("data_type", ["int", "double", "decimal(9, 0)"])
def test_lookup_matches_keys_of_different_types(spark, data_type):
    dimension_df = spark.range(3).select(F.col("id").cast(data_type))
    assert lookup(spark.range(5), dimension_df, ["id"], "inner").count() == 3


def test_crawl_outcomes_avoid_skew_from_hot_and_null_links(
    spark, settings, make_tables, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(ingest, "HOT_KEY_ROWS", 100)
    items = [
        {"link": link}
        for n in range(1_000)
        for link in ("c/everywhere", None, f"c/{n}")
    ]
    tables_dir = make_tables(
        crawl_results=[{"result_id": 1, **make_listing_attempt(2, items)}]
    )
    crawl_df = CRAWL_RESULTS.load(spark, tables_dir)
    size_classes_df = SIZE_CLASSES.load(spark, tables_dir)
    outcomes_df = ingest.build_crawl_outcomes(crawl_df, size_classes_df)
    partition_counts = (
        outcomes_df.groupBy(F.spark_partition_id(), "detail_url", "outcome")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 3_000
    assert max(row["count"] for row in partition_counts) < 400


def test_trending_terms_shuffles_text_once_and_avoids_date_skew(
    spark, settings, sample_dir, written
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = trending_terms(spark, sample_dir)
    shuffles = [
        shuffle for df in (*written, result_df) for shuffle in get_shuffle_exchanges(df)
    ]
    assert [keys for keys, columns in shuffles if "text" in columns] == [{"post_id"}]
    # Only each task's top ten terms per day are shuffled by date alone.
    assert all("lift" in columns for keys, columns in shuffles if keys == {"post_date"})


def test_broadcast_if_small_respects_row_limit(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = skewed.join(broadcast_if_small(spark.range(10), max_rows), "id")
        assert ("Broadcast" in get_query_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            10,
        )


def test_numbering_within_groups_matches_row_number(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("text")))
    assert_same_rows(
        collect_rows(
            number_rows_within_groups(skewed, ["key"], [F.desc("text")], "place")
        ),
        collect_rows(skewed.withColumn("place", row_number)),
    )


def test_medians_are_exact_across_value_ranges(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.choice([7, rng.randint(-(10**6), 10**6)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 501)
    }
    groups[0] = [2**63 - 1, 2**63 - 1]
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians = compute_medians(
        spark.createDataFrame(rows, "g int, v bigint"), ["g"], "v", "median"
    ).collect()
    assert dict(medians) == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_community_history_matches_sql_when_hot_keys_are_split(spark, data_dir):
    crawl_df = CRAWL_RESULTS.load(spark, data_dir)
    timeline = Timeline.of(crawl_df, "url", "fetched_at", hot_key_rows=3)
    assert len(timeline.hot_keys) > 5
    assert_same_table(
        fetches.build_community_history(crawl_df, timeline).toArrow(),
        run_sql(crawl_sql.COMMUNITY_HISTORY, data_dir),
    )


def test_vote_rates_match_sql_when_hot_keys_are_split(spark, make_tables):
    rng = random.Random(0)
    hot_post_metrics = [
        {
            "post_id": 1,
            "observed_at": DST_GAP_TIMESTAMP + timedelta(0, s),
            "upvotes": rng.randint(0, s),
        }
        for s in rng.sample(range(100_000), 2_000)
    ]
    tables_dir = make_tables(with_sample=True, post_metrics=hot_post_metrics)
    metrics_df = POST_METRICS.load(spark, tables_dir)
    timeline = Timeline.of(metrics_df, "post_id", "observed_at", hot_key_rows=100)
    assert timeline.hot_keys == (1,)
    rates_df = posts.compute_vote_rates(
        metrics_df, posts.current_posts(POSTS.load(spark, tables_dir)), timeline
    )
    assert_same_table(rates_df.toArrow(), run_sql(posts_sql.VOTE_RATES, tables_dir))


def test_union_matches_columns_by_name_and_reconciles_types(spark):
    first_df = spark.createDataFrame(
        [(1, "x", 1), (1, "x", 1)], "a int, b string, n int"
    )
    second_df = spark.createDataFrame([(2, 0.5, True)], "b int, n double, c boolean")
    union_df = union_tables(
        spark, [first_df, second_df, first_df.limit(1)], row_number="row"
    )
    assert sorted(map(tuple, union_df.collect())) == [
        (0, 1, "x", 1.0, None),
        (1, 1, "x", 1.0, None),
        (2, None, "2", 0.5, True),
        (3, 1, "x", 1.0, None),
    ]
    assert union_tables(spark, []).collect() == []


def test_approximate_quantiles_are_within_rank_tolerance(spark, large_sample_dir):
    reference_sql = f"""
    SELECT size_class, list(growth ORDER BY growth) AS growths
    FROM (SELECT size_class, {percent("growth_month")} AS growth FROM community_records)
    WHERE size_class IS NOT NULL AND growth IS NOT NULL GROUP BY size_class
    """
    growth_by_class = {
        r["size_class"]: r["growths"]
        for r in run_sql(reference_sql, large_sample_dir).to_pylist()
    }
    estimates = collect_rows(communities.growth_quantiles(spark, large_sample_dir))
    assert {r["size_class"]: r["n_values"] for r in estimates} == {
        c: len(v) for c, v in growth_by_class.items()
    }
    for row in estimates:
        values, n = growth_by_class[row["size_class"]], row["n_values"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [
                rank
                for rank, value in enumerate(values, start=1)
                if value == row[column]
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_approximate_author_counts_are_within_tolerance(spark, make_tables):
    base_post = {"chunk": 0, "community": "r/crowd", "posted_at": DST_GAP_TIMESTAMP}
    high_cardinality_posts = [
        {**base_post, "post_id": n, "author": str(n % 20_000)} for n in range(30_000)
    ]
    empty_author_post = {
        **high_cardinality_posts[0],
        "post_id": -1,
        "community": "r/lone",
        "author": "",
    }
    tables_dir = make_tables(
        with_sample=True, posts=[*high_cardinality_posts, empty_author_post]
    )
    reference_sql = """
    SELECT community, date_trunc('week', posted_at)::DATE AS week, count(DISTINCT author) AS n
    FROM posts WHERE community IS NOT NULL AND author IS NOT NULL AND week IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        (r["community"], r["week"]): r["n"]
        for r in run_sql(reference_sql, tables_dir).to_pylist()
    }
    estimates = {
        row[:2]: row.n_authors
        for row in approx_active_authors(spark, tables_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03)
