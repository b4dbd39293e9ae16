"""Streaming jobs across stops, and with rows that arrive in a chosen order."""

import dataclasses

import pyarrow.parquet as pq
import pytest

from forumscope.queries import crawl_sql, search_sql, streams_sql
from forumscope.sources.tables import (
    CRAWL_RESULTS,
    POST_METRICS,
    POSTS,
    PROCESSED_ROWS,
    RECORD_VECTORS,
    SEARCH_QUERIES,
    SIZE_CLASSES,
)
from forumscope.streaming.crawl import track_community_stats, track_fetch_health
from forumscope.streaming.embeddings import embed_arriving_prompts, keep_best_hits
from forumscope.streaming.feed import Feed, replay
from forumscope.streaming.ingest import ingest_continuously
from forumscope.streaming.posts import alert_on_viral_posts, track_activity
from tests.odd_rows import (
    DAY,
    DETAIL_PREFIX,
    DST_GAP_TIMESTAMP,
    PAGE_TEXT,
    make_attempt,
    make_listing_attempt,
)
from tests.support import assert_same_table, run_sql

# Each job with its stream, its static tables and its final result.
JOBS = {
    ingest_continuously: (CRAWL_RESULTS, [SIZE_CLASSES], crawl_sql.CRAWLED_RECORDS),
    track_community_stats: (CRAWL_RESULTS, [], streams_sql.LATEST_READINGS),
    track_fetch_health: (CRAWL_RESULTS, [], streams_sql.HOURLY_FETCH_HEALTH),
    embed_arriving_prompts: (PROCESSED_ROWS, [], streams_sql.PROMPT_VECTORS),
    keep_best_hits: (RECORD_VECTORS, [SEARCH_QUERIES], search_sql.TOP_K_BY_COSINE),
    track_activity: (POSTS, [], streams_sql.SLIDING_ACTIVITY),
    alert_on_viral_posts: (POST_METRICS, [POSTS], streams_sql.VIRAL_ALERTS),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_batch_that_was_stored_but_not_checkpointed_counts_once(
    spark, data_dir, tmp_path, job
):
    stream, static, statement = JOBS[job]
    rows = pq.read_table(stream.path_in(data_dir))
    arrivals = tmp_path / "arrivals"
    checkpoint = tmp_path / "checkpoint"
    arrivals.mkdir()

    def deliver_and_run(half: int):
        pq.write_table(rows[half::2], arrivals / f"{half}.parquet")
        feed = Feed(spark, str(arrivals), str(checkpoint), partitions=2)
        tables = [table.load(spark, data_dir) for table in static]
        return job(feed, *tables, str(tmp_path / "out")).wait()

    deliver_and_run(1)
    # Without its commit entry, the first batch looks as if the process had died just before it.
    for entry in (checkpoint / "commits").iterdir():
        entry.unlink()
    expected = run_sql(statement, data_dir)
    assert_same_table(
        deliver_and_run(0).select(*expected.schema.names).toArrow(), expected
    )


def test_a_replay_comes_in_several_batches_and_leaves_the_session_as_it_was(
    spark, sample_dir, tmp_path
):
    before = spark.conf.getAll
    feed = dataclasses.replace(
        replay(spark, PROCESSED_ROWS, sample_dir), interval="0 seconds"
    )
    job = embed_arriving_prompts(feed, str(tmp_path))
    job.query.processAllAvailable()
    job.query.stop()
    assert sum(progress.numInputRows > 0 for progress in job.query.recentProgress) == 3
    assert spark.conf.getAll == before


@pytest.mark.parametrize(("max_lateness", "n_counted"), [(None, 2), (DAY, 1)])
def test_late_rows_count_unless_a_limit_is_set(
    spark, tmp_path, max_lateness, n_counted
):
    feed = Feed(
        spark, str(tmp_path / "arrivals"), str(tmp_path / "checkpoint"), partitions=1
    )
    for arrival in (
        {1: DST_GAP_TIMESTAMP, 2: DST_GAP_TIMESTAMP + 9 * DAY},
        {1: DST_GAP_TIMESTAMP, 3: DST_GAP_TIMESTAMP},
    ):
        rows = [
            {"result_id": number, **make_attempt(DETAIL_PREFIX, at)}
            for number, at in arrival.items()
        ]
        arrived = spark.createDataFrame(rows, CRAWL_RESULTS.schema)
        arrived.coalesce(1).write.mode("append").parquet(feed.folder)
        hours = track_fetch_health(
            feed, str(tmp_path / "out"), max_lateness=max_lateness
        ).wait()
    assert min(hours.collect())[:2] == (DST_GAP_TIMESTAMP.replace(minute=0), n_counted)


def test_a_small_batch_writes_only_the_listings_that_it_affects(
    spark, large_sample_dir, tmp_path
):
    feed = Feed(spark, str(tmp_path / "arrivals"), str(tmp_path / "checkpoint"))
    crawl = CRAWL_RESULTS.load(spark, large_sample_dir)
    for batch in (crawl, crawl.filter(crawl.url.startswith(DETAIL_PREFIX)).limit(10)):
        batch.write.mode("append").parquet(feed.folder)
        size_classes = SIZE_CLASSES.load(spark, large_sample_dir)
        records = ingest_continuously(feed, size_classes, str(tmp_path / "out")).wait()
    assert_same_table(
        records.toArrow(), run_sql(crawl_sql.CRAWLED_RECORDS, large_sample_dir)
    )
    assert len(pq.read_table(tmp_path / "out" / "attempts" / "commit=2")) == 10
    rewritten = pq.read_table(tmp_path / "out" / "outcomes" / "commit=2")
    assert 0 < len(rewritten["listing_url"].unique()) <= 15


def test_newer_pages_replace_and_withdraw_records(spark, sample_dir, tmp_path):
    feed = Feed(spark, str(tmp_path / "arrivals"), str(tmp_path / "checkpoint"))
    size_classes = SIZE_CLASSES.load(spark, sample_dir)
    ids = iter(range(100))

    def deliver(*rows: dict) -> set:
        arrived = spark.createDataFrame(
            [{"result_id": next(ids), **r} for r in rows], CRAWL_RESULTS.schema
        )
        arrived.coalesce(1).write.mode("append").parquet(feed.folder)
        job = ingest_continuously(feed, size_classes, str(tmp_path / "out"))
        return {
            (row.detail_url.removeprefix(DETAIL_PREFIX), row.subscribers)
            for row in job.wait().collect()
        }

    def page(slug, at=DST_GAP_TIMESTAMP, text=PAGE_TEXT):
        return make_attempt(DETAIL_PREFIX + slug, at, markdown=text)

    def items(*slugs):
        return [{"link": f"c/{slug}"} for slug in slugs]

    assert deliver(
        page("moss"), page("oak"), make_listing_attempt(2, items("moss", "fern"))
    ) == {("moss", 1200)}
    assert deliver(
        page("fern"), page("moss", DST_GAP_TIMESTAMP + DAY, "no figures")
    ) == {("fern", 1200)}
    late_and_older = page(
        "oak", DST_GAP_TIMESTAMP - DAY, PAGE_TEXT.replace("1200", "1")
    )
    assert deliver(
        make_listing_attempt(2, items("oak"), at=DST_GAP_TIMESTAMP + DAY),
        late_and_older,
    ) == {("oak", 1200)}
