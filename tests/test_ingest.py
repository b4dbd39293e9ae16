"""Tests for crawl and ingestion jobs: outputs, reject reporting and restart recovery."""

import csv
import re
from functools import partial
from urllib.error import HTTPError

import pytest

from forumscope.operators.ingest import select_rejects
from forumscope.plans.community_table import load_communities, merge_crawl
from forumscope.plans.crawl import crawl_site
from forumscope.plans.ingest import ingest_crawl, ingest_html, read_outcomes
from forumscope.queries import crawl_sql, pages
from forumscope.records import CSV_HEADERS, RECORD_COLUMNS
from forumscope.sources.csv_files import write_records_csv
from forumscope.sources.tables import COMMUNITY_RECORDS, CRAWL_RESULTS, SIZE_CLASSES
from forumscope.sources.web import HttpFetcher, http_get
from tests import plain
from tests.odd_rows import DETAIL_PREFIX, LISTING_PREFIX, PAGE_TEXT
from tests.support import (
    assert_same_rows,
    get_modification_times,
    read_rows,
    collect_rows,
    run_sql,
)


def get_crawl_input_paths(data_dir):
    return CRAWL_RESULTS.path_in(data_dir), SIZE_CLASSES.path_in(data_dir)


def read_saved_records(output_dir) -> list[tuple]:
    records = []
    for part_file in output_dir.glob("results_*.csv/*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert tuple(header) == CSV_HEADERS
        records += [(part_file.parent.name, *row) for row in rows]
    return records


def test_resumed_ingestion_matches_uninterrupted_run(spark, data_dir, tmp_path):
    args = (spark, *get_crawl_input_paths(data_dir), str(tmp_path))
    incomplete_path = tmp_path / "results_0_100.csv"
    completed_path = tmp_path / "results_101_1000.csv"

    def fail_on_one_class(df, path):
        write_records_csv(df, path)
        if path == str(incomplete_path):
            (incomplete_path / "_SUCCESS").unlink()
            raise OSError("Storage went away.")

    with pytest.raises(OSError, match="went away"):
        ingest_crawl(*args, write=fail_on_one_class)
    completed_mtimes = get_modification_times(completed_path)
    report = ingest_crawl(*args)
    assert report.written == ["0-100"] and report.losses["bad_json"] > 0
    assert get_modification_times(completed_path) == completed_mtimes

    expected = [
        (
            f"results_{row['size_class'].replace('-', '_')}.csv",
            *(
                "" if row[column] is None else str(row[column])
                for column in RECORD_COLUMNS
            ),
        )
        for row in run_sql(crawl_sql.CRAWLED_RECORDS, data_dir).to_pylist()
    ]
    assert_same_rows(read_saved_records(tmp_path), expected)
    assert_same_rows(
        collect_rows(select_rejects(read_outcomes(spark, str(tmp_path)))),
        run_sql(crawl_sql.CRAWL_REJECTS, data_dir).to_pylist(),
    )

    output_mtimes = get_modification_times(tmp_path)
    assert ingest_crawl(*args).written == []
    assert get_modification_times(tmp_path) == output_mtimes


def test_empty_size_class_completes_with_header_only_csv(spark, make_tables, tmp_path):
    args = (spark, *get_crawl_input_paths(make_tables()), str(tmp_path))
    assert len(ingest_crawl(*args).written) == 7
    assert (
        len(list(tmp_path.glob("results_*.csv/*.csv"))) == 7
        and read_saved_records(tmp_path) == []
    )
    assert ingest_crawl(*args).written == []


def test_merge_crawl_is_idempotent(spark, data_dir, tmp_path):
    load_communities(spark, COMMUNITY_RECORDS.path_in(data_dir), str(tmp_path))
    first_df, second_df = (
        merge_crawl(spark, *get_crawl_input_paths(data_dir), str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(
        collect_rows(second_df.drop("outcome")), collect_rows(first_df.drop("outcome"))
    )


def test_html_ingestion_matches_reference(spark, data_dir):
    successful_pages = [
        page for page in read_rows(data_dir, "fetched_pages") if page["success"]
    ]
    successful_pages.sort(key=lambda page: (page["fetched_at"], page["fetch_id"]))
    html_by_url = {page["url"]: page["html"] or "" for page in successful_pages}
    size_class_pattern = "|".join(
        row["size_class"] for row in read_rows(data_dir, "size_classes")
    )
    expected = []
    for url in html_by_url:
        listing_match = re.fullmatch(
            f"{re.escape(LISTING_PREFIX)}({size_class_pattern})(&page=[0-9]+)?", url
        )
        for position, item in enumerate(
            plain.listing_items(html_by_url[url]) if listing_match else []
        ):
            detail_url = item["link"] and "https://stats.example/" + item[
                "link"
            ].lstrip("/")
            stats = plain.parse_page_stats(
                plain.page_text(html_by_url.get(detail_url, ""))
            )
            if None not in stats[3:]:
                texts = (item["short_description"] or "", item["link_name"] or "")
                link = plain.find_first_external_link(
                    html_by_url[detail_url], detail_url
                )
                expected.append(
                    (url, position, listing_match[1], detail_url, *texts, *stats, link)
                )
    assert len(expected) > 100
    assert_same_rows(collect_rows(pages.ingest_from_html(spark, data_dir)), expected)


def make_fake_fetcher(
    n_pages: int, broken=(), error=503, repeats_last_page=False
) -> HttpFetcher:
    """Simulate a site where one size class has ``n_pages`` listing pages of one community each."""
    first_page_url = f"{LISTING_PREFIX}0-100"
    detail_prefix = DETAIL_PREFIX
    detail_text = PAGE_TEXT

    def fake_get(url):
        if url in broken:
            raise (
                HTTPError(url, error, "Down", None, None)
                if error
                else TimeoutError("timed out")
            )
        if url.startswith(detail_prefix):
            return detail_text.replace("\n", "<br>")
        listing_url, _, page_param = url.partition("&page=")
        page = int(page_param or 1)
        if listing_url != first_page_url or (page > n_pages and not repeats_last_page):
            raise HTTPError(url, 404, "Not Found", None, None)
        return f"<div class=item><a href=/c/{min(page, n_pages)}>r/{min(page, n_pages)}</a></div>"

    return HttpFetcher(get=fake_get, backoff_seconds=0)


def get_fetched_detail_ids(fetched_df) -> list[int]:
    urls = [row.url for row in fetched_df.filter("success").collect()]
    return sorted(
        int(url.removeprefix(DETAIL_PREFIX))
        for url in urls
        if url.startswith(DETAIL_PREFIX)
    )


def test_crawl_paginates_records_failures_and_feeds_ingestion(
    spark, sample_dir, tmp_path
):
    size_classes_path = SIZE_CLASSES.path_in(sample_dir)
    output_dir = tmp_path / "pages"
    fetcher = make_fake_fetcher(
        40, broken=[f"{DETAIL_PREFIX}13"], error=None, repeats_last_page=True
    )
    fetched_pages = collect_rows(
        crawl_site(spark, size_classes_path, str(output_dir), fetch=fetcher)
    )
    pages_by_url = {page["url"]: page for page in fetched_pages}
    assert (
        len(pages_by_url)
        == len({page["fetch_id"] for page in fetched_pages})
        == len(fetched_pages)
    )
    assert (
        pages_by_url[f"{DETAIL_PREFIX}13"]["error_message"] == "TimeoutError: timed out"
    )
    assert "404" in pages_by_url[f"{LISTING_PREFIX}101-1000"]["error_message"]

    records = ingest_html(
        spark, str(output_dir), size_classes_path, str(tmp_path / "ingested")
    ).collect()
    assert sorted(row.name for row in records) == sorted(
        f"r/{n}" for n in range(1, 41) if n != 13
    )
    rejects = spark.read.parquet(str(tmp_path / "ingested" / "rejects")).collect()
    # The other six size classes have no first page. Requests past the last page are not rejects.
    assert (
        sorted(row.reason for row in rejects)
        == ["fetch_failed"] + ["listing_failed"] * 6
    )

    output_mtimes = get_modification_times(output_dir)
    probe_mtimes = get_modification_times(output_dir / "_probes")
    fetched_pages = crawl_site(
        spark, size_classes_path, str(output_dir), fetch=make_fake_fetcher(40)
    )
    assert get_fetched_detail_ids(fetched_pages) == list(range(1, 41))
    assert fetched_pages.count() == len(pages_by_url) + 1
    assert get_modification_times(output_dir).items() >= output_mtimes.items()
    assert get_modification_times(output_dir / "_probes") == probe_mtimes


@pytest.mark.parametrize("down, n_found", [(range(25, 33), 92), (range(25, 200), 24)])
def test_restart_backfills_pages_missed_during_outage(
    spark, sample_dir, tmp_path, caplog, down, n_found
):
    crawl = partial(
        crawl_site, spark, SIZE_CLASSES.path_in(sample_dir), str(tmp_path / "pages")
    )
    failing_urls = {f"{LISTING_PREFIX}0-100&page={page}" for page in down}
    assert (
        len(get_fetched_detail_ids(crawl(fetch=make_fake_fetcher(100, failing_urls))))
        == n_found
    )
    assert "The crawl is incomplete" in caplog.text
    caplog.clear()
    backfilled_df = crawl(fetch=make_fake_fetcher(100))
    assert get_fetched_detail_ids(backfilled_df) == list(range(1, 101))
    assert (
        backfilled_df.select("url").distinct().count() == 206
        and "incomplete" not in caplog.text
    )


def test_resumed_crawl_skips_committed_detail_pages(spark, sample_dir, tmp_path):
    crawl = partial(
        crawl_site, spark, SIZE_CLASSES.path_in(sample_dir), str(tmp_path / "pages")
    )
    request_counts = []

    def interrupt_fourth_fetch(urls_df):
        request_counts.append(urls_df.count())
        if len(request_counts) == 4:
            raise InterruptedError
        return make_fake_fetcher(20)(urls_df)

    with pytest.raises(InterruptedError):
        crawl(fetch=interrupt_fourth_fetch, pages_per_commit=5)
    assert get_fetched_detail_ids(crawl(fetch=interrupt_fourth_fetch)) == list(
        range(1, 21)
    )
    assert request_counts[4:] == [20 - request_counts[1] - request_counts[2]]


def test_retries_only_transient_errors(spark):
    seen_urls = set()

    def fail_once(url):
        if url not in seen_urls:
            seen_urls.add(url)
            raise HTTPError(url, int(url), "Made up", None, None)
        return "page"

    urls_df = spark.createDataFrame([("503",), ("404",)], "url string")
    results = HttpFetcher(get=fail_once, backoff_seconds=0)(urls_df).collect()
    assert {row.url: row.success for row in results} == {"503": True, "404": False}


def test_http_get_decodes_with_declared_charset():
    assert http_get("data:text/html;charset=latin-1,caf%E9") == "café"


def test_archive_crawl_fetches_all_record_urls(spark, sample_dir):
    fetched_urls = {
        row.url
        for row in pages.live_crawl(spark, sample_dir).filter("success").collect()
    }
    records = pages.ingest_from_html(spark, sample_dir).collect()
    assert {
        url for row in records for url in (row.listing_url, row.detail_url)
    } <= fetched_urls
