"""Fetchers that take a DataFrame of distinct ``url`` values and return one attempt per URL."""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope import __version__
from forumscope.functions.site import DEFAULT_SITE, Site
from forumscope.operators.ingest import best_attempts
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import save_table
from forumscope.tasks import map_batches

Fetcher = Callable[[DataFrame], DataFrame]

ATTEMPT_SCHEMA = "url string, fetched_at timestamp_ntz, success boolean, error_message string, html string"
USER_AGENT = f"forumscope/{__version__}"

_ARROW_TYPES = (pa.string(), pa.timestamp("us"), pa.bool_(), pa.string(), pa.string())
_TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
_PAGES_PER_BATCH = 256


def is_final_response() -> Column:
    """Return whether an attempt needs no retry because it succeeded or got HTTP 404 or 410."""
    is_not_found = F.col("error_message").rlike(r"(?i)\bHTTP(?: Error)? (?:404|410)\b")
    return F.col("success") | is_not_found.eqNullSafe(True)


def http_get(url: str, timeout_seconds: float = 30) -> str:
    encoded_url = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    request = urllib.request.Request(encoded_url, headers={"User-Agent": USER_AGENT})
    with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class HttpFetcher:
    """Fetch pages from the live site with at most ``tasks * threads`` concurrent requests.

    The limit protects the site and does not scale with cluster size. Fetch errors are recorded as
    failed attempts; only transient errors are retried.
    """

    tasks: int = 4
    threads: int = 4
    retries: int = 2
    backoff_seconds: float = 1.0
    get: Callable[[str], str] = http_get

    def __call__(self, urls: DataFrame) -> DataFrame:
        return map_batches(
            urls.select("url").repartition(self.tasks, "url"), self._run, ATTEMPT_SCHEMA
        )

    def _run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = [field.split()[0] for field in ATTEMPT_SCHEMA.split(",")]
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), _PAGES_PER_BATCH):
                    urls = batch["url"][start : start + _PAGES_PER_BATCH].to_pylist()
                    columns = zip(*pool.map(self._attempt, urls))
                    yield pa.record_batch(
                        list(map(pa.array, columns, _ARROW_TYPES)), column_names
                    )

    def _attempt(self, url: str) -> tuple:
        html = error_message = None
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                html, error_message = self.get(url), None
                break
            except (OSError, HTTPException, ValueError, LookupError) as error:
                error_message = f"{type(error).__name__}: {error}"
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _TRANSIENT_STATUSES
                ):
                    break
        return (
            url,
            datetime.now(UTC).replace(tzinfo=None),
            error_message is None,
            error_message,
            html,
        )


class ArchiveFetcher:
    """Look up URLs in archived pages with a join, so a crawl can be replayed offline.

    The best attempt per URL is selected once, and listing pages are stored in their own partition.
    """

    def __init__(self, fetched_pages: DataFrame, site: Site = DEFAULT_SITE) -> None:
        self._is_listing = F.col("url").startswith(site.listing_prefix)
        df = best_attempts(fetched_pages, "fetch_id").withColumn(
            "is_listing", self._is_listing
        )
        self._pages = save_table(
            df, new_scratch_path(df.sparkSession, "archive"), "is_listing"
        )

    def __call__(self, urls: DataFrame) -> DataFrame:
        partition_values = urls.agg(F.collect_set(self._is_listing)).first()[0]
        pages = self._pages.filter(F.col("is_listing").isin(partition_values))
        success = F.col("success")
        error = F.when(success.isNull(), "HTTP 404: not in the archive")
        return (
            urls.select("url")
            .join(pages, "url", "left")
            .select(
                "url",
                F.coalesce("fetched_at", F.localtimestamp()).alias("fetched_at"),
                success.eqNullSafe(True).alias("success"),
                error.when(~success, F.col("error_message")).alias("error_message"),
                F.when(success, F.col("html")).alias("html"),
            )
        )
