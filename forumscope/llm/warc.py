"""Write pages to ``.warc.gz`` archives and read archives into a DataFrame.

Tasks stream whole files through PyArrow's file systems (``file``, ``hdfs``, ``s3``, ``gs``, ...).
Each task attempt writes to unique file names, and Spark commits a manifest listing only the files
from successful attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forumscope.llm.corpus import MAX_BROADCAST_KEYS, sanitize_text, sparse_left_join
from forumscope.llm.warc_format import (
    Record,
    encode_record,
    read_records,
    format_sha1_digest,
)
from forumscope.operators.keyed import lookup
from forumscope.sources import files
from forumscope.sources.scratch import materialize
from forumscope.sources.tables import save_table
from forumscope.tasks import map_batches

MANIFEST = "_manifest"
PAGE_ID_HEADER = "Page-ID"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1 << 10


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (not URL-encoded) to a PyArrow file system and path."""
    if path.startswith("file:"):
        return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest.hex()}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    url = _UNSAFE_HEADER_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % page["n_bytes"] + (page["payload"] or b"")
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with a ``refers_to`` reference to the page that stores them."""
    payload = sanitize_text("html").cast("binary")
    pages = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("n_bytes"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    duplicate_digests = (
        pages.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    originals = materialize(duplicate_digests.drop("n_pages"), "repeated-payloads")
    joined = sparse_left_join(
        pages, originals, "digest", originals.count() <= MAX_BROADCAST_KEYS
    )
    refers_to = F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))
    return joined.withColumns(
        {
            "refers_to": refers_to,
            "payload": F.when(refers_to.isNull(), F.col("payload")),
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    max_file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response and the others as revisits that reference it. Null HTML
    becomes an empty payload, a null URL becomes ``about:blank``, a null id is omitted, and
    duplicate rows are not dropped. Output rolls over to a new file once the current one exceeds
    ``max_file_bytes``. Returns the manifest: ``path``, ``n_records``, ``n_bytes``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = files.make_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page(page, date) for batch in batches for page in batch.to_pylist()
        )
        for first_member in members:
            path = files.join(folder, f"part-{uuid.uuid4().hex}.warc.gz")
            file_system, fs_path = _resolve_filesystem(path)
            n_records = n_bytes = 0
            with file_system.open_output_stream(fs_path, None, _BUFFER_BYTES) as stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes > max_file_bytes:
                        break
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    records = _deduplicate_payloads(pages, min_revisit_bytes)
    manifest = map_batches(
        records, write_partition, "path string, n_records bigint, n_bytes bigint"
    )
    return save_table(manifest, files.join(folder, MANIFEST))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``path`` in the folder's manifest, falling back to a ``*.warc.gz`` listing."""
    manifest_path = files.join(folder, MANIFEST)
    if files.exists(spark, manifest_path):
        return spark.read.parquet(manifest_path).select("path")
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(folder, pathGlobFilter="*.warc.gz").select("path")


def _record_to_row(path: str, record: Record) -> dict:
    return {
        **vars(record),
        "path": path,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
    }


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = _resolve_filesystem(path)
        rows, n_bytes = [], 0
        with io.BufferedReader(
            file_system.open_input_file(fs_path), _BUFFER_BYTES
        ) as stream:
            for record in read_records(stream):
                rows.append(_record_to_row(path, record))
                n_bytes += len(record.payload or b"") + _RECORD_OVERHEAD_BYTES
                if n_bytes > _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder`` as one row per record, with schema :data:`RECORD_SCHEMA`.

    Each file is read sequentially by a single task. ``payload`` is the body for HTTP messages, the
    whole block for other records, and null for revisits. Records with invalid framing or digests
    are returned with ``error`` set. A folder without archives returns an empty DataFrame.
    """
    paths = list_archives(spark, folder)
    partitioned_paths = paths.repartition(max(1, paths.count()))
    return map_batches(partitioned_paths, _read_files, from_arrow_schema(RECORD_SCHEMA))


def get_header(name: str) -> Column:
    """Return a header value from the output of :func:`read_archives`, or null if it is missing."""
    return F.try_element_at("headers", F.lit(name.lower()))


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with its payload size and SHA-1 digest.

    For a revisit, these values and the ``refers_to`` page id come from the referenced response, and
    are null if that response is missing. A corrupt record raises an error.
    """
    error_msg = F.concat_ws(": ", "path", "offset", "error")
    record_type = F.when(F.isnull("error"), F.col("record_type")).otherwise(
        F.raise_error(error_msg)
    )
    entries = records.where(record_type.isin("response", "revisit")).select(
        get_header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
        "record_type",
        F.coalesce(get_header("WARC-Refers-To"), "record_id").alias("holder"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    entries = materialize(entries, "archive-entries")
    responses = entries.where(F.col("record_type") == "response")
    payloads = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = (
        entries.where(F.col("record_type") == "revisit")
        .select("page_id", "record_type", "holder")
        .transform(lookup, payloads.distinct(), ["holder"])
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
