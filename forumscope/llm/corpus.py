"""Identifying, splitting, sampling and filtering documents, with built-in functions only.

Texts are the bulk of a corpus, so the joins here avoid moving them. Keys that prove few are
broadcast. Of more keys, a Bloom filter is, and only the rows that pass it are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.llm.bloom import split_by_bloom_filter
from forumscope.sources.scratch import materialize

MAX_BROADCAST_KEYS = 500_000

_HELD_OUT_REMAINDER = 2
_SAMPLING_BUCKETS = 1 << 52


def sanitize_text(column: str = "text") -> Column:
    """A text column as valid UTF-8, with null read as the empty text."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """A join key that tells documents apart even where ``doc_id`` is null or used twice."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def held_out(folds: int) -> Column:
    """Whether a document is in the one of ``folds`` that no model learns from. Null ids are not."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(
        _HELD_OUT_REMAINDER
    )


def draw(*columns: str | Column) -> Column:
    """A number in [0, 1) that looks random, but is the same in every run and task attempt."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it proves small. Else joins shuffle."""
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST_KEYS else stored


def filter_by_doc_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``chosen``."""
    ids = materialize(chosen.select("doc_id"), "chosen-ids")
    is_chosen = docs["doc_id"].eqNullSafe(ids["doc_id"])
    n_ids = ids.count()
    if n_ids <= MAX_BROADCAST_KEYS:
        return docs.join(F.broadcast(ids), is_chosen, "left_semi")
    wanted = ids.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType))
    return split_by_bloom_filter(docs, docs["doc_id"], wanted, n_ids).likely.join(
        ids, is_chosen, "left_semi"
    )


def exclude_by_row_key(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose :func:`row_key` is not in the column ``row`` of ``unwanted``."""
    keys = materialize(unwanted.select("row"), "unwanted-rows")
    is_unwanted = row_key(docs) == keys["row"]
    n_keys = keys.count()
    if n_keys <= MAX_BROADCAST_KEYS:
        return docs.join(F.broadcast(keys), is_unwanted, "left_anti")
    likely, absent = split_by_bloom_filter(
        docs, docs["doc_id"], keys.select("row.doc_id"), n_keys
    )
    return likely.join(keys, is_unwanted, "left_anti").union(absent)


def sparse_left_join(
    rows: DataFrame, matches: DataFrame, key: str, is_small: bool
) -> DataFrame:
    """A left join in which most ``rows`` find nothing. ``is_small`` allows a broadcast."""
    if is_small:
        return rows.join(F.broadcast(matches), key, "left")
    matches = materialize(matches, "matches")
    likely, absent = split_by_bloom_filter(
        rows, rows[key], matches.select(key), matches.count()
    )
    return likely.join(matches, key, "left").unionByName(
        absent, allowMissingColumns=True
    )
