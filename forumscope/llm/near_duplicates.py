"""Near-duplicate document detection using the Jaccard similarity of word shingles.

No step introduces false negatives, barring 64-bit hash collisions:

1. Deduplicate identical shingle sets into a single node.
2. Prune sets that have too many unique shingles (found in no other set) to match any other set.
3. Bucket by PartEnum signature, so that similar sets share at least one bucket.
4. Verify each set against its best candidate, which connects most duplicate groups in one pass.
5. Split large buckets that still span multiple components by their sets' rarest shingles.
6. In the remaining buckets, verify pivots against members of other components. Already connected
   sets are never compared, so a group of n near-duplicates costs about n comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumscope.llm.batches import (
    SMALL_BATCH_CONFIG,
    get_bytes_and_offsets,
    slice_text_batches,
    to_binary_array,
)
from forumscope.llm.components import find_connected_components, with_root
from forumscope.llm.corpus import (
    row_key,
    sanitize_text,
    filter_by_doc_ids,
    exclude_by_row_key,
)
from forumscope.llm.partenum import SIGNATURE_SCHEMA, PartEnum
from forumscope.llm.shingles import ShingleSets
from forumscope.operators.keyed import first_per_key, lookup, top_k_per_key
from forumscope.session import temporary_settings
from forumscope.sources.scratch import materialize
from forumscope.tasks import map_batches, map_groups

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# The first filter samples this multiple of the fraction of unique shingles a matching set can have.
_FIRST_FILTER_MARGIN = 1.6
_SHINGLES_PER_SHARD = 500_000
_MULTIPLE_OWNERS = 0
_CROWDED_BUCKET = 16
_INITIAL_PIVOTS = 4
_PIVOT_GROWTH = 128
# Up to this many pivots are selected within each task, so no task processes an entire large bucket.
_MAX_PIVOTS_PER_PASS = 1_000
_MEMBER_COLUMNS = ("signature", "set_id", "size", "reach")

_SetReader = Callable[[Iterator[pa.RecordBatch]], Iterator[ShingleSets]]


def _make_text_reader(width: int) -> _SetReader:
    return lambda batches: (
        ShingleSets.of_texts(batch["text"], width)
        for batch in slice_text_batches(batches)
    )


def _read_stored_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[ShingleSets]:
    return (
        ShingleSets.from_arrow(batch["shingles"])
        for batch in slice_text_batches(batches, column="shingles")
    )


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and each key's owner (``_MULTIPLE_OWNERS`` if shared)."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    has_single_owner = np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
        owners, starts
    )
    return keys[starts], np.where(has_single_owner, owners[starts], _MULTIPLE_OWNERS)


def _sieve(
    sets: DataFrame,
    source: DataFrame,
    read_sets: _SetReader,
    percent: int,
    share: float,
) -> DataFrame:
    """Filter the materialized ``sets`` to those that could match another set in ``source``.

    Only the fraction ``share`` of the hash range is sampled, and hashes are truncated. Both can
    only undercount unique shingles, so neither drops a valid candidate. A frequent shingle is
    shuffled once per input slice.
    """
    n_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = max(1, math.ceil(n_shingles * share / _SHINGLES_PER_SHARD))
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingle_sets in read_sets(batches):
            is_sampled = shingle_sets.hashes <= max_hash
            keys, owners = _find_unique_owners(
                (shingle_sets.hashes[is_sampled] % np.uint64(n_shards << 32)).view(
                    np.int64
                ),
                np.repeat(shingle_sets.fingerprints(), shingle_sets.sizes)[is_sampled],
            )
            shards, sizes = np.unique(keys >> 32, return_counts=True)
            blocks = to_binary_array(keys.astype(np.uint32), sizes), to_binary_array(
                owners, sizes
            )
            yield pa.record_batch([shards, *blocks], ["shard", "keys", "owners"])

    def find_unique_shingle_owners(shard: pa.Table) -> pa.Table:
        keys, owners = (
            get_bytes_and_offsets(shard[name].combine_chunks())[0]
            for name in ("keys", "owners")
        )
        _, owners = _find_unique_owners(
            keys.view(np.uint32).astype(np.int64), owners.view(np.int64)
        )
        return pa.table({"set_id": owners[owners != _MULTIPLE_OWNERS]})

    blocks = map_batches(
        source, shard_shingles, "shard bigint, keys binary, owners binary"
    )
    unique_counts = (
        map_groups(blocks, ["shard"], find_unique_shingle_owners, "set_id bigint")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_unshared"))
    )
    is_candidate = 100 * F.zeroifnull("n_unshared") <= (100 - percent) * F.col(
        "n_shingles"
    )
    candidates = (
        sets.join(unique_counts, "set_id", "left")
        .filter(is_candidate)
        .select(*sets.columns)
    )
    return materialize(candidates, "sieved-sets")


def _find_candidate_sets(
    texts: DataFrame, doc_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ``set_id`` and ``shingles`` of each distinct set that passes both filters."""
    read_sets = _make_text_reader(width)

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingle_sets in read_sets(batches):
            yield pa.record_batch(
                {
                    "set_id": shingle_sets.fingerprints(),
                    "shingles": shingle_sets.to_arrow(),
                }
            )

    sets = doc_sets.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
    sets = materialize(sets.agg(F.min("row.doc_id").alias("doc_id")), "distinct-sets")
    sets = _sieve(
        sets,
        texts,
        read_sets,
        percent,
        min(1, _FIRST_FILTER_MARGIN * (1 - percent / 100)),
    )
    shingled = map_batches(
        filter_by_doc_ids(texts, sets),
        compute_shingles,
        "set_id bigint, shingles binary",
    )
    shingled = materialize(shingled.dropDuplicates(["set_id"]), "shingle-sets")
    return shingled.join(
        _sieve(sets, shingled, _read_stored_shingles, percent, 1), "set_id", "left_semi"
    )


def _bucket_by_signature(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the members of each signature bucket, with its smallest set id as ``first``.

    ``reach`` is the maximum size of a set that the member can match in this bucket.
    Each set drops its ``n_spare`` most frequent signatures. These come from empty cells or
    boilerplate and would create buckets of unrelated sets that grow with the corpus.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingle_sets in _read_stored_shingles(batches):
            yield from scheme.signatures(shingle_sets).to_batches()

    signatures = map_batches(sets, compute_signatures, SIGNATURE_SCHEMA)
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("n_sets"), F.min("set_id").alias("first"))
        .filter(F.col("n_sets") > 1)
    )
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("n_sets"), "signature"
    )
    members = (
        lookup(signatures, shared_signatures, ["signature"], "inner")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") > F.col("n_spare"))
        .withColumn("reach", _max_partner_size(F.col("size"), scheme.percent))
    )
    return materialize(members.select(*_MEMBER_COLUMNS, "first"), "buckets")


def _max_partner_size(max_overlap: Column, percent: int) -> Column:
    """Return the largest set size that can match a set of ``size``, given ``max_overlap``."""
    return F.floor((100 + percent) * max_overlap.cast("long") / percent) - F.col("size")


def _bucket_by_rarest_shingle(sets: DataFrame, percent: int) -> DataFrame:
    """Build finer buckets that group similar ``sets`` by their rarest shared shingle.

    Any other shared shingle must be more frequent, which bounds ``reach`` (the positional filter
    of Xiao et al., 2008). This prunes almost all comparisons between a heavily duplicated text
    and sets just below the similarity threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingle_sets in _read_stored_shingles(batches):
            set_cols = [
                np.repeat(col, shingle_sets.sizes)
                for col in (shingle_sets.fingerprints(), shingle_sets.sizes)
            ]
            yield pa.record_batch(
                [shingle_sets.hashes.view(np.int64), *set_cols],
                list(_MEMBER_COLUMNS[:3]),
            )

    shingles = map_batches(
        sets, explode_shingles, "signature bigint, set_id bigint, size bigint"
    )
    shared_shingles = shingles.groupBy("signature").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), "signature"
    )
    return (
        lookup(shingles, shared_shingles, ["signature"], "inner")
        .withColumn(
            "reach", _max_partner_size(F.row_number().over(frequency_window), percent)
        )
        .filter(100 * F.col("reach") >= percent * F.col("size"))
        .select(*_MEMBER_COLUMNS)
    )


def _verified(pairs: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Materialize the set id ``pairs`` (a, b) that meet the similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                ShingleSets.from_arrow(batch[name])
                for name in ("shingles_a", "shingles_b")
            )
            yield batch.select(["a", "b"]).filter(scheme.is_similar(*sides))

    for side in "ab":
        pairs = lookup(pairs, sets.toDF(side, f"shingles_{side}"), [side], "inner")
    return materialize(map_batches(pairs, verify, "a bigint, b bigint"), "links")


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``outsider`` flags members that are not in the bucket's largest component.
    """
    members = with_root(members.select(*_MEMBER_COLUMNS), roots, "set_id", "root")
    unresolved_buckets = (
        members.groupBy("signature", "root")
        .agg(F.count("*").alias("count"), F.min("size").alias("smallest"))
        .groupBy("signature")
        .agg(
            F.count("*").alias("n_roots"),
            F.sum("count").alias("n_members"),
            F.min("smallest").alias("smallest"),
            F.max_by("root", F.struct("count", "root")).alias("main"),
        )
        .filter(F.col("n_roots") > 1)
    )
    unresolved_members = (
        lookup(members, unresolved_buckets, ["signature"], "inner")
        .filter(F.col("reach") >= F.col("smallest"))
        .select(
            *members.columns,
            "n_members",
            (F.col("root") != F.col("main")).alias("outsider"),
        )
    )
    return materialize(unresolved_members, "open-buckets")


def _generate_candidate_pairs(pivots: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct pivot-member pairs from different components that meet both size bounds."""
    keyed_pivots = pivots.select("signature", F.struct("*").alias("pivot"))
    sizes = members.select("signature", "size").distinct()
    pivots_by_size = lookup(keyed_pivots, sizes, ["signature"], "inner").filter(
        "size <= pivot.reach"
    )
    id_cols = "set_id", "pivot.set_id"
    return (
        lookup(members, pivots_by_size, ["signature", "size"], "inner")
        .filter("root != pivot.root and pivot.size <= reach")
        .select(F.greatest(*id_cols).alias("a"), F.least(*id_cols).alias("b"))
        .distinct()
    )


def _cluster_sets(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Cluster similar ``sets``, in the output format of :func:`find_connected_components`."""
    members = _bucket_by_signature(sets, scheme)
    best_candidates = (
        members.filter(F.col("set_id") != F.col("first"))
        .groupBy("set_id", "first")
        .count()
        .groupBy(F.col("set_id").alias("a"))
        .agg(F.max_by("first", "count").alias("b"))
    )
    roots = find_connected_components(_verified(best_candidates, sets, scheme))
    members = _find_unresolved_buckets(members, roots)
    is_oversized = F.col("n_members") > _CROWDED_BUCKET
    if members.filter(is_oversized).count():
        sets_to_rebucket = sets.join(
            members.filter(is_oversized), "set_id", "left_semi"
        )
        rebucketed = materialize(
            _bucket_by_rarest_shingle(sets_to_rebucket, scheme.percent), "finer-buckets"
        )
        members = _find_unresolved_buckets(
            members.filter(~is_oversized).select(*_MEMBER_COLUMNS).union(rebucketed),
            roots,
        )
    n_pivots = _INITIAL_PIVOTS
    pivot_order = [F.col("size") - F.col("reach"), "set_id"]
    # Each pivot is compared with all its candidates and then removed, so the loop terminates:
    # every member outside the largest component is eventually merged into it or removed.
    while members.filter("outsider").count():
        group_keys = ["signature", "outsider"]
        pivots = top_k_per_key(members, group_keys, pivot_order, n_pivots, "place")
        roots = find_connected_components(
            _verified(_generate_candidate_pairs(pivots, members), sets, scheme), roots
        )
        members = _find_unresolved_buckets(
            members.join(pivots, ["signature", "set_id"], "left_anti"), roots
        )
        n_pivots = min(n_pivots * _PIVOT_GROWTH, _MAX_PIVOTS_PER_PASS)
    return roots


def _assign_duplicate_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each input row's key (``row``), ``n_shingles`` and canonical row key (``leader``)."""
    scheme = PartEnum(percent)

    def fingerprint_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets.of_texts(batch["text"], width)
            columns = batch["row"], shingle_sets.sizes, shingle_sets.fingerprints()
            yield pa.record_batch(list(columns), ["row", "n_shingles", "set_id"])

    keyed_texts = docs.select(row_key(docs).alias("row"), sanitize_text().alias("text"))
    schema = f"row {dict(keyed_texts.dtypes)['row']}, n_shingles bigint, set_id bigint"
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with temporary_settings(docs.sparkSession, SMALL_BATCH_CONFIG):
        doc_sets = materialize(
            map_batches(keyed_texts, fingerprint_docs, schema), "set-ids"
        )
        roots = _cluster_sets(
            _find_candidate_sets(texts, doc_sets, width, percent), scheme
        )

    clustered_docs = with_root(
        doc_sets.filter("n_shingles > 0"), roots, "set_id", "root"
    )
    min_key_nulls_last = F.min(F.struct(F.isnull("row.doc_id"), "row"))["row"]
    canonical_keys = clustered_docs.groupBy("root").agg(
        min_key_nulls_last.alias("leader")
    )
    empty_docs = (
        doc_sets.filter("n_shingles = 0")
        .drop("set_id")
        .withColumn("leader", F.col("row"))
    )
    return (
        lookup(clustered_docs, canonical_keys, ["root"])
        .select(*empty_docs.columns)
        .unionByName(empty_docs)
    )


def find_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set contains its
    distinct ``width``-word n-grams, or a single shingle of all its words if it is shorter. Two
    documents match if their Jaccard similarity is at least ``percent`` / 100, and ``component_id``
    is the smallest non-null id in the connected component. A null or blank text has an empty set
    and matches nothing.
    """
    return _assign_duplicate_groups(docs, width, percent).select(
        "row.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, unchanged.

    Exact duplicate rows are kept once. Null and blank texts with different ids are all kept.
    """
    assignments = (
        _assign_duplicate_groups(docs, width, percent).groupBy("row", "leader").count()
    )
    is_canonical = F.col("row") == F.col("leader")
    assignments = materialize(
        assignments.filter(~is_canonical | (F.col("count") > 1)), "duplicates"
    )
    unique_docs = exclude_by_row_key(docs, assignments)
    repeated_keys = assignments.filter(is_canonical)
    if repeated_keys.count() == 0:
        return unique_docs
    keyed_docs = docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc"))
    deduplicated = first_per_key(
        keyed_docs.join(repeated_keys, "row", "left_semi"), ["row"], [F.to_json("doc")]
    )
    return unique_docs.union(deduplicated.select("doc.*"))
