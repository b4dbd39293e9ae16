"""Tests for joins with too many keys to broadcast. All texts and addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

from forumscope.llm import bloom, corpus, pseudonyms
from forumscope.llm.corpus import (
    row_key,
    filter_by_doc_ids,
    sparse_left_join,
    exclude_by_row_key,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_same_rows, get_query_plan, collect_rows

ROWS = [
    *((i, f"text {i}") for i in range(200)),
    (3, "another text"),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.mark.parametrize(
    "max_slots, most_foreign", [(1_000, 100), (100, 5_000), (10, 49_000)]
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_slots, most_foreign
):
    monkeypatch.setattr(bloom, "MAX_SLOTS", max_slots)
    df = spark.range(50_000).select(
        F.nullifzero("id").alias("slot"), F.lit(1).alias("bits")
    )
    keys_df = spark.range(1_000).select(F.nullifzero("id"))
    splits = bloom.split_by_bloom_filter(df, df["slot"], keys_df, 1_000)
    assert not any("hashpartitioning" in get_query_plan(split) for split in splits)
    candidates, absent = (
        split.toArrow()["slot"].fill_null(0).to_pylist() for split in splits
    )
    assert sorted(candidates + absent) == list(range(50_000))
    assert (
        set(candidates) >= set(range(1_000)) and len(candidates) - 1_000 <= most_foreign
    )


def test_prefiltered_joins_are_exact_with_saturated_bloom_filter(
    spark, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(bloom, "MAX_SLOTS", 4)
    selected = [*ROWS[:60], (None, "a row without any id"), (9001, None)]
    docs = create_documents_df(spark, ROWS)
    selected_docs = create_documents_df(spark, selected)

    remaining_df = exclude_by_row_key(
        docs, selected_docs.select(row_key(selected_docs).alias("row"))
    )
    assert_same_rows(
        collect_rows(remaining_df),
        collect_rows(
            create_documents_df(spark, [r for r in ROWS if r not in selected])
        ),
    )

    ids = {doc_id for doc_id, _ in selected}
    matched_df = filter_by_doc_ids(
        docs, selected_docs.select(F.col("doc_id").cast("int"))
    )
    assert_same_rows(
        collect_rows(matched_df),
        collect_rows(create_documents_df(spark, [r for r in ROWS if r[0] in ids])),
    )

    lookup_df = selected_docs.select("doc_id", F.lit(1).alias("mark"))
    joined_df = sparse_left_join(docs, lookup_df, "doc_id", is_small=False)
    expected_df = docs.join(lookup_df, "doc_id", "left")
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


def test_pseudonyms_match_between_broadcast_and_shuffle_joins(spark, monkeypatch):
    pii_rows = [
        (1, "ask jo@a.example"),
        (1, "ask jo@a.example"),
        (None, "at 192.0.2.1"),
    ]
    docs = create_documents_df(spark, pii_rows + ROWS)
    expected = collect_rows(pseudonyms.pseudonymise(docs, "made-up key", "count"))
    monkeypatch.setattr(pseudonyms, "_MAX_BROADCAST_MENTIONS", 0)
    assert_same_rows(
        collect_rows(pseudonyms.pseudonymise(docs, "made-up key", "count")), expected
    )
