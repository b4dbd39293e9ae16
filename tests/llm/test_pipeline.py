from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forumscope.llm import corpus, pseudonyms
from forumscope.llm.tables import DOCUMENTS
from forumscope.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_words
from tests.support import read_rows, collect_rows


def generate_text(seed, *suffixes: str) -> str:
    return " ".join([*generate_words(seed, 80), *suffixes])


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_each_stage_affects_only_its_target_rows(
    spark, sample_dir, settings, monkeypatch, may_broadcast
):
    if not may_broadcast:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(pseudonyms, "_MAX_BROADCAST_MENTIONS", 0)
    benchmark_text = max(
        (row["text"] for row in read_rows(sample_dir, "benchmark")), key=len
    )
    # The insults and the email address are synthetic test data.
    test_rows = [
        (1, generate_text(1, "you stupid worthless idiot, a pathetic moron and loser")),
        (2, generate_text(2)),
        (3, generate_text(2, "and more")),
        (4, generate_text(4, benchmark_text)),
        (5, generate_text(5, "write to jo.doe@example.org")),
    ]
    docs = create_documents_df(spark, test_rows + EDGE_CASE_DOCUMENTS)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, sample_dir), name)
        assert output_df.dtypes == docs.dtypes
        before, after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs, output_df)
        )
        assert not after - before
        docs, dropped_ids[name] = output_df, sorted((before - after).elements())
    assert dropped_ids == {
        "toxicity": [1],
        "near_duplicates": [3, 9005, 9010],
        "decontamination": [4],
        "pii": [],
    }
    changed = set(map(tuple, docs.select("doc_id", "text").collect())) - {
        *test_rows,
        *EDGE_CASE_DOCUMENTS,
    }
    assert [(doc_id, "jo.doe" in text) for doc_id, text in changed] == [(5, False)]
    pieces = corpus_pipeline.pack(spark, docs, sample_dir).filter("piece = 0")
    assert Counter(row.doc_id for row in pieces.collect()) == after


def test_n_chars_is_recomputed_from_text(spark, sample_dir):
    rows = [(1, "four", None, None, 99), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS.schema)
    output_df = corpus_pipeline.replace_personal_data(spark, docs, sample_dir)
    assert dict(output_df.select("doc_id", "n_chars").collect()) == {1: 4, 2: None}


@pytest.mark.parametrize("n_documents", [0, 1_000])
def test_pipeline_end_to_end(spark, sample_dir, tmp_path, n_documents):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(table.slice(0, n_documents), tmp_path / f"{name}.parquet")
    pieces = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert (
        0.7 * n_documents
        <= len({piece["doc_id"] for piece in pieces})
        <= 0.9 * n_documents
    )
