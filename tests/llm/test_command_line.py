import pyarrow.parquet as pq

from forumscope.llm.__main__ import main
from tests.support import read_rows


def test_query_writes_one_row_per_document(spark, sample_dir, tmp_path):
    main(["benchmark_contamination", sample_dir, str(tmp_path / "flags")])
    flags = {
        row["doc_id"]: row for row in pq.read_table(tmp_path / "flags").to_pylist()
    }
    items = [item["text"] for item in read_rows(sample_dir, "benchmark")]
    docs = read_rows(sample_dir, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        doc["doc_id"] for doc in docs if flags[doc["doc_id"]]["contaminated"]
    }
    assert len(flags) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )
