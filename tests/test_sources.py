"""Tests for table storage, chunked files and checkpointing."""

from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from forumscope.operators.keyed import latest_per_key
from forumscope.plans.posts import import_chunks
from forumscope.sources import files
from forumscope.sources.chunks import load_chunks, write_chunks
from forumscope.sources.csv_files import read_csv
from forumscope.sources.merge_table import MergeTable, last_write_wins
from forumscope.sources.scratch import materialize, get_checkpoint_dir
from forumscope.sources.tables import (
    DOCUMENTS,
    POSTS,
    SIZE_CLASSES,
    save_table,
    repartition_small_scan,
)
from forumscope.sources.upserts import UpsertTable
from tests.support import (
    assert_same_rows,
    get_modification_times,
    read_rows,
    collect_rows,
    count_scanned_rows,
)

SCHEMA = "id bigint, version int"


def create_versioned_df(spark, ids: range, version: int):
    return spark.range(ids.start, ids.stop, 1, 1).withColumn("version", F.lit(version))


def test_merge_defers_compaction_until_deltas_accumulate(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        SCHEMA,
        partial(latest_per_key, keys=["id"], by=["version"]),
    )
    assert table.read().collect() == []
    table.merge(create_versioned_df(spark, range(10_000), 5))
    snapshot_df = table.read()
    snapshot_mtimes = get_modification_times(tmp_path / "commit=1")

    for batch_df in (
        create_versioned_df(spark, range(10), 6),
        create_versioned_df(spark, range(20_000), 4),
    ):
        table.merge(batch_df)
    expected = {4: 10_000, 5: 9_990, 6: 10}
    assert table.superseded_folders() == []
    assert dict(table.read().groupBy("version").count().collect()) == expected

    table.merge(create_versioned_df(spark, range(10), 6))
    assert len(table.superseded_folders()) == 3
    assert dict(table.read().groupBy("version").count().collect()) == expected
    assert (
        snapshot_df.count() == 10_000
        and get_modification_times(tmp_path / "commit=1") == snapshot_mtimes
    )


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, last_write_wins("id"))
    table.replace(create_versioned_df(spark, range(2), 1))
    with pytest.raises(SparkRuntimeException):
        table.replace(table.read().filter(F.assert_true(F.col("id") < 1).isNull()))
    # Simulate a writer that crashed after writing its data but before writing its commit marker.
    create_versioned_df(spark, range(5), 9).write.parquet(str(tmp_path / "commit=7"))
    assert sorted(table.read().collect()) == [(0, 1), (1, 1)]
    table.merge(create_versioned_df(spark, range(1, 3), 0))
    assert sorted(table.read().collect()) == [(0, 1), (1, 0), (2, 0)]


def test_writer_skips_listing_old_commits_but_detects_other_writers_commits(
    spark, tmp_path, monkeypatch
):
    writer_a, writer_b = (
        MergeTable(spark, str(tmp_path), SCHEMA, last_write_wins("id")) for _ in "ab"
    )
    writer_a.merge(create_versioned_df(spark, range(3), 1))
    with monkeypatch.context() as patch:
        patch.setattr(
            files, "list_names", lambda *_: pytest.fail("The commits were listed.")
        )
        writer_a.merge(create_versioned_df(spark, range(1, 3), 2))
        assert sorted(writer_a.read().collect()) == [(0, 1), (1, 2), (2, 2)]
    writer_b.merge(create_versioned_df(spark, range(2, 3), 3))
    writer_a.merge(create_versioned_df(spark, range(3, 4), 4))
    for table in (writer_a, writer_b):
        assert sorted(table.read().collect()) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_upsert_reads_only_affected_buckets_and_writes_only_changed_rows(
    spark, settings, tmp_path, written
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "parquet.page.row.count.limit": "500"}
    )
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(create_versioned_df(spark, range(200_000), 5))
    batch_df = create_versioned_df(spark, range(199_996, 200_002), 6).union(
        create_versioned_df(spark, range(3), 4)
    )
    table.upsert(batch_df, newer_by=["version"], deleted=spark.range(7, 8))
    assert count_scanned_rows(written[-1]) < 12_000
    assert len(pq.read_table(tmp_path / "commit=2")) == 7
    outcome_counts = dict(table.read().groupBy("outcome").count().collect())
    assert outcome_counts == {"inserted": 2, "updated": 4, "kept": 199_995}


def test_deleted_rows_stay_deleted_until_reinserted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(create_versioned_df(spark, range(3), 1))
    for version in range(2, 6):
        table.upsert(
            create_versioned_df(spark, range(1), version), deleted=spark.range(2, 3)
        )
        assert sorted(table.read().collect()) == [
            (0, version, "updated"),
            (1, 1, "kept"),
        ]
    table.upsert(create_versioned_df(spark, range(2, 3), 0), newer_by=["version"])
    assert sorted(table.read().collect()) == [
        (0, 5, "kept"),
        (1, 1, "kept"),
        (2, 0, "inserted"),
    ]


def test_read_csv_matches_columns_by_header(spark, tmp_path):
    path = tmp_path / "swapped.csv"
    path.write_text("ranking,other,subscribers\n7,x,1200\n")
    assert read_csv(spark, str(path), "subscribers bigint, ranking int").collect() == [
        (1200, 7)
    ]
    with pytest.raises(ValueError, match="lacks the column name"):
        read_csv(spark, str(path), "name string")


def test_import_chunks_merges_different_schemas_by_column_name(spark, tmp_path):
    chunks = {
        1: {
            "body": ["old", "only"],
            "id": pa.array([1, 2], pa.int32()),
            "n.words": [1, 1],
        },
        2: {"post_id": [1, 1], "author": ["a", "a"], "text": ["new", "new"]},
        4: {"text": ["without an id"]},
    }
    for chunk_number, columns in chunks.items():
        pq.write_table(pa.table(columns), tmp_path / f"part{chunk_number}.parquet")
    column_mapping = {"id": "post_id", "body": "text"}
    run_import = partial(
        import_chunks,
        spark,
        str(tmp_path),
        rename=column_mapping,
        name="part{}.parquet",
    )
    assert collect_rows(run_import(0, 3, str(tmp_path / "out")).orderBy("post_id")) == [
        {"post_id": 1, "chunk": 2, "text": "new", "author": "a", "n.words": None},
        {"post_id": 2, "chunk": 1, "text": "only", "author": None, "n.words": 1},
    ]
    with pytest.raises(ValueError, match="part4.parquet lacks the column post_id"):
        run_import(1, 4, str(tmp_path / "refused"))
    with pytest.raises(ValueError, match="lacks the column post_id"):
        POSTS.read(spark, str(tmp_path / "part4.parquet"))


def test_load_chunks_reads_only_files_in_range(spark, data_dir, tmp_path):
    chunks_dir = str(tmp_path / "chunks")
    write_chunks(POSTS.load(spark, data_dir), chunks_dir)
    chunks = load_chunks(spark, chunks_dir, 388, 391)
    assert (chunks.loaded, chunks.missing) == ([388, 389], [390, 391])
    assert {path.split("/")[-2] for path in chunks.rows.inputFiles()} == {
        "chunk=388",
        "chunk=389",
    }
    assert_same_rows(
        collect_rows(chunks.rows),
        [r for r in read_rows(data_dir, "posts") if r["chunk"] >= 388],
    )
    assert load_chunks(spark, chunks_dir, 1, 2).rows.collect() == []


def test_load_chunks_supports_single_files_with_custom_name_pattern(spark, tmp_path):
    for chunk_number in (9, 10, 11):
        pq.write_table(
            pa.table({"n": [chunk_number]}), tmp_path / f"dump2_{chunk_number}.parquet"
        )
    chunks = load_chunks(
        spark, str(tmp_path), 9, 10, name="dump2_{}.parquet", schema="n bigint"
    )
    assert sorted(chunks.rows.collect()) == [(9, 9), (10, 10)]


def test_save_table_overwrites_only_previous_outputs_when_replace_is_set(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    save_table(spark.range(1), path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_table(spark.range(2), path)
    assert save_table(spark.range(3), path, replace=True).count() == 3
    with pytest.raises(FileExistsError, match="holds table"):
        save_table(spark.range(4), str(tmp_path), replace=True)


def test_materialize_truncates_lineage_using_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_repartition_small_scan_increases_parallelism_but_skips_tiny_tables(
    spark, large_sample_dir
):
    tiny_df = SIZE_CLASSES.load(spark, large_sample_dir)
    assert repartition_small_scan(tiny_df) is tiny_df
    documents_df = repartition_small_scan(DOCUMENTS.load(spark, large_sample_dir))
    partition_ids_df = documents_df.select(F.spark_partition_id()).distinct()
    assert partition_ids_df.count() > spark.sparkContext.defaultParallelism / 2
