"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from forumscope.cli import JOBS, main, parse_model
from forumscope.models import STAND_IN, OllamaModel
from forumscope.sources.tables import (
    COMMUNITY_RECORDS,
    CRAWL_RESULTS,
    POST_METRICS,
    POSTS,
    SEARCH_QUERIES,
    SIZE_CLASSES,
)
from forumscope.streaming.feed import replay
from tests import plain
from tests.support import assert_same_rows, read_rows


def run_cli(*args) -> None:
    main([str(arg) for arg in args])


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(command, "--help")
    assert f"usage: forumscope {command}" in capsys.readouterr().out


def test_parse_model_resolves_type_from_prefix():
    assert parse_model("ollama:small:3b") == OllamaModel("small:3b")
    assert (
        parse_model("python:forumscope.models.STAND_IN")
        is parse_model("stand-in")
        is STAND_IN
    )


def test_query_accepts_options_and_saves_results(spark, sample_dir, tmp_path):
    run_cli(
        "--save", tmp_path / "hits", "query", "semantic_search", sample_dir, "--k", 2
    )
    assert set(pq.read_table(tmp_path / "hits")["hit_rank"].to_pylist()) == {1, 2}


def test_default_size_classes_match_sample_data(spark, sample_dir, tmp_path):
    run_cli("write-size-classes", SIZE_CLASSES.path_in(str(tmp_path)))
    assert_same_rows(
        read_rows(tmp_path, "size_classes"), read_rows(sample_dir, "size_classes")
    )


def test_searches_csv_without_id_column_by_text(spark, make_tables, tmp_path):
    lines = [
        f'{name},"{plain.stub_embedding(name)}"' for name in ("oak", "moss", "fern")
    ]
    (tmp_path / "old.csv").write_text("\n".join(["name,model3.2_embs", *lines]))
    input_dir = make_tables(search_queries=[{"query_id": 1, "text": "moss"}])
    queries_path = SEARCH_QUERIES.path_in(input_dir)
    options = ["--vector-column", "model3.2_embs", "--model", "stand-in", "--k", 1]
    run_cli(
        "--save",
        tmp_path / "hits",
        "search-csv",
        queries_path,
        tmp_path / "old.csv",
        *options,
    )
    [hit] = pq.read_table(tmp_path / "hits").to_pylist()
    assert (hit["row_no"], hit["name"], hit["score"]) == (1, "moss", 1)


def test_ingested_files_can_be_collected_and_merged(spark, sample_dir, tmp_path):
    input_paths = [table.path_in(sample_dir) for table in (CRAWL_RESULTS, SIZE_CLASSES)]
    run_cli("ingest", *input_paths, tmp_path / "csv")
    run_cli("collect-exports", tmp_path / "csv", tmp_path / "files")
    run_cli("merge-exports", tmp_path / "files", tmp_path / "all")
    outcomes = spark.read.parquet(str(tmp_path / "csv" / "outcomes"))
    expected_names = [
        row.name or None for row in outcomes.filter("outcome = 'record'").collect()
    ]
    merged_names = pq.read_table(tmp_path / "all" / "merged")["name"].to_pylist()
    assert expected_names and sorted(merged_names, key=str) == sorted(
        expected_names, key=str
    )


def test_ask_retrieves_record_by_its_prompt(spark, sample_dir, tmp_path):
    run_cli(
        "embed-records", COMMUNITY_RECORDS.path_in(sample_dir), tmp_path / "embedded"
    )
    record = pq.read_table(tmp_path / "embedded").to_pylist()[7]
    run_cli(
        "--save",
        tmp_path / "hits",
        "ask",
        tmp_path / "embedded",
        record["prompt"],
        "--k",
        1,
    )
    assert pq.read_table(tmp_path / "hits")["name"].to_pylist() == [record["name"]]
    with pytest.raises(ValueError, match="no vectors of the model 'other'"):
        run_cli("ask", tmp_path / "embedded", "moss", "--model", "ollama:other")


@pytest.mark.parametrize(
    "job, table, key",
    [
        ("embed-records", COMMUNITY_RECORDS, "record_id"),
        ("embed-posts", POSTS, "post_id"),
    ],
)
def test_vector_jobs_preserve_ids_with_custom_embedding_dimension(
    spark, sample_dir, tmp_path, job, table, key
):
    def read_ids(name):
        return sorted(pq.read_table(tmp_path / name)[key].to_pylist())

    model_args = ["--model", "stand-in:128"]
    store_dir = tmp_path / "store"
    index_dir = tmp_path / "index"
    run_cli(job, table.path_in(sample_dir), tmp_path / "embedded", *model_args)
    embeddings_dir = tmp_path / "embedded"
    run_cli(
        "--save",
        tmp_path / "stored",
        "build-vector-store",
        embeddings_dir,
        store_dir,
        "--key",
        key,
    )
    run_cli("build-index", store_dir, index_dir, "--key", key)
    run_cli("cluster", store_dir, tmp_path / "clusters", "--keys", key)
    run_cli("project", store_dir, tmp_path / "coordinates", "--keys", key)
    for output in ("stored", "index/vectors", "clusters", "coordinates"):
        assert read_ids(output) == read_ids("embedded")
    run_cli(
        "embed-questions",
        SEARCH_QUERIES.path_in(sample_dir),
        tmp_path / "questions",
        *model_args,
    )
    run_cli(
        "--save", tmp_path / "hits", "search-index", tmp_path / "questions", index_dir
    )
    assert len(read_ids("hits")) > 200 and set(read_ids("hits")) <= set(
        read_ids("embedded")
    )
    for command in ("build-vector-store", "build-index"):
        with pytest.raises(ValueError, match="lacks the column other_id"):
            run_cli(
                command,
                tmp_path / "embedded",
                tmp_path / "refused",
                "--key",
                "other_id",
            )


def test_streaming_job_processes_available_data(spark, sample_dir, tmp_path, capsys):
    feed = replay(spark, POST_METRICS, sample_dir)
    run_cli(
        "stream-viral-alerts",
        feed.folder,
        feed.checkpoint,
        f"{sample_dir}/posts.parquet",
        tmp_path,
    )
    assert "r/" in capsys.readouterr().out
