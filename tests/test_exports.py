"""Tests for CSV parsing, merging, auditing and round trips. Hand-written data is synthetic."""

import csv
import re
from collections import defaultdict

import pytest

from forumscope.functions.prompts import PROMPT_END, PROMPT_START, PROMPT_TAGS
from forumscope.operators.exports import MERGED_FIELDS
from forumscope.plans.embed import EMBEDDINGS_FILE, PROMPTS_FILE, embed_exports
from forumscope.plans.exports import collect_exports, merge_exports
from forumscope.queries import exports, inference
from forumscope.records import CSV_HEADERS
from forumscope.sources.csv_files import read_csv, write_and_read_csv
from forumscope.sources.tables import EXPORT_FILES
from tests import plain
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    get_modification_times,
    read_rows,
    collect_rows,
    generate_fuzz_strings,
)


@pytest.fixture(scope="module")
def exports_dir(make_tables):
    """Build tables with sample and edge-case files, plus fuzzed files with and without a header."""
    bodies = generate_fuzz_strings(
        ['"', '"', ",", ",", "\n", "\r\n", "\r", "1", ".0", "-", " ", "\\", "é"], 600
    )
    contents = [f"ranking,description\n{body}" for body in bodies] + bodies[:100]
    fuzzed_files = [
        {
            "file_id": 2**40 * index,
            "run_id": 0,
            "file_name": "scrambled.csv",
            "content": content,
        }
        for index, content in enumerate(contents, start=1)
    ]
    return make_tables(
        with_sample=True, export_files=EDGE_CASE_ROWS["export_files"] + fuzzed_files
    )


@pytest.fixture(scope="module")
def parsed(exports_dir):
    export_files = sorted(
        read_rows(exports_dir, "export_files"), key=lambda row: row["file_id"]
    )
    return {row["file_id"]: plain.parse_csv(row["content"]) for row in export_files}


def get_cell(header, record, name):
    return (record[header.index(name)] or None) if name in header else None


def parse_integer(text):
    match = re.fullmatch(r"([0-9]+)(\.0)?", text or "")
    return plain.bigint(match[1]) if match else None


def merge_parsed_rows(parsed) -> list[dict]:
    rows = []
    for file_id, (header, records, _) in parsed.items():
        for record in records:
            row = {"row_no": len(rows), "file_id": file_id}
            for column, data_type, name in MERGED_FIELDS:
                text = get_cell(header, record, name)
                row[column] = parse_integer(text) if data_type == "bigint" else text
            rows.append(row)
    return rows


def test_merged_rows_are_numbered_by_file_and_position(
    spark, settings, exports_dir, parsed
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        collect_rows(exports.merge_class_exports(spark, exports_dir)),
        merge_parsed_rows(parsed),
    )


def test_merge_rerun_overwrites_table_and_quarantine(
    spark, exports_dir, parsed, tmp_path
):
    for _ in range(2):
        merged_df = merge_exports(
            spark, EXPORT_FILES.path_in(exports_dir), str(tmp_path)
        )
    malformed_df = (
        spark.read.parquet(str(tmp_path / "malformed")).groupBy("file_id").count()
    )
    assert merged_df.count() == len(merge_parsed_rows(parsed))
    assert dict(malformed_df.collect()) == {
        file_id: n for file_id, (_, _, n) in parsed.items() if n
    }


def test_audit_reports_header_mismatches_and_invalid_rows(spark, exports_dir, parsed):
    def has_invalid_number(header, record):
        cells = [get_cell(header, record, name) for name in ("subscribers", "ranking")]
        return any(text and parse_integer(text) is None for text in cells)

    expected = [
        (
            file_id,
            [name for name in CSV_HEADERS if name not in header],
            [name for name in header if name not in CSV_HEADERS],
            len(records),
            n_malformed,
            sum(has_invalid_number(header, record) for record in records),
        )
        for file_id, (header, records, n_malformed) in parsed.items()
    ]
    assert_same_rows(
        collect_rows(exports.export_file_audit(spark, exports_dir)), expected
    )


def test_schema_inference_matches_reference(spark, exports_dir, parsed):
    def infer_type(values):
        if not values:
            return "empty"
        if all(
            re.fullmatch("[+-]?[0-9]+", v) and plain.bigint(v) is not None
            for v in values
        ):
            return "bigint"
        is_double = all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) for v in values)
        return "double" if is_double else "string"

    columns = defaultdict(lambda: defaultdict(list))
    for file_id, (header, records, _) in parsed.items():
        for index, name in enumerate(header):
            columns[name][file_id] += [
                record[index] for record in records if record[index]
            ]
    expected = []
    for name, by_file in columns.items():
        values = sum(by_file.values(), [])
        type_mismatches = [
            infer_type(file_values) not in ("empty", infer_type(values))
            for file_values in by_file.values()
        ]
        expected.append(
            (name, len(by_file), len(values), infer_type(values), sum(type_mismatches))
        )
    assert_same_rows(
        collect_rows(exports.infer_export_schema(spark, exports_dir)), expected
    )


def test_export_embeddings_match_reference(spark, exports_dir, parsed):
    expected = []
    for row in merge_parsed_rows(parsed):
        lines = [f"<|{tag}|>{row[column] or None}" for tag, column in PROMPT_TAGS]
        rendered = "  ".join([PROMPT_START, *lines, PROMPT_END])
        prompt = re.sub(r"\s\s+", " ", " ".join(rendered.split("\\n")))
        expected.append(
            (row["row_no"], row["name"], prompt, plain.stub_embedding(prompt))
        )
    assert_same_rows(
        collect_rows(inference.embed_exports(spark, exports_dir)), expected
    )


def test_embed_exports_resumes_from_incomplete_stage(spark, sample_dir, tmp_path):
    expected = collect_rows(
        embed_exports(spark, EXPORT_FILES.path_in(sample_dir), str(tmp_path))
    )
    prompt_mtimes = get_modification_times(tmp_path / PROMPTS_FILE)
    (tmp_path / EMBEDDINGS_FILE / "_SUCCESS").unlink()
    assert_same_rows(
        collect_rows(embed_exports(spark, "/not/read/again", str(tmp_path))), expected
    )
    assert get_modification_times(tmp_path / PROMPTS_FILE) == prompt_mtimes


def test_csv_round_trips_with_spark_and_python_readers(spark, tmp_path):
    fragments = ['"', ",", "\\", "\n", "\r", "\t", " ", "#", "null", "1"]
    fragments += ["🌿", "\ufeff", "\x00", "\u2028"]
    input_rows = [
        (text or None, text[::-1] or None, n)
        for n, text in enumerate(generate_fuzz_strings(fragments, longest=5))
    ]
    df = spark.createDataFrame(input_rows, "first string, second string, n bigint")
    assert_same_rows(collect_rows(write_and_read_csv(df, str(tmp_path))), input_rows)
    python_rows = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            python_rows += [
                (r["first"] or None, r["second"] or None, int(r["n"])) for r in reader
            ]
    assert_same_rows(python_rows, input_rows)


def test_read_csv_infers_types_only_without_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'n,text\r\n1,"two\nlines"\r\n')
    inferred_df = read_csv(spark, str(tmp_path))
    assert (inferred_df.dtypes[0], tuple(inferred_df.first())) == (
        ("n", "int"),
        (1, "two\nlines"),
    )
    assert read_csv(spark, str(tmp_path), "n string, text string").first().n == "1"


def test_collect_exports_loads_csv_files_into_table(spark, tmp_path):
    (tmp_path / "run" / "results_0_100.csv").mkdir(parents=True)
    (tmp_path / "run" / "results_0_100.csv" / "part-0.csv").write_text("ranking\n1\n")
    (tmp_path / "run" / "results_101_1000.csv").write_text("ranking\n2\n")
    (tmp_path / "run" / "notes.txt").write_text("not an export")
    exports_df = collect_exports(
        spark, str(tmp_path / "run"), str(tmp_path / "table"), run_id=4
    )
    assert_same_rows(
        collect_rows(exports_df),
        [
            (0, 4, "results_0_100.csv", "ranking\n1\n"),
            (1, 4, "results_101_1000.csv", "ranking\n2\n"),
        ],
    )
