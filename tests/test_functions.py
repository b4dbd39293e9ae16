"""Tests for text and vector column functions. Inputs are synthetic, many deliberately malformed."""

import ast
import json
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumscope.functions import prompts, vectors
from forumscope.functions.csv_text import csv_records, raw_cells
from forumscope.functions.html import page_text
from forumscope.functions.json_text import decode_objects
from forumscope.functions.page_figures import growth_columns, profile_columns
from forumscope.functions.text import (
    squeeze_whitespace,
    terms,
    trim_whitespace,
    word_count,
)
from forumscope.queries.prompts import decode_prompt_lists
from forumscope.queries.vectors import encode_vectors
from tests import plain
from tests.odd_rows import PAGE_TEXT
from tests.support import (
    assert_matches_reference,
    evaluate,
    read_rows,
    collect_rows,
    generate_fuzz_strings,
)


def evaluate_page_stats(spark, texts, thousands=None):
    results = evaluate(
        spark,
        lambda c: F.struct(*profile_columns(c, thousands), *growth_columns(c)),
        texts,
    )
    return [list(stats.values()) for stats in results]


def test_parses_stats_from_complete_page(spark):
    assert evaluate_page_stats(spark, [PAGE_TEXT, None]) == [
        [1200, "March 3, 2019", 7, "+ 0.5 %", "-1.25 %", "+20 %", "+6", "-15", "+200"],
        [None] * 9,
    ]


def test_parses_only_leading_digits_unless_thousands_separator_is_set(spark):
    text = "Subscribers\n12,345, up\nRanking\n#7"
    assert evaluate_page_stats(spark, [text])[0][:3] == [12, None, None]
    assert evaluate_page_stats(spark, [text], thousands=",")[0][:3] == [
        12_345,
        None,
        None,
    ]


def test_incomplete_growth_block_reads_values_from_next_block(spark):
    texts = [
        PAGE_TEXT.replace("Month: +20 %\n", ""),
        PAGE_TEXT.replace("+   0.5 %", ""),
    ]
    assert [stats[3:6] for stats in evaluate_page_stats(spark, texts)] == [
        ["+ 0.5 %", "-1.25 %", "+200"],
        ["Week: -1.25 %", "-15", "+200"],
    ]


def test_page_stats_match_reference_on_fuzzed_pages(spark):
    fillers = ["\n", "\n", "\r\n", " ", "\xa0", "5", "x"]
    profile_texts = generate_fuzz_strings(
        ["Subscribers", "Created", "Ranking", "9" * 19, *fillers]
    )
    growth_texts = generate_fuzz_strings(
        ["New Subscribers per Period", *["Day:", "Week:", "Month:"] * 2, *fillers],
        4_000,
        22,
    )
    texts = profile_texts + [
        f"%Subscriber Growth per Period{text}" for text in growth_texts
    ]
    for text, actual in zip(texts, evaluate_page_stats(spark, texts)):
        assert actual == plain.parse_page_stats(text), repr(text)


def test_long_page_missing_last_label_is_rejected_quickly(spark):
    text = (
        "Created"
        + " \n" * 50_000
        + "New Subscribers per Period\nDay: 1 Week: 2\n" * 20_000
    )
    start = time.monotonic()
    assert evaluate_page_stats(spark, [text])[0][3:] == [None] * 6
    assert time.monotonic() - start < 20


@pytest.mark.parametrize(
    "function",
    [
        csv_records,
        page_text,
        prompts.clean_prompt,
        prompts.decode_prompt_list,
        raw_cells,
        terms,
        trim_whitespace,
        vectors.decode_vector,
    ],
    ids=lambda function: function.__name__,
)
def test_long_inputs_run_in_linear_time_without_stack_overflow(spark, function):
    fragments = ["a🌿", "a,", '""', "\\n", "', '", "1, ", " \t", "\r", "&amp;"]
    texts = [
        f"{prefix}{fragment * 100_000}x"
        for fragment in fragments
        for prefix in ("['", '"', "[")
    ]
    start = time.monotonic()
    assert len(evaluate(spark, lambda text: F.hash(function(text)), texts)) == len(
        texts
    )
    assert time.monotonic() - start < 20


def test_whitespace_normalization_and_word_count_match_reference(spark):
    texts = generate_fuzz_strings(
        ["a", "É", "🌿", " ", "\t", "\n", "\v", "\f", "\r", "\xa0", "\u3000", "\x85"]
    )
    assert_matches_reference(
        spark, squeeze_whitespace, lambda text: " ".join(text.split()), texts
    )
    assert_matches_reference(
        spark, word_count, lambda text: len(text.encode().split()), texts
    )


def test_terms_are_sequences_of_unicode_letters_and_marks(spark):
    assert evaluate(spark, terms, ["Ole\u0301's 2nd_ЖУК 🔥ゆ", "", "42", None]) == [
        ["ole\u0301", "s", "nd", "жук", "ゆ"],
        [],
        [],
        None,
    ]


def test_decodes_only_valid_json_arrays_of_objects(spark):
    def decode_links(text):
        return decode_objects(text, ["link"])["link"]

    valid_json = (
        '[{"link": "a", "x": 1}, {}, {"link": {"b": [1, null]}}, {"link": false}] '
    )
    assert evaluate(spark, decode_links, [valid_json, "[]"]) == [
        ["a", None, '{"b":[1,null]}', "false"],
        [],
    ]
    invalid_inputs = [
        None,
        "",
        "{}",
        "[1]",
        "[{},null]",
        "[[]]",
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[{'link':1}]",
    ]
    assert evaluate(spark, decode_links, invalid_inputs) == [None] * len(invalid_inputs)


def test_cleans_and_splits_serialized_prompts(spark):
    cases = {
        r"['a\n   b']": "a b",
        '["it\'s"]': '"it\'s"',
        "a\nb\tc": "a\nb\tc",
        "  a\xa0 ": " a ",
        "see [1]": "see [1",
    }
    assert evaluate(spark, prompts.clean_prompt, list(cases)) == list(cases.values())
    segments = evaluate(spark, prompts.split_prompt, [r"['a\n  b\n']", "[]"])
    assert segments == [["a", "  b", ""], [""]]


def test_prompts_render_none_only_for_null_empty_zero_and_nan(spark):
    df = spark.createDataFrame(
        [("0", 0), (" ", None), ("", -12)], "text string, number bigint"
    )
    rendered = df.select(
        prompts.render_prompt([("t", "text"), ("n", "number")])
    ).collect()
    assert [row[0].split(prompts.PROMPT_SEPARATOR)[1:-1] for row in rendered] == [
        ["<|t|>0", "<|n|>None"],
        ["<|t|> ", "<|n|>None"],
        ["<|t|>None", "<|n|>-12"],
    ]
    doubles_df = spark.createDataFrame([(math.nan,), (0.0,), (0.5,)], "number double")
    rendered = doubles_df.select(prompts.render_prompt([("n", "number")])).collect()
    assert [row[0].split()[-2] for row in rendered] == [
        "<|n|>None",
        "<|n|>None",
        "<|n|>0.5",
    ]


def test_prompt_lists_round_trip_through_repr(spark):
    strings = generate_fuzz_strings(
        [
            "'",
            '"',
            "\\",
            "n",
            "x41",
            "\n",
            "\xa0",
            "\ufeff",
            "\U000e0001",
            "🌿",
            ", ",
            "]",
        ]
    )
    lists = [strings[start : start + start % 4] for start in range(len(strings))]
    assert evaluate(spark, prompts.decode_prompt_list, list(map(repr, lists))) == lists


def test_malformed_lists_decode_to_null(spark):
    malformed = [
        *[None, "", "plain", "['cut", "['a',]", "['a' 'b']", " ['a']", "['a']\n"],
        *[
            r"['\q']",
            r"['\x4']",
            r"['\ud800']",
            r"['\U00110000']",
            r"['\U0000DFFF']",
            r"['a\']",
        ],
        *["['a\nb']", "[1]", "[print('code')]"],
    ]
    assert evaluate(spark, prompts.decode_prompt_list, malformed) == [None] * len(
        malformed
    )


def test_stored_prompt_lists_decode_like_python_literals(spark, sample_dir):
    prompts_by_id = {
        row["row_id"]: row["prompt"] for row in read_rows(sample_dir, "processed_rows")
    }
    rows = collect_rows(decode_prompt_lists(spark, sample_dir))
    decoded_rows = [row for row in rows if row["texts"] is not None]
    assert len(rows) == len(prompts_by_id) and len(decoded_rows) > 0.8 * len(rows)
    for row in decoded_rows:
        assert row["texts"] == ast.literal_eval(prompts_by_id[row["row_id"]])
        assert row["n_texts"] == len(row["texts"])


def test_decode_vector_matches_strict_json_parsing(spark):
    def parse_strict_json(text):
        try:
            values = json.loads(text, parse_int=float)
        except ValueError:
            return None
        return (
            values
            if all(isinstance(v, float) and math.isfinite(v) for v in values)
            else None
        )

    fragments = [
        "1",
        "0",
        "-",
        "+",
        ".",
        "5",
        "e",
        "e999",
        ", ",
        ",",
        " ",
        "\n",
        "NaN",
        "null",
        '"',
        "]",
    ]
    texts = [f"[{body}]" for body in generate_fuzz_strings(fragments, 6_000, 5)]
    assert_matches_reference(
        spark, vectors.decode_vector, parse_strict_json, [*texts, str([0.1] * 20_000)]
    )


def test_vector_encoding_is_lossless(spark, data_dir):
    vectors_by_id = {
        row["vector_id"]: row["embedding"]
        for row in read_rows(data_dir, "record_vectors")
    }
    encoded_rows = collect_rows(encode_vectors(spark, data_dir))
    assert len(encoded_rows) == len(vectors_by_id)
    for row in encoded_rows:
        vector = vectors_by_id[row["vector_id"]]
        if vector is None or not np.isfinite(np.array(vector, dtype=float)).all():
            assert (row["embs"], row["n_values"]) == (None, None)
        else:
            assert np.float32(json.loads(row["embs"])).tolist() == vector
            assert row["n_values"] == len(vector)


def test_finite_floats_round_trip_through_text(spark):
    floats = (
        np.random.default_rng(0)
        .integers(0, 2**32, 20_000, dtype=np.uint32)
        .view(np.float32)
    )
    # The first value's shortest decimal representation does not round-trip when parsed via double.
    edge_cases = np.array(
        [0x15AE43FD, 0x95AE43FD, 1, 0x7F7FFFFF], dtype=np.uint32
    ).view(np.float32)
    input_vectors = [
        floats[np.isfinite(floats)].tolist(),
        *([value] for value in edge_cases.tolist()),
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in input_vectors], "v array<float>"
    )
    decoded_col = vectors.decode_vector(vectors.encode_vector(F.col("v"))).cast(
        "array<float>"
    )
    assert [row[0] for row in df.select(decoded_col).collect()] == input_vectors


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ([3.0, 4.0], [1.0, 0.0], (3.0, 5.0, 0.6)),
        ([0.0, 0.0], [1.0, 0.0], (0.0, 0.0, 0.0)),
        ([], [1.0, 0.0], (None, 0.0, None)),
        (None, [1.0], (None, None, None)),
    ],
)
def test_dot_norm_and_cosine(spark, left, right, expected):
    df = spark.createDataFrame([(left, right)], "a array<float>, b array<float>")
    actual = df.select(
        vectors.dot("a", "b"), vectors.norm("a"), vectors.cosine("a", "b")
    ).first()
    assert tuple(actual) == expected
