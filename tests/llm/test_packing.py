import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forumscope.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from forumscope.llm.packing_plan import solve_unbounded_knapsack, plan_sequences
from forumscope.llm.queries import packed_sequences
from forumscope.llm.tokens import DEFAULT_FILE, Encoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    generate_fuzz_strings,
)


def get_tokenizer_path(name=DEFAULT_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_valid_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "name, by_word", [(DEFAULT_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_tokenizer(name, by_word):
    fragments = [
        *" \n\t\x0b\x1c\x85\xa0'sAΣİé1.😀",
        "<|endoftext|>",
        "<|",
        "word",
        "'ll",
    ]
    texts = generate_fuzz_strings(fragments)
    encoder = Encoder(get_tokenizer_path(name).read_text())
    expected = Tokenizer.from_file(str(get_tokenizer_path(name))).encode_batch(
        texts, False, False
    )
    assert encoder.by_word == by_word
    for _ in ("new words", "remembered words"):
        ids, sizes = encoder(pa.array(texts))
        actual = [tokens.tolist() for tokens in np.split(ids, sizes.cumsum()[:-1])]
        assert actual == [encoding.ids for encoding in expected]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), max_size=60))
def test_knapsack_solution_is_optimal(values):
    prices = np.array([0, *values], np.float32)
    capacity = len(values)
    best = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        best[size] = max(prices[n] + best[size - n] for n in range(1, size + 1))
    lengths = solve_unbounded_knapsack(prices, capacity)
    assert (
        sum(lengths) <= capacity
        and prices[lengths].sum() == best[capacity]
        and prices[lengths].all()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=40)
)
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    slots = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert sum(configuration) <= len(counts) and n_sequences > 0
        slots.update(
            {n: count * n_sequences for n, count in Counter(configuration).items()}
        )
    assert [slots[length] for length in range(1, len(counts) + 1)] == counts


def test_plan_is_optimal_where_best_fit_decreasing_is_suboptimal():
    demand = np.zeros(401, np.int64)
    demand[[204, 108, 104, 92]] = 600, 600, 600, 1_200
    assert plan_sequences(demand).total() == 900


@pytest.mark.parametrize("scale", [10, 1_000, 10**10])
def test_plan_is_optimal_where_single_greedy_pass_is_suboptimal(scale):
    demand = np.zeros(2_049, np.int64)
    demand[[1_230, 737, 409]] = scale, scale, 2 * scale
    assert plan_sequences(demand).total() == 14 * scale // 10


def test_chunking_packing_and_assembly_preserve_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "a " * 63), (2, "a " * 64), (3, "a " * 127)]
    packed_df = pack_pieces(
        tokenize_and_chunk(create_documents_df(spark, rows), 64), 64
    )
    pieces = collect_rows(packed_df)
    assert_same_rows(
        [tuple(piece.values())[:5] for piece in pieces], reference_pieces(rows, 64)
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(sequences) == count_valid_sequences(pieces, 64)
    for piece in pieces:
        assert sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(
            piece["ids"]
        )


def test_handles_empty_input_conflicting_columns_and_oversized_pieces(spark):
    assert pack_pieces(tokenize_and_chunk(create_documents_df(spark, []))).count() == 0
    columns = ["doc_id", "piece", "length", "rank", "uses", "offset"]
    pieces = spark.createDataFrame([(1, 0, 9, "a", "b", "c")], columns)
    assert [*map(tuple, pack_pieces(pieces, 9).collect())] == [
        (1, 0, 9, "a", "b", 0, 0)
    ]
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(pieces, 8)


def test_sample_data_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(rows, 2_048)
    ]
    packed = collect_rows(packed_sequences(spark, sample_dir))
    assert_same_rows([tuple(piece.values())[:5] for piece in packed], expected)
    lower_bound = math.ceil(sum(piece["length"] for piece in packed) / 2_048)
    assert count_valid_sequences(packed, 2_048) <= lower_bound + 1
