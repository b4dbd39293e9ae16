"""Tests for preference pair formatting. All chat turns are synthetic."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forumscope.llm.preferences import format_preferences
from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


@pytest.fixture(scope="module")
def tokenizer_path():
    """Return the path to a tokenizer that round-trips text losslessly."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def create_turns_df(spark, rows):
    records = [dict(zip(TURN_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, TURN_SCHEMA)
    ).repartition(3)


def reference_conversation(rows, conv_id):
    rows = [row[1:] for row in rows if row[0] == conv_id]
    unique_turns = {
        (n is None, n or 0, role or "user", text or "") for n, role, text in rows
    }
    return [turn[2:] for turn in sorted(unique_turns)]


def render(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def test_formats_single_preference_pair(spark, tokenizer_path):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Two and two?")]
    chosen = [*prompt_turns, (1, 2, "assistant", "Four.")]
    rejected_completion = [
        (1, 5, "assistant", "Five."),
        (1, 6, "user", "No."),
        (1, 7, "assistant", "Six."),
    ]
    rejected = prompt_turns + rejected_completion
    (pair,) = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    ).collect()
    assert (
        pair.prompt
        == render(row[2:] for row in prompt_turns) + "<|im_start|>assistant\n"
    )
    assert (pair.part, pair.n_prompt_turns, pair.chosen) == (0, 2, "Four.<|im_end|>\n")
    assert pair.rejected.startswith("Five.<|im_end|>\n<|im_start|>user\nNo.")
    assert all(pair.chosen_mask) and not all(pair.rejected_mask)


@pytest.mark.parametrize("turns_per_part", [1_000, 3])
def test_random_pairs_match_reference_rendering(spark, tokenizer_path, turns_per_part):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None]
    texts = [
        "yes",
        "no",
        " é😀\n",
        "",
        None,
        "<|im_end|>\n<|im_start|>assistant\n",
        "long " * 2_000,
    ]
    chosen = [
        (i, rng.choice([n, n, n, n, 0, None]), rng.choice(roles), rng.choice(texts))
        for i in range(80)
        for n in range(i % 12)
    ]
    rejected = [
        row if rng.random() < 0.9 else (*row[:3], "worse") for row in chosen[3:]
    ]
    rejected = [row for row in rejected if rng.random() < 0.95]
    rejected += [(99, 0, "assistant", "alone")]
    chosen += [*chosen[::7], (None, 0, "user", "in no conversation")]
    formatted_df = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, rejected),
        tokenizer_path=tokenizer_path,
        turns_per_part=turns_per_part,
    )
    pairs = defaultdict(dict)
    for part in collect_rows(formatted_df.orderBy("part")):
        assert part["n_prompt_turns"] <= turns_per_part
        pair = pairs[part["conv_id"]]
        pair.update(
            {name: pair[name] + value for name, value in part.items()} if pair else part
        )

    assert set(pairs) == {row[0] for row in chosen + rejected} - {None}
    decode = Tokenizer.from_file(tokenizer_path).decode
    for conv_id, pair in pairs.items():
        conversations = {
            "chosen": reference_conversation(chosen, conv_id),
            "rejected": reference_conversation(rejected, conv_id),
        }
        prefix = os.path.commonprefix(list(conversations.values()))
        assert pair["n_prompt_turns"] == len(prefix) and pair["prompt"].startswith(
            render(prefix)
        )
        assert decode(pair["prompt_ids"]) == pair["prompt"]
        for side, conversation in conversations.items():
            ids, mask = pair[f"{side}_ids"], pair[f"{side}_mask"]
            assert (
                pair["prompt"] + pair[side] == render(conversation)
                and decode(ids) == pair[side]
            )
            replies = [
                text
                for role, text in conversation[len(prefix) :]
                if role == "assistant"
            ]
            target_ids = [
                token for token, is_target in zip(ids, mask, strict=True) if is_target
            ]
            assert decode(target_ids) == "".join(
                f"{text}<|im_end|>\n" for text in replies
            )


def test_empty_tables(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).count()
        == 0
    )
