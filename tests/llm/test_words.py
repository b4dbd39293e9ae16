import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forumscope.llm.batches import chunk_ranges, sum_over_tasks
from forumscope.llm.words import Words
from tests.llm.support import reference_words

TEXTS = st.lists(st.text("aAb \n\t\x00é😀", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [reference_words(text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_every_byte_and_block_order():
    word = "abcdefgh" + "ijklmnop" + "qrstuvwx" + "yz"
    variants = {word[:i] + "#" + word[i + 1 :] for i in range(len(word))}
    variants |= {word, word[:8] + word[16:24] + word[8:16] + word[24:], word + "\x00"}
    assert len(set(Words.split(pa.array(sorted(variants))).hashes())) == len(variants)


def test_chunk_ranges_cover_all_items_in_order():
    assert list(chunk_ranges(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(chunk_ranges(np.array([], int), 10)) == []


def test_vectors_are_summed_over_all_tasks(spark):
    def compute_partial_sums(batches):
        return (
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    assert sum_over_tasks(
        spark.range(0, 1_000, 1, 7), compute_partial_sums, 2
    ).tolist() == [1_000, 499_500]
    assert sum_over_tasks(spark.range(0), compute_partial_sums, 2).tolist() == [0, 0]
