import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from forumscope.llm import near_duplicates
from forumscope.llm.components import find_connected_components
from forumscope.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from forumscope.llm.partenum import PartEnum
from forumscope.llm.queries import near_duplicate_groups
from forumscope.llm.shingles import ShingleSets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    reference_words,
)
from tests.support import assert_same_rows, read_rows, collect_rows


def reference_groups(rows, width=5, percent=80):
    """Group near-duplicates by computing the Jaccard similarity of every document pair."""
    shingle_sets = []
    for _, text in rows:
        words = reference_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    groups = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= percent * (len(left) + len(right) - n_shared):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None)


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng.randrange(3), 1
        )
    return words


def generate_near_duplicates(seed):
    """Generate texts through successive small edits, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate([5, 8, 9, 12, 20, 45, 60, 100, 100, 400]):
        variants = [generate_words(f"{seed} {group_id}", length)]
        for _ in range(45):
            parent = rng.choice(variants)
            n_edits = rng.randint(0, 1 + length // 35)
            variants.append(apply_random_edits(parent, n_edits, rng))
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, percent, crowded", [(5, 80, 1), (5, 80, 99), (2, 55, 6), (3, 100, 6)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, percent, crowded):
    monkeypatch.setattr(near_duplicates, "_CROWDED_BUCKET", crowded)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_SHARD", 2_000)
    monkeypatch.setattr(near_duplicates, "_PIVOT_GROWTH", 3)
    rows = generate_near_duplicates(width) + EDGE_CASE_DOCUMENTS
    groups_df = find_near_duplicates(create_documents_df(spark, rows), width, percent)
    assert_same_rows(collect_rows(groups_df), reference_groups(rows, width, percent))


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words("tie", 105)
    rows = [
        (1, " ".join(words[:84])),
        (2, " ".join(words[:104])),
        (3, " ".join(words[21:])),
    ]
    assert_same_rows(
        collect_rows(find_near_duplicates(create_documents_df(spark, rows))),
        [(1, 80, 1), (2, 100, 1), (3, 80, 3)],
    )


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_shared_signatures_of_similar_sets_exceed_spare_count(percent):
    scheme = PartEnum(percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 130), 500, 2_000] * 3:
        hashes = rng.integers(0, 2**64, union_size, dtype=np.uint64)
        n_differences = union_size * (100 - percent) // 100
        offset = rng.integers(n_differences + 1)
        left, right = (
            scheme.signatures(
                ShingleSets(np.sort(subset), np.array([len(subset)]))
            ).to_pylist()
            for subset in (
                hashes[offset:],
                hashes[: union_size - n_differences + offset],
            )
        )
        spares_by_band, right_spares = defaultdict(list), {
            row["signature"]: row["n_spare"] for row in right
        }
        for row in left:
            if row["signature"] in right_spares:
                spares_by_band[row["band"]].append(
                    max(row["n_spare"], right_spares[row["signature"]])
                )
        assert any(len(counts) > counts[0] >= 0 for counts in spares_by_band.values())


# Near misses leave the group's buckets unresolved, so each copy is also compared with the first eight pivots.
@pytest.mark.parametrize("n_misses, pairs_per_copy", [(0, 3), (750, 3 + 8)])
def test_comparison_count_is_linear_for_large_group_and_shared_passages(
    spark, monkeypatch, n_misses, pairs_per_copy
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    rng = random.Random(0)
    base = generate_words("base", 200)
    passage = generate_words("p", 60)
    copies = [apply_random_edits(base, 1, rng) + [str(i)] for i in range(1_500)]
    partial_overlaps = [
        passage + generate_words(i, 25) for i in range(1_500 - n_misses)
    ]
    near_misses = [
        [
            f"{i}x{position}" if position in replaced else word
            for position, word in enumerate(base)
        ]
        for i, replaced in (
            (i, rng.sample(range(5, 195, 5), 6)) for i in range(n_misses)
        )
    ]
    docs = create_documents_df(
        spark, enumerate(map(" ".join, copies + partial_overlaps + near_misses))
    )
    groups = dict(find_near_duplicates(docs).select("doc_id", "component_id").collect())
    assert groups == {i: 0 if i < 1_500 else i for i in range(3_000)}
    assert sum(pair_counts) < pairs_per_copy * 1_500


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(generate_words("kept", 100))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (None, text),
        (3, "another text under a used id"),
    ]
    expected = [
        rows[1],
        rows[3],
        *(row for row in dict.fromkeys(EDGE_CASE_DOCUMENTS) if row[0] != 9005),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        collect_rows(create_documents_df(spark, expected)),
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_connected_components_of_long_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (2_000, 2_000),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert_same_rows(
        collect_rows(near_duplicate_groups(spark, sample_dir)), reference_groups(rows)
    )
