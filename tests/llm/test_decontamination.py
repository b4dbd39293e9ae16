import random
import re
from itertools import combinations

import pytest

from forumscope.llm import bloom
from forumscope.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_words
from tests.support import assert_same_rows, collect_rows

ITEM = generate_words("item", 13)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def reference_overlaps(docs, items, rule=OverlapRule()):
    """Find overlaps by comparing every document window with every benchmark item window."""
    for doc_id, text in docs:
        for item_id, item_text in items:
            doc, item = (
                re.findall(r"\w+", (raw or "").lower()) for raw in (text, item_text)
            )
            length, starts_by_shift = min(len(item), rule.window), {}
            max_mismatches = rule.tolerance(length)
            for i in range(len(doc) - length + 1):
                for j in range(len(item) - length + 1):
                    if (
                        sum(a != b for a, b in zip(doc[i : i + length], item[j:]))
                        <= max_mismatches
                    ):
                        starts_by_shift.setdefault(i - j, []).append(i)
            for shift, starts in starts_by_shift.items():
                yield doc_id, item_id, starts[0], starts[0] - shift, starts[
                    -1
                ] + length - starts[0]


def test_detects_up_to_two_substitutions_at_any_position_but_not_three(spark):
    patterns = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if i in pattern else w for i, w in enumerate(ITEM))
        for pattern in patterns
    ]
    flags = flag_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(1, " ".join(ITEM))]),
    )
    flagged_ids = {row.doc_id for row in flags.filter("contaminated").collect()}
    assert flagged_ids == {
        doc_id for doc_id, positions in enumerate(patterns) if len(positions) <= 2
    }


@pytest.mark.parametrize(
    "max_seeds, max_slots", [(100_000, 1_000), (40, 1_000), (40, 8), (40, 1)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, max_seeds, max_slots):
    monkeypatch.setattr(bloom, "MAX_SLOTS", max_slots)
    # A two-word vocabulary makes all kinds of random overlaps common.
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 45)))) for i in range(60)]
    items = [
        (n, " ".join(rng.choices("ab", k=n))) for n in (0, 3, 7, 9, 11, 12, 13, 20, 31)
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, items),
        max_broadcast_seeds=max_seeds,
    )
    expected = list(reference_overlaps(docs, items))
    assert len(expected) > 100
    assert_same_rows(collect_rows(overlaps_df), expected)


def test_large_benchmark_shuffles_few_seeds_and_salts_hot_keys(spark, written):
    items = [
        (0, " ".join(ITEM)),
        *((n, " ".join(generate_words(n, 40))) for n in range(1, 300)),
    ]
    texts = [generate_words(f"doc {i}", 200) + ITEM * (i % 3 == 0) for i in range(300)]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(
        docs, create_benchmark_df(spark, items), max_broadcast_seeds=100
    )
    assert_same_rows(
        collect_rows(overlaps_df), [(i, 0, 200, 0, 13) for i in range(0, 300, 3)]
    )
    *_, shuffled_df, _ = written
    n_clean_seeds = 200 * (194 + 192)
    assert shuffled_df.filter("key.doc_id % 3 > 0").count() < 0.005 * n_clean_seeds
    salts = shuffled_df.filter("place >= 200").select("salt").distinct()
    assert salts.count() >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("max_seeds", [100_000, 0])
def test_handles_edge_cases_ties_and_text_normalization(spark, max_seeds):
    leaked_row = (1, f"Some words before. {', '.join(ITEM).upper()}!\nAnd after.")
    docs = create_documents_df(
        spark, [leaked_row, leaked_row, (None, leaked_row[1]), *EDGE_CASE_DOCUMENTS]
    )
    text = " ".join(ITEM)
    items = create_benchmark_df(
        spark, [(8, text), (7, text), (7, text), (2, None), (3, ""), (None, "one")]
    )
    expected_clean = [(doc_id, False, 0, 0, None) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    expected_contaminated = [(doc_id, True, 2, 13, 7) for doc_id in (1, 1, None)]
    flags = flag_contamination(docs, items, max_broadcast_seeds=max_seeds)
    assert_same_rows(collect_rows(flags), expected_clean + expected_contaminated)
    clean_df = drop_contaminated(docs, items, max_broadcast_seeds=max_seeds)
    assert_same_rows(
        collect_rows(clean_df),
        collect_rows(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
    )


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, " ".join(ITEM))])
    items = create_benchmark_df(spark, [(1, " ".join(ITEM))])
    assert flag_contamination(docs.limit(0), items).count() == 0
    assert flag_contamination(docs.limit(0), items, max_broadcast_seeds=0).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 1


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("######",))
    assert OverlapRule(masks=("##-#--##",)).tolerance(13) == 2
