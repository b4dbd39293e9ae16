import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from forumscope.llm.quality import fit_likelihood_ratio_model, evaluate_quality
from forumscope.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    reference_words,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows


def reference_metrics(text):
    words = reference_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + j
        for i, window in enumerate(windows)
        if counts[window] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "A ", "a\n", "\n", "#\r\n", " \n"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ] + EDGE_CASE_DOCUMENTS
    docs = create_documents_df(spark, rows)
    results = evaluate_quality(docs, fit_likelihood_ratio_model(docs, docs))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_rows(results), [(*row, not row[-1], 0.0) for row in expected]
    )


def test_log_ratio_matches_reference_counts_and_rejects_noisy_text(spark):
    vocabulary = generate_words("few", 6)
    clean_texts = [generate_prose(seed, 40, vocabulary) for seed in range(30)]
    texts = clean_texts + [text.replace(" ", " ### ") for text in clean_texts[:5]]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|#+", text)
        return [*tokens, *pairwise(tokens)]

    trusted, raw = (
        Counter(g for text in corpus for g in extract_ngrams(text))
        for corpus in (clean_texts, texts)
    )
    ratios = {
        g: (trusted[g] + 5) / (n * trusted.total() / raw.total() + 5)
        for g, n in raw.items()
    }
    docs = create_documents_df(spark, enumerate(texts))
    for row in evaluate_quality(
        docs, fit_likelihood_ratio_model(docs.filter("doc_id < 30"), docs)
    ).collect():
        log_ratios = [math.log(ratios[g]) for g in extract_ngrams(texts[row.doc_id])]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-3
        )
        assert row.kept == (row.doc_id < 30 and not row.base_failed)


def test_falls_back_to_heuristic_rules_without_trusted_text(spark):
    docs = create_documents_df(
        spark, [(1, " ".join(generate_words(1, 30))), (2, "short")]
    )
    results = evaluate_quality(docs, fit_likelihood_ratio_model(docs.limit(0), docs))
    assert dict(results.select("doc_id", "kept").collect()) == {1: True, 2: False}
    assert (
        evaluate_quality(
            docs.limit(0), fit_likelihood_ratio_model(docs, docs.limit(0))
        ).count()
        == 0
    )


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark, sample_dir):
    results = {
        row["doc_id"]: row for row in collect_rows(quality_verdicts(spark, sample_dir))
    }
    for doc in read_rows(sample_dir, "documents"):
        assert tuple(results[doc["doc_id"]].values())[1:7] == reference_metrics(
            doc["text"]
        )
    confusion_matrix = Counter(
        (label["quality"], results[label["doc_id"]]["kept"])
        for label in read_rows(sample_dir, "labels")
        if not results[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
