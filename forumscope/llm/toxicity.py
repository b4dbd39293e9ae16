"""A toxicity classifier trained on positive (confirmed toxic) and unlabelled texts.

Unlabelled text is toxic with a known class prior, so the loss from treating it as clean can be
corrected using the loss on the positives. A flexible model can overfit by driving that estimate
below zero; the non-negative estimator reverses the gradient when this happens (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Terms are words and their byte prefixes, which approximate stems. Spark counts them and selects
those significantly more frequent in toxic text; a linear model over these is then fitted in NumPy.
Long texts are also scored with a sliding window, so that a toxic passage is not diluted.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.llm.adam import Adam
from forumscope.llm.batches import (
    group_offsets,
    group_indices,
    sum_over_tasks,
    slice_text_batches,
    to_list_array,
)
from forumscope.llm.corpus import draw, sanitize_text
from forumscope.llm.words import Words, count_pair_occurrences, find, mix64
from forumscope.sources.scratch import materialize
from forumscope.tasks import batch_udf, map_batches

THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6, 7)

_SEPARATORS = string.whitespace + string.punctuation
_MIN_TOXIC_TEXTS = 3
# G-test critical value: a term independent of toxicity exceeds it about once in 10,000 times.
_MIN_EVIDENCE = 14.0
# Term counts are scaled down in longer texts, where an isolated match is more likely to be chance.
_REFERENCE_WORD_COUNT = 300
# Stride, in words, between sliding windows of _REFERENCE_WORD_COUNT words.
_WINDOW_STRIDE = 50
# Maximum fraction of clean examples that may reach the threshold on a window score alone.
_WINDOW_FALSE_POSITIVE_RATE = 0.001
_PREFILTER_SIZE = 1 << 18
_STEPS_PER_CHECK = 100
# Warm up with balanced class weights, or terms found mostly in clean texts would keep zero weight.
_BALANCED_STEPS = 200

log = logging.getLogger(__name__)


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), _SEPARATORS)


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes, first for whole words and then for each stem length."""
    word_indices = np.arange(len(words.starts))
    yield word_indices, words.hashes().view(np.int64)
    for n_bytes in STEM_BYTES:
        has_stem = words.lengths >= n_bytes
        yield word_indices[has_stem], mix64(
            words.beginnings(n_bytes)[has_stem], n_bytes
        ).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """A model's vocabulary of hashed terms."""

    terms: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(self.terms & (_PREFILTER_SIZE - 1), minlength=_PREFILTER_SIZE)
            > 0
        )

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term index of every occurrence of a lexicon term."""
        candidate_indices, candidate_hashes = [], []
        for word_indices, hashes in _extract_terms(words):
            prefilter_hits = np.flatnonzero(self._sieve[hashes & (_PREFILTER_SIZE - 1)])
            candidate_indices.append(word_indices[prefilter_hits])
            candidate_hashes.append(hashes[prefilter_hits])
        term_indices = find(np.concatenate(candidate_hashes), self.terms)
        return (
            np.concatenate(candidate_indices)[term_indices >= 0],
            term_indices[term_indices >= 0],
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and count of each text-term pair, ordered by text."""
        word_indices, term_indices = self.matches(words)
        return count_pair_occurrences(
            group_indices(words.counts)[word_indices], term_indices
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log-scaled term counts as a sparse COO matrix of (rows, columns, values)."""
        words = _words(texts)
        rows, columns, counts = self.occurrences(words)
        return rows, columns, _log_scale_counts(counts, words.counts[rows])


def _log_scale_counts(counts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    return np.log2(1 + counts / np.maximum(1, n_words / _REFERENCE_WORD_COUNT))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier over lexicon terms.

    ``window_cost`` scales the multiple-comparisons penalty on a text's highest-scoring window.
    """

    lexicon: Lexicon
    weights: np.ndarray
    bias: float
    window_cost: float = 1.0

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's full-text margin, maximum window margin and log length in windows."""
        words = _words(texts)
        word_indices, term_indices = self.lexicon.matches(words)
        has_weight = self.weights[term_indices] != 0
        word_indices = word_indices[has_weight]
        term_indices = term_indices[has_weight]
        text_indices = group_indices(words.counts)[word_indices]
        rows, columns, counts = count_pair_occurrences(text_indices, term_indices)
        contributions = (
            _log_scale_counts(counts, words.counts[rows]) * self.weights[columns]
        )
        text_margin = np.bincount(rows, contributions, len(texts))

        # Windows may extend past either end of a text, so every word is in equally many windows.
        windows_per_word = _REFERENCE_WORD_COUNT // _WINDOW_STRIDE
        offsets = group_offsets(words.counts // _WINDOW_STRIDE + windows_per_word)
        first_window = (
            offsets[text_indices]
            + (word_indices - group_offsets(words.counts)[text_indices])
            // _WINDOW_STRIDE
        )
        windows = np.add.outer(first_window, np.arange(windows_per_word)).ravel()
        rows, columns, counts = count_pair_occurrences(
            windows, np.repeat(term_indices, windows_per_word)
        )
        contributions = (
            _log_scale_counts(counts, _REFERENCE_WORD_COUNT) * self.weights[columns]
        )
        max_window_margin = np.maximum.reduceat(
            np.bincount(rows, contributions, offsets[-1]), offsets[:-1]
        )
        return (
            text_margin + self.bias,
            max_window_margin + self.bias,
            np.log1p(words.counts / _REFERENCE_WORD_COUNT),
        )

    def score(self, column: str = "text") -> Column:
        """Score from 0 to 1 how likely a text or any passage in it is to be toxic.

        Null and empty texts get the lowest score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = [np.zeros(0)]
            for batch in slice_text_batches([pa.record_batch({"text": texts})]):
                text_margin, max_window_margin, log_length = self.margins(batch["text"])
                margins.append(
                    np.maximum(
                        text_margin, max_window_margin - self.window_cost * log_length
                    )
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return batch_udf(score_batch, "double")(sanitize_text(column))


def count_distinct_texts(docs: DataFrame) -> int:
    """Count distinct texts, shuffling only their hashes."""
    return docs.select(F.xxhash64(sanitize_text())).distinct().count()


def _sample_examples(docs: DataFrame, sample_size: int, is_positive: bool) -> DataFrame:
    # Sample by text hash and deduplicate, so that copies do not count as independent evidence.
    sampled = docs.filter(
        draw("text") * count_distinct_texts(docs) < sample_size
    ).select(sanitize_text().alias("text"))
    return sampled.distinct().withColumn("confirmed", F.lit(is_positive))


def _find_candidate_terms(positives: DataFrame) -> Lexicon:
    def count_texts_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = _words(batch["text"])
            text_indices = group_indices(words.counts)
            for word_indices, hashes in _extract_terms(words):
                terms, term_indices = np.unique(hashes, return_inverse=True)
                _, pair_term_indices, _ = count_pair_occurrences(
                    text_indices[word_indices], term_indices
                )
                n_texts = np.bincount(pair_term_indices, minlength=len(terms))
                yield pa.record_batch({"term": terms, "n_texts": n_texts})

    frequent_terms = (
        map_batches(positives, count_texts_per_term, "term bigint, n_texts bigint")
        .groupBy("term")
        .agg(F.sum("n_texts").alias("n_texts"))
        .filter(F.col("n_texts") >= _MIN_TOXIC_TEXTS)
    )
    return Lexicon(np.sort(frequent_terms.select("term").toArrow()["term"].to_numpy()))


def _select_discriminative_terms(examples: DataFrame) -> Lexicon:
    """Select terms significantly more frequent in positive than in unlabelled texts (G-test)."""
    candidates = _find_candidate_terms(examples.filter("confirmed"))
    width = len(candidates.terms) + 1

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            rows, columns, _ = candidates.occurrences(_words(batch["text"]))
            class_offsets = batch["confirmed"].to_numpy(zero_copy_only=False) * width
            yield np.bincount(
                np.append(class_offsets, class_offsets[rows] + 1 + columns),
                minlength=2 * width,
            )

    counts = sum_over_tasks(examples, count_by_class, 2 * width).reshape(2, width)
    class_sizes = counts[:, :1]
    doc_frequencies = counts[:, 1:]
    observed = (
        np.stack([doc_frequencies, class_sizes - doc_frequencies]) + np.finfo(float).eps
    )
    expected = observed.sum(0) * observed.sum(1, keepdims=True) / observed.sum((0, 1))
    g_statistic = 2 * (observed * np.log(observed / expected)).sum((0, 1))
    unlabelled_rate, toxic_rate = observed[0] / observed.sum(0)
    return Lexicon(
        candidates.terms[
            (toxic_rate > unlabelled_rate) & (g_statistic >= _MIN_EVIDENCE)
        ]
    )


def minimise_pu_risk(
    features: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_terms: int,
    is_positive: np.ndarray,
    prior: float,
    penalty: float = 0.02,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Return non-negative weights and a bias that minimise the PU risk under the sigmoid loss.

    ``features`` is a sparse matrix with one row per entry of ``is_positive``. ``penalty`` is the L1
    strength: a unit of weight costs as much as that many false negatives. Stops once 100 steps
    improve the risk by less than ``tolerance``.
    """
    rows, columns, values = features
    toxic_weights = is_positive * prior / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    l1_penalty = np.append(np.full(n_terms, penalty * toxic_weights.max()), 0)
    parameters = np.append(np.zeros(n_terms), np.log(prior / (1 - prior)))
    optimiser = Adam(parameters)
    best_parameters = parameters
    best_risk = np.inf
    previous_best_risk = np.inf
    for step in count(1):
        margins = np.bincount(rows, values * parameters[columns], len(is_positive))
        scores = _sigmoid(margins + parameters[-1])
        clean_risk = clean_weights @ scores
        risk = (
            toxic_weights @ (1 - scores) + max(0, clean_risk) + l1_penalty @ parameters
        )
        if risk < best_risk:
            best_parameters = parameters.copy()
            best_risk = risk
        if step % _STEPS_PER_CHECK == 0 and step > _BALANCED_STEPS:
            if previous_best_risk - best_risk < tolerance:
                return best_parameters[:-1], float(best_parameters[-1])
            previous_best_risk = best_risk
        step_toxic_weights = (
            toxic_weights
            if step > _BALANCED_STEPS
            else toxic_weights * (1 - prior) / prior
        )
        margin_grads = (
            (clean_weights - step_toxic_weights if clean_risk >= 0 else -clean_weights)
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(columns, values * margin_grads[rows], n_terms),
            margin_grads.sum(),
        )
        optimiser.step(gradient + l1_penalty, rate=0.05)
        np.maximum(parameters[:-1], 0, out=parameters[:-1])


def _calibrate_windows(
    model: ToxicityModel, examples: DataFrame, prior: float
) -> ToxicityModel:
    """Raise ``window_cost`` to cap the window false positive rate, estimated using the prior."""

    def compute_required_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        threshold_logit = np.log(THRESHOLD / (1 - THRESHOLD))
        for batch in slice_text_batches(batches):
            text_margin, max_window_margin, log_length = model.margins(batch["text"])
            is_window_only = (text_margin < threshold_logit) & (
                max_window_margin >= threshold_logit
            )
            required_cost = np.divide(
                max_window_margin - threshold_logit,
                log_length,
                np.zeros(len(batch)),
                where=is_window_only,
            )
            yield pa.record_batch(
                {"confirmed": batch["confirmed"], "cost": required_cost}
            )

    cost_table = map_batches(
        examples, compute_required_costs, "confirmed boolean, cost double"
    ).toArrow()
    is_positive, costs = (
        c.to_numpy() for c in cost_table.sort_by([("cost", "descending")]).columns
    )
    clean_weights = (
        ~is_positive / (~is_positive).sum() - is_positive * prior / is_positive.sum()
    )
    insufficient_costs = costs[
        clean_weights.cumsum() > _WINDOW_FALSE_POSITIVE_RATE * (1 - prior)
    ]
    return replace(
        model, window_cost=float(insufficient_costs.max(initial=model.window_cost))
    )


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` column of both DataFrames.

    Texts are deduplicated, so ``prior`` is the toxic fraction of distinct texts in ``unlabelled``.
    Hash-based sampling caps the inputs at about ``max_toxic`` and ``max_unlabelled`` distinct
    texts. The driver collects their counts of discriminative terms, never the texts. If there is no
    training signal, as with an empty input, a warning is logged and the model classifies every text
    as clean.
    """
    if not 0 <= prior < 1:
        raise ValueError(f"The prior must be at least 0 and below 1, not {prior}.")
    sampled = _sample_examples(toxic, max_toxic, True).unionByName(
        _sample_examples(unlabelled, max_unlabelled, False)
    )
    examples = materialize(sampled, "toxicity-examples")
    lexicon = _select_discriminative_terms(examples)
    if not len(lexicon.terms) or not prior:
        log.warning(
            "No term marks the confirmed toxic texts; every text will pass as clean."
        )
        return ToxicityModel(lexicon, np.zeros(len(lexicon.terms)), -np.inf)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows, columns, values = lexicon.features(batch["text"])
            sizes = np.bincount(rows, minlength=len(batch))
            feature_lists = to_list_array(
                columns.astype(np.int32), sizes
            ), to_list_array(values, sizes)
            yield pa.record_batch(
                [batch["confirmed"], *feature_lists], ["confirmed", "terms", "values"]
            )

    schema = "confirmed boolean, terms array<int>, values array<double>"
    is_positive, terms, values = (
        map_batches(examples, extract_features, schema).toArrow().columns
    )
    coo_arrays = (
        pc.list_parent_indices(terms),
        pc.list_flatten(terms),
        pc.list_flatten(values),
    )
    features = tuple(array.to_numpy() for array in coo_arrays)
    weights, bias = minimise_pu_risk(
        features, len(lexicon.terms), is_positive.to_numpy(), prior
    )
    return _calibrate_windows(ToxicityModel(lexicon, weights, bias), examples, prior)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(model.score() < threshold)
