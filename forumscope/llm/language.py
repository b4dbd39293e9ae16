"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the character n-grams of length 1 to 4 shared by two texts, and is normalized so
that a text has similarity 1 with itself (the blended presence-bits kernel of Ionescu, Popescu and
Cahill, 2014). N-grams are hashed into a fixed number of bits. A small set of landmark
texts spans the solution (Williams and Seeger, "Using the Nyström Method to Speed Up Kernel
Machines", 2001), so each task contributes fixed-size partial sums to one small linear system.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.llm.batches import get_bytes_and_offsets, sum_over_tasks
from forumscope.llm.corpus import draw, sanitize_text
from forumscope.sources.scratch import materialize
from forumscope.tasks import map_batches, to_values

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
LONGEST_NGRAM = 4
HASH_BITS = 16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_ROWS = 32
_MIN_EIGENVALUE = 1e-5


def compute_ngram_presence(texts: list[str]) -> np.ndarray:
    """Return one boolean row per text, marking the hashed n-grams in its lowercased form."""
    presence = np.zeros((len(texts), 1 << HASH_BITS), bool)
    for row, text in zip(presence, texts):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(LONGEST_NGRAM):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            row[(hashes >> np.uint32(32 - HASH_BITS)).astype(np.intp)] = True
    return presence


def normalize_rows(presence: np.ndarray) -> np.ndarray:
    """L2-normalize presence vectors so that their dot products equal the kernel."""
    rows = presence.astype(np.float32)
    rows *= np.array([[np.count_nonzero(row) ** -0.5] for row in presence], np.float32)
    return rows


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return normalize_rows(
        np.unpackbits(get_bytes_and_offsets(packed)[0]).reshape(len(packed), -1)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            yield batch.slice(start, _MATMUL_BATCH_ROWS)


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear classifier with one row of ``weights`` per language.

    The weights are the product of the dual coefficients and the landmarks' presence vectors.
    Precomputing it makes the cost of scoring independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def _sample_examples(
    labelled_docs: DataFrame, samples_per_language: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages and a materialized sample stratified by language.

    The sample has the columns ``lang``, ``rank`` (within the language) and presence ``bits``.
    """
    labelled_docs = labelled_docs.select("doc_id", "lang", "text").dropna(subset="lang")
    language_counts = materialize(
        labelled_docs.groupBy("lang").count(), "language-sizes"
    )
    languages = tuple(
        sorted(row.lang for row in language_counts.take(MAX_LANGUAGES + 1))
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _slice_batches(batches):
            packed = np.packbits(
                compute_ngram_presence(to_values(chunk["text"])), axis=1
            )
            yield chunk.select(["lang", "rank"]).append_column(
                "bits", [*map(bytes, packed)]
            )

    sample = (
        labelled_docs.join(F.broadcast(language_counts), "lang")
        .withColumn("rank", draw("doc_id") * F.col("count"))
        .filter(F.when(F.col("rank") < samples_per_language, _has_letter()))
        .select("lang", "rank", sanitize_text().alias("text"))
    )
    packed = map_batches(sample, pack_features, "lang string, rank double, bits binary")
    return languages, materialize(packed, "language-examples")


def fit_language_classifier(
    labelled_docs: DataFrame,
    samples_per_language: int = 1_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Fit a one-vs-rest classifier on texts that contain a letter and have a non-null ``lang``.

    About ``samples_per_language`` examples of each language (or all, if fewer) are sampled by
    hashing ``doc_id``. Landmarks are drawn evenly across languages; set ``n_landmarks`` high enough
    to allow several for each.
    """
    languages, examples = _sample_examples(labelled_docs, samples_per_language)
    landmark_table = (
        examples.orderBy("rank", "lang", "bits").limit(n_landmarks).toArrow()
    )
    if not len(landmark_table):
        return LanguageClassifier(
            (UNDETERMINED,), np.zeros((1, 1 << HASH_BITS), np.float32)
        )
    packed_landmarks = landmark_table["bits"].combine_chunks()
    shape = len(packed_landmarks), len(packed_landmarks) + len(languages)

    def compute_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        landmarks = _unpack_features(packed_landmarks)
        for chunk in _slice_batches(batches):
            kernel = (_unpack_features(chunk["bits"]) @ landmarks.T).astype(np.float64)
            targets = np.equal.outer(to_values(chunk["lang"]), languages)
            yield (kernel.T @ np.hstack([kernel, targets])).ravel()

    totals = sum_over_tasks(
        examples, compute_normal_equations, shape[0] * shape[1]
    ).reshape(shape)
    gram, moments = np.hsplit(totals, [len(packed_landmarks)])
    landmarks = _unpack_features(packed_landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmarks @ landmarks.T).astype(np.float64)
    )
    above_cutoff = eigenvalues > _MIN_EIGENVALUE * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    dual_coefs = whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)
    fitted_indices = np.flatnonzero(moments.any(axis=0))
    weights = dual_coefs.T[fitted_indices].astype(np.float32) @ landmarks
    return LanguageClassifier(tuple(languages[i] for i in fitted_indices), weights)


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the highest regression output, clipped to [0, 1]; ties go to the first language in
    sorted order. The result is ``und`` with score 0 if the text is null or has no letters, or if
    the model had no training examples.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    languages = np.array(model.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = (
                normalize_rows(compute_ngram_presence(to_values(chunk["text"])))
                for chunk in _slice_batches([batch])
            )
            scores = np.vstack(
                [rows @ broadcast_weights.value.T for rows in features]
            ).astype(np.float64)
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(
                        has_letter, languages[scores.argmax(axis=1)], UNDETERMINED
                    ),
                    "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        _has_letter().alias("has_letter"),
    )
    return map_batches(texts, predict, "doc_id bigint, lang_pred string, score double")
