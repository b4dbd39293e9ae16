"""Queries that run the corpus operators, each taking a Spark session and a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumscope.llm.corpus import held_out, filter_by_doc_ids
from forumscope.llm.decontamination import flag_contamination
from forumscope.llm.language import fit_language_classifier, identify_languages
from forumscope.llm.likelihood import fit_word_model, score_documents
from forumscope.llm.near_duplicates import find_near_duplicates
from forumscope.llm.packing import tokenize_and_chunk, pack_pieces
from forumscope.llm.pseudonyms import pseudonymise
from forumscope.llm.quality import fit_likelihood_ratio_model, evaluate_quality
from forumscope.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from forumscope.llm.toxicity import (
    ToxicityModel,
    count_distinct_texts,
    fit_toxicity,
    score_toxicity,
)
from forumscope.llm.warc import index_pages, read_archives, write_archives
from forumscope.sources.scratch import new_scratch_path
from forumscope.sources.tables import repartition_small_scan

CLASSIFIER_FOLDS = 4
WORD_MODEL_FOLDS = 7
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONFIG = "spark.forumscope.surrogate.secret"

_PUBLIC_FALLBACK_KEY = "public key for trials"

log = logging.getLogger(__name__)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(DOCUMENTS.load(spark, data_dir))


def _with_held_out(results: DataFrame, folds: int) -> DataFrame:
    return results.select(
        "doc_id", held_out(folds).alias("held_out"), *results.columns[1:]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a few words replaced."""
    return flag_contamination(
        _load_documents(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured surrogate key, or warn and fall back to a publicly known default."""
    key = spark.conf.get(SURROGATE_KEY_CONFIG, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates use a public key.", SURROGATE_KEY_CONFIG
        )
    return key or _PUBLIC_FALLBACK_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of replacements made."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymise(docs, get_surrogate_key(spark), count_as="n_replaced")


def compute_packed_checksums(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs``, with token ids replaced by their CRC-32 checksum."""
    return pack_pieces(
        tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within 2,048-token training sequences."""
    return compute_packed_checksums(_load_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir)
    model = fit_language_classifier(docs.filter(~held_out(CLASSIFIER_FOLDS)))
    return _with_held_out(identify_languages(docs, model), CLASSIFIER_FOLDS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    return find_near_duplicates(_load_documents(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a recurrent model trained on 6/7 of the documents."""
    docs = _load_documents(spark, data_dir)
    model = fit_word_model(docs.filter(~held_out(WORD_MODEL_FOLDS)))
    return _with_held_out(score_documents(docs, model), WORD_MODEL_FOLDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return an index of the pages."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(repartition_small_scan(PAGES.load(spark, data_dir)), archive_dir)
    return index_pages(read_archives(spark, archive_dir))


def fit_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the training split, using documents labelled toxic as positives.

    Clean labels are used only to estimate the class prior. Without any, the prior is the fraction
    of all training texts labelled toxic. Like the fit it corrects, the prior counts duplicate texts
    once.
    """
    docs, labels = (df.filter(~held_out(CLASSIFIER_FOLDS)) for df in (docs, labels))
    toxic = filter_by_doc_ids(docs, labels.filter(F.col("toxic") == 1))
    n_toxic = count_distinct_texts(toxic)
    n_clean = (
        count_distinct_texts(
            filter_by_doc_ids(docs, labels.filter(F.col("toxic").isNotNull()))
        )
        - n_toxic
    )
    prior = n_toxic / (
        n_toxic + (n_clean or max(1, count_distinct_texts(docs) - n_toxic))
    )
    return fit_toxicity(toxic, docs, prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir)
    model = fit_toxicity_from_labels(docs, LABELS.load(spark, data_dir))
    return _with_held_out(score_toxicity(docs, model), CLASSIFIER_FOLDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it resembles those labelled good."""
    docs = _load_documents(spark, data_dir)
    trusted = filter_by_doc_ids(
        docs, LABELS.load(spark, data_dir).filter(F.col("quality") == 1)
    )
    return evaluate_quality(docs, fit_likelihood_ratio_model(trusted, docs))
