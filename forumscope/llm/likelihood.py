"""Score documents with a word-level recurrent language model trained on the full corpus.

The network predicts the most frequent words directly. Any other word's probability is that of its
suffix bucket (one of a few hundred hash buckets) times its add-one smoothed frequency within the
bucket. The word count table grows with the corpus, so only its head (the most frequent words) is
broadcast, and rarer words are looked up with a join.

Training is data-parallel. Each task starts from the same weights and trains on its own partition,
and the results are averaged (McDonald, Hall and Mann, 2010). A retried task recomputes only its own
partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.llm.batches import (
    group_offsets,
    sum_over_tasks,
    slice_text_batches,
    to_list_array,
)
from forumscope.llm.corpus import draw, sanitize_text
from forumscope.llm.gru import GruNetwork, NetworkShape
from forumscope.llm.words import Words, find, mix64
from forumscope.operators.keyed import lookup
from forumscope.sources.scratch import materialize
from forumscope.tasks import map_batches

MAX_BROADCAST_WORDS = 250_000
# (cumulative fraction of documents, learning rate) for each round of parameter averaging.
TRAINING_SCHEDULE = ((0.15, 0.03), (0.5, 0.015), (1.0, 0.005))

_END_WORD = 0
_SUFFIX_BYTES = 3
_SYMBOLS_PER_SUFFIX = 4
_SLICE_BYTES = 8 << 20
# Words below this fraction of the head's mean frequency are not ranked, to bound the sort size.
_RANKED_FRACTION = 1 / 20


def _count_word_symbols(shape: NetworkShape) -> int:
    """Return the number of symbols that represent a single word. The rest are suffix buckets."""
    return shape.n_symbols - shape.n_symbols // _SYMBOLS_PER_SUFFIX


def _tokens(
    texts: pa.Array, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and suffix symbol, and the token count of each text."""
    words = Words.split(texts)
    end_offsets = np.cumsum(words.counts)
    n_suffixes = shape.n_symbols - _count_word_symbols(shape)
    suffixes = (
        mix64(words.endings(_SUFFIX_BYTES)).astype(np.uint32) % n_suffixes
    ).astype(np.int32)
    hashes = np.insert(words.hashes().view(np.int64), end_offsets, _END_WORD)
    return (
        hashes,
        np.insert(suffixes, end_offsets, 0) + _count_word_symbols(shape),
        words.counts + 1,
    )


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent words (end token first), their counts and add-one smoothed symbol counts."""

    shape: NetworkShape
    words: np.ndarray
    counts: np.ndarray
    symbol_counts: np.ndarray

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol, hash and head index (-1 if absent), and tokens per text."""
        hashes, suffixes, lengths = _tokens(texts, self.shape)
        head_indices = find(hashes, self.words)
        has_word_symbol = (head_indices >= 0) & (
            head_indices < _count_word_symbols(self.shape)
        )
        return (
            np.where(has_word_symbol, head_indices, suffixes).astype(np.intp),
            hashes,
            head_indices,
            lengths,
        )


@dataclass(frozen=True)
class WordModel:
    """A fitted model. ``vocabulary`` is a materialized table of ``count`` per ``word`` hash."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    head: Broadcast[HeadVocabulary]
    parameters: np.ndarray


def _count_words(texts: DataFrame, shape: NetworkShape) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            hashes, suffixes, _ = _tokens(chunk["text"], shape)
            words = pa.array(hashes).dictionary_encode()
            word_indices = words.indices.to_numpy()
            word_suffixes = np.empty(len(words.dictionary), np.int32)
            word_suffixes[word_indices] = suffixes
            columns = [words.dictionary, word_suffixes, np.bincount(word_indices)]
            yield pa.record_batch(columns, ["word", "ending", "count"])

    partial_counts = map_batches(
        texts, count_partition, "word bigint, ending int, count bigint"
    )
    totals = partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    return materialize(totals, "vocabulary")


def _build_head_vocabulary(
    vocabulary: DataFrame, suffix_stats: list, shape: NetworkShape, max_words: int
) -> HeadVocabulary:
    n_tokens = sum(row.n_tokens for row in suffix_stats)
    is_end_token = F.col("word") == _END_WORD
    candidates = vocabulary.filter(
        is_end_token | (F.col("count") >= _RANKED_FRACTION * n_tokens / max_words)
    )
    top_words = (
        candidates.orderBy(~is_end_token, F.desc("count"), "word")
        .limit(max_words)
        .toArrow()
    )
    words, suffixes, counts = (column.to_numpy() for column in top_words.columns)
    symbol_counts = np.ones(shape.n_symbols, np.int64)
    for row in suffix_stats:
        symbol_counts[row.ending] += row.n_tokens + row.n_words
    word_symbol_counts = counts[: _count_word_symbols(shape)]
    symbol_counts[: len(word_symbol_counts)] += word_symbol_counts
    np.subtract.at(
        symbol_counts, suffixes[: len(word_symbol_counts)], word_symbol_counts + 1
    )
    return HeadVocabulary(shape, words, counts, symbol_counts)


def _train_and_average(
    texts: DataFrame,
    broadcast_head: Broadcast[HeadVocabulary],
    parameters: np.ndarray,
    learning_rate: float,
    bptt_steps: int,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        network = GruNetwork(broadcast_head.value.shape, parameters.copy())
        n_tokens = 0
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            symbols = broadcast_head.value.encode(chunk["text"])[0]
            network.train(symbols, learning_rate, bptt_steps)
            n_tokens += len(symbols)
        yield np.append(network.parameters.astype(np.float64), 1) * n_tokens

    weighted_sum = sum_over_tasks(texts, train_partition, len(parameters) + 1)
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        if weighted_sum[-1]
        else parameters
    )


def fit_word_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    bptt_steps: int = 16,
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> WordModel:
    """Build the vocabulary of ``docs`` and train for one epoch, in windows of ``bptt_steps``.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is
    treated as empty. If ``docs`` is empty, all symbols are equally likely. The weights depend
    slightly on how the rows are partitioned.
    """
    text = sanitize_text().alias("text")
    vocabulary = _count_words(docs.select(text), shape)
    aggregations = F.sum("count").alias("n_tokens"), F.count("*").alias("n_words")
    suffix_stats = vocabulary.groupBy("ending").agg(*aggregations).collect()
    head = _build_head_vocabulary(vocabulary, suffix_stats, shape, max_broadcast_words)
    broadcast_head = docs.sparkSession.sparkContext.broadcast(head)
    parameters = GruNetwork.from_frequencies(shape, head.symbol_counts).parameters
    lower_bound = 0.0
    for upper_bound, learning_rate in schedule:
        round_texts = docs.filter(
            (draw("doc_id") >= lower_bound) & (draw("doc_id") < upper_bound)
        ).select(text)
        parameters = _train_and_average(
            round_texts, broadcast_head, parameters, learning_rate, bptt_steps
        )
        lower_bound = upper_bound
    n_tokens, n_words = (
        sum(row[name] for row in suffix_stats) for name in ("n_tokens", "n_words")
    )
    return WordModel(vocabulary, n_tokens, n_words, broadcast_head, parameters)


def _score_with_head_vocabulary(
    docs: DataFrame, broadcast_head: Broadcast[HeadVocabulary], parameters: np.ndarray
) -> DataFrame:
    """Score documents, treating words outside the head as unknown and listing them in ``rare``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = broadcast_head.value
        network = GruNetwork(head.shape, parameters)
        log_symbol_counts = np.log10(head.symbol_counts)
        log_counts = np.append(np.log10(head.counts + 1), 0)
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            symbols, hashes, head_indices, lengths = head.encode(chunk["text"])
            starts = group_offsets(lengths)[:-1]
            is_rare = head_indices < 0
            n_rare = np.add.reduceat(is_rare, starts, dtype=np.int64)
            log_count_sums = np.add.reduceat(log_counts[head_indices], starts)
            # P(word | symbol) is 1 for a word with a dedicated symbol.
            conditional_log_probs = log_count_sums - np.add.reduceat(
                log_symbol_counts[symbols], starts
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths,
                    "n_known": lengths - n_rare,
                    "log_counts": log_count_sums,
                    "score": network.log10_likelihoods(symbols, lengths)
                    + conditional_log_probs,
                    "rare": to_list_array(hashes[is_rare], n_rare),
                }
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        score_partition,
        "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, "
        "rare array<bigint>",
    )


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as ``score``.

    ``base_score`` is an add-one smoothed unigram baseline. ``n_known`` counts how many of the
    text's ``n_tokens`` were seen in training, and ``train_tokens`` is the training corpus size.
    Null or empty text is scored as just the end token.
    """
    head_scores = _score_with_head_vocabulary(docs, model.head, model.parameters)
    head_scores = materialize(
        head_scores.withColumn("row", F.monotonically_increasing_id()), "head-scores"
    )
    rare_words = head_scores.select("row", F.explode("rare").alias("word"))
    rare_sums = (
        lookup(rare_words, model.vocabulary, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + 1)).alias("gain"),
        )
    )
    rare_correction = F.zeroifnull("gain")
    log_denominator = F.log10(F.lit(model.n_tokens + model.n_words + 1))
    return head_scores.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") + rare_correction - F.col("n_tokens") * log_denominator
        ).alias("base_score"),
        (F.col("score") + rare_correction).alias("score"),
    )
