"""Quality filtering by fixed rules and by likeness to trusted text, with built-in functions only.

Likeness is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one
counted on trusted text and one on the raw corpus (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). Only bucket totals are shuffled; scoring shuffles nothing.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.functions.binding import bind, with_pushdown_barrier
from forumscope.llm.corpus import sanitize_text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

_WORD = r"[^\x20\x09-\x0D]+"
# Runs of punctuation are tokens of their own, so that clutter is seen whichever word it sticks to.
_TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
# Log ratios are whole thousandths, so that their sums do not depend on the order of addition.
_UNITS_PER_NAT = 1_000


def _hash_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _merge_window_hashes(hashes: Column, width: int) -> Column:
    """From the hashes of all windows of ``width`` tokens, those of the windows twice as wide."""

    def pair_up(windows: Column) -> Column:
        n_pairs = F.greatest(F.size(windows) - width, F.lit(0))
        halves = F.slice(windows, 1, n_pairs), F.slice(windows, width + 1, n_pairs)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    return bind(hashes, pair_up)


def _hash_ngrams(text: Column) -> Column:
    unigrams = _hash_tokens(F.regexp_extract_all(text, F.lit(_TOKEN), 0))
    return bind(
        unigrams, lambda hashes: F.concat(hashes, _merge_window_hashes(hashes, 1))
    )


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """For each hash bucket, the log of its trusted over its raw probability, in thousandths."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """The mean log ratio of a text's n-grams, in nats; 0 for a text without any."""
        ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<int>")

        def add(total: Column, ngram: Column) -> Column:
            return total + F.get(
                ratios, F.pmod(ngram, F.lit(len(self.log_ratios))).cast("int")
            )

        def mean(ngrams: Column) -> Column:
            total = F.aggregate(ngrams, F.lit(0).cast("long"), add)
            return total / F.greatest(F.size(ngrams), F.lit(1)) / _UNITS_PER_NAT

        return bind(_hash_ngrams(text), mean)


def fit_likelihood_ratio_model(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = 10_000, smoothing: float = 5.0
) -> LikelihoodRatioModel:
    """Count the n-grams of every ``text`` of both tables.

    A bucket's trusted count is compared with the count that its raw share predicts, each plus
    ``smoothing``. Thin evidence thus gives a ratio near 1, and an empty table exactly 1.
    """
    texts = trusted.select("text", F.lit(True).alias("trusted")).unionByName(
        raw.select("text", F.lit(False).alias("trusted"))
    )
    counts = (
        texts.select("trusted", F.explode(_hash_ngrams(sanitize_text())).alias("ngram"))
        .groupBy(F.pmod("ngram", F.lit(n_buckets)))
        .agg(
            F.count_if("trusted").alias("trusted"),
            F.count_if(~F.col("trusted")).alias("raw"),
        )
        .collect()
    )
    n_trusted = sum(row.trusted for row in counts)
    n_raw = sum(row.raw for row in counts)
    log_ratios = [0] * n_buckets
    for bucket, in_trusted, in_raw in counts if n_raw else ():
        ratio = (in_trusted + smoothing) / (in_raw * n_trusted / n_raw + smoothing)
        log_ratios[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return LikelihoodRatioModel(tuple(log_ratios))


def _find_repeated_window_starts(windows: Column) -> Column:
    """The sorted places of those of ``windows`` that equal another one."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        return F.filter(ordered, is_repeated)["start"]

    placed = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    return F.sort_array(bind(F.sort_array(placed), with_equal_neighbour))


def _count_repeated_words(words: Column) -> Column:
    def n_covered(starts: Column) -> Column:
        # least() skips the null that follows the last start.
        steps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(windows: Column) -> Column:
        return F.when(_count_duplicates(windows) == 0, 0).otherwise(
            bind(_find_repeated_window_starts(windows), n_covered)
        )

    windows, width = _hash_tokens(words), 1
    while width < REPEAT_WINDOW:
        windows, width = _merge_window_hashes(windows, width), 2 * width
    return bind(windows, count)


def _count_duplicates(hashes: Column) -> Column:
    return F.size(hashes) - F.size(F.array_distinct(hashes))


def _compute_quality_metrics(text: Column, model: LikelihoodRatioModel) -> Column:
    lines = _hash_tokens(F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)))

    def measure(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        longs = (count.cast("long").alias(name) for name, count in counts.items())
        return F.struct(*longs, model.score(text).alias("log_ratio"))

    return bind(F.regexp_extract_all(text, F.lit(_WORD), 0), measure)


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatioModel, min_log_ratio: float = -0.2
) -> DataFrame:
    """One row per input row: ``doc_id``, the measures of its whole text, and the verdict.

    * ``n_words``, ``word_chars``: runs of anything but ASCII white space, and their code points.
    * ``n_symbols``: characters among :data:`SYMBOLS`.
    * ``n_dup_lines``: lines that have a word and equal an earlier line.
    * ``n_repeat_words``: words inside any eight-word window that occurs more than once.
    * ``base_failed``: under 20 words, or over 30% of them repeated.
    * ``kept``: not failed, and a ``log_ratio`` per n-gram of at least ``min_log_ratio``.

    A null text is an empty one: all measures are 0 and it fails. Equal texts get equal verdicts.
    """
    measures = with_pushdown_barrier(
        bind(sanitize_text(), lambda text: _compute_quality_metrics(text, model))
    )
    measured = docs.select("doc_id", measures.alias("measures")).select(
        "doc_id", "measures.*"
    )
    n_words = F.col("n_words")
    log_ratio = F.col("log_ratio")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return measured.select(
        *measured.drop("log_ratio").columns,
        failed.alias("base_failed"),
        (~failed & (log_ratio >= min_log_ratio)).alias("kept"),
        log_ratio,
    )
