"""Detect benchmark passages in training text with spaced seeds, using only built-in functions.

A mask such as ``##-#`` hashes the words at its ``#`` positions and ignores the rest, so it still
matches if an ignored word was substituted. Each candidate match is verified by comparing the
surrounding words. The masks are lossless: at least one matches wherever the substitutions fall
(Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration", 2005).

The corpus is hashed once, regardless of benchmark size. A small set of benchmark seeds is
broadcast, so only verified overlaps are shuffled. For a large set, a Bloom filter of bounded size
is broadcast instead, and the corpus seeds that pass it are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.llm.bloom import split_by_bloom_filter
from forumscope.llm.corpus import row_key, sanitize_text, exclude_by_row_key
from forumscope.sources.scratch import materialize

# A seed with its surrounding words takes about 250 bytes.
MAX_BROADCAST_SEEDS = 500_000

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    An item shorter than the window must match in full, with no more substitutions than the masks
    are guaranteed to tolerate at that length. Items shorter than every mask never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-###", "###-#--##")

    def __post_init__(self) -> None:
        if len({mask.count("#") for mask in self.masks}) != 1:
            raise ValueError("All masks must read the same number of words.")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(f"The masks would miss some overlaps of {self}.")

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [i for i, char in enumerate(mask.strip("-")) if char == "#"]
            for mask in self.masks
        ]

    @property
    def margin(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(mask_offsets[-1] for mask_offsets in self.offsets)

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` words, or -1 if no mask fits."""
        placements = [
            {start + offset for offset in mask_offsets}
            for mask_offsets in self.offsets
            for start in range(length - mask_offsets[-1])
        ]
        for count in range(self.substitutions + 1):
            for substituted in combinations(range(length), count):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    return count - 1
        return self.substitutions


def _extract_seeds(texts: DataFrame, key: Column, rule: OverlapRule) -> DataFrame:
    """Return the ``seed`` hash and context (``around``) per text, mask and position (``place``)."""
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD), 0)
    hashed = texts.select(
        key.alias("key"), F.transform(words, lambda w: F.xxhash64(w)).alias("w")
    )
    masks = [
        F.struct(
            *(F.lit(offset).alias(f"read_{i}") for i, offset in enumerate(mask_offsets))
        )
        for mask_offsets in rule.offsets
    ]
    masked = hashed.select("*", F.inline(F.array(*masks)))
    offset_cols = [F.col(name) for name in masked.columns[len(hashed.columns) :]]
    last_position = F.size("w") - 1 - offset_cols[-1]
    position = F.col("place")
    positions = F.when(last_position >= 0, F.sequence(F.lit(0), last_position))
    n_preceding = F.least(position, F.lit(rule.margin))
    return masked.select("*", F.explode(positions).alias("place")).select(
        "key",
        "place",
        F.size("w").alias("n_words"),
        F.xxhash64(
            *(F.get("w", position + offset_col) for offset_col in offset_cols)
        ).alias("seed"),
        F.slice("w", position - n_preceding + 1, n_preceding + rule.window).alias(
            "around"
        ),
    )


def _join_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, max_broadcast_seeds: int
) -> DataFrame:
    """Join document and benchmark seeds on ``seed``, aliasing the sides as ``doc`` and ``item``."""
    n_item_seeds = item_seeds.count()
    if n_item_seeds <= max_broadcast_seeds:
        return doc_seeds.alias("doc").join(
            F.broadcast(item_seeds).alias("item"), "seed"
        )
    # Salt the join key to avoid skew when many documents share a passage. Each item seed is
    # replicated only for the salts that occur with it on the document side.
    n_salts = doc_seeds.sparkSession.sparkContext.defaultParallelism
    candidates = split_by_bloom_filter(
        doc_seeds, doc_seeds["seed"], item_seeds.select("seed"), n_item_seeds
    ).likely
    candidates = materialize(
        candidates.withColumn("salt", F.pmod(F.hash("key"), F.lit(n_salts))), "seeds"
    )
    salted_item_seeds = (
        candidates.select("seed", "salt").distinct().join(item_seeds, "seed")
    )
    return candidates.alias("doc").join(
        salted_item_seeds.alias("item"), ["seed", "salt"]
    )


def _verify_windows(seed_matches: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the span of the windows that satisfy ``rule``, per document, item and alignment."""
    length = F.least("item.n_words", F.lit(rule.window))
    max_mismatches = F.get(
        F.lit([rule.tolerance(n) for n in range(rule.window + 1)]), length
    )

    def slice_window(side: str, lookback: Column) -> Column:
        start = F.least(f"{side}.place", F.lit(rule.margin)) - lookback
        in_bounds = (start >= 0) & (start + length <= F.size(f"{side}.around"))
        return F.when(in_bounds, F.slice(f"{side}.around", start + 1, length))

    def is_overlap(lookback: Column) -> Column:
        mismatches = F.zip_with(
            slice_window("doc", lookback),
            slice_window("item", lookback),
            lambda a, b: a != b,
        )
        return F.array_size(F.array_remove(mismatches, False)) <= max_mismatches

    valid_lookbacks = F.filter(F.sequence(F.lit(0), F.lit(rule.margin)), is_overlap)
    start = F.col("place") - F.col("back")
    return (
        seed_matches.select(
            F.col("doc.key").alias("row"),
            F.col("item.key").alias("item_id"),
            (F.col("doc.place") - F.col("item.place")).alias("shift"),
            "doc.place",
            length.alias("length"),
            F.explode(valid_lookbacks).alias("back"),
        )
        .groupBy("row", "item_id", "shift")
        .agg(F.min(start).alias("start"), F.max(start + F.col("length")).alias("stop"))
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, max_broadcast_seeds: int
) -> DataFrame:
    items = benchmark.select("item_id", "text").distinct()
    item_seeds = materialize(
        _extract_seeds(items, F.col("item_id"), rule), "benchmark-seeds"
    )
    seed_matches = _join_seeds(
        _extract_seeds(docs, row_key(docs), rule), item_seeds, max_broadcast_seeds
    )
    return materialize(_verify_windows(seed_matches, rule), "overlaps")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlapping document, benchmark item (``item_id``, ``text``) and alignment.

    Words are runs of letters and digits, compared in lowercase. ``doc_start`` and ``item_start``
    are zero-based word offsets of the first overlapping window, and ``n_words`` extends to the end
    of the last. Null and empty texts never match, and duplicate rows count once.
    """
    return _compute_overlaps(docs, benchmark, rule, max_broadcast_seeds).select(
        "row.doc_id",
        "item_id",
        F.col("start").alias("doc_start"),
        (F.col("start") - F.col("shift")).alias("item_start"),
        (F.col("stop") - F.col("start")).alias("n_words"),
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Summarize :func:`find_overlaps`, returning one row per input row.

    The columns are ``doc_id``, ``contaminated``, ``n_overlaps``, ``longest_overlap`` (in words) and
    that overlap's ``item_id``, which is the smallest ID on ties and null for a clean document.
    """
    n_words = F.col("stop") - F.col("start")
    summary = (
        _compute_overlaps(docs, benchmark, rule, max_broadcast_seeds)
        .groupBy("row")
        .agg(
            F.count("*").alias("n_overlaps"),
            F.max(n_words).alias("longest_overlap"),
            F.min(F.struct(-n_words, "item_id"))["item_id"].alias("item_id"),
        )
    )
    return (
        docs.select(row_key(docs).alias("row"))
        .join(summary, "row", "left")
        .select(
            "row.doc_id",
            F.col("n_overlaps").isNotNull().alias("contaminated"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("n_overlaps", "longest_overlap")
            ),
            "item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return the rows of ``docs`` with no overlap, unchanged. Null and empty texts are kept."""
    return exclude_by_row_key(
        docs, _compute_overlaps(docs, benchmark, rule, max_broadcast_seeds)
    )
