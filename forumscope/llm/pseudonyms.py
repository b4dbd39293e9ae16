"""Replacing personal data by keyed surrogates, with built-in functions only.

Across the whole corpus, all spellings of one entity get one surrogate and different entities get
different ones. Text with realistic surrogates trains a model better than text with placeholders,
and hides whatever the patterns missed (Carrell et al., "Hiding in Plain Sight", 2013).
"""

from __future__ import annotations

from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumscope.functions.binding import with_pushdown_barrier
from forumscope.llm import personal_data, surrogates
from forumscope.llm.corpus import row_key, sanitize_text, sparse_left_join
from forumscope.operators.keyed import lookup
from forumscope.sources.scratch import materialize

# Nearly every first candidate is free, so only later passes try several at once.
_ATTEMPT_RANGES = tuple(
    pairwise([0, 1, 5, *range(surrogates.FORMAT_PRESERVING_ATTEMPTS, 50, 2)])
)
_MAX_BROADCAST_MENTIONS = 200_000
_ENTITY_COLUMNS = ["kind", "value"]


def find_mentions(docs: DataFrame) -> DataFrame:
    """One row per ``mention`` with its document's key ``row``, ``place``, ``kind`` and ``value``.

    The kinds are email, phone, ipv4, ipv6, mac, iban, card, ssn, secret, given_name and
    family_name. ``place`` counts the text's earlier mentions, and ``value`` is the same for all
    spellings of an entity.
    """
    text, parts, mention, kind = map(F.col, ("text", "parts", "mention", "kind"))
    mentions = F.regexp_extract_all(text, personal_data.build_mention_pattern(parts), 0)
    return (
        docs.select(
            row_key(docs).alias("row"),
            with_pushdown_barrier(sanitize_text()).alias("text"),
        )
        .filter(personal_data.may_contain_entities(text))
        .withColumn(
            "parts", with_pushdown_barrier(personal_data.extract_name_parts(text))
        )
        .select("row", "parts", F.posexplode(mentions).alias("place", "mention"))
        .withColumn(
            "kind",
            with_pushdown_barrier(personal_data.classify_mention(mention, parts)),
        )
        .withColumn("value", personal_data.canonicalize_mention(mention, kind))
        .drop("parts")
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """One row per ``kind`` and ``value`` in stored ``mentions``, with its ``surrogate``.

    A candidate is refused if it is a real value of the corpus or already taken; of entities that
    draw the same one, the smallest keeps it. Given names are permuted among themselves.
    """
    swaps = surrogates.build_given_name_mapping(key)
    is_given = F.col("kind") == "given_name"
    entities = materialize(mentions.select(*_ENTITY_COLUMNS).distinct(), "entities")
    swapped = F.create_map(*map(F.lit, chain(*swaps.items())))[F.col("value")]
    assigned = entities.filter(is_given).withColumn("surrogate", swapped)
    pending = entities.filter(~is_given)
    real = entities.select(F.col("value").alias("surrogate"))
    drawn = surrogates.generate_candidate(
        F.col("kind"), F.col("value"), F.col("attempt"), key
    )
    for first, stop in _ATTEMPT_RANGES:
        winners = (
            pending.withColumn("attempt", F.explode(F.lit(list(range(first, stop)))))
            .withColumn("surrogate", with_pushdown_barrier(drawn))
            .filter(~F.col("surrogate").isin(*swaps))
            .join(real.union(assigned.select("surrogate")), "surrogate", "left_anti")
            .groupBy(*_ENTITY_COLUMNS)
            .agg(F.min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("surrogate")
            .agg(F.min(F.struct(*_ENTITY_COLUMNS)).alias("entity"))
        )
        winners = materialize(winners.select("entity.*", "surrogate"), "surrogates")
        assigned = assigned.union(winners)
        pending = pending.join(winners, _ENTITY_COLUMNS, "left_anti")
        if assigned.count() == entities.count():
            return assigned
    raise RuntimeError(f"No free surrogate is left for {pending.count()} entities.")


def pseudonymise(docs: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """All rows and columns of ``docs``, with the entities in ``text`` replaced by surrogates.

    A text without entities, also a null or empty one, is unchanged, and equal texts stay equal. The
    column ``count_as``, if named, gets the number of replacements. Whoever has the ``key`` can test
    guesses of the originals; it shows in query plans, so protect event logs likewise.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    mentions = materialize(find_mentions(docs), "mentions")
    styled = surrogates.apply_mention_format(
        *map(F.col, ("mention", "kind", "value", "surrogate"))
    )
    in_order = F.sort_array(F.collect_set(F.struct("place", styled.alias("new"))))
    edits = (
        lookup(mentions, assign_surrogates(mentions, key), _ENTITY_COLUMNS, "inner")
        .groupBy("row")
        .agg(in_order["new"].alias("new"))
    )

    text = sanitize_text("doc.text")
    new = F.col("new")
    gaps = F.split(
        text,
        personal_data.build_mention_pattern(personal_data.extract_name_parts(text)),
    )
    rewritten = F.when(new.isNull(), F.col("doc.text")).otherwise(
        surrogates.interleave(gaps, new)
    )
    doc = F.col("doc").withField("text", rewritten)
    if count_as:
        doc = doc.withField(count_as, F.zeroifnull(F.array_size(new)))
    rows = docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc"))
    edited = sparse_left_join(
        rows, edits, "row", mentions.count() <= _MAX_BROADCAST_MENTIONS
    )
    return edited.select(doc.alias("doc")).select("doc.*")
