"""A Bloom filter made of built-in functions, which keeps most rows out of a join's shuffle.

The filter is a table of 64-bit slots, and a key sets a few bits in one of them (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The number of slots is bounded,
so the table can always be broadcast.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumscope.sources.scratch import materialize

MAX_SLOTS = 4_000_000

_BITS_PER_KEY = 4
# About one foreign key in 1,000 passes at the first load, and over half of them at the second.
_KEYS_PER_SLOT, _MOST_KEYS_PER_SLOT = 2, 32


class BloomSplit(NamedTuple):
    """The rows whose key is ``likely`` among the wanted ones, and those whose key is ``absent``."""

    likely: DataFrame
    absent: DataFrame


def _slot_and_bitmask(key: Column | str, n_slots: int) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("long")
    # Each six of the hash's highest bits name one bit of the slot.
    places = (
        F.shiftright(hashed, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, place.cast("int")) for place in places)
    return F.pmod(hashed, F.lit(n_slots)), reduce(
        lambda some, more: some.bitwiseOR(more), bits
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Column, wanted: DataFrame, n_wanted: int
) -> BloomSplit:
    """Divide ``rows``, unchanged and without a shuffle, by whether their ``key`` may be wanted.

    ``wanted`` has about ``n_wanted`` rows and one column of the key's type. Null is a key like any
    other. If there are too many keys for a filter to help, all rows are likely.
    """
    if n_wanted > MAX_SLOTS * _MOST_KEYS_PER_SLOT:
        return BloomSplit(rows, rows.limit(0))
    n_slots = min(MAX_SLOTS, 1 + n_wanted // _KEYS_PER_SLOT)
    slot, bits = _slot_and_bitmask("key", n_slots)
    slots = (
        wanted.toDF("key").groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("bits"))
    )
    slots = F.broadcast(materialize(slots, "bloom-filter"))
    slot, bits = _slot_and_bitmask(key, n_slots)
    passes = (slot == slots["slot"]) & (slots["bits"].bitwiseOR(bits) == slots["bits"])
    return BloomSplit(
        rows.join(slots, passes, "left_semi"), rows.join(slots, passes, "left_anti")
    )
