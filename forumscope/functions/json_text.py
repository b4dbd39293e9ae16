"""Strict decoding of JSON cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumscope.functions.binding import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of cell"


def decode_objects(text: Column | str, field_names: Sequence[str]) -> Column:
    """Parse a JSON array of objects into an array of structs. Return null for any other input.

    Each of ``field_names`` becomes a string field. Non-string values are kept as JSON text.
    """
    # from_json accepts a single object as an array and ignores trailing text. Wrapping the input in
    # an outer array with a sentinel as its second element rejects both cases.
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',[{{"{field_names[0]}": "{_END_SENTINEL}"}}]]')
    )
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    parsed = F.from_json(
        wrapped, f"array<array<struct<{fields_ddl}>>>", _STRICT_JSON_OPTIONS
    )

    def unwrap(outer: Column) -> Column:
        objects = F.get(outer, 0)
        sentinel = F.get(F.get(outer, 1), 0)
        is_fully_parsed = sentinel[field_names[0]] == _END_SENTINEL
        return F.when(is_fully_parsed & F.forall(objects, F.isnotnull), objects)

    return bind(parsed, unwrap)
