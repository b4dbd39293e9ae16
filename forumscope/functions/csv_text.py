"""Parse records and cells from CSV content stored in a string column.

Spark's CSV reader requires paths and the same column order in all files. These expressions allow a
different header per file. All patterns are possessive, so they run in linear time without growing
the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote is only special at the start of a cell. If unclosed, it consumes the rest of the input.
_QUOTED_PART = rf'(?:"{_QUOTED_CONTENT}"?+)?+'
_CELL = rf"{_QUOTED_PART}(?:[^,\r\n]++|\r(?!\n))*+"


def csv_records(content: Column | str) -> Column:
    """Split CSV content into non-empty records, including the header. Supports LF and CRLF."""
    record_pattern = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(record_pattern), 1), "")


def raw_cells(record: Column | str) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_PART}[^,]*+)"), 1
    )


def has_unclosed_quote(cells: Column | str) -> Column:
    """Check whether a record's last raw cell has an unclosed quote."""
    return F.element_at(cells, -1).rlike(rf'\A"{_QUOTED_CONTENT}\z')


def unquote(cell: Column) -> Column:
    """Remove a raw cell's enclosing quotes and unescape the doubled quotes inside them."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(
        F.regexp_extract(cell, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    value = F.concat(unescaped, F.regexp_extract(cell, quoted_pattern, 2))
    return F.when(cell.startswith('"'), value).otherwise(cell)
