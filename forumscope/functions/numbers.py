"""Parse numbers from text. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumscope.functions.text import SPACE

INTEGER = r"[+-]?[0-9]+"
DECIMAL = rf"{INTEGER}(?:\.[0-9]+)?"


def extract_number(
    text: Column | str, pattern: str, data_type: str = "bigint"
) -> Column:
    """Extract the first capture group as a number, or null if unmatched or out of range."""
    return F.regexp_extract(text, pattern, 1).try_cast(data_type)


def _strip_number_formatting(growth: Column | str) -> Column:
    return F.regexp_replace(growth, f"[{SPACE},%]+", "")


def growth_percent(growth: Column | str) -> Column:
    """Parse relative growth such as ``+ 1,250.5 %`` as a double, without dividing by 100."""
    # Adding zero normalizes -0.0 to 0.0.
    return (
        extract_number(_strip_number_formatting(growth), rf"\A({DECIMAL})\z", "double")
        + 0.0
    )


def growth_count(growth: Column | str) -> Column:
    """Parse absolute growth such as ``+1,000`` as a bigint."""
    return extract_number(_strip_number_formatting(growth), rf"\A({INTEGER})\z")


def parse_whole_number(cell: Column | str) -> Column:
    """Parse digits as a bigint, allowing the ``.0`` dataframe tools add in columns with nulls."""
    return extract_number(cell, r"\A([0-9]+)(?:\.0)?\z")
