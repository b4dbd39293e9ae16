"""Render prompts from records and parse prompts serialized as Python list literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumscope.functions.text import (
    SPACE,
    code_point_to_char,
    lookup_text,
    replace_escapes,
)

# Prompt template. Stored embeddings were generated from this exact text.
PROMPT_START = "<|start|>Information about subreddit:"
PROMPT_END = "<|end|>"
PROMPT_SEPARATOR = "\n        "
MISSING_VALUE = "None"
PROMPT_TAGS = (
    ("short description", "description"),
    ("subreddit_name", "name"),
    ("subscribers", "subscribers"),
    ("created_date", "created_date"),
    ("ranking", "ranking"),
    ("growth_day", "growth_day"),
    ("growth_week", "growth_week"),
    ("growth_month", "growth_month"),
    ("growth_absolute_day", "growth_absolute_day"),
    ("growth_absolute_week", "growth_absolute_week"),
    ("growth_absolute_month", "growth_absolute_month"),
)

# Supported backslash escapes: a single character or the hex code of a Unicode scalar value.
_SIMPLE_ESCAPES = {"\\": "\\", "'": "'", '"': '"', "n": "\n", "r": "\r", "t": "\t"}
_HEX = "[0-9a-fA-F]"
_BMP_CODE_POINT = f"(?![dD][89a-fA-F]){_HEX}{{4}}"
_ESCAPE = rf"""[\\'"nrt]|x{_HEX}{{2}}|(?:u|U0000){_BMP_CODE_POINT}|U00(?:0[1-9a-fA-F]|10){_HEX}{{4}}"""
_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\r\n]++|\\(?:{_ESCAPE}))*+{quote}" for quote in "'\""
)
_STRING_LIST = rf"\A\[ *+(?:(?:{_STRING}) *+(?:, *+(?:{_STRING}) *+)*+)?+\]\z"


def render_prompt(tags: Sequence[tuple[str, str]] = PROMPT_TAGS) -> Column:
    """Render a record as a prompt with one tagged line per ``(tag, column)`` pair.

    Nulls, empty strings, NaN and numeric 0 are rendered as ``None``. The string ``0`` is preserved.
    """
    missing_strings = F.lit([""])
    missing_numbers = F.lit(["0", "0.0", "NaN"])

    def render_line(tag: str, column: str) -> Column:
        text = F.col(column).cast("string")
        missing_values = F.when(
            F.typeof(column) == "string", missing_strings
        ).otherwise(missing_numbers)
        value = F.when(~F.array_contains(missing_values, text), text).otherwise(
            MISSING_VALUE
        )
        return F.concat(F.lit(f"<|{tag}|>"), value)

    lines = [render_line(tag, column) for tag, column in tags]
    return F.concat_ws(PROMPT_SEPARATOR, F.lit(PROMPT_START), *lines, F.lit(PROMPT_END))


def _strip_list_delimiters(prompt: Column | str) -> Column:
    return F.btrim(prompt, F.lit("[]'"))


def clean_prompt(prompt: Column | str) -> Column:
    """Prepare model input by removing list delimiters, escaped newlines and repeated whitespace."""
    single_line = F.replace(_strip_list_delimiters(prompt), F.lit(r"\n"), F.lit(" "))
    return F.regexp_replace(single_line, f"{SPACE}{SPACE}+", " ")


def split_prompt(prompt: Column | str) -> Column:
    """Split a serialized prompt into lines, preserving indentation and escape sequences."""
    return F.split(_strip_list_delimiters(prompt), r"\\n")


def decode_prompt_list(printed: Column | str) -> Column:
    """Parse a Python list literal of strings into an array. Return null for any other input.

    The text is parsed with a regex and never evaluated.
    """

    def decode_escape(escape: Column) -> Column:
        code_point = F.conv(F.substr(escape, F.lit(2)), 16, 10).try_cast("int")
        return F.coalesce(
            lookup_text(_SIMPLE_ESCAPES, escape), code_point_to_char(code_point)
        )

    def decode_string(literal: Column) -> Column:
        content = F.substr(literal, F.lit(2), F.length(literal) - 2)
        return replace_escapes(content, "\\", _ESCAPE, decode_escape)

    strings = F.transform(
        F.regexp_extract_all(printed, F.lit(_STRING), 0), decode_string
    )
    return F.when(F.rlike(printed, F.lit(_STRING_LIST)), strings)
