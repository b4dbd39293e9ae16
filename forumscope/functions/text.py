"""Whitespace normalization, tokenization and escape sequence decoding."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumscope.functions.binding import bind

# Java's \s is ASCII-only by default. This matches Unicode White_Space, including no-break spaces.
SPACE = r"\p{IsWhite_Space}"


def squeeze_whitespace(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.array_size(F.regexp_extract_all(text, F.lit(r"\S+"), 0))


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms made of letters and combining marks, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to a character, or null if it is not a Unicode scalar value."""
    is_scalar = code_point.between(0, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark so the decoder does not mistake an input of U+FEFF for one.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    return F.when(is_scalar, F.decode(utf32, "UTF-32"))


def replace_escapes(
    text: Column,
    escape_char: str,
    escape_pattern: str,
    decode: Callable[[Column], Column],
) -> Column:
    """Decode escape sequences in a single pass to prevent double decoding.

    An escape sequence is ``escape_char`` followed by a match of ``escape_pattern``. ``decode``
    receives the text after ``escape_char`` and can return null to leave the sequence unchanged.
    """
    token_pattern = F.lit(rf"\{escape_char}(?:{escape_pattern})?|[^\{escape_char}]+")

    def decode_token(token: Column) -> Column:
        decoded = F.when(
            token.startswith(escape_char), decode(F.substr(token, F.lit(2)))
        )
        return F.coalesce(decoded, token)

    def decode_text(raw_text: Column) -> Column:
        tokens = F.transform(
            F.regexp_extract_all(raw_text, token_pattern, 0), decode_token
        )
        return F.when(
            raw_text.contains(escape_char), F.array_join(tokens, "")
        ).otherwise(raw_text)

    return bind(text, decode_text)


def lookup_text(mapping: dict[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    map_col = F.from_json(
        F.lit(json.dumps(mapping, ensure_ascii=False)), "map<string, string>"
    )
    return F.try_element_at(map_col, key)
