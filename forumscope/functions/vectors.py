"""Validation, arithmetic and serialization for vectors stored in array columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSION = 64

_MIN_POSITIVE_DOUBLE = math.ulp(0.0)
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_NUMBER = (
    rf"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+{_JSON_SPACE}"
)
_JSON_NUMBER_ARRAY = (
    rf"\A{_JSON_SPACE}\[{_JSON_SPACE}"
    rf"((?:{_JSON_NUMBER}(?:,{_JSON_SPACE}{_JSON_NUMBER})*+)?+)"
    rf"\]{_JSON_SPACE}\z"
)


def is_finite(vector: Column | str) -> Column:
    """Check whether a vector is non-null and has no null, NaN or infinite elements."""
    # array_contains returns null if there is no match and the array contains a null. Unlike a
    # higher-order function, it supports whole-stage codegen.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, F.lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_valid_vector(
    vector: Column | str, dimension: Column | int = DIMENSION
) -> Column:
    """Check whether a vector is finite and has the model's dimension, as required for scoring."""
    return F.array_size(vector).eqNullSafe(dimension) & is_finite(vector)


def is_zero(vector: Column | str) -> Column:
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def get_invalid_reason(
    vector: Column | str, dimension: Column | int = DIMENSION
) -> Column:
    """Return why a vector is invalid: ``null``, ``wrong_length`` or ``not_finite``. Null if valid."""
    return (
        F.when(F.isnull(vector), "null")
        .when(F.array_size(vector) != dimension, "wrong_length")
        .when(~is_finite(vector), "not_finite")
    )


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(squared_norm(vector))


def unit_vector(vector: Column | str) -> Column:
    """Return the L2-normalized vector as ``array<double>``. A zero vector stays zero."""
    # array_repeat evaluates the norm once. Inside the lambda it would be evaluated per element.
    norms = F.array_repeat(
        F.greatest(norm(vector), F.lit(_MIN_POSITIVE_DOUBLE)), F.array_size(vector)
    )
    return F.zip_with(vector, norms, lambda x, l2_norm: x / l2_norm)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision. Return null if the dimensions differ."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute row-wise cosine similarity: 0 if either vector is zero, null if dimensions differ."""
    return dot(left, right) / F.greatest(
        norm(left) * norm(right), F.lit(_MIN_POSITIVE_DOUBLE)
    )


def encode_vector(vector: Column) -> Column:
    """Serialize a finite vector as text such as ``[0.25, -1.5E-5]``. Return null otherwise.

    Elements are formatted as doubles, so values round-trip exactly in single or double precision.
    """
    return F.when(is_finite(vector), vector.cast("array<double>").cast("string"))


def decode_vector(text: Column | str) -> Column:
    """Parse a JSON array of finite numbers as ``array<double>``. Return null for any other input."""

    def parse_numbers(numbers: Column) -> Column:
        return F.array_remove(F.split(numbers, ","), "").cast("array<double>")

    # The pattern matches at most once, so the text is validated and parsed only once.
    matches = F.regexp_extract_all(text, F.lit(_JSON_NUMBER_ARRAY), 1)
    return F.get(F.filter(F.transform(matches, parse_numbers), is_finite), 0)
