"""Helpers that prevent Spark from evaluating an expensive expression multiple times per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced.

    Spark's subexpression elimination does not apply inside branches or lambda functions.
    """
    return F.get(F.transform(F.array(value), func), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that predicate pushdown cannot inline it into downstream filters.

    The result is a single-row generator, so only one is allowed per ``select``.
    """
    return F.explode_outer(F.array(value))
