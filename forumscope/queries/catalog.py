"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forumscope.queries import (
    communities,
    crawl,
    exports,
    inference,
    maps,
    pages,
    posts,
    prompts,
    search,
    streams,
    vectors,
)

_MODULES = (
    crawl,
    pages,
    exports,
    communities,
    prompts,
    inference,
    vectors,
    search,
    maps,
    posts,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
