"""Extract repeated items from HTML pages using a base selector and one rule per field.

Finding the end of an element requires tracking nested tags, which a regular expression cannot do.
This is therefore the only extraction step that runs in Python, on Arrow batches of pages.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from html import unescape
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column

from forumscope.functions.html import (
    ATTRIBUTE,
    ATTRIBUTE_NAME,
    ATTRIBUTE_VALUE,
    HIDDEN_CONTENT,
)
from forumscope.tasks import batch_udf, to_values

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_MARKUP = re.compile(
    rf"<(?:{HIDDEN_CONTENT}|[!?][^>]*+>?"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:{ATTRIBUTE})*+)(?P<end>[\s/]*+>?))",
    _FLAGS,
)
_ATTRIBUTE = re.compile(rf"({ATTRIBUTE_NAME})(?:\s*+=\s*+({ATTRIBUTE_VALUE}))?", _FLAGS)
_ENTITY = re.compile(r"&#?\w+;")
_SELECTOR = re.compile(r"(?=.)([a-zA-Z][\w-]*)?((?:\.(?:[\w-]|\\?[:/])+)*)")


@cache
def _parse_selector(selector: str) -> tuple[str, frozenset[str]]:
    match = _SELECTOR.fullmatch(selector)
    if not match:
        raise ValueError(
            f"Expected a selector like 'tag.class.class', got {selector!r}."
        )
    return (match[1] or "").lower(), frozenset(
        match[2].replace("\\", "").split(".")[1:]
    )


@dataclass(frozen=True)
class FieldRule:
    """A rule that extracts an attribute or the text of an item's first matching descendant."""

    name: str
    selector: str
    attribute: str | None = None


@dataclass(frozen=True)
class ItemSchema:
    """The base selector and field rules for an item.

    Selectors have the form ``tag.class.class``. Either the tag or the classes may be omitted.
    """

    selector: str
    fields: tuple[FieldRule, ...]

    def __post_init__(self) -> None:
        for selector in (self.selector, *(rule.selector for rule in self.fields)):
            _parse_selector(selector)

    @property
    def names(self) -> list[str]:
        return [rule.name for rule in self.fields]


# Extraction schema for one community on a listing page.
LISTING_SCHEMA = ItemSchema(
    "div.item",
    (
        FieldRule("link", "a", attribute="href"),
        FieldRule("link_name", "a"),
        FieldRule("short_description", "p.text-xs.font-thin.text-gray-500"),
        FieldRule(
            "percentage",
            "div.p-2.pl-3.text-xs.md:text-sm.text-gray-700.font-semibold.col-span-3.sm:col-span-2",
        ),
    ),
)


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the page's text segments from ``start`` to ``stop`` (exclusive)."""

    tag: str
    attributes: str
    start: int
    stop: int

    def attribute(self, name: str) -> str | None:
        for attr_name, value in _ATTRIBUTE.findall(self.attributes):
            if attr_name.lower() == name:
                unquoted = value[1:-1] if value.startswith(("'", '"')) else value
                # Require the semicolon: "&copy" in a query string is a parameter, not an entity.
                return _ENTITY.sub(lambda entity: unescape(entity[0]), unquoted)
        return None

    def matches(self, tag: str, classes: frozenset[str]) -> bool:
        if tag and tag != self.tag:
            return False
        return not classes or classes.issubset((self.attribute("class") or "").split())


def _parse_elements(tags: Iterable[tuple], n_segments: int) -> list[_Element]:
    """Parse tags into elements in document order. Text segment ``n`` follows the n-th tag.

    An unclosed element ends with its parent or the page. Unmatched end tags are ignored.
    """
    elements = []
    open_elements = []
    open_tag_counts = Counter()
    for position, (closing, tag, attributes, end) in enumerate(tags, start=1):
        if not tag or not end.endswith(">"):
            continue
        tag = tag.lower()
        if closing:
            target_depth = max(open_tag_counts[tag] - 1, 0)
            while open_tag_counts[tag] > target_depth:
                element = open_elements.pop()
                element.stop = position
                open_tag_counts[element.tag] -= 1
        elif tag in VOID_TAGS or end.endswith("/>"):
            elements.append(_Element(tag, attributes, position, position))
        else:
            elements.append(_Element(tag, attributes, position, n_segments))
            open_elements.append(elements[-1])
            open_tag_counts[tag] += 1
    return elements


def _extract_page_items(page: str, schema: ItemSchema) -> list[dict]:
    parts = _MARKUP.split(page)
    step = _MARKUP.groups + 1
    text_segments, closings, tags, attributes, ends = (
        parts[index::step] for index in range(step)
    )
    # Most pages have no items, so return early if a required class does not appear in any tag.
    all_attributes = unescape(" ".join(filter(None, attributes)))
    if not all(name in all_attributes for name in _parse_selector(schema.selector)[1]):
        return []
    elements = _parse_elements(
        zip(closings, tags, attributes, ends), len(text_segments)
    )

    @cache
    def select_elements(selector: str) -> list[_Element]:
        tag, classes = _parse_selector(selector)
        return [element for element in elements if element.matches(tag, classes)]

    def extract_field(item: _Element, rule: FieldRule) -> str | None:
        candidates = select_elements(rule.selector)
        index = bisect_right(candidates, item.start, key=attrgetter("start"))
        if index == len(candidates) or candidates[index].start >= item.stop:
            return None
        element = candidates[index]
        if rule.attribute:
            return element.attribute(rule.attribute.lower())
        return "".join(
            map(unescape, text_segments[element.start : element.stop])
        ).strip()

    items = select_elements(schema.selector)
    return [
        {rule.name: extract_field(item, rule) for rule in schema.fields}
        for item in items
    ]


def extract_items(html: Column | str, schema: ItemSchema = LISTING_SCHEMA) -> Column:
    """Return items in document order as an array of structs of strings, or null for a null page."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        items = [
            None if page is None else _extract_page_items(page, schema)
            for page in to_values(pages)
        ]
        return pa.array(
            items, pa.list_(pa.struct([(name, pa.string()) for name in schema.names]))
        )

    fields = ", ".join(f"`{name}`: string" for name in schema.names)
    return batch_udf(extract_batch, f"array<struct<{fields}>>")(html)
