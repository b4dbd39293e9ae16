"""Extract text and links from raw HTML. Malformed or truncated markup never raises an error."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumscope.functions.binding import bind
from forumscope.functions.text import (
    SPACE,
    code_point_to_char,
    lookup_text,
    replace_escapes,
)

# Tags that start a new line of text.
BLOCK_TAGS = "p|div|br|li|ul|ol|tr|td|th|nav|title|h[1-6]"
# Named entities decoded in text. All others are left unchanged.
TEXT_ENTITIES = {"amp;": "&", "lt;": "<", "gt;": ">", "quot;": '"', "nbsp;": "\xa0"}
# Links use all HTML5 entities. Spark map lookups are linear scans, so the common ones come first.
LINK_ENTITIES = TEXT_ENTITIES | {
    name: text for name, text in html5.items() if name.endswith(";")
}

# These patterns behave the same in Java and Python with ASCII case-insensitive and DOTALL matching.
# HIDDEN_CONTENT matches a comment, script or style after a "<", to the end of input if unclosed.
TAG_NAME_END = r"(?=[\s/>])"
HIDDEN_CONTENT = "|".join(
    [r"!--(?:.*?-->|.*)"]
    + [
        rf"{name}{TAG_NAME_END}(?:.*?</{name}{TAG_NAME_END}[^>]*+>?|.*)"
        for name in ("script", "style")
    ]
)
ATTRIBUTE_NAME = r"[^\s/>][^\s/>=]*+"
ATTRIBUTE_VALUE = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""
ATTRIBUTE = rf"[\s/]*+{ATTRIBUTE_NAME}(?:\s*+=\s*+(?>{ATTRIBUTE_VALUE}))?+"

_ASCII_WHITESPACE = " \t\n\v\f\r"


def decode_entities(text: Column, named_entities: dict[str, str]) -> Column:
    """Decode ``named_entities`` and all valid numeric entities in a single pass."""

    def decode_entity(entity: Column) -> Column:
        digits = F.btrim(entity, F.lit("#xX;"))
        code_point = (
            F.when(entity.rlike("^#[xX]"), F.conv(digits, 16, 10))
            .when(entity.startswith("#"), digits)
            .try_cast("int")
        )
        return F.coalesce(
            lookup_text(named_entities, entity),
            F.when(code_point > 0, code_point_to_char(code_point)),
        )

    entity_patterns = [
        "[A-Za-z][A-Za-z0-9]*+;",
        "#0*+[0-9]{1,7};",
        "#[xX]0*+[0-9a-fA-F]{1,6};",
    ]
    return replace_escapes(text, "&", "|".join(entity_patterns), decode_entity)


def _strip_tags(markup: Column) -> Column:
    # No tag can end after the last ">". Scanning from each later "<" would take quadratic time.
    head = F.regexp_extract(markup, r"(?s)\A.*>", 0)
    tail = F.substring_index(markup, ">", -1)
    # The first pass replaces block tags with newlines and other tags with placeholders, which the
    # second pass removes.
    tag_pattern = f"(?i)</?(?:{BLOCK_TAGS}){TAG_NAME_END}[^>]*+>|(<[a-z/!])[^>]*+(>)"
    with_placeholders = F.regexp_replace(head, tag_pattern, "$1\n$2")
    return F.concat(F.regexp_replace(with_placeholders, r"<[a-zA-Z/!]\n>", ""), tail)


def _normalize_lines(text: Column) -> Column:
    # Skip single ASCII spaces to avoid the cost of no-op replacements.
    collapsed = F.regexp_replace(
        text, rf"{SPACE}(?<!\n)(?:[{SPACE}&&[^\n]]++|(?<! ))", " "
    )
    right_trimmed = F.replace(collapsed, F.lit(" \n"), F.lit("\n"))
    return F.btrim(F.regexp_replace(right_trimmed, r"\n[ \n]++", "\n"), F.lit(" \n"))


def page_text(html: Column | str) -> Column:
    """Extract the visible text, with one trimmed line per block element and no empty lines."""
    visible_html = F.regexp_replace(html, f"<(?is:{HIDDEN_CONTENT})", "")
    return _normalize_lines(
        decode_entities(bind(visible_html, _strip_tags), TEXT_ENTITIES)
    )


def extract_links(html: Column | str) -> Column:
    """Extract the decoded, trimmed ``href`` of each ``a`` element that has one, in page order."""
    href_pattern = r"[\s/]*+href(?![^\s/>=])"
    anchor_pattern = (
        rf"a{TAG_NAME_END}(?:(?!{href_pattern}){ATTRIBUTE})*+"
        rf"{href_pattern}\s*+=\s*+((?>{ATTRIBUTE_VALUE}))(?:{ATTRIBUTE})*+[\s/]*+>"
    )
    # Match other tags too, so that markup inside their attribute values is skipped.
    other_tag_pattern = rf"[a-z][^\s/>]*+(?:{ATTRIBUTE})*+"
    hrefs = F.regexp_extract_all(
        html, F.lit(f"<(?is:{HIDDEN_CONTENT}|{anchor_pattern}|{other_tag_pattern})"), 1
    )

    def decode_href(href: Column) -> Column:
        unquoted = F.regexp_replace(href, r"""(?s)\A(["'])(.*)\1\z""", "$2")
        return F.btrim(
            decode_entities(unquoted, LINK_ENTITIES), F.lit(_ASCII_WHITESPACE)
        )

    return F.transform(F.array_remove(hrefs, ""), decode_href)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or ``''`` if it has none."""
    return F.lower(F.regexp_extract(url, "//([^/?#:]*)", 1))


def first_external_link(html: Column | str, page_url: Column | str) -> Column:
    """Return the first HTTP(S) link to a host other than the page's, or ``''`` if there is none."""

    def is_external(url: Column) -> Column:
        return url.rlike(r"(?i)\Ahttps?://") & (
            extract_host(url) != extract_host(page_url)
        )

    return F.coalesce(F.get(F.filter(extract_links(html), is_external), 0), F.lit(""))
