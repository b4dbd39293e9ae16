"""Extract community metrics from the text of a detail page."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumscope.functions.numbers import extract_number
from forumscope.functions.text import SPACE, squeeze_whitespace, trim_whitespace

# Metric labels on a detail page. The headings are regex patterns, keyed by output column prefix.
SUBSCRIBERS_LABEL = "Subscribers"
CREATED_LABEL = "Created"
RANKING_LABEL = "Ranking"
GROWTH_HEADINGS = {
    "growth": "%-?Subscriber Growth per Period",
    "growth_absolute": "New Subscribers per Period",
}
PERIOD_LABELS = {"day": "Day:", "week": "Week:", "month": "Month:"}

# Matches the end of a label's line and any blank lines after it.
_TO_NEXT_LINE = rf"[{SPACE}&&[^\n]]*+\n{SPACE}*"


def _extract_number_below_label(
    text: Column | str, label: str, thousands_sep: str | None
) -> Column:
    if not thousands_sep:
        return extract_number(text, f"{label}{_TO_NEXT_LINE}([0-9]+)")
    number_pattern = f"[0-9]+(?:{re.escape(thousands_sep)}[0-9]{{3}})*+"
    digits = F.regexp_extract(text, f"{label}{_TO_NEXT_LINE}({number_pattern})", 1)
    return F.replace(digits, F.lit(thousands_sep)).try_cast("bigint")


def profile_columns(
    text: Column | str, thousands_sep: str | None = None
) -> list[Column]:
    """Extract ``subscribers``, ``created_date`` and ``ranking`` from the line below each label.

    Only leading digits are parsed, so ``12,345`` becomes 12 unless ``thousands_sep`` is ``","``.
    """
    dates = F.regexp_extract_all(
        text, F.lit(rf"{CREATED_LABEL}{_TO_NEXT_LINE}([^\n]+)")
    )
    return [
        _extract_number_below_label(text, SUBSCRIBERS_LABEL, thousands_sep).alias(
            "subscribers"
        ),
        trim_whitespace(F.get(dates, 0)).alias("created_date"),
        _extract_number_below_label(text, RANKING_LABEL, thousands_sep).alias(
            "ranking"
        ),
    ]


def _extract_growth_values(text: Column | str, heading: str) -> Column:
    """Extract the raw day, week and month values after ``heading``, or ``[]`` if any is missing.

    If the first occurrence of a label fails to match, later ones fail too, so each search uses an
    atomic group and a lookahead checks for all labels first. Otherwise, backtracking would take
    polynomial time to reject a long page that is missing its last label.
    """
    label_patterns = [f"(?>.*?{label})" for label in PERIOD_LABELS.values()]
    all_labels_pattern = "".join(rf"{pattern}\n*+." for pattern in label_patterns)
    values_pattern = "".join(
        rf"{pattern}{SPACE}*([^\n]+)" for pattern in label_patterns
    )
    section = F.regexp_extract(text, f"(?s){heading}(.*)", 1)
    lines = F.regexp_replace(
        section, rf"(?s)\A(?:(?={all_labels_pattern}){values_pattern})?.*", "$1\n$2\n$3"
    )
    return F.array_remove(F.split(lines, "\n"), "")


def growth_columns(text: Column | str) -> list[Column]:
    """Extract the six growth columns as strings. Each section's three are all null or all set.

    A section does not end at the next heading: the search for a missing label continues down the
    page, and an empty value is filled from the following line.
    """
    columns = []
    for prefix, heading in GROWTH_HEADINGS.items():
        values = _extract_growth_values(text, heading)
        columns += [
            squeeze_whitespace(F.get(values, index)).alias(f"{prefix}_{period}")
            for index, period in enumerate(PERIOD_LABELS)
        ]
    return columns
