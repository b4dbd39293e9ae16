"""Build and parse URLs for the statistics site."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PREFIX = "r/"


@dataclass(frozen=True)
class Site:
    """URL configuration for the site's listings (one per size class) and detail pages."""

    base_url: str = "https://stats.example"
    listing_path: str = (
        "ranking/relative?over18=False&period=monthly&subscriber_classification="
    )
    page_parameter: str = "&page="
    community_path: str = "c/"

    @property
    def listing_prefix(self) -> str:
        return f"{self.base_url}/{self.listing_path}"

    def listing_url(
        self, size_class: Column | str, page: Column | None = None
    ) -> Column:
        """Build the listing URL for a size class. The first page omits the page parameter."""
        first_page_url = F.concat(F.lit(self.listing_prefix), size_class)
        if page is None:
            return first_page_url
        paginated_url = F.concat(
            first_page_url, F.lit(self.page_parameter), page.cast("string")
        )
        return F.when(page == 1, first_page_url).otherwise(paginated_url)

    def listed_class(self, url: Column, labels: Sequence[str]) -> Column:
        """Extract the size class (one of ``labels``) from a listing URL, or null for other URLs."""
        class_pattern = "|".join(map(re.escape, labels))
        page_pattern = f"(?:{re.escape(self.page_parameter)}[0-9]+)?"
        url_pattern = (
            rf"\A{re.escape(self.listing_prefix)}({class_pattern}){page_pattern}\z"
        )
        return F.nullif(F.regexp_extract(url, url_pattern, 1), F.lit(""))

    def detail_url(self, link: Column | str) -> Column:
        """Build an absolute detail page URL from an item's link, ignoring leading slashes."""
        return F.concat(F.lit(f"{self.base_url}/"), F.ltrim(link, F.lit("/")))

    def community_url(self, name: Column) -> Column:
        """Build the detail page URL for a name like ``r/moss``, or null without the ``r/`` prefix."""
        slug = F.substr(name, F.lit(len(NAME_PREFIX) + 1))
        url = F.concat(F.lit(f"{self.base_url}/{self.community_path}"), slug)
        return F.when(name.startswith(NAME_PREFIX), url)


DEFAULT_SITE = Site()
