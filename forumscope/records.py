"""The community record schema: twelve columns shared by all pipeline stages."""

from __future__ import annotations

from typing import NamedTuple


class RecordField(NamedTuple):
    column: str
    data_type: str
    csv_header: str


# Record columns in schema order, with the header names used for CSV import and export.
RECORD_FIELDS = (
    RecordField("description", "string", "description"),
    RecordField("name", "string", "subredditName"),
    RecordField("subscribers", "bigint", "subscribers"),
    RecordField("created_date", "string", "createdDate"),
    RecordField("ranking", "bigint", "ranking"),
    RecordField("growth_day", "string", "growthDay"),
    RecordField("growth_week", "string", "growthWeek"),
    RecordField("growth_month", "string", "growthMonth"),
    RecordField("growth_absolute_day", "string", "growthAbsoluteDay"),
    RecordField("growth_absolute_week", "string", "growthAbsoluteWeek"),
    RecordField("growth_absolute_month", "string", "growthAbsoluteMonth"),
    RecordField("external_link", "string", "subreddit_link"),
)

RECORD_COLUMNS = tuple(field.column for field in RECORD_FIELDS)
CSV_HEADERS = tuple(field.csv_header for field in RECORD_FIELDS)
RECORD_SCHEMA = ", ".join(
    f"{field.column} {field.data_type}" for field in RECORD_FIELDS
)
