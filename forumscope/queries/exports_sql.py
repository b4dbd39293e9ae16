"""DuckDB reference SQL for the CSV file queries that do not require a CSV parser."""

from forumscope.queries.common_sql import LISTING_PREFIX
from forumscope.records import RECORD_FIELDS

PENDING_CLASSES = f"""
SELECT run_id, size_class, '{LISTING_PREFIX}' || size_class AS url, file_name
FROM (SELECT *, 'results_' || replace(size_class, '-', '_') || '.csv' AS file_name
      FROM (SELECT DISTINCT run_id FROM export_files), size_classes)
ANTI JOIN export_files USING (run_id, file_name)
"""

_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif({column}, '') AS {column}" if data_type == "string" else column
    for column, data_type, _ in RECORD_FIELDS
)
CSV_ROUND_TRIP_RECORDS = f"""
SELECT record_id, nullif(size_class, '') AS size_class, {_CSV_ROUND_TRIP_COLUMNS} FROM community_records
"""
