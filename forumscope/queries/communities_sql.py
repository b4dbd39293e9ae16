"""DuckDB reference SQL for the exact (non-approximate) queries on community records."""

from forumscope.queries.common_sql import (
    CURRENT_RECORDS,
    RECORD_SELECT_LIST,
    percent,
    parse_integer_sql,
)

GROWTH_NUMBERS = f"""
SELECT record_id,
       {percent("growth_day")} AS pct_day,
       {percent("growth_week")} AS pct_week,
       {percent("growth_month")} AS pct_month,
       {parse_integer_sql("growth_absolute_day")} AS abs_day,
       {parse_integer_sql("growth_absolute_week")} AS abs_week,
       {parse_integer_sql("growth_absolute_month")} AS abs_month,
       (list_count([growth_day, growth_week, growth_month,
                    growth_absolute_day, growth_absolute_week, growth_absolute_month])
        - list_count([pct_day, pct_week, pct_month, abs_day, abs_week, abs_month])
       )::INT AS n_unreadable
FROM community_records
"""

BEST_RANKED_RECORDS = f"""
SELECT record_id, {RECORD_SELECT_LIST} FROM community_records QUALIFY ranking = min(ranking) OVER ()
"""

MAX_MONTHLY_GROWTH = f"""
SELECT record_id, name, growth_absolute_month, {parse_integer_sql("growth_absolute_month")} AS abs_month
FROM community_records QUALIFY abs_month = max(abs_month) OVER ()
"""

GROWTH_LEADERBOARD = f"""
SELECT c.size_class,
       row_number() OVER (PARTITION BY c.size_class ORDER BY pct_month DESC, record_id) AS place,
       name, record_id, subscribers, pct_month
FROM (SELECT *, {percent("growth_month")} AS pct_month FROM {CURRENT_RECORDS})
JOIN size_classes c ON subscribers BETWEEN lo AND hi
WHERE name <> '' AND pct_month IS NOT NULL
"""

SIZE_CLASS_SUMMARY = """
SELECT c.size_class, count(record_id) AS n_records, count(DISTINCT nullif(name, '')) AS n_names,
       count(*) FILTER (r.size_class <> c.size_class) AS n_moved,
       median(subscribers) AS median_subscribers, min(ranking) AS best_ranking
FROM size_classes c LEFT JOIN community_records r ON subscribers BETWEEN lo AND hi
GROUP BY c.size_class
"""
