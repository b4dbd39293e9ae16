"""DuckDB reference SQL for the raw page queries that do not require an HTML parser."""

from forumscope.queries.common_sql import normalise_whitespace_sql

PAGE_STATUSES = """
WITH wanted AS (
    SELECT DISTINCT 'https://stats.example/c/' || name[3:] AS url
    FROM community_records WHERE starts_with(name, 'r/')
), best AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS n FROM fetched_pages QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY success DESC, fetched_at DESC, fetch_id DESC) = 1
)
SELECT url, CASE success WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'missing' END AS status,
       coalesce(n, 0) AS n_attempts, fetch_id, CASE WHEN success THEN html END AS html,
       CASE WHEN NOT success THEN error_message END AS error_message
FROM wanted LEFT JOIN best USING (url)
"""

FETCH_FAILURES = f"""
WITH failures AS (
    SELECT url, fetched_at, coalesce({normalise_whitespace_sql("error_message")}, '') AS error
    FROM fetched_pages WHERE NOT success
), recovered AS (
    SELECT error, url FROM failures f GROUP BY error, url
    HAVING max(f.fetched_at) < (
        SELECT max(p.fetched_at) FROM fetched_pages p WHERE p.success AND p.url = f.url)
)
SELECT error, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       (SELECT count(*) FROM recovered r WHERE r.error = failures.error) AS n_recovered,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM failures GROUP BY error
"""
