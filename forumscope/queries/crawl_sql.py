"""DuckDB reference SQL for the queries on crawler results."""

from forumscope.queries.common_sql import (
    CURRENT_RECORDS,
    LISTING_PREFIX,
    RECORD_SELECT_LIST,
    SPACE,
    normalise_whitespace_sql,
)


def _growth_block_sql(heading: str, prefix: str) -> str:
    periods = ("Day", "Week", "Month")
    pattern = (
        "(?s)"
        + heading
        + "".join(rf".*?{period}:{SPACE}*([^\n]+)" for period in periods)
    )
    values = (
        f"nullif(regexp_extract(markdown, '{pattern}', {group}), '')"
        for group in (1, 2, 3)
    )
    return ", ".join(
        f"{normalise_whitespace_sql(value)} AS {prefix}_{period.lower()}"
        for value, period in zip(values, periods)
    )


_LINE_BREAK = rf"{SPACE}*\n{SPACE}*"
_PROFILE = rf"""
TRY_CAST(regexp_extract(markdown, 'Subscribers{_LINE_BREAK}([0-9]+)', 1) AS BIGINT) AS subscribers,
regexp_replace(nullif(regexp_extract(markdown, 'Created{_LINE_BREAK}([^\n]+)', 1), ''),
               '^{SPACE}+|{SPACE}+$', '', 'g') AS created_date,
TRY_CAST(regexp_extract(markdown, 'Ranking{_LINE_BREAK}([0-9]+)', 1) AS BIGINT) AS ranking
"""
_GROWTH = f"""
{_growth_block_sql("%-?Subscriber Growth per Period", "growth")},
{_growth_block_sql("New Subscribers per Period", "growth_absolute")}
"""
_PAGES_WITH_TEXT = (
    "(SELECT DISTINCT * FROM crawl_results WHERE success AND markdown IS NOT NULL)"
)

_OUTCOME_CTES = f"""
WITH best AS (
    SELECT * FROM crawl_results QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY success DESC, fetched_at DESC, result_id DESC) = 1
), listing_fetches AS (
    SELECT url AS listing_url, size_class, success, error_message,
           CASE WHEN success AND json_valid(extracted_content) THEN extracted_content END AS content
    FROM best JOIN size_classes
      ON regexp_replace(url, '&page=[0-9]+$', '') = '{LISTING_PREFIX}' || size_class
), listings AS (
    SELECT *, coalesce(json_type(content) = 'ARRAY' AND len(list_filter(
               json_type(content, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0, false) AS readable
    FROM listing_fetches
), items AS (
    SELECT listing_url, item_pos::INT AS item_pos, size_class, item ->> 'link' AS link,
           item ->> 'link_name' AS link_name, item ->> 'short_description' AS short_description,
           item ->> 'percentage' AS percentage,
           'https://stats.example/' || ltrim(link, '/') AS detail_url
    FROM (SELECT *, unnest(json_extract(content, '$[*]')) AS item,
                 unnest(range(json_array_length(content)::BIGINT)) AS item_pos
          FROM listings WHERE readable)
), pages AS (
    SELECT url, success, error_message, {_PROFILE}, {_GROWTH},
           coalesce(links.external[1].href, '') AS external_link
    FROM best
), traced AS (
    SELECT *, coalesce(short_description, '') AS description, coalesce(link_name, '') AS name,
           CASE WHEN link IS NULL THEN 'no_link'
                WHEN url IS NULL THEN 'not_fetched'
                WHEN NOT success THEN 'fetch_failed'
                WHEN growth_day IS NULL OR growth_absolute_day IS NULL THEN 'no_growth'
           END AS reason
    FROM items LEFT JOIN pages ON url = detail_url
)
"""

PROFILE_FIELDS = f"SELECT result_id, {_PROFILE} FROM {_PAGES_WITH_TEXT}"
GROWTH_BLOCKS = f"SELECT result_id, {_GROWTH} FROM {_PAGES_WITH_TEXT}"
LISTED_ITEMS = f"{_OUTCOME_CTES} SELECT * FROM items"

CRAWLED_RECORDS = f"""
{_OUTCOME_CTES}
SELECT listing_url, item_pos, size_class, detail_url, {RECORD_SELECT_LIST} FROM traced WHERE reason IS NULL
"""

CRAWL_REJECTS = f"""
{_OUTCOME_CTES}
SELECT listing_url, item_pos, size_class, detail_url, reason,
       CASE WHEN reason = 'fetch_failed' THEN error_message END AS error_message
FROM traced WHERE reason IS NOT NULL
UNION ALL
SELECT listing_url, -1, size_class, NULL, if(success, 'bad_json', 'listing_failed'),
       CASE WHEN NOT success THEN error_message END
FROM listings WHERE NOT readable
"""

RETRY_QUEUE = f"""
SELECT if(item_pos = -1, listing_url, detail_url) AS url, reason, error_message, count(*) AS n_lost
FROM ({CRAWL_REJECTS}) WHERE reason <> 'no_link' GROUP BY ALL
"""

ALL_RECORDS = f"SELECT * FROM community_records UNION ALL BY NAME SELECT * FROM ({CRAWLED_RECORDS})"

CRAWL_FUNNEL = f"""
{_OUTCOME_CTES}
SELECT c.size_class,
       (SELECT count(*) FROM listings l WHERE l.size_class = c.size_class) AS n_listings,
       count(item_pos) AS n_items, count(link) AS n_linked,
       count(item_pos) FILTER (success) AS n_fetched,
       count(item_pos) FILTER (reason IS NULL) AS n_records,
       count(DISTINCT detail_url) FILTER (reason IS NULL) AS n_communities
FROM size_classes c LEFT JOIN traced USING (size_class)
GROUP BY c.size_class
"""

UPSERTED_COMMUNITIES = f"""
WITH stored AS (SELECT {RECORD_SELECT_LIST}, size_class FROM {CURRENT_RECORDS} WHERE name <> ''),
incoming AS (
    SELECT {RECORD_SELECT_LIST}, size_class FROM ({CRAWLED_RECORDS}) WHERE name <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY listing_url, item_pos) = 1
)
SELECT *, if(name IN (SELECT name FROM stored), 'updated', 'inserted') AS outcome FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored WHERE name NOT IN (SELECT name FROM incoming)
"""

SUBSCRIBER_READINGS = f"""
SELECT url, result_id, fetched_at, {_PROFILE} FROM {_PAGES_WITH_TEXT} WHERE subscribers IS NOT NULL
"""

COMMUNITY_HISTORY = f"""
SELECT url, fetched_at, subscribers, ranking,
       subscribers - lag(subscribers) OVER visits AS subscriber_change,
       ranking - lag(ranking) OVER visits AS ranking_change,
       subscriber_change / (epoch(fetched_at - lag(fetched_at) OVER visits) / 86400) AS per_day
FROM (SELECT * FROM ({SUBSCRIBER_READINGS})
      QUALIFY result_id = max(result_id) OVER (PARTITION BY url, fetched_at))
WINDOW visits AS (PARTITION BY url ORDER BY fetched_at)
"""
