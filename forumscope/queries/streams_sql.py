"""Expected final results for the streaming queries, as batch statements in DuckDB SQL.

``stream_ingest`` and ``stream_standing_search`` converge to the same rows as their batch versions.
"""

from forumscope.queries.common_sql import CURRENT_POSTS
from forumscope.queries.crawl_sql import SUBSCRIBER_READINGS
from forumscope.queries.inference_sql import LAST_TOKEN_EMBEDDINGS

LATEST_READINGS = f"""
SELECT * FROM ({SUBSCRIBER_READINGS})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, result_id DESC) = 1
"""

HOURLY_FETCH_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_fetches,
       count(*) FILTER (NOT success) AS n_failed, n_failed / n_fetches AS failure_rate
FROM (SELECT DISTINCT result_id, fetched_at, success FROM crawl_results) GROUP BY hour_start
"""

PROMPT_VECTORS = f"""
SELECT row_id, embedding FROM ({LAST_TOKEN_EMBEDDINGS}) WHERE prompt_clean IS NOT NULL
"""

SLIDING_ACTIVITY = """
SELECT community, time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(hours_back) AS window_start,
       count(DISTINCT post_id) FILTER (kind = 'post') AS n_posts,
       count(DISTINCT post_id) FILTER (kind = 'comment') AS n_comments
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM posts)
WHERE community IS NOT NULL AND posted_at IS NOT NULL AND kind IN ('post', 'comment')
GROUP BY community, window_start
"""

VIRAL_ALERTS = f"""
SELECT post_id, community, posted_at, observed_at, upvotes
FROM post_metrics JOIN {CURRENT_POSTS} USING (post_id)
WHERE upvotes >= 100 AND observed_at BETWEEN posted_at AND posted_at + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY observed_at) = 1
"""
