"""Expected results for the exact post queries, in DuckDB SQL."""

from forumscope.queries.common_sql import (
    CURRENT_POSTS,
    CURRENT_RECORDS,
    embedded,
    norm,
    words,
)

LOADED_CHUNK = "SELECT * FROM posts WHERE chunk = 375"
MERGED_POSTS = f"SELECT * FROM {CURRENT_POSTS}"

POST_EMBEDDINGS = f"""
SELECT post_id, community, vector AS embedding, {norm("vector")} AS norm
FROM {embedded(CURRENT_POSTS, "text")} WHERE text IS NOT NULL
"""

REFRESHED_EMBEDDINGS = f"""
WITH early AS (
    SELECT post_id, text FROM posts WHERE chunk < 375
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY chunk DESC) = 1
)
SELECT post_id, if(early.text = p.text, 1, 2) AS embedded_in, vector AS embedding
FROM {embedded(CURRENT_POSTS, "text")} p LEFT JOIN early USING (post_id) WHERE p.text IS NOT NULL
"""

POST_FEATURES = f"""
SELECT post_id, community, length(text)::INT AS n_chars, len({words("text")})::INT AS n_words,
       contains(text, '?') AS has_question, regexp_matches(text, 'https?://') AS has_link,
       hour(posted_at)::INT AS hour_of_day, isodow(posted_at)::INT AS day_of_week, subscribers
FROM {CURRENT_POSTS} LEFT JOIN {CURRENT_RECORDS} ON name = community WHERE kind = 'post'
"""

COMMUNITY_ENGAGEMENT = f"""
WITH finals AS (
    SELECT post_id, upvotes, n_comments AS replies FROM post_metrics WHERE upvotes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY observed_at DESC) = 1
)
SELECT community, count(*) FILTER (kind = 'post') AS n_posts,
       count(*) FILTER (kind = 'comment') AS n_comments, count(DISTINCT author) AS n_authors,
       count(upvotes) AS n_tracked, median(upvotes::DOUBLE) AS median_upvotes,
       max(upvotes) AS max_upvotes, avg(replies) AS mean_replies, subscribers
FROM {CURRENT_POSTS} LEFT JOIN finals USING (post_id)
LEFT JOIN {CURRENT_RECORDS} ON name = community
WHERE community IS NOT NULL GROUP BY community, subscribers
"""

VOTE_RATES = f"""
WITH rates AS (
    SELECT post_id, observed_at, upvotes,
           (upvotes::HUGEINT - lag(upvotes) OVER life)
               / (epoch(observed_at - lag(observed_at) OVER life) / 3600) AS votes_per_hour
    FROM (SELECT DISTINCT * FROM post_metrics WHERE upvotes IS NOT NULL)
    WINDOW life AS (PARTITION BY post_id ORDER BY observed_at)
)
SELECT post_id, observed_at, upvotes, epoch(observed_at - posted_at) / 3600 AS age_hours,
       votes_per_hour,
       max(votes_per_hour) OVER (PARTITION BY post_id ORDER BY observed_at) AS peak_per_hour
FROM rates LEFT JOIN {CURRENT_POSTS} USING (post_id)
"""

TRENDING_TERMS = rf"""
WITH uses AS (
    SELECT DISTINCT post_id, community, posted_at::DATE AS post_date,
           unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}]+')) AS term
    FROM {CURRENT_POSTS} WHERE posted_at IS NOT NULL
), daily AS (
    SELECT post_date, term, count(*) AS n_posts, count(DISTINCT community) AS n_communities
    FROM uses GROUP BY ALL
), scored AS (
    SELECT today.*, coalesce(sum(past.n_posts), 0)::BIGINT AS n_before
    FROM daily today LEFT JOIN daily past
      ON past.term = today.term AND today.post_date - past.post_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT post_date, row_number() OVER (PARTITION BY post_date ORDER BY lift DESC, term)::INT AS place,
       term, n_posts, n_communities, n_before, lift
FROM (SELECT *, 7 * n_posts / (n_before + 7) AS lift FROM scored) QUALIFY place <= 10
"""

VIRAL_RATES = f"""
WITH taken AS (
    SELECT viral, hour_of_day::TEXT AS hour_of_day, day_of_week::TEXT AS day_of_week,
           has_question::TEXT AS has_question, has_link::TEXT AS has_link, size_class, sentiment,
           if(n_words = 0, 0, 1::BIGINT << floor(log2(n_words + 0.5))::INT)::TEXT AS length
    FROM ({POST_FEATURES}) JOIN post_labels USING (post_id)
    LEFT JOIN size_classes ON subscribers BETWEEN lo AND hi WHERE viral IN (0, 1)
)
SELECT factor, coalesce(value, 'unknown') AS level, count(*) AS n_posts,
       sum(viral)::BIGINT AS n_viral, avg(viral) AS viral_rate,
       avg(viral) / (SELECT nullif(avg(viral), 0) FROM taken) AS lift
FROM taken UNPIVOT INCLUDE NULLS (value FOR factor IN (
    hour_of_day, day_of_week, has_question, has_link, length, size_class, sentiment
)) GROUP BY 1, 2
"""
