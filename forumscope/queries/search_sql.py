"""Expected results for the exact search queries, computed by brute force in DuckDB SQL."""

from forumscope.queries.common_sql import (
    CURRENT_POSTS,
    RECORD_SELECT_LIST,
    RENDERED_PROMPT,
    IS_USABLE_VECTOR,
    top_five_sql,
    clean_prompt_sql,
    cosine,
    dot_product_sql,
    stub_completion_sql,
    embedded,
    norm,
    parse_integer_sql,
)
from forumscope.queries.crawl_sql import CRAWLED_RECORDS
from forumscope.queries.vectors_sql import CORPUS_SHAPE, DECODED_VECTORS, VECTOR_STORE


def _text_search_sql(
    corpus: str, text_expr: str, tie_breakers: str, questions: str = "search_queries"
) -> str:
    scores_sql = f"""
    SELECT query_id, c.*, {cosine("q.vector", "c.vector")} AS score
    FROM {embedded(questions, "text")} q, {embedded(corpus, text_expr)} c
    WHERE q.ids IS NOT NULL AND c.ids IS NOT NULL
    """
    return top_five_sql(scores_sql, tie_breakers)


_CLEAN_PROMPT = clean_prompt_sql(RENDERED_PROMPT)
_QUESTIONS = f"(SELECT * FROM search_queries WHERE {IS_USABLE_VECTOR})"

CLOSEST_RECORDS = f"""
SELECT query_id, hit_rank, record_id, score, {RECORD_SELECT_LIST}
FROM {_text_search_sql("community_records", _CLEAN_PROMPT, "record_id")}
"""

ANSWERS = f"""
WITH contexts AS (
    SELECT query_id, list(record_id ORDER BY hit_rank) AS record_ids,
           string_agg(concat(name, ': ', description), chr(10) ORDER BY hit_rank) AS context
    FROM ({CLOSEST_RECORDS}) GROUP BY query_id
)
SELECT contexts.*, {stub_completion_sql("(text || chr(10) || context)")} AS answer
FROM contexts JOIN search_queries USING (query_id)
"""

_GROWTH_QUESTION = """
(SELECT 0 AS query_id, 'Subreddit that grew the most monthly in absolute terms' AS text)
"""
GROWTH_QUESTION_HITS = f"""
WITH records AS (SELECT *, {parse_integer_sql("growth_absolute_month")} AS abs_month FROM community_records)
SELECT hit_rank, record_id, name, score, abs_month,
       CASE WHEN abs_month IS NOT NULL
            THEN 1 + (SELECT count(*) FROM records r WHERE r.abs_month > hit.abs_month)
       END AS true_place,
       (SELECT max(abs_month) FROM records) AS max_abs_month
FROM {_text_search_sql("records", _CLEAN_PROMPT, "record_id", _GROWTH_QUESTION)} hit
"""

CLOSEST_POSTS = f"""
SELECT query_id, hit_rank, post_id, score, community, text
FROM {_text_search_sql(CURRENT_POSTS, "text", "post_id")}
"""

CLOSEST_COMMUNITIES_BY_POSTS = f"""
WITH writings AS (
    SELECT community, count(*) AS n_posts, string_agg(text, ' ') AS all_text FROM {CURRENT_POSTS}
    WHERE community IS NOT NULL AND text IS NOT NULL GROUP BY community
)
SELECT query_id, hit_rank, community, n_posts, score
FROM {_text_search_sql("writings", "all_text", "community")}
"""

CLOSEST_CRAWLED_RECORDS = f"""
SELECT query_id, hit_rank, listing_url, item_pos, name, subscribers, score
FROM {_text_search_sql(f"({CRAWLED_RECORDS})", _CLEAN_PROMPT, "listing_url, item_pos")}
"""

_PROCESSED_SCORES = f"""
SELECT query_id, row_id, {cosine("q.embedding", "d.embedding")} AS score
FROM {_QUESTIONS} q, ({DECODED_VECTORS}) d WHERE model_id = 'lm-last' AND n_values = 64
"""
CLOSEST_PROCESSED_ROWS = f"""
SELECT query_id, hit_rank, row_id, score, nullif(name, '') AS name, nullif(prompt, '') AS prompt
FROM {top_five_sql(_PROCESSED_SCORES, "row_id")} JOIN processed_rows USING (row_id)
"""

_VECTOR_SCORES = f"""
SELECT query_id, vector_id, record_id, model_id, {dot_product_sql("q.embedding", "v.embedding")} AS dot,
       {norm("q.embedding")} AS query_norm, {norm("v.embedding")} AS vector_norm,
       coalesce(dot / nullif(query_norm * vector_norm, 0), 0) AS score
FROM {_QUESTIONS} q JOIN (SELECT * FROM record_vectors WHERE {IS_USABLE_VECTOR}) v USING (model_id)
"""
ALL_SCORES = f"""
SELECT query_id, vector_id, dot, query_norm, vector_norm, score AS cosine FROM ({_VECTOR_SCORES})
"""

TOP_K_BY_COSINE = f"""
SELECT query_id, hit_rank, vector_id, record_id, score FROM {top_five_sql(_VECTOR_SCORES, "vector_id")}
"""

TOP_K_BY_NORMALIZED_DOT = f"""
SELECT query_id, hit_rank, vector_id, record_id,
       coalesce(dot / nullif(query_norm * corpus_norm, 0), 0) AS score
FROM {top_five_sql(_VECTOR_SCORES, "vector_id", "dot")} JOIN ({CORPUS_SHAPE}) USING (model_id)
"""

SCORING_AGREEMENT = f"""
WITH by_cosine AS ({TOP_K_BY_COSINE}), by_dot AS ({TOP_K_BY_NORMALIZED_DOT})
SELECT c.query_id, count(*)::INT AS n_hits, count(shared.vector_id)::INT AS n_shared,
       arg_min(c.vector_id, c.hit_rank) AS best_cosine_id,
       arg_min(d.vector_id, d.hit_rank) AS best_dot_id,
       bool_and(c.vector_id = d.vector_id) AS same_order
FROM by_cosine c JOIN by_dot d USING (query_id, hit_rank)
LEFT JOIN by_dot shared ON shared.query_id = c.query_id AND shared.vector_id = c.vector_id
GROUP BY c.query_id
"""

_FILTERED_SCORES = f"""
SELECT query_id, r.*, {cosine("q.embedding", "v.embedding")} AS score
FROM {_QUESTIONS} q JOIN ({VECTOR_STORE}) v USING (model_id)
JOIN community_records r USING (record_id)
WHERE q.size_class IS NULL OR q.size_class = r.size_class
"""
TOP_K_WITHIN_SIZE_CLASS = f"""
SELECT query_id, hit_rank, record_id, score, size_class, {RECORD_SELECT_LIST}
FROM {top_five_sql(_FILTERED_SCORES, "record_id")}
"""
