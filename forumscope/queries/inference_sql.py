"""DuckDB reference SQL for the inference queries, assuming the stub model."""

from forumscope.queries.common_sql import (
    stub_completion_sql,
    embedded,
    state,
    token_ids_sql,
    words,
)
from forumscope.queries.prompts_sql import CLEAN_PROMPTS, RENDERED_PROMPTS

RECORD_EMBEDDINGS = f"""
SELECT record_id, prompt, vector AS embedding FROM {embedded(f"({RENDERED_PROMPTS})", "prompt")}
"""

LAST_TOKEN_EMBEDDINGS = f"""
SELECT row_id, prompt_clean, vector AS embedding
FROM {embedded(f"({CLEAN_PROMPTS})", "prompt_clean")}
"""

QUESTION_EMBEDDINGS = f"""
SELECT query_id, vector AS embedding, len(ids)::INT AS n_tokens
FROM {embedded("search_queries", "text")}
"""

_TRUNCATED_TOKEN_IDS = f"(SELECT row_id, {token_ids_sql('prompt_clean')}[:160] AS ids FROM ({CLEAN_PROMPTS}))"

FIXED_LENGTH_TOKENS = f"""
SELECT row_id, list_resize(ids, 160, 0) AS input_ids,
       list_resize(list_transform(ids, lambda id: 1), 160, 0) AS attention_mask
FROM {_TRUNCATED_TOKEN_IDS}
"""

TOKEN_STATES = f"""
SELECT row_id, pos::INT AS pos, coalesce(ids[pos + 1], 0) AS token_id,
       (pos < len(ids))::INT AS attention, {state("seen")} AS state
FROM (SELECT *, ids[:pos + 1] AS seen FROM {_TRUNCATED_TOKEN_IDS}, range(160) AS positions(pos))
WHERE ids IS NOT NULL
"""

POOLED_STATES = f"""
WITH by_axis AS (
    SELECT row_id, axis, sum(attention)::INT AS n_tokens, arg_max(value, pos) AS last_value,
           coalesce(avg(value::DOUBLE) FILTER (attention = 1), 0) AS mean_value
    FROM (SELECT row_id, pos, attention, unnest(range(64)) AS axis, unnest(state) AS value
          FROM ({TOKEN_STATES}))
    GROUP BY row_id, axis
)
SELECT row_id, n_tokens, list(last_value ORDER BY axis) AS last_state,
       list(mean_value ORDER BY axis) AS mean_state
FROM by_axis GROUP BY row_id, n_tokens
"""

CHAT_REPLIES = f"""
WITH messages AS (
    SELECT DISTINCT * FROM conversations
    WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL
), questions AS (
    SELECT conv_id, count(turn) AS n_messages,
           last(text ORDER BY turn, text) FILTER (role = 'user') AS question
    FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN messages USING (conv_id)
    GROUP BY conv_id
)
SELECT conv_id, n_messages, 'assistant' AS reply_role, {stub_completion_sql("question")} AS reply FROM questions
"""

COMPLETIONS = f"""
SELECT doc_id, {stub_completion_sql("text")} AS completion, len({words("text")}[:256])::INT AS n_new_tokens
FROM documents
"""
