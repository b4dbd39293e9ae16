"""Expected results for the prompt queries, in DuckDB SQL."""

from forumscope.queries.common_sql import RENDERED_PROMPT, clean_prompt_sql, words

RENDERED_PROMPTS = (
    f"SELECT record_id, name, {RENDERED_PROMPT} AS prompt FROM community_records"
)
CLEAN_PROMPTS = (
    f"SELECT row_id, {clean_prompt_sql('prompt')} AS prompt_clean FROM processed_rows"
)
FIRST_PROMPT = "SELECT row_id, name, prompt FROM processed_rows ORDER BY row_id LIMIT 1"

PROMPT_PIECES = r"""
SELECT row_id, unnest(range(len(pieces)))::INT AS pos, unnest(pieces) AS piece
FROM (SELECT row_id, string_split(trim(prompt, '[]'''), '\n') AS pieces FROM processed_rows)
"""

TOKEN_LENGTH_REPORT = f"""
SELECT count(*) AS n_prompts, count(*) FILTER (n > 160) AS n_truncated,
       coalesce(sum(greatest(n - 160, 0)), 0)::BIGINT AS lost_tokens,
       coalesce(sum(greatest(160 - n, 0)), 0)::BIGINT AS padding_tokens,
       quantile_disc(n, 0.5) AS p50_tokens, quantile_disc(n, 0.99) AS p99_tokens,
       max(n) AS max_tokens
FROM (SELECT len({words(clean_prompt_sql("prompt"))})::INT AS n FROM processed_rows WHERE prompt IS NOT NULL)
"""
