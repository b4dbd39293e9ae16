"""DuckDB SQL fragments shared by the reference queries."""

from forumscope.records import RECORD_COLUMNS

SPACE = r"[\t-\r\x{85}\p{Z}]"
RECORD_SELECT_LIST = ", ".join(RECORD_COLUMNS)
LISTING_PREFIX = "https://stats.example/ranking/relative?over18=False&period=monthly&subscriber_classification="

CURRENT_POSTS = """
(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY chunk DESC) = 1)
"""
CURRENT_RECORDS = """
(SELECT * FROM community_records
 QUALIFY row_number() OVER (PARTITION BY name ORDER BY record_id DESC) = 1)
"""
IS_USABLE_VECTOR = (
    "(len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"
)
RENDERED_PROMPT = """
concat_ws(chr(10) || '        ',
    '<|start|>Information about subreddit:',
    '<|short description|>' || coalesce(nullif(description, ''), 'None'),
    '<|subreddit_name|>' || coalesce(nullif(name, ''), 'None'),
    '<|subscribers|>' || coalesce(nullif(subscribers, 0)::VARCHAR, 'None'),
    '<|created_date|>' || coalesce(nullif(created_date, ''), 'None'),
    '<|ranking|>' || coalesce(nullif(ranking, 0)::VARCHAR, 'None'),
    '<|growth_day|>' || coalesce(nullif(growth_day, ''), 'None'),
    '<|growth_week|>' || coalesce(nullif(growth_week, ''), 'None'),
    '<|growth_month|>' || coalesce(nullif(growth_month, ''), 'None'),
    '<|growth_absolute_day|>' || coalesce(nullif(growth_absolute_day, ''), 'None'),
    '<|growth_absolute_week|>' || coalesce(nullif(growth_absolute_week, ''), 'None'),
    '<|growth_absolute_month|>' || coalesce(nullif(growth_absolute_month, ''), 'None'),
    '<|end|>')
"""


def normalise_whitespace_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '{SPACE}+', ' ', 'g'), ' ')"


def clean_prompt_sql(prompt: str) -> str:
    return rf"regexp_replace(replace(trim({prompt}, '[]'''), '\n', ' '), '{SPACE}{{2,}}', ' ', 'g')"


def _parse_number_sql(text: str, pattern: str, data_type: str) -> str:
    cleaned = f"regexp_replace({text}, '{SPACE}|[,%]', '', 'g')"
    return f"if(regexp_full_match({cleaned}, '{pattern}'), TRY_CAST({cleaned} AS {data_type}), NULL)"


def percent(text: str) -> str:
    return _parse_number_sql(text, r"[+-]?[0-9]+(\.[0-9]+)?", "DOUBLE")


def parse_integer_sql(text: str) -> str:
    return _parse_number_sql(text, "[+-]?[0-9]+", "BIGINT")


def words(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^\t-\r ]+')"


def stub_completion_sql(text: str) -> str:
    """Build SQL for the stub model's completion of ``text``."""
    return f"if({text} IS NULL, NULL, coalesce(array_to_string({words(text)}[:256], ' '), ''))"


def token_ids_sql(text: str) -> str:
    token_id = "(1 + ('0x' || md5(word)[:8])::BIGINT % 50000)::INT"
    return f"list_transform({words(text)}, lambda word: {token_id})"


def state(token_ids: str) -> str:
    """Build SQL for the stub model's hidden state after consuming the list column ``token_ids``."""
    return f"""
    CASE WHEN {token_ids} IS NOT NULL THEN list_transform(range(64), lambda axis: (
        len(list_filter({token_ids}, lambda id: id % 128 = axis))
        - len(list_filter({token_ids}, lambda id: id % 128 = axis + 64)))::FLOAT) END
    """


def embedded(relation: str, text: str) -> str:
    """Build SQL that adds the stub model's ``ids`` and ``vector`` for ``text`` to ``relation``."""
    tokenised = f"(SELECT *, {token_ids_sql(text)} AS ids FROM {relation})"
    return f"(SELECT *, {state('ids')} AS vector FROM {tokenised})"


def dot_product_sql(left: str, right: str) -> str:
    pairs = f"list_zip({left}, {right})"
    return f"list_sum(list_transform({pairs}, lambda pair: pair[1]::DOUBLE * pair[2]::DOUBLE))"


def norm(vector: str) -> str:
    return f"sqrt({dot_product_sql(vector, vector)})"


def cosine(left: str, right: str) -> str:
    return f"coalesce({dot_product_sql(left, right)} / nullif({norm(left)} * {norm(right)}, 0), 0)"


def top_five_sql(
    scored_sql: str, tie_breakers: str, score_column: str = "score"
) -> str:
    """Build SQL for the top five rows of ``scored_sql`` per search query, with ``hit_rank``."""
    return f"""
    (SELECT *, row_number() OVER (
         PARTITION BY query_id ORDER BY round({score_column}, 9) DESC, {tie_breakers})::INT AS hit_rank
     FROM ({scored_sql}) QUALIFY hit_rank <= 5)
    """
