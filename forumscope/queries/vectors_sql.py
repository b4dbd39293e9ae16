"""Expected results for the queries on precomputed vectors, in DuckDB SQL."""

from forumscope.queries.common_sql import IS_USABLE_VECTOR, cosine, norm

_WHITESPACE = r"[ \t\r\n]*"
_NUMBER = rf"{_WHITESPACE}-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?{_WHITESPACE}"

DECODED_VECTORS = rf"""
WITH parsed AS (
    SELECT row_id, CASE
        WHEN regexp_full_match(embs, '{_WHITESPACE}\[({_NUMBER}(,{_NUMBER})*|{_WHITESPACE})\]{_WHITESPACE}')
        THEN TRY_CAST(regexp_extract_all(embs, '[-+.0-9eE]+') AS DOUBLE[]) END AS numbers
    FROM processed_rows
)
SELECT row_id,
       CASE WHEN len(list_filter(numbers, lambda x: isfinite(x))) = len(numbers) THEN numbers
       END AS embedding,
       len(embedding)::INT AS n_values
FROM parsed
"""

CORPUS_SHAPE = f"""
SELECT model_id, count(*) AS n_rows, min(len(embedding))::INT AS min_dim,
       max(len(embedding))::INT AS max_dim,
       count(embedding) = count(*) AND count(DISTINCT len(embedding)) = 1 AS stackable,
       count(*) FILTER ({IS_USABLE_VECTOR}) AS n_usable,
       coalesce(sqrt(sum({norm("embedding")} ** 2) FILTER ({IS_USABLE_VECTOR})), 0) AS corpus_norm
FROM record_vectors GROUP BY model_id
"""

VECTOR_COVERAGE = f"""
WITH graded AS (
    SELECT model_id, record_id, record_id IN (SELECT record_id FROM community_records) AS is_known,
           CASE WHEN embedding IS NULL THEN 'null'
                WHEN len(embedding) <> 64 THEN 'length'
                WHEN NOT {IS_USABLE_VECTOR} THEN 'infinite'
                WHEN {norm("embedding")} = 0 THEN 'zero'
                ELSE 'good' END AS grade
    FROM record_vectors
)
SELECT model_id, count(*) AS n_vectors, count(*) FILTER (grade = 'null') AS n_null,
       count(*) FILTER (grade = 'length') AS n_wrong_length,
       count(*) FILTER (grade = 'infinite') AS n_not_finite,
       count(*) FILTER (grade = 'zero') AS n_zero, count(*) FILTER (grade = 'good') AS n_good,
       count(*) FILTER (NOT is_known) AS n_orphans,
       (SELECT count(*) FROM community_records)
           - count(DISTINCT record_id) FILTER (is_known AND grade = 'good') AS n_uncovered
FROM graded GROUP BY model_id
"""

EMBEDDING_DRIFT = f"""
SELECT model_id, record_id, len(versions) AS n_vectors,
       {cosine("versions[1]", "versions[-1]")} AS cosine
FROM (SELECT model_id, record_id, list(embedding ORDER BY embedded_at, vector_id) AS versions
      FROM record_vectors WHERE {IS_USABLE_VECTOR} GROUP BY ALL HAVING count(*) > 1)
"""

VECTOR_STORE = f"""
SELECT model_id, record_id, vector_id, embedded_at, embedding, {norm("embedding")} AS norm
FROM record_vectors WHERE {IS_USABLE_VECTOR}
QUALIFY row_number() OVER (
    PARTITION BY model_id, record_id ORDER BY embedded_at DESC, vector_id DESC) = 1
"""

UPDATED_VECTOR_STORE = f"""
SELECT model_id, record_id, vector_id, embedding,
       CASE WHEN embedded_at < TIMESTAMP '2025-04-01' THEN 'kept'
            WHEN first_at < TIMESTAMP '2025-04-01' THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM ({VECTOR_STORE})
JOIN (SELECT model_id, record_id, min(embedded_at) AS first_at
      FROM record_vectors WHERE {IS_USABLE_VECTOR} GROUP BY ALL) USING (model_id, record_id)
SEMI JOIN community_records USING (record_id)
"""
