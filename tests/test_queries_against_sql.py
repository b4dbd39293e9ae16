"""Check the rows and schema of every SQL-expressible query against its DuckDB reference."""

import pytest

from forumscope.queries import (
    communities,
    communities_sql,
    crawl,
    crawl_sql,
    exports,
    exports_sql,
    inference,
    inference_sql,
    pages,
    pages_sql,
    posts,
    posts_sql,
    prompts,
    prompts_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    crawl.decode_listing_items: crawl_sql.LISTED_ITEMS,
    crawl.profile_fields: crawl_sql.PROFILE_FIELDS,
    crawl.growth_blocks: crawl_sql.GROWTH_BLOCKS,
    crawl.ingest_communities: crawl_sql.CRAWLED_RECORDS,
    crawl.ingest_rejects: crawl_sql.CRAWL_REJECTS,
    crawl.retry_queue: crawl_sql.RETRY_QUEUE,
    crawl.crawl_funnel: crawl_sql.CRAWL_FUNNEL,
    crawl.union_record_sources: crawl_sql.ALL_RECORDS,
    crawl.community_upsert: crawl_sql.UPSERTED_COMMUNITIES,
    crawl.community_history: crawl_sql.COMMUNITY_HISTORY,
    pages.page_fetch: pages_sql.PAGE_STATUSES,
    pages.fetch_failures: pages_sql.FETCH_FAILURES,
    exports.pending_classes: exports_sql.PENDING_CLASSES,
    exports.export_records_csv: exports_sql.CSV_ROUND_TRIP_RECORDS,
    communities.growth_numbers: communities_sql.GROWTH_NUMBERS,
    communities.best_ranked_records: communities_sql.BEST_RANKED_RECORDS,
    communities.max_monthly_growth: communities_sql.MAX_MONTHLY_GROWTH,
    communities.growth_leaderboard: communities_sql.GROWTH_LEADERBOARD,
    communities.size_class_summary: communities_sql.SIZE_CLASS_SUMMARY,
    prompts.render_prompts: prompts_sql.RENDERED_PROMPTS,
    prompts.clean_prompts: prompts_sql.CLEAN_PROMPTS,
    prompts.split_prompts: prompts_sql.PROMPT_PIECES,
    prompts.first_prompt: prompts_sql.FIRST_PROMPT,
    prompts.token_length_report: prompts_sql.TOKEN_LENGTH_REPORT,
    inference.embed_records: inference_sql.RECORD_EMBEDDINGS,
    inference.embed_last_token: inference_sql.LAST_TOKEN_EMBEDDINGS,
    inference.embed_queries: inference_sql.QUESTION_EMBEDDINGS,
    inference.tokenize_fixed: inference_sql.FIXED_LENGTH_TOKENS,
    inference.token_states: inference_sql.TOKEN_STATES,
    inference.pooled_states: inference_sql.POOLED_STATES,
    inference.chat_generate: inference_sql.CHAT_REPLIES,
    inference.complete_text: inference_sql.COMPLETIONS,
    vectors.decode_vectors: vectors_sql.DECODED_VECTORS,
    vectors.corpus_shape: vectors_sql.CORPUS_SHAPE,
    vectors.vector_coverage: vectors_sql.VECTOR_COVERAGE,
    vectors.embedding_drift: vectors_sql.EMBEDDING_DRIFT,
    vectors.vector_store_build: vectors_sql.VECTOR_STORE,
    vectors.vector_store_upsert: vectors_sql.UPDATED_VECTOR_STORE,
    search.semantic_search: search_sql.CLOSEST_RECORDS,
    search.rag_answer: search_sql.ANSWERS,
    search.growth_question_check: search_sql.GROWTH_QUESTION_HITS,
    search.post_search: search_sql.CLOSEST_POSTS,
    search.community_search_by_posts: search_sql.CLOSEST_COMMUNITIES_BY_POSTS,
    search.crawl_to_search: search_sql.CLOSEST_CRAWLED_RECORDS,
    search.search_processed_file: search_sql.CLOSEST_PROCESSED_ROWS,
    search.query_corpus_scores: search_sql.ALL_SCORES,
    search.topk_cosine: search_sql.TOP_K_BY_COSINE,
    search.topk_scaled_dot: search_sql.TOP_K_BY_NORMALIZED_DOT,
    search.scoring_agreement: search_sql.SCORING_AGREEMENT,
    search.filtered_search: search_sql.TOP_K_WITHIN_SIZE_CLASS,
    posts.load_post_chunks: posts_sql.LOADED_CHUNK,
    posts.merge_post_chunks: posts_sql.MERGED_POSTS,
    posts.embed_posts: posts_sql.POST_EMBEDDINGS,
    posts.embed_refresh: posts_sql.REFRESHED_EMBEDDINGS,
    posts.post_features: posts_sql.POST_FEATURES,
    posts.community_engagement: posts_sql.COMMUNITY_ENGAGEMENT,
    posts.virality_tracking: posts_sql.VOTE_RATES,
    posts.virality_drivers: posts_sql.VIRAL_RATES,
    posts.trending_terms: posts_sql.TRENDING_TERMS,
    streams.stream_ingest: crawl_sql.CRAWLED_RECORDS,
    streams.stream_community_stats: streams_sql.LATEST_READINGS,
    streams.stream_fetch_health: streams_sql.HOURLY_FETCH_HEALTH,
    streams.stream_embed_prompts: streams_sql.PROMPT_VECTORS,
    streams.stream_standing_search: search_sql.TOP_K_BY_COSINE,
    streams.stream_community_activity: streams_sql.SLIDING_ACTIVITY,
    streams.stream_viral_alerts: streams_sql.VIRAL_ALERTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
    )
