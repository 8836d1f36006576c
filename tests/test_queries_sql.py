"""Each table-reading job against the SQL statement kept beside it, at the small scale."""

import pytest

from tests.oracle import assert_same_rows
from tributary.plans import corpus, feeds, orders, products, products_sql, ratings, recommend

CASES = [
    (ratings.rating_breakdown, ratings.RATING_BREAKDOWN_SQL),
    (ratings.item_counts_padded, ratings.ITEM_COUNTS_PADDED_SQL),
    (ratings.popular_titles, ratings.POPULAR_TITLES_SQL),
    (orders.order_amount_metrics, orders.ORDER_AMOUNT_METRICS_SQL),
    (orders.order_salesmen_distinct, orders.ORDER_SALESMEN_DISTINCT_SQL),
    (orders.order_amount_value_count, orders.ORDER_AMOUNT_VALUE_COUNT_SQL),
    (orders.order_amount_stats, orders.ORDER_AMOUNT_STATS_SQL),
    (orders.order_amount_histogram, orders.ORDER_AMOUNT_HISTOGRAM_SQL),
    (orders.order_amount_histogram_min_count, orders.ORDER_AMOUNT_HISTOGRAM_MIN_COUNT_SQL),
    (orders.order_amount_histogram_bounded, orders.ORDER_AMOUNT_HISTOGRAM_BOUNDED_SQL),
    (orders.orders_per_month, orders.ORDERS_PER_MONTH_SQL),
    (corpus.word_count, corpus.WORD_COUNT_SQL),
    (corpus.word_count_normalized, corpus.WORD_COUNT_NORMALIZED_SQL),
    (corpus.access_log_parsed, corpus.ACCESS_LOG_PARSED_SQL),
    (products.products_conform, products_sql.PRODUCTS_CONFORM_SQL),
    (products.products_created_between, products_sql.PRODUCTS_CREATED_BETWEEN_SQL),
    (products.products_with_tags, products_sql.PRODUCTS_WITH_TAGS_SQL),
    (products.products_tag_keyword, products_sql.PRODUCTS_TAG_KEYWORD_SQL),
    (products.products_tag_prefix, products_sql.PRODUCTS_TAG_PREFIX_SQL),
    (products.products_tag_wildcard, products_sql.PRODUCTS_TAG_WILDCARD_SQL),
    (products.products_tag_regexp, products_sql.PRODUCTS_TAG_REGEXP_SQL),
    (products.products_field_terms, products_sql.PRODUCTS_FIELD_TERMS_SQL),
    (products.products_get_by_ids, products_sql.PRODUCTS_GET_BY_IDS_SQL),
    (products.products_match_all, products_sql.PRODUCTS_MATCH_ALL_SQL),
    (products.tokens_standard, products_sql.TOKENS_STANDARD_SQL),
    (products.tokens_simple, products_sql.TOKENS_SIMPLE_SQL),
    (products.tokens_whitespace, products_sql.TOKENS_WHITESPACE_SQL),
    (products.tokens_with_synonyms, products_sql.TOKENS_WITH_SYNONYMS_SQL),
    (products.term_statistics, products_sql.TERM_STATISTICS_SQL),
    (products.search_term, products_sql.SEARCH_TERM_SQL),
    (products.search_match, products_sql.SEARCH_MATCH_SQL),
    (products.search_score_breakdown, products_sql.SEARCH_SCORE_BREAKDOWN_SQL),
    (products.search_bool_must, products_sql.SEARCH_BOOL_MUST_SQL),
    (products.search_bool_filter, products_sql.SEARCH_BOOL_FILTER_SQL),
    (products.search_bool_must_not, products_sql.SEARCH_BOOL_MUST_NOT_SQL),
    (products.search_bool_should, products_sql.SEARCH_BOOL_SHOULD_SQL),
    (products.search_should_only, products_sql.SEARCH_SHOULD_ONLY_SQL),
    (products.search_phrase, products_sql.SEARCH_PHRASE_SQL),
    (products.search_fuzzy, products_sql.SEARCH_FUZZY_SQL),
    (products.search_synonyms, products_sql.SEARCH_SYNONYMS_SQL),
    (recommend.item_pair_similarity, recommend.ITEM_PAIR_SIMILARITY_SQL),
    (recommend.similar_titles, recommend.SIMILAR_TITLES_SQL),
    (recommend.similar_titles_all, recommend.SIMILAR_TITLES_ALL_SQL),
    (recommend.ratings_holdout_split, recommend.RATINGS_HOLDOUT_SPLIT_SQL),
    (recommend.ratings_kfold_split, recommend.RATINGS_KFOLD_SPLIT_SQL),
    (recommend.user_rating_history, recommend.USER_RATING_HISTORY_SQL),
    (feeds.topic_consume_records, feeds.TOPIC_CONSUME_RECORDS_SQL),
    (feeds.stream_hashtag_counts, feeds.STREAM_HASHTAG_COUNTS_SQL),
    (feeds.stream_trending_hashtags, feeds.STREAM_TRENDING_HASHTAGS_SQL),
    (feeds.stream_follower_filter, feeds.STREAM_FOLLOWER_FILTER_SQL),
    (feeds.stream_tracked_posts, feeds.STREAM_TRACKED_POSTS_SQL),
    (feeds.stream_located_posts, feeds.STREAM_LOCATED_POSTS_SQL),
    (feeds.stream_route_deletes, feeds.STREAM_ROUTE_DELETES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), sf, sql) >= 0


def test_odd_tables_run(spark, data_root):
    """The small copy with nulls, repeated rows and repeated keys goes through every job."""
    import os
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    for job, sql in CASES:
        assert_same_rows(job(spark, odd), odd, sql) >= 0
