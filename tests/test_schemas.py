"""Every job's output has the documented column names and types, on the
regular tables and on the tables with nulls, repeats and repeated keys."""

import pytest

from quarry import queries

SCHEMAS = {
    "alias_match_counts": [('alias', 'string'), ('game', 'string'), ('n_matches', 'bigint')],
    "approx_distinct_raters_per_genre": [('genre', 'string'), ('n_ratings', 'bigint'), ('n_raters', 'bigint')],
    "approx_distinct_tweets_per_hour": [('hour_start', 'timestamp'), ('n_rows', 'bigint'), ('n_tweets', 'bigint')],
    "approx_rating_quantiles_per_genre": [('genre', 'string'), ('n_ratings', 'bigint'), ('p25', 'double'), ('p50', 'double'), ('p75', 'double')],
    "approx_top_mentioned_games_stream": [('game', 'string'), ('n_mentions_est', 'bigint')],
    "approx_volume_quantiles_per_sector_year": [('year', 'int'), ('sector', 'string'), ('n_quotes', 'bigint'), ('p50_volume', 'bigint'), ('p90_volume', 'bigint')],
    "build_chat_examples": [('example_id', 'string'), ('messages', 'array<struct<role:string,content:string>>')],
    "company_listing_conflicts": [('symbol', 'string'), ('n_rows', 'bigint'), ('n_sectors', 'bigint'), ('sectors', 'array<string>')],
    "daily_sector_volume": [('sector', 'string'), ('trade_date', 'date'), ('total_volume', 'bigint'), ('n_symbols', 'bigint')],
    "duplicate_game_titles": [('title', 'string'), ('n_rows', 'bigint'), ('n_versions', 'bigint'), ('min_game_id', 'bigint')],
    "extract_game_mentions": [('post_id', 'string'), ('position', 'int'), ('game', 'string')],
    "game_co_mention_components": [('game', 'string'), ('component', 'string'), ('n_games', 'bigint')],
    "game_co_mentions": [('game_a', 'string'), ('game_b', 'string'), ('n_posts', 'bigint')],
    "game_genre_counts": [('genre', 'string'), ('n_games', 'bigint'), ('total_playing', 'double'), ('avg_rating', 'double')],
    "game_popularity_parsed": [('game_id', 'bigint'), ('playing_count', 'double'), ('plays_count', 'double'), ('backlog_count', 'double'), ('wishlist_count', 'double')],
    "game_release_year_summary": [('year', 'int'), ('n_games', 'bigint'), ('avg_rating', 'double')],
    "genre_cooccurrence": [('genre_a', 'string'), ('genre_b', 'string'), ('n_movies', 'bigint')],
    "genre_rating_by_year": [('genre', 'string'), ('year', 'int'), ('n_ratings', 'bigint'), ('avg_rating', 'double')],
    "genre_rating_summary": [('genre', 'string'), ('avg_rating', 'double'), ('n_movies', 'bigint')],
    "genre_rating_trend_per_user_cohort": [('genre', 'string'), ('cohort_year', 'int'), ('rating_year', 'int'), ('n_ratings', 'bigint'), ('avg_rating', 'double')],
    "genre_review_summary": [('genre', 'string'), ('avg_rating', 'double'), ('avg_review_length', 'double')],
    "genre_weighted_rating": [('genre', 'string'), ('n_ratings', 'bigint'), ('avg_rating', 'double')],
    "growth_report_lines": [('line', 'string')],
    "hashtag_counts_per_hour": [('hour_start', 'timestamp'), ('hashtag', 'string'), ('n_tweets', 'bigint')],
    "ingest_companies": [('symbol', 'string'), ('name', 'string'), ('ipo_year', 'int'), ('sector', 'string'), ('industry', 'string')],
    "ingest_games": [('game_id', 'bigint'), ('title', 'string'), ('release_date', 'date'), ('teams', 'array<string>'), ('rating', 'double'), ('times_listed', 'double'), ('n_reviews', 'double'), ('genres', 'array<string>'), ('summary', 'string'), ('reviews', 'array<string>'), ('plays', 'double'), ('playing', 'double'), ('backlogs', 'double'), ('wishlist', 'double'), ('parse_error', 'boolean')],
    "ingest_quotes": [('exchange', 'string'), ('symbol', 'string'), ('trade_date', 'date'), ('year', 'int'), ('open', 'double'), ('high', 'double'), ('low', 'double'), ('close', 'double'), ('volume', 'bigint'), ('adj_close', 'double')],
    "ingest_tweets_stream": [('tweet_id', 'bigint'), ('created_ts', 'timestamp'), ('likes', 'bigint'), ('source', 'string'), ('tweet', 'string'), ('sentiment', 'string')],
    "likes_per_minute_stream": [('window_start', 'timestamp'), ('window_end', 'timestamp'), ('n_tweets', 'bigint'), ('total_likes', 'bigint'), ('avg_likes', 'double')],
    "likes_per_sliding_window": [('window_start', 'timestamp'), ('window_end', 'timestamp'), ('n_tweets', 'bigint'), ('total_likes', 'bigint'), ('max_likes', 'bigint')],
    "load_chat_messages": [('example_id', 'string'), ('position', 'int'), ('role', 'string'), ('content', 'string'), ('valid', 'boolean')],
    "mention_counts_per_hour_stream": [('window_start', 'timestamp'), ('window_end', 'timestamp'), ('game', 'string'), ('n_mentions', 'bigint'), ('n_posts', 'bigint')],
    "mention_extractor_evaluation": [('n_examples', 'bigint'), ('n_errors', 'bigint'), ('n_exact', 'bigint'), ('precision', 'double'), ('recall', 'double')],
    "mention_prompts": [('post_id', 'string'), ('prompt', 'string')],
    "mentioned_games_catalog_stats": [('game', 'string'), ('n_mentions', 'bigint'), ('n_catalog_rows', 'bigint'), ('avg_rating', 'double'), ('max_playing', 'double')],
    "mentions_per_subreddit": [('subreddit', 'string'), ('game', 'string'), ('n_mentions', 'bigint'), ('n_posts', 'bigint')],
    "monthly_rating_volume": [('month', 'date'), ('n_ratings', 'bigint'), ('n_users', 'bigint'), ('mean_rating', 'double')],
    "most_mentioned_games": [('rank', 'int'), ('game', 'string'), ('n_mentions', 'bigint')],
    "movie_rating_stats": [('movie_id', 'bigint'), ('n_ratings', 'bigint'), ('mean_rating', 'double'), ('min_rating', 'double'), ('max_rating', 'double')],
    "movie_year_summary": [('year', 'int'), ('n_movies', 'bigint'), ('n_rated', 'bigint'), ('avg_rating', 'double')],
    "movies_per_genre": [('genre', 'string'), ('n_movies', 'bigint')],
    "parse_chat_answers": [('example_id', 'string'), ('position', 'int'), ('game', 'string'), ('error', 'boolean')],
    "posts_without_mentions": [('post_id', 'string'), ('subreddit', 'string'), ('n_chars', 'int')],
    "prompt_packing": [('group_id', 'bigint'), ('n_posts', 'int'), ('first_post_id', 'string'), ('last_post_id', 'string'), ('text', 'string')],
    "quote_duplicate_days": [('symbol', 'string'), ('trade_date', 'date'), ('n_rows', 'bigint'), ('n_versions', 'bigint')],
    "quote_rejects_report": [('reason', 'string'), ('n_rows', 'bigint')],
    "rating_distribution": [('rating', 'double'), ('n_ratings', 'bigint'), ('share', 'double')],
    "ratings_latest_upsert": [('user_id', 'bigint'), ('movie_id', 'bigint'), ('rating', 'double'), ('rated_at', 'timestamp')],
    "sector_rotation_per_year": [('year', 'int'), ('sector', 'string'), ('total_volume', 'bigint'), ('rank', 'int'), ('previous_rank', 'int'), ('rank_change', 'int')],
    "sector_volume_per_year": [('year', 'int'), ('sector', 'string'), ('total_volume', 'bigint'), ('n_quotes', 'bigint'), ('n_symbols', 'bigint')],
    "sector_winners_backtest": [('year', 'int'), ('n_picks', 'bigint'), ('picks_growth_pct', 'double'), ('market_growth_pct', 'double'), ('picks_value', 'double'), ('market_value', 'double')],
    "sentiment_per_minute": [('window_start', 'timestamp'), ('window_end', 'timestamp'), ('sentiment', 'string'), ('n_tweets', 'bigint')],
    "stream_game_mentions": [('post_id', 'string'), ('position', 'int'), ('game', 'string')],
    "subreddit_game_share_per_week": [('week_start', 'date'), ('subreddit', 'string'), ('game', 'string'), ('n_mentions', 'bigint'), ('share', 'double')],
    "symbol_monthly_returns": [('symbol', 'string'), ('month', 'date'), ('first_open', 'double'), ('last_close', 'double'), ('return_pct', 'double')],
    "symbol_year_growth": [('symbol', 'string'), ('year', 'int'), ('first_date', 'date'), ('last_date', 'date'), ('first_open', 'double'), ('last_close', 'double'), ('n_days', 'bigint'), ('growth_pct', 'double')],
    "team_collaboration_components": [('team', 'string'), ('component', 'string'), ('n_teams', 'bigint')],
    "team_summary": [('team', 'string'), ('n_games', 'bigint'), ('avg_rating', 'double'), ('max_popularity', 'double')],
    "top_game_per_genre": [('title', 'string'), ('genre', 'string'), ('popularity', 'double')],
    "top_game_per_team": [('title', 'string'), ('team', 'string'), ('popularity', 'double')],
    "top_games_per_genre_with_ties": [('genre', 'string'), ('title', 'string'), ('popularity', 'double')],
    "top_growth_per_sector_year": [('sector', 'string'), ('year', 'int'), ('symbol', 'string'), ('growth_pct', 'double')],
    "top_hashtags": [('rank', 'int'), ('hashtag', 'string'), ('n_tweets', 'bigint'), ('total_likes', 'bigint')],
    "top_rated_movies_per_genre": [('genre', 'string'), ('rank', 'int'), ('movie_id', 'bigint'), ('title', 'string'), ('mean_rating', 'double'), ('n_ratings', 'bigint')],
    "top_sector_per_year": [('year', 'int'), ('sector', 'string'), ('total_volume', 'bigint')],
    "top_volume_days_per_year": [('year', 'int'), ('rank', 'int'), ('symbol', 'string'), ('trade_date', 'date'), ('volume', 'bigint')],
    "tweet_sentiment_classifier": [('tweet_id', 'bigint'), ('predicted', 'string')],
    "tweets_per_source": [('source', 'string'), ('n_tweets', 'bigint'), ('total_likes', 'bigint'), ('n_positive', 'bigint'), ('n_neutral', 'bigint'), ('n_negative', 'bigint')],
    "unlisted_symbols": [('symbol', 'string'), ('n_quotes', 'bigint'), ('first_date', 'date'), ('last_date', 'date')],
    "unrated_movies": [('movie_id', 'bigint'), ('title', 'string'), ('genres', 'string')],
    "user_activity_summary": [('user_id', 'bigint'), ('n_ratings', 'bigint'), ('n_movies', 'bigint'), ('mean_rating', 'double'), ('first_rated_at', 'timestamp'), ('last_rated_at', 'timestamp')],
}


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema_and_runs_on_odd_rows(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    assert _types(df) == SCHEMAS[name]
    df.write.format("noop").mode("overwrite").save()
