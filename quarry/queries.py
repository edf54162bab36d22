"""Named jobs as functions of ``(spark, root)``.

``root`` is the folder holding the input tables as ``<name>.parquet``.  Each
function reads what it needs with declared schemas and returns the result as
a DataFrame.  Most results are lazy plans.  Streaming jobs run over what the
folder holds (available-now) and return their written output; iterative jobs
(components, prompt packing) and model fitting or calling run their loops
when called, writing intermediate results under the checkpoint folder.
Writing final results is left to ``quarry.sinks`` or ``quarry.cli``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import events, films, games, markets, mentions, sentiment, tastes, tweets
from quarry.session import ensure_spark_checkpoint_dir, scratch_path
from quarry.streaming import events as stream_events
from quarry.streaming import mentions as stream_mentions
from quarry.streaming import tweets as stream_tweets
from quarry.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- markets ---------------------------------------------------------------

def top_sector_per_year(spark: SparkSession, root: str) -> DataFrame:
    return markets.top_sector_per_year(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def top_growth_per_sector_year(spark: SparkSession, root: str) -> DataFrame:
    return markets.top_growth_per_sector_year(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def growth_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return markets.growth_report_lines(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def sector_volume_per_year(spark: SparkSession, root: str) -> DataFrame:
    return markets.sector_volume_per_year(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def symbol_year_growth(spark: SparkSession, root: str) -> DataFrame:
    return markets.symbol_year_growth(_t(spark, root, "quotes"))


def unlisted_symbols(spark: SparkSession, root: str) -> DataFrame:
    return markets.unlisted_symbols(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def daily_sector_volume(spark: SparkSession, root: str) -> DataFrame:
    return markets.daily_sector_volume(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def symbol_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return markets.symbol_monthly_returns(_t(spark, root, "quotes"))


def top_volume_days_per_year(spark: SparkSession, root: str) -> DataFrame:
    return markets.top_volume_days_per_year(_t(spark, root, "quotes"))


def approx_volume_quantiles_per_sector_year(spark: SparkSession, root: str) -> DataFrame:
    return markets.approx_volume_quantiles_per_sector_year(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    typed, _rejects = markets.ingest_quotes(_t(spark, root, "quotes"))
    return typed


def quote_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    return markets.quote_rejects_report(_t(spark, root, "quotes"))


def quote_duplicate_days(spark: SparkSession, root: str) -> DataFrame:
    return markets.quote_duplicate_days(_t(spark, root, "quotes"))


def ingest_companies(spark: SparkSession, root: str) -> DataFrame:
    return markets.ingest_companies(_t(spark, root, "companies"))


def company_listing_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return markets.company_listing_conflicts(_t(spark, root, "companies"))


def sector_price_index(spark: SparkSession, root: str) -> DataFrame:
    return markets.sector_price_index(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def sector_rotation_per_year(spark: SparkSession, root: str) -> DataFrame:
    return markets.sector_rotation_per_year(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def sector_winners_backtest(spark: SparkSession, root: str) -> DataFrame:
    return markets.sector_winners_backtest(_t(spark, root, "quotes"), _t(spark, root, "companies"))


def volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    return markets.volume_rollup(_t(spark, root, "quotes"), _t(spark, root, "companies"))


# --- films -----------------------------------------------------------------

def _mr(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "movies"), _t(spark, root, "ratings")


def genre_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return films.genre_rating_summary(*_mr(spark, root))


def genre_weighted_rating(spark: SparkSession, root: str) -> DataFrame:
    return films.genre_weighted_rating(*_mr(spark, root))


def genre_rating_trend_per_user_cohort(spark: SparkSession, root: str) -> DataFrame:
    return films.genre_rating_trend_per_user_cohort(*_mr(spark, root))


def genre_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    return films.genre_rating_by_year(*_mr(spark, root))


def approx_distinct_raters_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return films.approx_distinct_raters_per_genre(*_mr(spark, root))


def approx_rating_quantiles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return films.approx_rating_quantiles_per_genre(*_mr(spark, root))


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return films.movie_rating_stats(*_mr(spark, root))


def unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    return films.unrated_movies(*_mr(spark, root))


def movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return films.movies_per_genre(_t(spark, root, "movies"))


def top_rated_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return films.top_rated_movies_per_genre(*_mr(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return films.user_activity_summary(_t(spark, root, "ratings"))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return films.rating_distribution(_t(spark, root, "ratings"))


def monthly_rating_volume(spark: SparkSession, root: str) -> DataFrame:
    return films.monthly_rating_volume(_t(spark, root, "ratings"))


def movie_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return films.movie_year_summary(*_mr(spark, root))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return films.genre_cooccurrence(_t(spark, root, "movies"))


def ratings_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    return films.merge_latest_ratings(None, _t(spark, root, "ratings"))


def recommend_movies(spark: SparkSession, root: str) -> DataFrame:
    """Learn tastes from four fifths of all current ratings, save the model and
    ten recommendations for every user under the checkpoint root, and predict
    the held-out fifth."""
    ensure_spark_checkpoint_dir(spark)
    rated = tastes.current_ratings(*_mr(spark, root)).checkpoint()
    held_out = (F.col("user_id") + F.col("movie_id")) % 5 == 0
    model = tastes.fit_tastes(rated.where(~held_out))
    base = scratch_path(spark, "tastes")
    model.save(f"{base}/model")
    tastes.recommend_films(model, rated).write.parquet(f"{base}/recommendations")
    return tastes.predict_ratings(model, rated.where(held_out))


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    return tastes.similar_movies(*_mr(spark, root))


def rating_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_events.rating_sessions_final(spark, root)


# --- games -----------------------------------------------------------------

def top_game_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return games.top_game_per_genre(_t(spark, root, "games"))


def top_game_per_team(spark: SparkSession, root: str) -> DataFrame:
    return games.top_game_per_team(_t(spark, root, "games"))


def top_games_per_genre_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return games.top_games_per_genre_with_ties(_t(spark, root, "games"))


def genre_review_summary(spark: SparkSession, root: str) -> DataFrame:
    return games.genre_review_summary(_t(spark, root, "games"))


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    return games.team_summary(_t(spark, root, "games"))


def game_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return games.game_genre_counts(_t(spark, root, "games"))


def duplicate_game_titles(spark: SparkSession, root: str) -> DataFrame:
    return games.duplicate_game_titles(_t(spark, root, "games"))


def genre_review_keywords(spark: SparkSession, root: str) -> DataFrame:
    return games.genre_review_keywords(_t(spark, root, "games"))


def game_release_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return games.game_release_year_summary(_t(spark, root, "games"))


def game_popularity_parsed(spark: SparkSession, root: str) -> DataFrame:
    return games.game_popularity_parsed(_t(spark, root, "games"))


def ingest_games(spark: SparkSession, root: str) -> DataFrame:
    typed, _quarantine = games.ingest_games(_t(spark, root, "games"))
    return typed


def team_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return games.team_collaboration_components(_t(spark, root, "games"))


# --- tweets ----------------------------------------------------------------

def likes_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_tweets.likes_per_minute_final(spark, root)


def sentiment_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return stream_tweets.sentiment_per_minute_final(spark, root)


def likes_per_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    return stream_tweets.likes_per_sliding_window_final(spark, root)


def likes_per_window_watermarked(spark: SparkSession, root: str) -> DataFrame:
    return stream_tweets.likes_per_window_watermarked_final(spark, root)


def ingest_tweets_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_tweets.ingest_tweets_final(spark, root)


def tweets_per_source(spark: SparkSession, root: str) -> DataFrame:
    return tweets.tweets_per_source(_t(spark, root, "tweets"))


def hashtag_counts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return tweets.hashtag_counts_per_hour(_t(spark, root, "tweets"))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return tweets.top_hashtags(_t(spark, root, "tweets"))


def approx_distinct_tweets_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return tweets.approx_distinct_tweets_per_hour(_t(spark, root, "tweets"))


def tweet_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on tweets whose id is not a multiple of 5, save the model under the
    checkpoint root, and predict the held-out fifth."""
    rows = sentiment.distinct_tweets(_t(spark, root, "tweets"))
    model = sentiment.fit_sentiment_model(sentiment.training(rows))
    sentiment.save_model(model, scratch_path(spark, "sentiment_model"))
    return sentiment.predict(model, sentiment.held_out(rows))


def tweet_bursts_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_tweets.tweet_bursts_final(spark, root)


def tweets_in_bursts(spark: SparkSession, root: str) -> DataFrame:
    return tweets.tweets_in_bursts(_t(spark, root, "tweets"))


# --- events ----------------------------------------------------------------

def last_click_before_error(spark: SparkSession, root: str) -> DataFrame:
    return events.last_click_before_error(_t(spark, root, "events"))


def purchases_after_views_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_events.purchases_after_views_final(spark, root)


# --- mentions --------------------------------------------------------------

def _pa(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "posts"), _t(spark, root, "game_aliases")


def extract_game_mentions(spark: SparkSession, root: str) -> DataFrame:
    return mentions.extract_game_mentions(*_pa(spark, root))


def most_mentioned_games(spark: SparkSession, root: str) -> DataFrame:
    return mentions.most_mentioned_games(*_pa(spark, root))


def subreddit_game_share_per_week(spark: SparkSession, root: str) -> DataFrame:
    return mentions.subreddit_game_share_per_week(*_pa(spark, root))


def mentions_per_subreddit(spark: SparkSession, root: str) -> DataFrame:
    return mentions.mentions_per_subreddit(*_pa(spark, root))


def alias_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return mentions.alias_match_counts(*_pa(spark, root))


def posts_without_mentions(spark: SparkSession, root: str) -> DataFrame:
    return mentions.posts_without_mentions(*_pa(spark, root))


def game_co_mentions(spark: SparkSession, root: str) -> DataFrame:
    return mentions.game_co_mentions(*_pa(spark, root))


def game_co_mention_components(spark: SparkSession, root: str) -> DataFrame:
    return mentions.game_co_mention_components(*_pa(spark, root))


def mentioned_games_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    return mentions.mentioned_games_catalog_stats(*_pa(spark, root), _t(spark, root, "games"))


def build_chat_examples(spark: SparkSession, root: str) -> DataFrame:
    return mentions.build_chat_examples(*_pa(spark, root))


def mention_prompts(spark: SparkSession, root: str) -> DataFrame:
    return mentions.mention_prompts(_t(spark, root, "posts"))


def load_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    return mentions.load_chat_messages(_t(spark, root, "chat_examples"))


def parse_chat_answers(spark: SparkSession, root: str) -> DataFrame:
    return mentions.parse_chat_answers(_t(spark, root, "chat_examples"))


def mention_extractor_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return mentions.mention_extractor_evaluation(_t(spark, root, "chat_examples"), _t(spark, root, "game_aliases"))


def stream_game_mentions(spark: SparkSession, root: str) -> DataFrame:
    return stream_mentions.stream_game_mentions_final(spark, root)


def mention_counts_per_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_mentions.mention_counts_per_hour_final(spark, root)


def approx_top_mentioned_games_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_mentions.approx_top_mentions_final(spark, root)


def prompt_packing(spark: SparkSession, root: str) -> DataFrame:
    return mentions.prompt_packing(_t(spark, root, "posts"))
