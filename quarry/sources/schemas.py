"""Declared schemas of the raw inputs.  Nothing is inferred: a job reads its
input with one of these so that a malformed file cannot change the plan."""

from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ipo_year", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("times_listed", T.StringType()),
        T.StructField("n_reviews", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("reviews", T.StringType()),
        T.StructField("plays", T.StringType()),
        T.StructField("playing", T.StringType()),
        T.StructField("backlogs", T.StringType()),
        T.StructField("wishlist", T.StringType()),
    ]
)

TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

GAME_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("game", T.StringType()),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

CHAT_EXAMPLES = T.StructType(
    [
        T.StructField("example_id", T.StringType()),
        T.StructField("messages", T.ArrayType(MESSAGE)),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

BY_NAME = {
    "quotes": QUOTES,
    "companies": COMPANIES,
    "movies": MOVIES,
    "ratings": RATINGS,
    "games": GAMES,
    "tweets": TWEETS,
    "posts": POSTS,
    "game_aliases": GAME_ALIASES,
    "chat_examples": CHAT_EXAMPLES,
    "events": EVENTS,
}
