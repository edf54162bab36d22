"""Film catalog and star-rating jobs.

Genres are the pipe-separated values of ``movies.genres``, compared exactly;
``(no genres listed)`` is an ordinary genre.  Ratings whose film is missing
from the catalog are ignored unless a job says otherwise.

Scale notes: ``ratings`` is the largest input and one film may hold a large
share of it.  Jobs reduce ratings per film (or per film and period) with a
partially aggregated ``groupBy`` before touching the catalog, so the hot film
collapses map-side and the join with ``movies`` sees one row per film.
Distinct-user counts merge per-film HLL sketches instead of re-reading rows
per genre, and quartiles come from per-(genre, rating) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import split_pipe
from quarry.functions.time import utc_month_start, utc_year
from quarry.operators.pairs import in_row_pairs, sorted_distinct
from quarry.operators.ranking import top_k_per_group


def rated(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating").isNotNull())


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per genre a film lists."""
    return movies.select("movie_id", F.explode(split_pipe("genres")).alias("genre"))


def per_movie(ratings: DataFrame, *keys: str) -> DataFrame:
    """Count, sum, min and max of non-null ratings per film (and ``keys``)."""
    return rated(ratings).groupBy("movie_id", *keys).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("s"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
    )


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre, the unweighted mean of film means and the films listing it."""
    means = per_movie(ratings).select("movie_id", (F.col("s") / F.col("n")).alias("mean"))
    films = movies.select("movie_id", "genres").join(means, "movie_id", "left")
    return (
        films.select(F.explode(split_pipe("genres")).alias("genre"), "mean")
        .groupBy("genre")
        .agg(F.avg("mean").alias("avg_rating"), F.count("*").alias("n_movies"))
    )


def _genre_totals(movies: DataFrame, per: DataFrame, *keys: str) -> DataFrame:
    return per.join(movie_genres(movies), "movie_id").groupBy("genre", *keys)


def genre_weighted_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre, the mean over all its rating rows."""
    return _genre_totals(movies, per_movie(ratings)).agg(
        F.sum("n").cast("bigint").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


def genre_rating_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC year of the rating: count and mean."""
    per = per_movie(ratings.withColumn("year", utc_year("rated_at")), "year")
    return _genre_totals(movies, per, "year").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    ).select("genre", F.col("year").cast("int").alias("year"), "n_ratings", "avg_rating")


def genre_rating_trend_per_user_cohort(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC year of the rating, count and mean by the year in which the users first rated any film.

    Ratings meet their user's first year once and are then reduced to a row
    for each film and pair of years before they are spread over genres.
    """
    stars = rated(ratings).select("user_id", "movie_id", "rating", "rated_at")
    first = stars.groupBy("user_id").agg(utc_year(F.min("rated_at")).alias("cohort_year"))
    dated = stars.withColumn("rating_year", utc_year("rated_at")).join(first, "user_id")
    keys = ["cohort_year", "rating_year"]
    return _genre_totals(movies, per_movie(dated, *keys), *keys).agg(
        F.sum("n").cast("bigint").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


def approx_distinct_raters_per_genre(movies: DataFrame, ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rating rows and approximate distinct users per genre.

    Each film gets an HLL sketch of its users (``2**lg_config_k`` buckets,
    about 0.8% standard error at 14); the sketches of a genre's films are
    unioned, so the rating rows are scanned once and never re-joined.
    """
    per = rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("user_id", lg_config_k).alias("sk")
    )
    return _genre_totals(movies, per).agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("n_raters"),
    )


def approx_rating_quantiles_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Quartiles of each genre's ratings.

    Ratings are counted per (film, value), then per (genre, value); a running
    count over a genre's distinct values gives the value at rank
    ``ceil(q * n)`` exactly, well inside the allowed rank error.
    """
    per_value = rated(ratings).groupBy("movie_id", "rating").agg(F.count("*").alias("c"))
    counts = per_value.join(movie_genres(movies), "movie_id").groupBy("genre", "rating").agg(
        F.sum("c").alias("c")
    )
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("genre")
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(total))

    def at(q: float):
        target = F.ceil(F.col("n") * F.lit(q))
        return F.min(F.when(F.col("cum") >= target, F.col("rating")))

    return cum.groupBy("genre").agg(
        F.max("n").cast("bigint").alias("n_ratings"),
        at(0.25).alias("p25"),
        at(0.5).alias("p50"),
        at(0.75).alias("p75"),
    )


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count, mean, min and max rating of every rated catalog film."""
    per = per_movie(ratings).join(movies.select("movie_id"), "movie_id", "left_semi")
    return per.select(
        "movie_id",
        F.col("n").alias("n_ratings"),
        (F.col("s") / F.col("n")).alias("mean_rating"),
        F.col("lo").alias("min_rating"),
        F.col("hi").alias("max_rating"),
    )


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog films with no non-null rating."""
    seen = rated(ratings).select("movie_id").distinct()
    return movies.select("movie_id", "title", "genres").join(seen, "movie_id", "left_anti")


def movies_per_genre(movies: DataFrame) -> DataFrame:
    return movie_genres(movies).groupBy("genre").agg(F.count("*").alias("n_movies"))


def top_rated_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 50
) -> DataFrame:
    """The ``k`` best-rated films with at least ``min_ratings`` ratings per genre."""
    per = per_movie(ratings).filter(F.col("n") >= min_ratings).select(
        "movie_id", (F.col("s") / F.col("n")).alias("mean_rating"), F.col("n").alias("n_ratings")
    )
    films = per.join(movies.select("movie_id", "title", "genres"), "movie_id").select(
        "movie_id", "title", "mean_rating", "n_ratings", F.explode(split_pipe("genres")).alias("genre")
    )
    ranked = top_k_per_group(
        films,
        ["genre"],
        [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id")],
        k,
    )
    return ranked.select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "mean_rating", "n_ratings"
    )


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rating count, distinct films, mean, first and last activity."""
    has = F.col("rating").isNotNull()
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"),
        F.count_distinct(F.when(has, F.col("movie_id"))).alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per star value and their share of all non-null ratings.

    The total is summed from the counts, one row for each star value, so the
    ratings are read once.
    """
    counts = rated(ratings).groupBy("rating").agg(F.count("*").alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select("rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: ratings, distinct users and mean rating."""
    return ratings.groupBy(utc_month_start("rated_at").alias("month")).agg(
        F.count("rating").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )


TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)$"


def movie_year_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year (from the title): films, rated films, mean of means."""
    trimmed = F.regexp_replace("title", r"^\s+|\s+$", "")
    year = F.regexp_extract(trimmed, TITLE_YEAR_PATTERN, 1)
    films = movies.select("movie_id", year.alias("y")).filter(F.col("y") != "")
    means = per_movie(ratings).select("movie_id", (F.col("s") / F.col("n")).alias("mean"))
    return (
        films.join(means, "movie_id", "left")
        .groupBy(F.col("y").cast("int").alias("year"))
        .agg(
            F.count("*").alias("n_movies"),
            F.count("mean").alias("n_rated"),
            F.avg("mean").alias("avg_rating"),
        )
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Films listing each unordered pair of different genres."""
    genres = movies.select(sorted_distinct(split_pipe("genres")).alias("g"))
    pairs = genres.select(F.explode(in_row_pairs(F.col("g"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(
        F.count("*").alias("n_movies")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each film: the value at the latest time,
    the highest one if several share that time."""
    best = rated(ratings).groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("_b")
    )
    return best.select("user_id", "movie_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"))


def merge_latest_ratings(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge rating rows into a keyed table of current ratings.

    A row is replaced only by a later rating (or a higher one at the same
    time), so merging the same input twice changes nothing.
    """
    rows = updates.select("user_id", "movie_id", "rating", "rated_at")
    if current is not None:
        rows = current.select("user_id", "movie_id", "rating", "rated_at").unionByName(rows)
    return latest_ratings(rows)


def single_sessions(ratings: DataFrame) -> DataFrame:
    """Each non-null rating as a session of its own: ``user_id, session_start, session_end, n_ratings, total_rating``."""
    return rated(ratings).where(F.col("rated_at").isNotNull()).select(
        "user_id",
        F.col("rated_at").alias("session_start"),
        F.col("rated_at").alias("session_end"),
        F.lit(1).cast("bigint").alias("n_ratings"),
        F.col("rating").alias("total_rating"),
    )


def join_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join a user's sessions that overlap or are less than ``gap_minutes`` apart.

    Sessions of some of the ratings can be joined with those of others, in any
    order, and give the sessions of all.
    """
    by_start = Window.partitionBy("user_id").orderBy("session_start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("session_start") >= F.max("session_end").over(before) + F.expr(f"interval {gap_minutes} minutes")
    begun = parts.withColumn("_begins", F.when(apart, 1).otherwise(0))
    numbered = begun.withColumn("_session", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("total_rating").alias("total_rating"),
    ).drop("_session")


def rating_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """A user's ratings less than ``gap_minutes`` apart as one session, from the sessions of any parts of the ratings."""
    mean = F.col("total_rating") / F.col("n_ratings")
    return join_sessions(parts, gap_minutes).select("user_id", "session_start", "session_end", "n_ratings", mean.alias("mean_rating"))


LATEST_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"


def upsert_latest_ratings(table_path: str, updates: DataFrame) -> int:
    """Merge rating rows into the keyed table at ``table_path`` (a new
    committed version each time); returns the version written."""
    from quarry.sinks.keyed import merge_into

    return merge_into(updates.sparkSession, table_path, LATEST_RATINGS_SCHEMA, updates, merge_latest_ratings)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each job returns, used by the tests.

GENRES_CTE = """
mg AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
rr AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies))"""

GENRE_RATING_SUMMARY_SQL = """
WITH means AS (SELECT movie_id, AVG(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
mg AS (SELECT m.movie_id, unnest(string_split(m.genres, '|')) AS genre FROM movies m)
SELECT genre, AVG(mean) AS avg_rating, COUNT(*) AS n_movies
FROM mg LEFT JOIN means USING (movie_id) GROUP BY genre
"""

GENRE_WEIGHTED_RATING_SQL = f"""
WITH {GENRES_CTE}
SELECT genre, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
FROM rr JOIN mg USING (movie_id) GROUP BY genre
"""

GENRE_RATING_BY_YEAR_SQL = f"""
WITH {GENRES_CTE}
SELECT genre, CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS year, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
FROM rr JOIN mg USING (movie_id) GROUP BY 1, 2
"""

GENRE_RATING_TREND_PER_USER_COHORT_SQL = f"""
WITH {GENRES_CTE},
first AS (SELECT user_id, year(MIN(rated_at) AT TIME ZONE 'UTC') AS cohort_year FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT genre, CAST(cohort_year AS INTEGER) AS cohort_year, CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS rating_year,
  COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
FROM rr JOIN mg USING (movie_id) JOIN first USING (user_id) GROUP BY 1, 2, 3
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {GENRES_CTE}
SELECT movie_id, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM rr GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL)
"""

MOVIES_PER_GENRE_SQL = """
SELECT genre, COUNT(*) AS n_movies
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY genre
"""

TOP_RATED_MOVIES_PER_GENRE_SQL = """
WITH per AS (
  SELECT movie_id, AVG(rating) AS mean_rating, COUNT(*) AS n_ratings
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING COUNT(*) >= 50
), films AS (
  SELECT p.movie_id, m.title, p.mean_rating, p.n_ratings, unnest(string_split(m.genres, '|')) AS genre
  FROM per p JOIN movies m USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, mean_rating, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_ratings DESC, movie_id) AS rank
  FROM films)
WHERE rank <= 10
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, COUNT(rating) AS n_ratings,
  COUNT(DISTINCT CASE WHEN rating IS NOT NULL THEN movie_id END) AS n_movies,
  AVG(rating) AS mean_rating, MIN(rated_at) AT TIME ZONE 'UTC' AS first_rated_at,
  MAX(rated_at) AT TIME ZONE 'UTC' AS last_rated_at
FROM ratings GROUP BY user_id
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS n_ratings,
  COUNT(*) / (SELECT COUNT(*) FROM ratings WHERE rating IS NOT NULL) AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

MONTHLY_RATING_VOLUME_SQL = """
SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
  COUNT(rating) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

MOVIE_YEAR_SUMMARY_SQL = """
WITH films AS (
  SELECT movie_id, CAST(regexp_extract(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\(([0-9]{4})\\)$', 1) AS INTEGER) AS year
  FROM movies WHERE regexp_matches(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\([0-9]{4}\\)$')
), means AS (SELECT movie_id, AVG(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT year, COUNT(*) AS n_movies, COUNT(mean) AS n_rated, AVG(mean) AS avg_rating
FROM films LEFT JOIN means USING (movie_id) GROUP BY year
"""

GENRE_COOCCURRENCE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS n_movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""

RATINGS_LATEST_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, MAX(rated_at) AT TIME ZONE 'UTC' AS rated_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""

RATING_SESSIONS_SQL = """
WITH r AS (SELECT user_id, rating, rated_at AT TIME ZONE 'UTC' AS t FROM ratings WHERE rating IS NOT NULL),
begun AS (
  SELECT *, CASE WHEN t < lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM r),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY user_id ORDER BY t) AS session FROM begun)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating
FROM numbered GROUP BY user_id, session
"""
