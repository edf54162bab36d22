"""Game catalog jobs.

The catalog export keeps lists (studios, genres, reviews) as list literals in
text cells and player counts in a compact form (``3.8K``).  Two list readings
exist:

* the *stripped* reading used by the popularity and summary reports deletes
  every ``[``, ``]`` and apostrophe and splits on comma-space, so ``[]`` is
  the empty-string item and a name holding a comma splits in two;
* the *parsed* reading (``ingest_games``, team components) reads real string
  literals, keeping commas and apostrophes inside names.

Scale notes: genre ``Adventure`` sits on about half of the rows and one studio
on a tenth.  Top-per-group jobs are ``min`` aggregates over an ordering
struct, so each hot group is reduced map-side; nothing gathers a group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import compact_number, parse_list_literal, split_stripped_list, strip_list_chars
from quarry.operators.graph import connected_components
from quarry.session import ensure_spark_checkpoint_dir
from quarry.functions.text import words
from quarry.operators.ranking import first_row_per_group, rows_at_group_max, top_k_per_group

NON_ID_COLUMNS = [
    "title", "release_date", "team", "rating", "times_listed", "n_reviews", "genres",
    "summary", "reviews", "plays", "playing", "backlogs", "wishlist",
]

# Release dates look like "Mar 4, 1983": English three-letter month, day, year.
RELEASE_DATE_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, ([0-9]{4})\z"
RELEASE_DATE_FORMAT = "MMM d, yyyy"


def popularity(games: DataFrame) -> DataFrame:
    return games.withColumn("popularity", compact_number("playing"))


def exploded(games: DataFrame, list_col: str, name: str) -> DataFrame:
    """One row per stripped list item, named ``name``."""
    return games.withColumn(name, F.explode(split_stripped_list(list_col)))


def _top_title(games: DataFrame, list_col: str, name: str) -> DataFrame:
    rows = exploded(popularity(games), list_col, name).filter(F.col("popularity").isNotNull())
    best = first_row_per_group(
        rows, [name], [-F.col("popularity"), F.col("title")], ["title", "popularity"]
    )
    return best.select("title", name, "popularity")


def top_game_per_genre(games: DataFrame) -> DataFrame:
    """Most-played title per genre; ties go to the smallest title."""
    return _top_title(games, "genres", "genre")


def top_game_per_team(games: DataFrame) -> DataFrame:
    """Most-played title per development team; ties go to the smallest title."""
    return _top_title(games, "team", "team_name").withColumnRenamed("team_name", "team")


def top_games_per_genre_with_ties(games: DataFrame) -> DataFrame:
    """Every title tied for a genre's highest popularity, once each."""
    rows = exploded(popularity(games), "genres", "genre").select("genre", "title", "popularity")
    return rows_at_group_max(rows, ["genre"], "popularity").distinct()


def genre_review_summary(games: DataFrame) -> DataFrame:
    """Mean rating and mean stripped review-cell length per genre."""
    measured = games.select("genres", "rating", F.length(strip_list_chars("reviews")).alias("review_length"))
    return exploded(measured, "genres", "genre").groupBy("genre").agg(
        F.avg("rating").alias("avg_rating"),
        F.avg("review_length").alias("avg_review_length"),
    )


def team_summary(games: DataFrame) -> DataFrame:
    """Rows, mean rating and peak popularity per team."""
    rows = exploded(popularity(games), "team", "team_name")
    return rows.groupBy(F.col("team_name").alias("team")).agg(
        F.count("*").alias("n_games"),
        F.avg("rating").alias("avg_rating"),
        F.max("popularity").alias("max_popularity"),
    )


def row_hash() -> Column:
    """SHA-256 of everything in a catalog row but its ``game_id``; long texts are not shuffled to compare rows."""
    return F.sha2(F.to_json(F.struct(*NON_ID_COLUMNS)).cast("binary"), 256)


def distinct_catalog_rows(games: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of catalog rows that differ in more than their ``game_id``."""
    return games.select(row_hash().alias("_row"), *columns).dropDuplicates(["_row"]).drop("_row")


def game_genre_counts(games: DataFrame) -> DataFrame:
    """Distinct games, total players and mean rating per genre."""
    rows = exploded(popularity(distinct_catalog_rows(games, "genres", "playing", "rating")), "genres", "genre")
    return rows.groupBy("genre").agg(
        F.count("*").alias("n_games"),
        F.sum("popularity").alias("total_playing"),
        F.avg("rating").alias("avg_rating"),
    )


def duplicate_game_titles(games: DataFrame) -> DataFrame:
    """Titles on several rows, their distinct versions and smallest id."""
    return (
        games.groupBy("title")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(row_hash()).alias("n_versions"),
            F.min("game_id").alias("min_game_id"),
        )
        .filter(F.col("n_rows") > 1)
    )


def genre_review_keywords(games: DataFrame, k: int = 10, least_games: int = 5) -> DataFrame:
    """For each genre, the ``k`` words whose use is most its own.

    ``share`` is the part of all games with the word in their reviews that
    list the genre; words that fewer than ``least_games`` of its games use are
    left out.  A game's words are distinct, and repeated catalog rows are one
    game.  Each word is counted once for every genre of the game and once for
    the game itself, so the reviews are read a single time.
    """
    rows = distinct_catalog_rows(games, "genres", "reviews")
    own = F.array_distinct(words(F.regexp_replace("reviews", "'", "")))
    genres = F.coalesce(split_stripped_list("genres"), F.array().cast("array<string>"))
    used = rows.select(F.explode(own).alias("word"), F.array_append(genres, F.lit(None).cast("string")).alias("genres"))
    counts = used.select("word", F.explode("genres").alias("genre")).groupBy("word", "genre").agg(F.count("*").alias("n_games"))
    every = F.max(F.when(F.col("genre").isNull(), F.col("n_games")))
    own_counts = F.collect_list(F.when(F.col("genre").isNotNull() & (F.col("n_games") >= least_games), F.struct("genre", "n_games")))
    per_word = counts.groupBy("word").agg(every.alias("_all"), own_counts.alias("_genres"))
    shares = per_word.select("word", "_all", F.inline("_genres")).withColumn("share", F.col("n_games") / F.col("_all"))
    best = top_k_per_group(shares, ["genre"], [F.desc("share"), F.desc("n_games"), F.col("word")], k)
    return best.select("genre", "rank", "word", "n_games", "share")


def game_release_year_summary(games: DataFrame) -> DataFrame:
    """Distinct games and mean rating per release year."""
    year = F.regexp_extract("release_date", RELEASE_DATE_PATTERN, 2)
    rows = distinct_catalog_rows(games, "release_date", "rating").withColumn("year", year).filter(F.col("year") != "")
    return rows.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count("*").alias("n_games"), F.avg("rating").alias("avg_rating")
    )


def game_popularity_parsed(games: DataFrame) -> DataFrame:
    """Exact numbers behind the compact count strings of each game."""
    return games.select(
        "game_id",
        compact_number("playing").alias("playing_count"),
        compact_number("plays").alias("plays_count"),
        compact_number("backlogs").alias("backlog_count"),
        compact_number("wishlist").alias("wishlist_count"),
    )


def ingest_games(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed catalog with real lists and numbers, and its quarantine.

    Returns ``(typed, quarantine)``; the typed table keeps every row, with
    ``parse_error`` set where a list cell did not read as a list literal.
    """
    teams = parse_list_literal("team")
    genres = parse_list_literal("genres")
    reviews = parse_list_literal("reviews")
    release = F.when(
        F.col("release_date").rlike(RELEASE_DATE_PATTERN),
        F.try_to_date(F.col("release_date"), RELEASE_DATE_FORMAT),
    )
    parsed = games.select(
        "*", teams.alias("_teams"), genres.alias("_genres"), reviews.alias("_reviews")
    )
    typed = parsed.select(
        "game_id",
        "title",
        release.alias("release_date"),
        F.col("_teams.items").alias("teams"),
        "rating",
        compact_number("times_listed").alias("times_listed"),
        compact_number("n_reviews").alias("n_reviews"),
        F.col("_genres.items").alias("genres"),
        "summary",
        F.col("_reviews.items").alias("reviews"),
        compact_number("plays").alias("plays"),
        compact_number("playing").alias("playing"),
        compact_number("backlogs").alias("backlogs"),
        compact_number("wishlist").alias("wishlist"),
        (~(F.col("_teams.ok") & F.col("_genres.ok") & F.col("_reviews.ok"))).alias("parse_error"),
    )
    quarantine = parsed.filter(
        ~(F.col("_teams.ok") & F.col("_genres.ok") & F.col("_reviews.ok"))
    ).select(games.columns)
    return typed, quarantine


def team_collaboration_components(games: DataFrame) -> DataFrame:
    """Teams linked through games they made together, as components named by
    their smallest team.

    Each game links its teams to the game's smallest team (a star), built in
    the row itself, so no all-pairs expansion or per-game shuffle is needed.
    """
    teams = F.array_distinct(F.filter(parse_list_literal("team")["items"], lambda t: t.isNotNull()))
    ensure_spark_checkpoint_dir(games.sparkSession)
    credited = games.select(teams.alias("teams")).filter(F.size("teams") > 0).checkpoint()
    vertices = credited.select(F.explode("teams").alias("vertex")).distinct()
    hub = F.array_min("teams")
    edges = credited.select(
        F.explode(
            F.transform(
                F.filter("teams", lambda t: t != hub),
                lambda t: F.struct(t.alias("src"), hub.alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("n_teams"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("team"), "component", "n_teams"
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each job returns, used by the tests.

_POP = """CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]+)?K?') THEN
  CASE WHEN {c} LIKE '%K' THEN CAST(CAST(rtrim({c}, 'K') AS DECIMAL(38,9)) * 1000 AS DOUBLE)
       ELSE CAST(CAST({c} AS DECIMAL(38,9)) AS DOUBLE) END END"""


def _split(c: str) -> str:
    return f"unnest(list_distinct(string_split(regexp_replace({c}, '[\\[\\]'']', '', 'g'), ', ')))"


TOP_GAME_PER_GENRE_SQL = f"""
WITH r AS (SELECT title, {_split('genres')} AS genre, {_POP.format(c='playing')} AS popularity FROM games)
SELECT title, genre, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, title) AS rn
  FROM r WHERE popularity IS NOT NULL)
WHERE rn = 1
"""

TOP_GAME_PER_TEAM_SQL = f"""
WITH r AS (SELECT title, {_split('team')} AS team, {_POP.format(c='playing')} AS popularity FROM games)
SELECT title, team, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY popularity DESC, title) AS rn
  FROM r WHERE popularity IS NOT NULL)
WHERE rn = 1
"""

TOP_GAMES_PER_GENRE_WITH_TIES_SQL = f"""
WITH r AS (SELECT title, {_split('genres')} AS genre, {_POP.format(c='playing')} AS popularity FROM games),
m AS (SELECT genre, MAX(popularity) AS top FROM r GROUP BY genre)
SELECT DISTINCT r.genre, r.title, r.popularity FROM r JOIN m ON r.genre = m.genre AND r.popularity = m.top
"""

GENRE_REVIEW_SUMMARY_SQL = f"""
WITH r AS (SELECT {_split('genres')} AS genre, rating,
  length(regexp_replace(reviews, '[\\[\\]'']', '', 'g')) AS len FROM games)
SELECT genre, AVG(rating) AS avg_rating, AVG(len) AS avg_review_length FROM r GROUP BY genre
"""

TEAM_SUMMARY_SQL = f"""
WITH r AS (SELECT {_split('team')} AS team, rating, {_POP.format(c='playing')} AS popularity FROM games)
SELECT team, COUNT(*) AS n_games, AVG(rating) AS avg_rating, MAX(popularity) AS max_popularity
FROM r GROUP BY team
"""

_DISTINCT_ROWS = "(SELECT DISTINCT " + ", ".join(NON_ID_COLUMNS) + " FROM games)"

GAME_GENRE_COUNTS_SQL = f"""
WITH r AS (SELECT {_split('genres')} AS genre, rating, {_POP.format(c='playing')} AS popularity
  FROM {_DISTINCT_ROWS})
SELECT genre, COUNT(*) AS n_games, SUM(popularity) AS total_playing, AVG(rating) AS avg_rating
FROM r GROUP BY genre
"""

DUPLICATE_GAME_TITLES_SQL = f"""
SELECT title, COUNT(*) AS n_rows, COUNT(DISTINCT ({', '.join(NON_ID_COLUMNS)})) AS n_versions,
       MIN(game_id) AS min_game_id
FROM games GROUP BY title HAVING COUNT(*) > 1
"""

GAME_RELEASE_YEAR_SUMMARY_SQL = f"""
SELECT CAST(regexp_extract(release_date, '{RELEASE_DATE_PATTERN}', 2) AS INTEGER) AS year,
       COUNT(*) AS n_games, AVG(rating) AS avg_rating
FROM {_DISTINCT_ROWS}
WHERE regexp_matches(release_date, '{RELEASE_DATE_PATTERN}')
GROUP BY 1
"""

GAME_POPULARITY_PARSED_SQL = f"""
SELECT game_id, {_POP.format(c='playing')} AS playing_count, {_POP.format(c='plays')} AS plays_count,
  {_POP.format(c='backlogs')} AS backlog_count, {_POP.format(c='wishlist')} AS wishlist_count
FROM games
"""

GENRE_REVIEW_KEYWORDS_SQL = f"""
WITH g AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * EXCLUDE (game_id) FROM games)),
w AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower(replace(reviews, '''', '')), '[\\p{{L}}\\p{{N}}]+')) AS word FROM g),
used AS (SELECT word, COUNT(*) AS n FROM w GROUP BY word),
per AS (
  SELECT genre, word, COUNT(*) AS n_games
  FROM w JOIN (SELECT id, {_split('genres')} AS genre FROM g) USING (id) GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT genre, CAST(rank AS INTEGER) AS rank, word, n_games, share FROM (
  SELECT *, n_games / n AS share, row_number() OVER (PARTITION BY genre ORDER BY n_games / n DESC, n_games DESC, word) AS rank
  FROM per JOIN used USING (word))
WHERE rank <= 10
"""
