"""What users like: films to recommend, and films with the same fans.

Both jobs use each user's current rating of a film (the latest one, and of
several at that time the highest) and only films of the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.numbering import dense_numbers
from quarry.operators.overlap import SETS_PER_STRIP, most_overlapping
from quarry.operators.products import best_new_items
from quarry.operators.ranking import top_k_per_group
from quarry.plans.films import latest_ratings
from quarry.session import ensure_spark_checkpoint_dir

#: Number of the user who stands for all without training ratings; it rates each film as films are rated on average.
TYPICAL_USER = 0
#: Mean ratings of films count as if so many further users had given the overall mean.
TYPICAL_WEIGHT = 5
#: Ratings that one task works on while factors are fitted.
RATINGS_PER_BLOCK = 1_000_000


def current_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating``: one row for each catalog film that a user rated."""
    return latest_ratings(ratings).join(movies.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id", "rating")


@dataclass
class TasteModel:
    """Factors of users and films, the numbers under which they are kept, and the mean rating they add to."""

    factors: ALSModel
    users: DataFrame
    films: DataFrame
    mean: float

    def save(self, path: str) -> None:
        """Write the model to a new folder, from which ``load_tastes`` reads it."""
        self.factors.save(f"{path}/factors")
        self.users.write.parquet(f"{path}/users")
        self.films.write.parquet(f"{path}/films")
        self.users.sparkSession.createDataFrame([(self.mean,)], "mean double").write.parquet(f"{path}/mean")


def load_tastes(spark: SparkSession, path: str) -> TasteModel:
    read = spark.read.parquet
    return TasteModel(ALSModel.load(f"{path}/factors"), read(f"{path}/users"), read(f"{path}/films"), read(f"{path}/mean").first()["mean"])


def fit_tastes(rated: DataFrame, rank: int = 10, regularisation: float = 0.2, iterations: int = 10) -> TasteModel:
    """Factorise ``user_id, movie_id, rating`` (one row a pair, at least one row)."""
    users, films = dense_numbers(rated, "user_id"), dense_numbers(rated, "movie_id")
    rows, mean = rated.agg(F.count("*"), F.avg("rating")).first()
    numbered = rated.join(users.withColumnRenamed("number", "user"), "user_id").join(films.withColumnRenamed("number", "film"), "movie_id")
    known = numbered.select(F.col("user").cast("int"), F.col("film").cast("int"), (F.col("rating") - mean).alias("over"))
    typical = known.groupBy("film").agg((F.sum("over") / (F.count("*") + TYPICAL_WEIGHT)).alias("over"))
    blocks = max(4, rows // RATINGS_PER_BLOCK)
    als = ALS(userCol="user", itemCol="film", ratingCol="over", rank=rank, regParam=regularisation, maxIter=iterations, numUserBlocks=blocks, numItemBlocks=blocks, seed=1)
    return TasteModel(als.fit(known.unionByName(typical.select(F.lit(TYPICAL_USER).alias("user"), "film", "over"))), users, films, mean)


def predict_ratings(model: TasteModel, pairs: DataFrame) -> DataFrame:
    """``user_id, movie_id, predicted`` for each pair: never null.

    A user without training ratings is taken as a typical one, a film without
    any has the mean rating.
    """
    user, film = F.coalesce("user", F.lit(TYPICAL_USER)).cast("int"), F.coalesce("film", F.lit(TYPICAL_USER)).cast("int")
    numbered = (
        pairs.select("user_id", "movie_id")
        .join(model.users.withColumnRenamed("number", "user"), "user_id", "left")
        .join(model.films.withColumnRenamed("number", "film"), "movie_id", "left")
    )
    scored = model.factors.transform(numbered.withColumns({"user": user, "film": film}))
    over = F.nanvl(F.col("prediction").cast("double"), F.lit(0.0))
    return scored.select("user_id", "movie_id", (over + model.mean).alias("predicted"))


def recommend_films(model: TasteModel, rated: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, movie_id, predicted``: for each user of ``rated``, the ``k`` films
    with the highest predicted rating that the user has not rated.

    Films that nobody rated in training are not recommended.
    """
    ensure_spark_checkpoint_dir(rated.sparkSession)
    films = model.films.join(model.factors.itemFactors.withColumnRenamed("id", "number"), "number")
    known = rated.join(model.films, "movie_id", "left").groupBy("user_id").agg(F.collect_set(F.col("number").cast("int")).alias("numbers"))
    numbered = known.join(model.users, "user_id", "left").withColumn("id", F.coalesce("number", F.lit(TYPICAL_USER)).cast("int"))
    users = numbered.join(model.factors.userFactors, "id").select(F.col("user_id").alias("id"), F.col("features").alias("vector"), "numbers")
    found = best_new_items(users.checkpoint(), films.select(F.col("movie_id").alias("id"), F.col("features").alias("vector"), "number"), k)
    best = top_k_per_group(found.withColumnRenamed("item_id", "movie_id"), ["user_id"], [F.desc("score"), F.col("movie_id")], k)
    return best.select("user_id", "rank", "movie_id", (F.col("score") + model.mean).alias("predicted"))


def similar_movies(movies: DataFrame, ratings: DataFrame, k: int = 10, least_both: int = 5, liked: float = 4.0, chunk: int = SETS_PER_STRIP) -> DataFrame:
    """For each film, the ``k`` films whose fans overlap most with its own.

    Similarity is the number of users who like both films over those who like
    at least one.  Users are numbered, so that a film's fans are a list of
    small numbers, and a task finds the matches of about ``chunk`` films.  Films
    with too few fans to share ``least_both`` are left out beforehand.
    """
    ensure_spark_checkpoint_dir(movies.sparkSession)
    likes = current_ratings(movies, ratings).where(F.col("rating") >= liked).select("user_id", "movie_id").checkpoint()
    numbered = likes.join(dense_numbers(likes, "user_id", first=0), "user_id")
    fans = numbered.groupBy(F.col("movie_id").alias("id")).agg(F.collect_list(F.col("number").cast("int")).alias("members"))
    best = most_overlapping(fans.where(F.size("members") >= least_both).checkpoint(), k, least_both, chunk)
    ranked = top_k_per_group(best, ["id"], [F.desc("similarity"), F.col("other")], k)
    return ranked.select(F.col("id").alias("movie_id"), "rank", F.col("other").alias("similar_movie_id"), "similarity", "n_both")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what a job returns, used by the tests.

SIMILAR_MOVIES_SQL = """
WITH likes AS (
  SELECT user_id, movie_id FROM ratings
  WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)
  GROUP BY user_id, movie_id HAVING arg_max(rating, (rated_at, rating)) >= 4.0
), fans AS (SELECT movie_id, COUNT(*) AS n FROM likes GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, COUNT(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 5
), scored AS (
  SELECT p.*, n_both / (f.n + g.n - n_both) AS similarity
  FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans g ON g.movie_id = p.similar_movie_id
)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_movie_id, similarity, n_both FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS rank FROM scored)
WHERE rank <= 10
"""
