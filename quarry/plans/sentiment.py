"""Tweet sentiment classifier with Spark ML.

Only the tweet text informs a prediction: words (Unicode letters, digits,
apostrophes, hashtags) are hashed into a fixed-width term-count vector and a
multinomial naive Bayes model is fitted.  Fitting is one distributed
aggregation over the training rows, and the model size is fixed by the
feature width (classes x features), not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}#_']+"


def distinct_tweets(tweets: DataFrame) -> DataFrame:
    """One row per tweet id; replayed copies are identical."""
    return tweets.groupBy("tweet_id").agg(F.first("tweet").alias("tweet"), F.first("sentiment").alias("sentiment"))


def held_out(tweets: DataFrame) -> DataFrame:
    return tweets.filter(F.col("tweet_id") % 5 == 0)


def training(tweets: DataFrame) -> DataFrame:
    return tweets.filter(F.col("tweet_id") % 5 != 0)


def fit_sentiment_model(train: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0) -> PipelineModel:
    """Fit text -> sentiment on rows with ``tweet`` and ``sentiment``."""
    train = train.filter(F.col("sentiment").isNotNull()).withColumn("tweet", F.coalesce("tweet", F.lit("")))
    labels = StringIndexer(inputCol="sentiment", outputCol="label").fit(train)
    stages = [
        RegexTokenizer(inputCol="tweet", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels),
    ]
    return Pipeline(stages=stages).fit(labels.transform(train))


def predict(model: PipelineModel, tweets: DataFrame) -> DataFrame:
    """``tweet_id, predicted`` for tweets with a ``tweet`` text."""
    scored = model.transform(tweets.withColumn("tweet", F.coalesce("tweet", F.lit(""))))
    return scored.select("tweet_id", "predicted")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
