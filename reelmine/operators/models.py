"""Learned models: rating prediction and taste clusters.

Both are fitted with Spark: the rating model is a handful of grouped
aggregations (global mean plus regularized movie and user offsets), and the
clusters use ``pyspark.ml`` feature and clustering stages.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.joins import dealt_by, lookup_join
from reelmine.operators.quality import EVENT_KEY, dedupe_rating_events
from reelmine.session import new_run_dir

# 2013-01-01T00:00:00Z: ratings made before it train, later ones are held out.
HOLDOUT_EPOCH = 1356998400
RATING_MIN, RATING_MAX = 0.5, 5.0


def holdout_split(ratings: DataFrame, cutoff_epoch: int = HOLDOUT_EPOCH) -> tuple[DataFrame, DataFrame]:
    """(train, test): deduplicated events before and after the cutoff.

    Test rows keep only users and movies that occur in training.
    """
    rows = ratings.filter(F.col("rating").isNotNull() & F.col("movie_id").isNotNull() & F.col("rated_epoch").isNotNull())
    path = new_run_dir(ratings.sparkSession, "holdout_split")
    dedupe_rating_events(dealt_by(rows, "user_id", "movie_id")).select(*EVENT_KEY).write.parquet(path)
    events = ratings.sparkSession.read.parquet(path)
    train = events.filter(F.col("rated_epoch") < cutoff_epoch)
    later = events.filter(F.col("rated_epoch") >= cutoff_epoch)
    known = dealt_by(later, "user_id").join(train.select("user_id").distinct(), "user_id", "left_semi")
    return train, lookup_join(known, train.select("movie_id").distinct(), "movie_id", "left_semi")


def fit_offsets(train: DataFrame, movie_reg: float = 10.0, user_reg: float = 10.0, rounds: int = 3):
    """Fit ``rating ~ mean + movie offset + user offset`` by alternating shrunk means.

    Ratings outside the star range are left out of the fit as feed errors.
    Returns (mean, movie offsets, user offsets); the offsets are DataFrames
    keyed by movie_id (``bm``) and user_id (``bu``).
    """
    spark, run = train.sparkSession, new_run_dir(train.sparkSession, "fit_offsets")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    def offset(known: str, reg: float) -> Column:
        return F.sum(F.col("rating") - mu - F.col(known)) / (F.count(F.lit(1)) + reg)

    t = saved(train.filter(F.col("rating").between(RATING_MIN, RATING_MAX)).select("user_id", "movie_id", "rating"), "ratings")
    mu = t.agg(F.avg("rating")).first()[0]
    by_user = dealt_by(t, "user_id")
    movies = users = None
    for n in range(rounds):
        rated = by_user.join(users, "user_id") if n else t.withColumn("bu", F.lit(0.0))
        movies = saved(rated.groupBy("movie_id").agg(offset("bu", movie_reg).alias("bm")), f"movies_{n}")
        users = saved(lookup_join(by_user, movies, "movie_id").groupBy("user_id").agg(offset("bm", user_reg).alias("bu")), f"users_{n}")
    return mu, movies, users


def last_pair_ratings(train: DataFrame) -> DataFrame:
    """Each user's latest training rating of each movie (``prev``)."""
    return (
        dealt_by(train.filter(F.col("rating").between(RATING_MIN, RATING_MAX)), "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(F.max_by("rating", "rated_epoch").alias("prev"))
    )


def predict(
    test: DataFrame,
    mu: float,
    movies: DataFrame,
    users: DataFrame,
    prev: DataFrame | None = None,
    prev_weight: float = 0.5,
) -> DataFrame:
    """Predictions clipped to the star range; unknown offsets count as 0.

    When the user rated the same movie in training (a later re-rating), the
    prediction blends that earlier rating in with weight ``prev_weight``:
    re-ratings stay close to the earlier score.
    """
    base = F.lit(mu) + F.coalesce("bm", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0))
    joined = lookup_join(test.join(users, "user_id", "left"), movies, "movie_id", "left")
    raw = base
    if prev is not None:
        joined = joined.join(prev, ["user_id", "movie_id"], "left")
        raw = F.coalesce(F.col("prev") * prev_weight + base * (1.0 - prev_weight), base)
    return (
        joined
        .select(
            "user_id",
            "movie_id",
            "rated_epoch",
            "rating",
            F.least(F.greatest(raw, F.lit(RATING_MIN)), F.lit(RATING_MAX)).alias("prediction"),
        )
    )


def taste_clusters(ratings: DataFrame, n_movies: int = 50, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster users by which of the ``n_movies`` most widely rated movies they rated.

    Each user becomes a binary vector over the movies rated by the most users
    (``CountVectorizer`` picks them by document frequency) and k-means groups
    the vectors. Returns user_id, cluster and n_popular, the number of those
    popular movies the user rated.
    """
    baskets = (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(F.col("movie_id").cast("string")).alias("movies"))
    )
    cv = CountVectorizer(inputCol="movies", outputCol="features", vocabSize=n_movies, binary=True)
    vectors = cv.fit(baskets).transform(baskets).select("user_id", "features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    ones = F.aggregate(vector_to_array("features"), F.lit(0.0), lambda acc, x: acc + x)
    return model.transform(vectors).select(
        "user_id", F.col("cluster").cast("int").alias("cluster"), ones.cast("int").alias("n_popular")
    )
