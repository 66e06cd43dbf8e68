"""Bias-only rating models, used as baselines for the factor models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import clip
from modelyard.models.biases import (
    HIGHEST_RATING,
    LOWEST_RATING,
    BiasModel,
    least_squares_biases,
)
from modelyard.operators.evaluation import regression_errors
from modelyard.operators.joins import lookup_join
from modelyard.operators.splits import tail_holdout
from modelyard.plans.ratings.matrix import VALIDATION_SHARE, select_training_ratings
from modelyard.plans.ratings.profiles import genre_names
from modelyard.sources.tables import read_table


def rating_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's error per genre, holding out the latest 10% of training ratings.

    A rating counts under each of its movie's genres, or under the empty string if there are none.
    """
    ratings = select_training_ratings(read_table(spark, data_dir, "ratings"))
    is_holdout = tail_holdout(ratings, "rating_id", VALIDATION_SHARE)
    model = BiasModel.fit(ratings.filter(~is_holdout), "rating_id")
    scored = model.score(ratings.filter(is_holdout), "rating_id")
    genres = read_table(spark, data_dir, "movies").select(
        "movie_id", genre_names().alias("genres")
    )
    by_genre = lookup_join(scored, genres, ["movie_id"], ["rating_id"]).select(
        F.explode_outer("genres").alias("genre"),
        "rating",
        clip(F.col("score"), LOWEST_RATING, HIGHEST_RATING).alias("predicted"),
    )
    errors = regression_errors(
        by_genre.fillna({"genre": ""}), ["genre"], "rating", "predicted"
    )
    return errors.withColumnRenamed("n", "n_ratings")


def fit_rating_biases(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1e-9
) -> DataFrame:
    """Jointly fit user and movie biases and return the fitted value for each rated pair."""
    return least_squares_biases(
        select_training_ratings(read_table(spark, data_dir, "ratings")), tolerance
    )
