"""Jobs that summarize, standardize and split the rating matrix."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.numeric import stable_stddev, random_key, z_score
from modelyard.models.biases import HIGHEST_RATING, LOWEST_RATING, PAIR_KEY
from modelyard.operators.ranking import add_sequential_ids
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

VALIDATION_SHARE = Fraction(1, 10)


def is_valid_training_rating() -> Column:
    """Match training rows whose rating is in range, including duplicate user-movie pairs."""
    return (F.col("split") == "train") & F.col("rating").between(
        LOWEST_RATING, HIGHEST_RATING
    )


def select_training_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid_training_rating()).select(
        "rating_id", *PAIR_KEY, "rating"
    )


def select_test_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("split") == "test").select("rating_id", *PAIR_KEY)


def rating_matrix_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating matrix per split.

    Reports row and distinct id counts, maximum ids, and counts of ids with no profile or no
    valid training rating.
    """
    ratings = read_table(spark, data_dir, "ratings")

    def summarize_ids(entity: str, profile_table: str) -> DataFrame:
        id_col = f"{entity}_id"
        ids = ratings.groupBy("split", id_col).agg(
            F.count_if(is_valid_training_rating()).alias("n_known")
        )
        ids = ids.withColumn(
            "n_known", F.sum("n_known").over(Window.partitionBy(id_col))
        )
        profiles = read_table(spark, data_dir, profile_table).select(
            id_col, F.lit(1).alias("profile")
        )
        return (
            ids.join(profiles, id_col, "left")
            .groupBy("split")
            .agg(
                F.count("*").alias(f"n_{entity}s"),
                F.max(id_col).alias(f"max_{id_col}"),
                F.count_if(F.isnull("profile")).alias(f"{entity}s_without_profile"),
                F.count_if(F.col("n_known") == 0).alias(f"unseen_{entity}s"),
            )
        )

    pair_counts = ratings.groupBy("split", *PAIR_KEY).count()
    split_counts = pair_counts.groupBy("split").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_pairs")
    )
    summary = split_counts.join(summarize_ids("user", "viewers"), "split")
    return summary.join(summarize_ids("movie", "movies"), "split").select(
        "split",
        "n_rows",
        "n_users",
        "n_movies",
        "n_pairs",
        "max_user_id",
        "max_movie_id",
        "users_without_profile",
        "movies_without_profile",
        "unseen_users",
        "unseen_movies",
    )


def standardize_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert training ratings to z-scores and write `scaler` for the inverse transform."""
    ratings = select_training_ratings(read_table(spark, data_dir, "ratings"))
    store = Store.for_job(spark, data_dir, output_dir, "standardize_ratings")
    scaler = ratings.agg(
        F.avg("rating").alias("rating_mean"),
        stable_stddev("rating").alias("rating_std"),
    )
    mean, std = (
        F.lit(value).cast("double")
        for value in store.write_table("scaler", scaler).first()
    )
    z = z_score(F.col("rating"), mean, std)
    return ratings.select(
        "rating_id", z.alias("z"), mean.alias("rating_mean"), std.alias("rating_std")
    )


def split_ratings(spark: SparkSession, data_dir: str, *, seed: int = 1) -> DataFrame:
    """Randomly order the training ratings and hold out exactly the first 10%, rounded down."""
    ratings = select_training_ratings(read_table(spark, data_dir, "ratings"))
    shuffled = add_sequential_ids(
        ratings, [random_key(seed, "rating_id")], "shuffle_no", 0, total="n"
    )
    n_held_out = F.floor(
        F.col("n") * VALIDATION_SHARE.numerator / VALIDATION_SHARE.denominator
    )
    return shuffled.withColumn("held_out", F.col("shuffle_no") < n_held_out).drop("n")
