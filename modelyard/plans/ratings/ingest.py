"""Ingestion jobs for the rating, pair, viewer and movie files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.columns import rebase_id, union_splits
from modelyard.plans.ratings.matrix import is_valid_training_rating
from modelyard.sources.files import read_csv_table, read_delimited
from modelyard.sources.store import Store

# Input file schemas. Column names match the file headers.
PAIR_FILE_SCHEMA = "RowID bigint, UserID bigint, MovieID bigint"
RATING_FILE_SCHEMA = f"{PAIR_FILE_SCHEMA}, Rating double"
VIEWER_FILE_SCHEMA = "UserID bigint, Gender string, Age int, Occupation int"
MOVIE_FILE_SCHEMA = "movieID bigint, Title string, Genres string"
PROFILE_SEPARATOR = "::"


def ingest_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ratings_file: str = "ratings.csv",
    pairs_file: str = "pairs.csv",
) -> DataFrame:
    """Load and validate the rating and pair CSV files, adding zero-based user and movie indices.

    Writes valid rows to `ratings`, partitioned by split, and invalid rows to `quarantine`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "ingest_rating_files")
    df = union_splits(
        "split",
        train=read_csv_table(spark, f"{data_dir}/{ratings_file}", RATING_FILE_SCHEMA),
        test=read_csv_table(spark, f"{data_dir}/{pairs_file}", PAIR_FILE_SCHEMA),
    ).toDF("rating_id", "user_id", "movie_id", "rating", "split")
    df = df.withColumns(
        {
            f"{entity}_index": rebase_id(F.col(f"{entity}_id"))
            for entity in ("user", "movie")
        }
    )
    status = (
        F.when(F.isnull("user_index") | F.isnull("movie_index"), "bad_id")
        .when(is_valid_training_rating() | (F.col("split") == "test"), "ok")
        .otherwise("bad_rating")
    )
    validated = df.withColumn("status", status)
    is_valid = F.col("status") == "ok"
    valid, quarantined = store.write_tables(
        partition_by=["split"],
        ratings=validated.filter(is_valid),
        quarantine=validated.filter(~is_valid),
    )
    has_valid_ids = F.col("status") != "bad_id"
    return valid.union(quarantined).select(
        "rating_id",
        "split",
        "status",
        *(
            F.when(has_valid_ids, F.col(name)).alias(name)
            for name in ("user_index", "movie_index")
        ),
        F.when(is_valid, F.col("rating")).alias("rating"),
    )


def ingest_profile_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    viewers_file: str = "viewers.txt",
    movies_file: str = "movies.txt",
) -> DataFrame:
    """Load the viewer and movie files, which have unquoted fields delimited by `::`.

    Writes `viewers` and `movies`. Lines with the wrong number of fields go to `quarantine`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "ingest_profile_files")
    viewers = read_delimited(
        spark, f"{data_dir}/{viewers_file}", VIEWER_FILE_SCHEMA, PROFILE_SEPARATOR
    )
    viewers = viewers.toDF("id", "gender", "age", "occupation", "accepted", "line")
    movies = read_delimited(
        spark, f"{data_dir}/{movies_file}", MOVIE_FILE_SCHEMA, PROFILE_SEPARATOR
    )
    movies = movies.toDF("id", "title", "genres", "accepted", "line")
    quarantined = union_splits("kind", viewer=viewers, movie=movies).filter(
        ~F.col("accepted")
    )

    def select_valid_rows(df: DataFrame, id_col: str) -> DataFrame:
        return (
            df.filter("accepted")
            .drop("accepted", "line")
            .withColumnRenamed("id", id_col)
        )

    viewers, movies, quarantined = store.write_tables(
        viewers=select_valid_rows(viewers, "user_id"),
        movies=select_valid_rows(movies, "movie_id"),
        quarantine=quarantined.select(
            "kind", "id", "line", F.lit("wrong_field_count").alias("reason")
        ),
    )
    profiles = union_splits(
        "kind",
        viewer=viewers.withColumnRenamed("user_id", "id"),
        movie=movies.withColumnRenamed("movie_id", "id"),
    ).unionByName(quarantined, allowMissingColumns=True)
    is_valid = F.isnull("reason").alias("accepted")
    return profiles.select(
        "kind", "id", is_valid, "gender", "age", "occupation", "title", "genres"
    )
