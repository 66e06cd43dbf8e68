"""User and movie biases of a rating table with `user_id`, `movie_id` and `rating`."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.limits import GROUP_ROWS
from modelyard.models.pair_grid import grid_cell, grid_line
from modelyard.operators.columns import union_splits
from modelyard.operators.joins import lookup_join
from modelyard.session import (
    get_parallelism,
    fixed_plans,
    materialize,
    release_checkpoints,
    settle,
)

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Default global mean when there are no ratings.
NEUTRAL_RATING = 3.0

PAIR_KEY = ["user_id", "movie_id"]

# Ids per task, as a multiple of `GROUP_ROWS`. Biases are scalars, so a task can hold more of them.
CELL_ID_GROUPS = 10


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Return a materialized table of `n_ratings` and mean `rating` per user and movie."""
    agg_exprs = F.count("*").alias("n_ratings"), F.avg("rating").alias("rating")
    return settle(ratings.groupBy(*PAIR_KEY).agg(*agg_exprs))


@dataclass(frozen=True)
class BiasModel:
    """Baseline model: a global mean, movie biases, and user biases fitted to the residuals."""

    mean: float
    biases: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, key: str) -> "BiasModel":
        agg_exprs = F.count("*").alias("n"), F.sum("rating").alias("total")
        sums = materialize(ratings.groupBy("movie_id").agg(*agg_exprs))
        mean = sums.agg(
            F.coalesce(F.sum("total") / F.sum("n"), F.lit(NEUTRAL_RATING))
        ).first()[0]
        movies = sums.select(
            "movie_id", (F.col("total") / F.col("n") - mean).alias("bias")
        )
        user_bias = F.avg(F.col("rating") - mean - F.col("bias"))
        users = (
            lookup_join(ratings, movies, ["movie_id"], [key])
            .groupBy("user_id")
            .agg(user_bias)
        )
        biases = union_splits(
            "kind", user=users.toDF("id", "bias"), movie=movies.toDF("id", "bias")
        )
        return cls(mean, materialize(biases))

    def to_table(self) -> DataFrame:
        return self.biases.withColumn("rating_mean", F.lit(self.mean))

    @classmethod
    def from_table(cls, table: DataFrame) -> "BiasModel":
        first = table.select("rating_mean").first()
        return cls(
            first.rating_mean if first else NEUTRAL_RATING, table.drop("rating_mean")
        )

    def score(self, pairs: DataFrame, key: str) -> DataFrame:
        """Add the unclipped `score` and a `cold_start` flag for unseen ids, which get bias 0."""
        scored = pairs
        for kind in ("user", "movie"):
            lookup = self.biases.filter(F.col("kind") == kind).select("id", "bias")
            scored = lookup_join(
                scored, lookup.toDF(f"{kind}_id", f"{kind}_bias"), [f"{kind}_id"], [key]
            )
        score = self.mean + F.zeroifnull("movie_bias") + F.zeroifnull("user_bias")
        cold_start = F.isnull("user_bias") | F.isnull("movie_bias")
        return scored.select(
            *pairs.columns, score.alias("score"), cold_start.alias("cold_start")
        )


def _conjugate_gradient(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve a symmetric linear system whose vectors are DataFrame columns, adding `solution`.

    `system` holds each equation's `diagonal`, and its right-hand side in `residual`. `matvec` must
    add `response`, the product of the matrix and the `probe` column. This variant needs one
    reduction per iteration (Chronopoulos and Gear 1989). It stops when every
    |residual / diagonal| is within `tolerance`.
    """
    residual, probe, response = map(F.col, ("residual", "probe", "response"))
    solution, direction, a_direction = map(F.col, ("solution", "path", "effect"))
    system = system.withColumns(
        dict.fromkeys(("solution", "path", "effect"), F.lit(0.0))
    )
    alpha, prev_rho = 1.0, float("inf")
    for _ in range(max_steps):
        system = settle(
            matvec(system.withColumn("probe", residual / F.col("diagonal")))
        )
        agg_exprs = (
            F.sum(probe * residual),
            F.sum(probe * response),
            F.max(F.abs(probe)),
        )
        rho, curvature, max_error = system.agg(*agg_exprs).first()
        if max_error is None or max_error <= tolerance:
            return system
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / alpha)
        prev_rho = rho
        direction_cols = {
            "path": probe + beta * direction,
            "effect": response + beta * a_direction,
        }
        step_cols = {
            "solution": solution + alpha * direction,
            "residual": residual - alpha * a_direction,
        }
        system = system.withColumns(direction_cols).withColumns(step_cols)
    raise RuntimeError(f"the solver did not converge in {max_steps} steps")


def least_squares_biases(ratings: DataFrame, tolerance: float) -> DataFrame:
    """Return `n_ratings` and `fitted`, the sum of the jointly fitted biases, per rated pair.

    Given the movie biases, a user's bias is a simple mean, so only the movie biases are solved for,
    until no movie's mean error exceeds `tolerance`. Pairs stay partitioned by grid cell, and each
    iteration shuffles to a cell only the values of its own users and movies.
    """
    spark = ratings.sparkSession
    rated = aggregate_ratings(ratings)
    n = F.col("n_ratings")
    user_mean = F.col("user_mean")
    n_users, n_movies = (rated.select(key).distinct().count() for key in PAIR_KEY)
    grid_size = math.ceil(
        (n_users + n_movies) / (CELL_ID_GROUPS * GROUP_ROWS.get(spark))
    )
    n_cells = max(get_parallelism(spark), grid_size**2)
    with fixed_plans(spark):
        pairs = settle(
            rated.withColumn("cell", grid_cell(n_cells)).repartitionById(
                n_cells, "cell"
            )
        )
    release_checkpoints(rated)

    def join_by_cell(df: DataFrame, key: str, values: DataFrame) -> DataFrame:
        replicated = values.withColumn("cell", F.explode(grid_line(n_cells, key)))
        return df.join(
            replicated.repartitionById(n_cells, "cell").hint("shuffle_hash"),
            ["cell", key],
        )

    join_users, join_movies = (partial(join_by_cell, pairs, key) for key in PAIR_KEY)

    def average_by_user(df: DataFrame, value: Column) -> DataFrame:
        return df.groupBy("user_id").agg(
            (F.sum(n * value) / F.sum(n)).alias("user_mean")
        )

    def matvec(movies: DataFrame) -> DataFrame:
        users = average_by_user(
            join_movies(movies.select("movie_id", "probe")), F.col("probe")
        )
        user_terms = (
            join_users(users)
            .groupBy("movie_id")
            .agg(F.sum(n * user_mean).alias("echo"))
        )
        response = F.col("diagonal") * F.col("probe") - F.col("echo")
        # Union and aggregate, since a join would square the plan's size estimate every iteration.
        unioned = movies.drop("response").unionByName(
            user_terms, allowMissingColumns=True
        )
        agg_exprs = (
            F.max(name).alias(name) for name in unioned.columns if name != "movie_id"
        )
        merged = unioned.groupBy("movie_id").agg(*agg_exprs).dropna(subset="echo")
        return merged.withColumn("response", response).drop("echo")

    by_movie = join_users(average_by_user(pairs, F.col("rating"))).groupBy("movie_id")
    system = by_movie.agg(
        F.sum(n).alias("diagonal"),
        F.sum(n * (F.col("rating") - user_mean)).alias("residual"),
    )
    # In exact arithmetic, even the sparsest rating graph needs at most `n_movies` iterations.
    movies = _conjugate_gradient(
        system, matvec, tolerance, max_steps=100 + 10 * n_movies
    )
    with_bias = join_movies(movies.select("movie_id", F.col("solution").alias("bias")))
    users = average_by_user(with_bias, F.col("rating") - F.col("bias"))
    fitted = join_by_cell(with_bias, "user_id", users)
    return fitted.select(
        *PAIR_KEY, "n_ratings", (F.col("bias") + user_mean).alias("fitted")
    )
