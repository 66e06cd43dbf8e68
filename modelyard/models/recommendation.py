"""Exact top-k recommendations from a factor model, without scoring every user-movie pair.

Movies are ranked by potential score and split into tiles, which are searched in rank order.
A tile is pruned when the Cauchy-Schwarz bound from its largest bias and factor norm is below the
user's current k-th score (Teflioudi et al. 2015). User factors are shuffled once per band of
tiles, and only one band's replicated rows are on disk at a time.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from modelyard.functions.arrays import positions, root_mean_square
from modelyard.functions.matrices import (
    decode_blobs,
    flatten_lists,
    positions_in_runs,
    select_top_k_candidates,
)
from modelyard.functions.numeric import destandardize, hash_bucket
from modelyard.limits import TILE_ROWS
from modelyard.models.factorization import FactorModel
from modelyard.models.pair_grid import packed
from modelyard.operators.columns import create_small_table
from modelyard.operators.joins import lookup_join_by_ids
from modelyard.operators.ranking import add_sequential_ids, top_k
from modelyard.operators.tasks import map_blocks, reuse_freed_memory
from modelyard.session import get_parallelism, materialize, release_checkpoints, settle
from modelyard.sources.store import write_scratch_table

USERS_PER_CHUNK, USERS_PER_PRODUCT = 50_000, 256
BAND_TILES = 32
BOUND_SLACK = 1e-6

_RECOMMENDATION_SCHEMA = "user_id bigint, movie_id bigint, score double"


def _decode_terms(rows: pa.Table) -> np.ndarray:
    return decode_blobs(rows["terms"], np.float32).reshape(len(rows), -1)


def _find_candidate_users(
    users: pa.Table, user_terms: np.ndarray, movies: pa.Table, thresholds: np.ndarray
) -> np.ndarray:
    """Find users who may reach their threshold in a tile, by norm bound, then by float32 score."""
    movie_terms = _decode_terms(movies)
    min_scores = thresholds - np.asarray(users["bias"]) - BOUND_SLACK
    dot_bounds = np.asarray(users["norm"]) * np.max(movies["norm"].to_numpy())
    rounding_error = (
        (dot_bounds + np.abs(movie_terms[:, 0]).max())
        * movie_terms.shape[1]
        * np.finfo(np.float32).eps
    )
    candidates = np.flatnonzero(movie_terms[:, 0].max() + dot_bounds >= min_scores)
    batches = np.split(
        candidates, range(USERS_PER_PRODUCT, len(candidates), USERS_PER_PRODUCT)
    )
    max_scores = np.concatenate(
        [(user_terms[batch] @ movie_terms.T).max(axis=1) for batch in batches]
    )
    return candidates[max_scores + rounding_error[candidates] >= min_scores[candidates]]


def _top_k_in_band(users: pa.Table, band: pa.Table, k: int, tile_rows: int) -> pa.Table:
    """Return each user's top k unrated movies among those that reach the user's `threshold`."""
    reuse_freed_memory()
    band = band.sort_by("rank")
    user_terms = _decode_terms(users)
    biases = np.asarray(users["bias"])
    rated = users["rated"].combine_chunks()
    thresholds = np.asarray(users["threshold"]).copy()
    top_scores = np.full((len(users), k), -np.inf)
    top_ids = np.zeros((len(users), k), np.int64)
    for tile_start in range(0, len(band), tile_rows):
        movies = band.slice(tile_start, tile_rows).sort_by("movie_id")
        movie_terms = _decode_terms(movies).astype(float)
        movie_ids = np.asarray(movies["movie_id"])
        offset_to_column = np.argsort(movies["rank"])
        candidates = _find_candidate_users(users, user_terms, movies, thresholds)
        for batch_start in range(0, len(candidates), USERS_PER_PRODUCT):
            batch = candidates[batch_start : batch_start + USERS_PER_PRODUCT]
            scores = (
                user_terms[batch, 1:].astype(float) @ movie_terms[:, 1:].T
                + movie_terms[:, 0]
            )
            batch_rated = rated.take(batch)
            offsets = flatten_lists(batch_rated) - band["rank"][tile_start].as_py()
            in_tile = (offsets >= 0) & (offsets < len(movies))
            scores[
                pc.list_parent_indices(batch_rated).to_numpy()[in_tile],
                offset_to_column[offsets[in_tile]],
            ] = -np.inf
            min_scores = thresholds[batch] - biases[batch] - BOUND_SLACK
            rows, columns = select_top_k_candidates(
                -scores, k, np.nan_to_num(-min_scores)
            )
            merged_scores = np.append(
                top_scores[batch], scores[rows, columns] + biases[batch][rows]
            )
            merged_ids = np.append(top_ids[batch], movie_ids[columns])
            rows = np.append(np.arange(len(batch)).repeat(k), rows)
            order = np.lexsort((merged_ids, -merged_scores, rows))
            top_indices = order[positions_in_runs(rows[order]) < k].reshape(-1, k)
            top_scores[batch], top_ids[batch] = (
                merged_scores[top_indices],
                merged_ids[top_indices],
            )
            thresholds[batch] = np.maximum(thresholds[batch], top_scores[batch, -1])
    is_valid = np.isfinite(top_scores)
    columns = (
        users["user_id"].take(is_valid.nonzero()[0]),
        top_ids[is_valid],
        top_scores[is_valid],
    )
    return pa.table([*columns], ["user_id", "movie_id", "score"])


def _select_users_for_band(
    users: DataFrame, recommendations: DataFrame, rated: DataFrame, band: Row, k: int
) -> DataFrame:
    """Return users whose `threshold` the band could reach, with their `rated` movie ranks in it."""
    threshold = F.when(F.count("*") == k, F.min("score")).alias("threshold")
    thresholds = recommendations.groupBy("user_id").agg(threshold)
    rated_ranks = rated.groupBy("user_id").agg(F.collect_set("rank").alias("rated"))
    for lookup_df in (thresholds, rated_ranks):
        users = users.join(lookup_df.hint("merge"), "user_id", "left")
    upper_bound = F.col("bias").cast("double") + band.bias + F.col("norm") * band.norm
    return users.fillna({"threshold": -np.inf}).filter(
        upper_bound + BOUND_SLACK >= F.col("threshold")
    )


def recommend(model: FactorModel, ratings: DataFrame, key: str, k: int) -> DataFrame:
    """Return each model user's top `k` movies absent from their `ratings`, ranked by `place`."""
    spark = ratings.sparkSession
    tile_rows = TILE_ROWS.get(spark)

    def prepare_factors(kind: str) -> DataFrame:
        """Pack factors into `terms` whose user-movie dot product is the score minus user bias."""
        norm = (root_mean_square(F.col("factors")) * math.sqrt(model.rank)).alias(
            "norm"
        )
        bias_term = F.col("bias") if kind == "movie" else F.lit(1).cast("float")
        terms = packed(F.array_prepend("factors", bias_term), np.float32).alias("terms")
        factors = model.factors.filter(F.col("kind") == kind)
        return materialize(
            factors.select(F.col("id").alias(f"{kind}_id"), "bias", terms, norm)
        )

    def select_top_k_per_user(df: DataFrame) -> DataFrame:
        return top_k(df, ["user_id"], [F.desc("score"), "movie_id"], k)

    users = prepare_factors("user")
    n_users, mean_norm = users.agg(F.count("*"), F.zeroifnull(F.avg("norm"))).first()
    n_chunks = max(2 * get_parallelism(spark), math.ceil(n_users / USERS_PER_CHUNK))
    users = users.withColumn("block", hash_bucket(n_chunks, "user_id"))
    potential_score = F.col("bias") + mean_norm * F.col("norm")
    movies = add_sequential_ids(
        prepare_factors("movie"), [potential_score.desc(), "movie_id"], "rank", start=0
    )
    movies = write_scratch_table(movies)
    band_id = F.floor(F.col("rank") / (BAND_TILES * tile_rows))
    rated = lookup_join_by_ids(ratings, [movies.select("movie_id", "rank")], [key])
    rated = write_scratch_table(rated.select("user_id", "rank"))
    bounds = (F.max(name).alias(name) for name in ("bias", "norm"))

    recommendations = create_small_table(spark, [], _RECOMMENDATION_SCHEMA)
    search_band = partial(_top_k_in_band, k=k, tile_rows=tile_rows)
    for band in sorted(
        movies.groupBy(band_id.alias("number")).agg(*bounds).collect() if k else ()
    ):
        band_users = _select_users_for_band(
            users, recommendations, rated.filter(band_id == band.number), band, k
        )
        band_movies = movies.filter(band_id == band.number)
        band_movies = band_movies.withColumn("block", F.explode(positions(n_chunks)))
        band_top_k = map_blocks(
            band_users, band_movies, search_band, _RECOMMENDATION_SCHEMA, n_chunks
        )
        recommendations = write_scratch_table(
            merged := settle(
                select_top_k_per_user(recommendations.union(band_top_k)).drop("place")
            )
        )
        release_checkpoints(merged)
    return select_top_k_per_user(
        recommendations.withColumn(
            "score", destandardize(F.col("score"), model.mean, model.scale)
        )
    )
