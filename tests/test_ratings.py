"""Test rating models against dense NumPy solutions and held-out ratings."""

import numpy as np
import pandas as pd
import pytest
from modelyard.plans.ratings import baselines, matrix
from modelyard.sources.tables import read_table
from tests.support import assert_same_rows, to_pandas, limits, write_tables

USER_MOVIE_KEY = ["user_id", "movie_id"]
FAST_TRAINING_PARAMS = {"rank": 4, "epochs": 2}


def read_ratings(data_dir):
    return pd.read_parquet(f"{data_dir}/ratings.parquet").sort_values("rating_id")


def read_training_ratings(data_dir):
    return read_ratings(data_dir).query("split == 'train' and 1 <= rating <= 5")


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def predict_ratings(factors, pairs):
    """Predict each user-movie rating as the dot product of their factors plus both biases."""
    users, movies = (
        factors[factors.kind == kind].set_index("id").loc[pairs[f"{kind}_id"]]
        for kind in ("user", "movie")
    )
    dot_products = np.vecdot(
        *(np.stack(side.factors).astype(float) for side in (users, movies))
    )
    return dot_products + users.bias.to_numpy(float) + movies.bias.to_numpy(float)


def test_shuffle_is_permutation_independent_of_input_order(spark, odd_dir, tmp_path):
    split_df = matrix.split_ratings(spark, odd_dir)
    rows = to_pandas(split_df, "shuffle_no")
    assert rows.shuffle_no.tolist() == list(range(len(read_training_ratings(odd_dir))))
    assert rows.held_out.equals(rows.shuffle_no < len(rows) // 10)
    assert abs(rows.shuffle_no.corr(rows.rating_id.rank())) < 0.3
    repartitioned_df = read_table(spark, odd_dir, "ratings").repartition(5)
    repartitioned_df.write.parquet(f"{tmp_path}/ratings.parquet")
    assert_same_rows(matrix.split_ratings(spark, str(tmp_path)), split_df)


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_joint_biases_match_least_squares_solution(spark, odd_dir, broadcast_bytes):
    train = read_training_ratings(odd_dir)
    design = pd.get_dummies(train[USER_MOVIE_KEY].astype(str)).to_numpy(float)
    train = train.assign(fitted=design @ np.linalg.lstsq(design, train.rating)[0])
    expected = train.groupby(USER_MOVIE_KEY).fitted.agg(["size", "first"])
    with limits(spark, group_rows=10, broadcast_bytes=broadcast_bytes):
        result = to_pandas(baselines.fit_rating_biases(spark, odd_dir), *USER_MOVIE_KEY)
    np.testing.assert_allclose(result[["n_ratings", "fitted"]], expected, atol=1e-7)
