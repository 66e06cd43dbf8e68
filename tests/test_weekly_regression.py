"""Test count and least-squares regressions against per-city NumPy reference fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.models.count_regression import fit_count_models
from modelyard.models.least_squares import fit_least_squares
from modelyard.models.per_series import FUTURE_FOLD
from modelyard.operators.columns import create_small_table
from modelyard.operators.timeline import Timeline
from modelyard.plans.weekly import panel, regression
from modelyard.plans.weekly.panel import CORE_MEASURES, WEEK_KEYS, FeatureSpec
from modelyard.plans.weekly.regression import COUNT_FEATURES, SHORT_COUNT_FEATURES
from modelyard.sources.tables import MEASURES
from tests.support import assert_same_rows, read_csv_rows, to_pandas, limits
from tests.weekly_support import iter_city_datasets, assign_folds, read_weeks

TIMELINE = Timeline(("series",), ("step",), long=False)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fit_count_regression(design, counts, alpha=1e-4):
    """Fit by iteratively reweighted least squares; return None if no unique finite fit exists."""
    if (
        len(counts) == 0
        or not counts.any()
        or np.linalg.matrix_rank(design) < design.shape[1]
    ):
        return None
    mu = counts + 0.5
    for _ in range(60):
        sqrt_w = np.sqrt(mu / (1 + alpha * mu))
        beta = np.linalg.lstsq(
            design * sqrt_w[:, None], (np.log(mu) + counts / mu - 1) * sqrt_w
        )[0]
        mu = np.exp(design @ beta)
    return beta


def apply_city_lag(values, city):
    lag = 4 if city == "sj" else 1
    return np.trunc(np.concatenate([values[:lag], values[:-lag]]))


def model_rows(spark, **series):
    rows = [
        (name, step, list(map(float, features)), label, 0)
        for name, examples in series.items()
        for step, (*features, label) in enumerate(examples)
    ]
    return create_small_table(
        spark,
        rows,
        "series string, step int, features array<double>, label int, fold int",
    )


def test_coefficients_maximise_likelihood(spark, data_dir):
    result = to_pandas(regression.fit_count_regression(spark, data_dir))
    for city in iter_city_datasets(data_dir, COUNT_FEATURES):
        rows = result[result.city == city.name]
        beta = fit_count_regression(city.design, city.counts)
        assert len(rows) == (0 if beta is None else 6)
        if beta is not None:
            terms = ["intercept", *COUNT_FEATURES.by_city.get(city.name, CORE_MEASURES)]
            np.testing.assert_allclose(
                rows.set_index("term").coefficient[terms], beta, rtol=1e-7
            )
            assert set(rows.n_weeks) == {len(city.counts)}


def test_fitted_values_are_truncated_and_lagged(spark, data_dir):
    result = to_pandas(
        regression.actual_vs_fitted_cases(spark, data_dir), "week_start_date"
    )
    for city in iter_city_datasets(data_dir, COUNT_FEATURES):
        rows = result[result.city == city.name]
        beta = fit_count_regression(city.design, city.counts)
        assert rows.actual.tolist() == ([] if beta is None else city.counts.tolist())
        if beta is not None:
            np.testing.assert_allclose(
                rows.expected, np.exp(city.design @ beta), rtol=1e-8
            )
            np.testing.assert_array_equal(
                rows.predicted, apply_city_lag(rows.expected, city.name)
            )


def test_count_cross_validation_refits_for_every_fold(spark, data_dir):
    expected = {}
    for city in iter_city_datasets(data_dir, COUNT_FEATURES):
        fold_maes, folds = [], assign_folds(len(city.counts), 12)
        for held_out in (folds == fold for fold in set(folds)):
            if (
                beta := fit_count_regression(
                    city.design[~held_out], city.counts[~held_out]
                )
            ) is not None:
                predicted = apply_city_lag(
                    np.exp(city.design[held_out] @ beta), city.name
                )
                fold_maes.append(np.abs(predicted - city.counts[held_out]).mean())
        if len(fold_maes) == 12:
            expected[city.name] = pytest.approx(
                (len(folds), np.mean(fold_maes), np.std(fold_maes))
            )
    result = regression.count_regression_cross_validation(spark, data_dir).collect()
    assert {row.city: row[1:] for row in result} == expected


def test_dispersion_grid_search_scores_all_values_and_refits_best(
    spark, data_dir, store
):
    result = to_pandas(
        regression.tune_count_dispersion(spark, data_dir, store.root), "alpha_exponent"
    )
    models = {row.city: row for row in store.read_table("model").collect()}
    assert set(models) == set(result.city)
    for city in iter_city_datasets(data_dir, SHORT_COUNT_FEATURES):
        rows, n_train = (
            result[result.city == city.name],
            len(city.counts) - len(city.counts) // 6,
        )
        fits = [
            fit_count_regression(city.design[:n_train], city.counts[:n_train], a)
            for a in regression.ALPHA_GRID
        ]
        if n_train == len(city.counts) or fits[0] is None:
            assert rows.empty
            continue
        maes = [
            np.abs(
                np.trunc(np.exp(city.design[n_train:] @ b)) - city.counts[n_train:]
            ).mean()
            for b in fits
        ]
        np.testing.assert_allclose(rows.mae, maes)
        assert rows[rows.is_best].alpha_exponent.tolist() == [np.argmin(maes) - 10]
        refit = fit_count_regression(
            city.design, city.counts, regression.ALPHA_GRID[np.argmin(maes)]
        )
        np.testing.assert_allclose(models[city.name].coefficients, refit, rtol=1e-7)


def test_linear_cross_validation_matches_lstsq(spark, data_dir):
    expected = {}
    for city in iter_city_datasets(data_dir, FeatureSpec(CORE_MEASURES, lags=3)):
        fold_errors, folds = [], assign_folds(len(city.counts), 6)
        for held_out in (folds == fold for fold in range(6)):
            beta, _, rank, _ = np.linalg.lstsq(
                city.design[~held_out], city.counts[~held_out]
            )
            if rank == len(beta):
                fold_errors.append(
                    np.rint(city.design[held_out] @ beta) - city.counts[held_out]
                )
        if len(fold_errors) == 6:
            fold_maes = [np.abs(errors).mean() for errors in fold_errors]
            rmse = np.sqrt(np.mean(np.concatenate(fold_errors) ** 2))
            metrics = (
                len(folds),
                np.mean(fold_maes),
                np.std(fold_maes),
                np.argmin(fold_maes),
                rmse,
            )
            expected[city.name] = pytest.approx(metrics)
    result = regression.linear_cross_validation(spark, data_dir).collect()
    assert {row.city: row[1:] for row in result} == expected


def test_count_forecast_covers_all_test_weeks(spark, odd_dir, store):
    result = to_pandas(
        regression.forecast_count_regression(spark, odd_dir, store.root, fallback=77),
        *WEEK_KEYS,
    )
    assert len(result) == (read_weeks(odd_dir, "weekly_cases").split == "test").sum()
    assert set(result.dropna().city) == {"sj", "iq"}
    for city in iter_city_datasets(odd_dir, COUNT_FEATURES):
        rows = city.future[WEEK_KEYS].merge(result).dropna()
        if len(rows):
            beta = fit_count_regression(city.design, city.counts, rows.alpha[0])
            np.testing.assert_allclose(
                rows.expected, np.exp(city.future_design @ beta), rtol=1e-7
            )
            np.testing.assert_array_equal(
                rows.total_cases, apply_city_lag(rows.expected, city.name)
            )
    header, *csv_rows = read_csv_rows(store, "answers")
    assert header == ["city", "year", "weekofyear", "total_cases"]
    assert [int(row[3]) for row in csv_rows] == result.total_cases.fillna(77).tolist()
    assert store.read_table("fold_errors").count() == 2 and store.has(
        "training_summary"
    )


@pytest.mark.parametrize(
    "job",
    [regression.count_regression_cross_validation, regression.linear_cross_validation],
)
def test_fits_are_unchanged_when_series_exceed_group_limit(spark, odd_dir, job):
    expected = job(spark, odd_dir).toArrow()
    with limits(spark, group_rows=30):
        assert_same_rows(job(spark, odd_dir), expected)


def test_divergent_fits_are_excluded(spark):
    df = model_rows(
        spark,
        separated=[(0, 0), (0, 0), (1, 3), (1, 5)],
        saturated=[(0, 2), (1, 6)],
        outbreak=[(0, 1), (1, 0), (2, 3), (3, 2), (4, 2_000_000_000)],
    )
    models = {
        m.series: m.coefficients
        for m in fit_count_models(df, TIMELINE, [FUTURE_FOLD], [1e-4]).collect()
    }
    assert set(models) == {"saturated", "outbreak"}
    assert models["saturated"] == pytest.approx(np.log([2, 3]))


def test_collinear_features_share_weight_equally(spark):
    df = model_rows(spark, twins=[(x, x, 7.1, 1 + 4 * x) for x in range(5)])
    model = fit_least_squares(df, TIMELINE, [FUTURE_FOLD]).first()
    assert not model.is_unique
    assert model.coefficients == pytest.approx([1, 2, 2, 0], abs=1e-9)


def test_approximate_quartiles_are_within_rank_error(spark, small_dir):
    weeks = (
        read_weeks(small_dir, "weekly_weather")
        .melt("year", list(MEASURES), "measure")
        .dropna()
    )
    groups = dict(list(weeks.groupby(["year", "measure"]).value))
    result = panel.approximate_weekly_quartiles(spark, small_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[row.year, row.measure]
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (values < quartile).mean() <= probability + 0.01
            assert (values <= quartile).mean() >= probability - 0.01


def test_training_weeks_use_per_city_sample_size(spark, small_dir):
    sample = to_pandas(panel.sample_training_weeks(spark, small_dir)).groupby("city")
    expected = np.minimum(
        sample.size(), pd.Series({"sj": 800}).reindex(sample.groups, fill_value=400)
    )
    assert (
        sample.drawn.sum().tolist()
        == sample.n_drawn.max().tolist()
        == expected.tolist()
    )


def test_convergence_failure_is_logged(spark, tiny_dir, monkeypatch, caplog):
    monkeypatch.setattr("modelyard.models.count_regression.MAX_STEPS", 1)
    assert regression.fit_count_regression(spark, tiny_dir).isEmpty()
    assert "did not converge" in caplog.text and "'sj'" in caplog.text


def test_dispersion_tuning_uses_custom_metric(spark, tiny_dir, store):
    def favour_high_dispersion(actual, predicted):
        return F.max(F.abs(actual - predicted) - 1e9 * F.col("alpha"))

    scores = regression.tune_count_dispersion(
        spark, tiny_dir, store.root, metric=favour_high_dispersion
    )
    assert {row.alpha_exponent for row in scores.where("is_best").collect()} == {-4}
    assert {row.alpha for row in store.read_table("model").collect()} == {1e-4}
