"""Per-city count and least-squares regressions of weekly cases on weather features."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.metrics import mean_absolute_error
from modelyard.functions.numeric import to_count
from modelyard.models.count_regression import predict_counts, fit_count_models
from modelyard.models.least_squares import fit_least_squares
from modelyard.models.per_series import FUTURE_FOLD, linear_predictor
from modelyard.operators.evaluation import NAMED_METRICS, Metric, summarize_folds
from modelyard.operators.joins import lookup_join
from modelyard.operators.ranking import mark_best
from modelyard.operators.timeline import (
    Timeline,
    is_in_last_fraction,
    contiguous_fold,
    per_series_setting,
    shift_predictions,
)
from modelyard.plans.weekly.panel import (
    CORE_MEASURES,
    WEEK_KEYS,
    FeatureSpec,
    Panel,
    training_summary,
)
from modelyard.sources.store import Store

# For sj, relative humidity is more predictive than minimum air temperature.
COUNT_FEATURES = FeatureSpec(
    CORE_MEASURES,
    by_city={"sj": (*CORE_MEASURES[:-1], "reanalysis_relative_humidity_percent")},
)
SHORT_COUNT_FEATURES = FeatureSpec(CORE_MEASURES, by_city={"sj": CORE_MEASURES[:-1]})

# Number of weeks by which case counts lag the weather.
DELAY, CITY_DELAYS = 1, {"sj": 4}

ALPHA = 1e-4
ALPHA_GRID = (1e-10, 1e-9, 1e-8, 1e-7, 1e-6, 1e-5, 1e-4)
HOLDOUT_FOLD = 1


def last_sixth_as_holdout() -> Column:
    return is_in_last_fraction(Fraction(1, 6)).cast("int")


def predict_delayed_counts(
    df: DataFrame, models: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add the `expected` count, then truncate and shift it within each fold as `predicted`."""
    scored = predict_counts(df, models, timeline).drop("features")
    truncated = scored.withColumn("predicted", to_count(F.col("expected"), "truncate"))
    return shift_predictions(
        truncated, "predicted", DELAY, CITY_DELAYS, timeline.within("fold")
    )


def _summarize_complete_folds(
    predictions: DataFrame, folds: int, *extra_cols: str
) -> DataFrame:
    """Summarise cross-validation errors for cities where every fold could be fitted."""
    summary = summarize_folds(predictions, ["city"]).filter(F.col("n_folds") == folds)
    return summary.select(
        "city", F.col("n_rows").alias("n_weeks"), "mae_mean", "mae_std", *extra_cols
    )


def _score_alphas(
    df: DataFrame, timeline: Timeline, alphas: Sequence[float], metric: Metric | str
) -> tuple[DataFrame, DataFrame]:
    """Return holdout `mae` and `loss`, and models refitted on all weeks, per city and alpha."""
    models = fit_count_models(df, timeline, [HOLDOUT_FOLD, FUTURE_FOLD], alphas)
    scored = predict_counts(df.filter(F.col("fold") == HOLDOUT_FOLD), models, timeline)
    eval_cols = F.col("label"), to_count(F.col("expected"), "truncate")
    loss = (NAMED_METRICS[metric] if isinstance(metric, str) else metric)(
        *eval_cols
    ).alias("loss")
    errors = scored.groupBy("city", "alpha").agg(
        mean_absolute_error(*eval_cols).alias("mae"), loss
    )
    return errors, models.filter(F.col("fold") == FUTURE_FOLD)


def fit_count_regression(
    spark: SparkSession, data_dir: str, *, city: str | None = None, alpha: float = ALPHA
) -> DataFrame:
    """Return negative binomial regression coefficients for each city with a unique solution."""
    panel = Panel.read(spark, data_dir, city)
    df = panel.model_rows(COUNT_FEATURES, F.lit(0))
    models = fit_count_models(df, panel.timeline, [FUTURE_FOLD], [alpha])
    week_counts = df.groupBy("city").agg(F.count("label").alias("n_weeks"))
    overrides = {
        city: F.lit(["intercept", *cols])
        for city, cols in COUNT_FEATURES.by_city.items()
    }
    terms = per_series_setting(
        "city", ["intercept", *COUNT_FEATURES.measures], overrides
    )
    named_coefs = F.arrays_zip(
        terms.alias("term"), F.col("coefficients").alias("coefficient")
    )
    return models.join(week_counts, "city").select(
        "city", F.inline(named_coefs), "n_weeks"
    )


def tune_count_dispersion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
    metric: Metric | str = "mae",
) -> DataFrame:
    """Grid-search seven dispersion values, holding out the last sixth of labelled weeks per city.

    Flags the value that minimises `metric`: `mae`, `mse`, or any function that aggregates the
    actual and predicted counts. Writes all results to `scores`, with the metric as `loss`, and
    each city's best regression, refitted on all its labelled weeks, to `model`.
    """
    panel = Panel.read(spark, data_dir, city)
    store = Store.for_job(spark, data_dir, output_dir, "tune_count_dispersion")
    df = panel.model_rows(SHORT_COUNT_FEATURES, last_sixth_as_holdout())
    errors, refits = _score_alphas(df, panel.timeline, ALPHA_GRID, metric)
    scores = store.write_table(
        "scores", mark_best(errors, ["city"], F.col("loss"), "alpha")
    )
    store.write_table(
        "model", refits.join(scores.filter("is_best"), ["city", "alpha"], "left_semi")
    )
    exponent = F.rint(F.log10("alpha")).cast("int").alias("alpha_exponent")
    return scores.select("city", exponent, "mae", "is_best")


def count_regression_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = None,
    folds: int = 12,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute the MAE of the shifted count predictions over contiguous folds for each city."""
    panel = Panel.read(spark, data_dir, city)
    df = panel.model_rows(COUNT_FEATURES, contiguous_fold(folds))
    models = fit_count_models(df, panel.timeline, range(folds), [alpha])
    return _summarize_complete_folds(
        predict_delayed_counts(df, models, panel.timeline), folds
    )


def actual_vs_fitted_cases(
    spark: SparkSession, data_dir: str, *, city: str | None = None, alpha: float = ALPHA
) -> DataFrame:
    """Return each labelled week's actual count with the regression's fitted and shifted values."""
    panel = Panel.read(spark, data_dir, city)
    df = panel.model_rows(COUNT_FEATURES, F.lit(0)).filter(F.isnotnull("label"))
    models = fit_count_models(df, panel.timeline, [FUTURE_FOLD], [alpha])
    fitted = predict_delayed_counts(
        df.withColumn("fold", F.lit(FUTURE_FOLD)), models, panel.timeline
    )
    actual = F.col("label").alias("actual")
    return fitted.select(*WEEK_KEYS, "week_start_date", actual, "expected", "predicted")


def linear_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = None,
    folds: int = 6,
    lags: int = 3,
) -> DataFrame:
    """Compute the out-of-fold error of the least-squares baseline on lagged weather features."""
    panel = Panel.read(spark, data_dir, city)
    df = panel.model_rows(FeatureSpec(CORE_MEASURES, lags), contiguous_fold(folds))
    models = fit_least_squares(df, panel.timeline, range(folds)).filter("is_unique")
    scored = linear_predictor(df, models, panel.timeline)
    predictions = scored.withColumn("predicted", to_count(F.col("linear"), "half_even"))
    return _summarize_complete_folds(predictions, folds, "best_fold", "rmse")


def forecast_count_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
    folds: int = 12,
    fallback: int = 0,
    metric: Metric | str = "mae",
) -> DataFrame:
    """Forecast the template weeks with shifted predictions from each city's tuned count regression.

    The dispersion is tuned by `metric`, as in `tune_count_dispersion`. Writes the `model`,
    `training_summary`, `forecast` and `fold_errors` tables, and the `answers` file.
    """
    panel = Panel.read(spark, data_dir, city)
    store = Store.for_job(spark, data_dir, output_dir, "forecast_count_regression")
    timeline = panel.timeline
    df = panel.model_rows(COUNT_FEATURES, last_sixth_as_holdout())
    errors, refits = _score_alphas(df, timeline, ALPHA_GRID, metric)
    # Cities with too few weeks to score fall back to the model with the smallest alpha.
    candidates = refits.join(errors, ["city", "alpha"], "left").fillna(
        {"loss": float("inf")}
    )
    best_models = mark_best(candidates, ["city"], F.col("loss"), "alpha").filter(
        "is_best"
    )
    summary = training_summary(panel, COUNT_FEATURES.needed)
    model, _ = store.write_tables(
        model=best_models.select(*refits.columns), training_summary=summary
    )

    cv_df = df.filter(F.isnotnull("label")).withColumn("fold", contiguous_fold(folds))
    with_alpha = lookup_join(
        cv_df, model.select("city", "alpha"), ["city"], timeline.order, "inner"
    )
    fold_models = fit_count_models(with_alpha, timeline, range(folds), [F.col("alpha")])
    fold_errors = _summarize_complete_folds(
        predict_delayed_counts(cv_df, fold_models, timeline), folds
    )

    future = predict_delayed_counts(
        df.filter(F.col("fold") == FUTURE_FOLD), model, timeline
    )
    future = future.select(
        *WEEK_KEYS, "alpha", "expected", F.col("predicted").alias("total_cases")
    )
    forecast = panel.template().join(future, WEEK_KEYS, "left")
    forecast, _ = store.write_tables(forecast=forecast, fold_errors=fold_errors)
    panel.write_forecast(store, forecast, "total_cases", fallback)
    return forecast
