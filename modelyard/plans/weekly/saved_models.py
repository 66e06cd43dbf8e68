"""Train per-city tree models once and forecast new weeks from the saved models.

A model directory contains one table per named model, such as `boosted`. Each row is a tree, with a
`settings` column holding its training config and expected features. A model can therefore be
replaced in a single write, and inference requires only the weather data.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import array_sum
from modelyard.functions.numeric import Rounding, to_count
from modelyard.models.ensembles import fit_trees
from modelyard.models.stored_trees import (
    feature_contributions,
    learning_curves,
    predict_with_trees,
)
from modelyard.models.trees import Learner
from modelyard.operators.columns import union_splits
from modelyard.operators.ranking import mark_best
from modelyard.plans.weekly.forecasts import (
    BOOSTING,
    LAGGED_FEATURES,
    RANDOMIZED_MEDIANS,
    measure_importance,
)
from modelyard.plans.weekly.panel import WEEK_KEYS, FeatureSpec, Panel
from modelyard.plans.weekly.regression import HOLDOUT_FOLD, last_sixth_as_holdout
from modelyard.session import run_concurrently, materialize
from modelyard.sources.store import Store
from modelyard.sources.tables import MEASURES

DEFAULT_FOLDER = "forecast_models"


@dataclass(frozen=True)
class ForecastConfig:
    """Training settings for a forecast model and the rounding mode for its predictions."""

    learner: Learner
    features: FeatureSpec
    rounding: Rounding
    seed: int = 1


@dataclass(frozen=True)
class ForecastModel:
    """A saved forecast model: its config and the fitted `trees` for all cities."""

    recipe: ForecastConfig
    trees: DataFrame

    @classmethod
    def train(
        cls,
        panel: Panel,
        config: ForecastConfig,
        store: Store,
        name: str,
        tree_limits: DataFrame | None = None,
    ) -> "ForecastModel":
        """Train on each city's labelled weeks and save the model as `name`.

        Each `city` listed in `tree_limits` keeps only its first `n_trees` trees.
        """
        train_df = panel.model_rows(config.features, F.lit(0))
        trees = fit_trees(
            train_df, panel.timeline, config.learner, config.seed, tree_limits
        )
        trees = trees.withColumn("settings", F.lit(json.dumps(asdict(config))))
        saved_df = store.write_table(name, trees)
        return cls(config, saved_df.drop("settings"))

    @classmethod
    def load_or_train(
        cls, panel: Panel, config: ForecastConfig, store: Store, name: str
    ) -> "ForecastModel":
        """Load the model `name` with its saved config, or train it with `config` if missing."""
        if not store.has(name):
            return cls.train(panel, config, store, name)
        saved_df = store.read_table(name)
        if first_row := saved_df.select("settings").first():
            settings = json.loads(first_row.settings)
            nested = {
                "learner": Learner(**settings["learner"]),
                "features": FeatureSpec(**settings["features"]),
            }
            config = ForecastConfig(**settings | nested)
        return cls(config, saved_df.drop("settings"))

    def forecast(self, panel: Panel, output_col: str) -> DataFrame:
        """Predict an integer count for each week with complete features, in cities with trees."""
        weeks = panel.usable_weeks(self.recipe.features)
        method = self.recipe.learner.method
        predictions = predict_with_trees(
            materialize(weeks), self.trees, panel.timeline, method
        )
        count = to_count(F.col("prediction"), self.recipe.rounding)
        return predictions.select(*WEEK_KEYS, count.alias(output_col))

    def attribute(self, panel: Panel) -> DataFrame:
        """Decompose each unrounded `prediction` into a `baseline` and feature contributions."""
        features = self.recipe.features
        method = self.recipe.learner.method
        weeks = materialize(panel.usable_weeks(features))
        contributions = F.col("contributions")
        attributions = feature_contributions(weeks, self.trees, panel.timeline, method)
        names = F.lit(features.names)
        magnitudes = F.transform(contributions, lambda x: F.abs(x))
        top_position = F.array_position(
            magnitudes, F.nullifzero(F.array_max(magnitudes))
        )
        return attributions.select(
            *WEEK_KEYS,
            (F.col("baseline") + array_sum(contributions)).alias("prediction"),
            "baseline",
            F.get(names, top_position.cast("int") - 1).alias("main_feature"),
            F.arrays_zip(names.alias("feature"), contributions.alias("cases")).alias(
                "effects"
            ),
        )


def _boosted_config(learner: Learner, seed: int) -> ForecastConfig:
    return ForecastConfig(learner, FeatureSpec(MEASURES), "truncate", seed)


def _load_both_models(
    panel: Panel, store: Store, boosted: Learner, randomized: Learner, seed: int
) -> dict[str, ForecastModel]:
    configs = {
        "boosted": _boosted_config(boosted, seed),
        "randomized": ForecastConfig(randomized, LAGGED_FEATURES, "half_even", seed),
    }
    loaders = (
        partial(ForecastModel.load_or_train, panel, configs[n], store, n)
        for n in configs
    )
    return dict(zip(configs, run_concurrently(store.spark, *loaders)))


def train_forecast_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = BOOSTING,
    seed: int = 1,
) -> DataFrame:
    """Train boosted trees on all of each city's labelled weeks and save them as `boosted`.

    Returns one row per city and tree, with arrays aligned to the ascending `nodes`. The root is
    node 1. Node k routes a week to 2k if its measure is at most the threshold, and to 2k + 1
    otherwise. A forecast is `base` plus the `values` of the leaves that the week reaches.
    """
    panel = Panel.read(spark, data_dir)
    config = _boosted_config(learner, seed)
    store = Store.for_job(spark, data_dir, output_dir, DEFAULT_FOLDER)
    trees = ForecastModel.train(panel, config, store, "boosted").trees
    names = F.lit(config.features.names)
    measures = F.transform("positions", lambda position: F.get(names, position)).alias(
        "measures"
    )
    n_weeks = F.col("n_rows").alias("n_weeks")
    return trees.select(
        "city", "tree", "base", "nodes", measures, "thresholds", n_weeks, "values"
    )


def tune_forecast_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = BOOSTING,
    step: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Tune the number of boosted trees per city and save the resulting model as `boosted`.

    The last sixth of each city's labelled weeks is held out for validation. The result, saved as
    `learning_curves`, has the `train_mae` and `valid_mae` of the unrounded forecasts per city at
    every `step` trees. `is_best` marks the lowest validation error, preferring fewer trees on ties.
    The saved model is refit on all labelled weeks; a city with too few weeks to validate keeps all
    its trees.
    """
    panel = Panel.read(spark, data_dir)
    config = _boosted_config(learner, seed)
    store = Store.for_job(spark, data_dir, output_dir, "tune_forecast_trees")
    labelled_df = panel.model_rows(config.features, last_sixth_as_holdout())
    is_holdout = F.col("fold") == HOLDOUT_FOLD
    mae = F.col("mae")
    trees = fit_trees(labelled_df.filter(~is_holdout), panel.timeline, learner, seed)
    errors = learning_curves(labelled_df, trees, panel.timeline, learner.method, step)
    curves = errors.groupBy("city", "n_trees").agg(
        F.max(F.when(~is_holdout, mae)).alias("train_mae"),
        F.max(F.when(is_holdout, mae)).alias("valid_mae"),
    )
    curves = mark_best(curves, ["city"], F.col("valid_mae"), "n_trees")
    curves = store.write_table("learning_curves", curves)
    ForecastModel.train(panel, config, store, "boosted", curves.filter("is_best"))
    return curves


def forecast_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    boosted: Learner = BOOSTING,
    randomized: Learner = RANDOMIZED_MEDIANS,
    fallback: int = 0,
    seed: int = 1,
) -> DataFrame:
    """Forecast every week with the saved boosted and randomized models and fill both templates.

    Models are loaded from `model_dir`, which defaults to the output directory. A model is trained
    with the given settings only if it is missing. A week's `role` is `test`, `labelled` or
    `unreported` and does not affect its forecast. The filled templates are written to
    `forecasts/<model>/answers`.
    """
    panel = Panel.read(spark, data_dir)
    store = Store.for_job(spark, data_dir, output_dir, DEFAULT_FOLDER)
    model_store = Store(spark, model_dir) if model_dir else store
    models = _load_both_models(panel, model_store, boosted, randomized, seed)
    weeks = panel.attach_labels(
        panel.weather_rows.select(*WEEK_KEYS).union(panel.template()).distinct()
    )
    role = F.when(F.col("split") == "test", "test").when(
        F.isnotnull("total_cases"), "labelled"
    )
    weeks = weeks.select(*WEEK_KEYS, role.otherwise("unreported").alias("role"))
    for name, model in models.items():
        weeks = weeks.join(model.forecast(panel, f"{name}_pred"), WEEK_KEYS, "left")
    forecast = store.write_table("forecast", weeks)

    def write_predictions(name: str) -> None:
        panel.write_forecast(
            store.child(f"forecasts/{name}"), forecast, f"{name}_pred", fallback
        )

    run_concurrently(spark, *(partial(write_predictions, name) for name in models))
    return forecast


def explain_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    boosted: Learner = BOOSTING,
    randomized: Learner = RANDOMIZED_MEDIANS,
    seed: int = 1,
) -> DataFrame:
    """Compute per-city feature importance by measure and lag, using only the saved trees.

    As in `forecast_saved_models`, a model is trained only if it is missing from `model_dir`.
    """
    store = Store.for_job(spark, data_dir, model_dir, DEFAULT_FOLDER)
    models = _load_both_models(
        Panel.read(spark, data_dir), store, boosted, randomized, seed
    )
    importances = {
        name: measure_importance(m.trees, m.recipe.features)
        for name, m in models.items()
    }
    return union_splits("model", **importances)


def attribute_saved_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    boosted: Learner = BOOSTING,
    randomized: Learner = RANDOMIZED_MEDIANS,
    seed: int = 1,
) -> DataFrame:
    """Compute feature attributions for each saved `model` and every week it can forecast.

    `effects` lists each `feature` with its signed contribution in `cases`. The contributions and
    the city's `baseline` sum to the unrounded `prediction`. `main_feature` is the feature with the
    largest absolute contribution (the first on ties), or null if all are zero. As in
    `forecast_saved_models`, a model is trained only if it is missing from `model_dir`.
    """
    panel = Panel.read(spark, data_dir)
    store = Store.for_job(spark, data_dir, model_dir, DEFAULT_FOLDER)
    models = _load_both_models(panel, store, boosted, randomized, seed)
    return union_splits(
        "model", **{name: model.attribute(panel) for name, model in models.items()}
    )
