"""Intrinsic dimension estimation, calibrated on point sets of known dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import is_finite_vector
from modelyard.functions.numeric import is_finite, log_dimension, to_integer_dimension
from modelyard.models.support_vectors import LinearRegressor, fit_linear_svr
from modelyard.operators.columns import create_small_table
from modelyard.operators.neighbours import PointSets
from modelyard.operators.timeline import nearest_value_join
from modelyard.plans.images.folders import is_frame, with_thumbnails
from modelyard.plans.points.geometry import (
    ANCHORS,
    NEIGHBOURHOOD,
    VECTOR_WIDTH,
    neighbour_distance_stats,
    read_point_sets,
)
from modelyard.session import run_concurrently, materialize
from modelyard.sources.files import write_sorted_csv
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

# SVR cost parameter (C): weights the absolute error loss against the regularization term.
SVR_COST = 4.5
ANSWER_HEADER = {"SetId": "set_id", "LogDim": "log_dim"}


def _fit_calibration_model(calibration: DataFrame, cost: float) -> LinearRegressor:
    valid = calibration.filter(
        F.isnotnull("true_dim") & is_finite_vector(F.col("spectrum"), VECTOR_WIDTH)
    )
    examples = valid.withColumnsRenamed({"spectrum": "features", "true_dim": "label"})
    return fit_linear_svr(examples, "calibration_id", VECTOR_WIDTH, cost)


def _estimate_dimensions(
    point_sets: PointSets, calibration: DataFrame, cost: float, seed: int
) -> DataFrame:
    regressor, spectra = run_concurrently(
        calibration.sparkSession,
        lambda: _fit_calibration_model(calibration, cost),
        lambda: materialize(point_sets.local_spectra(ANCHORS, NEIGHBOURHOOD, seed)),
    )
    return spectra.select(
        "group", "n_points", regressor.predict("spectrum").alias("estimate")
    )


def _write_estimates(store: Store, estimates: DataFrame) -> DataFrame:
    estimates = store.write_table("estimates", estimates)
    write_sorted_csv(store, "answers", estimates, ANSWER_HEADER, ["set_id"])
    return estimates


def fit_dimension_regressor(
    spark: SparkSession, data_dir: str, *, cost: float = SVR_COST
) -> DataFrame:
    """Fit a linear SVR that predicts dimension from a spectrum; term 0 is the intercept."""
    model = _fit_calibration_model(
        read_table(spark, data_dir, "calibration_sets"), cost
    )
    rows = [
        (*term, model.n_examples, model.objective) for term in enumerate(model.weights)
    ]
    return create_small_table(
        spark, rows, "term int, weight double, n_examples bigint, objective double"
    )


def estimate_set_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cost: float = SVR_COST,
    seed: int = 1,
) -> DataFrame:
    """Estimate each set's dimension from its local spectrum; write log dimensions to `answers`."""
    store = Store.for_job(spark, data_dir, output_dir, "estimate_set_dimensions")
    calibration = read_table(spark, data_dir, "calibration_sets")
    estimates = _estimate_dimensions(
        read_point_sets(spark, data_dir), calibration, cost, seed
    )
    estimates = estimates.withColumnRenamed("group", "set_id")
    return _write_estimates(
        store, estimates.withColumn("log_dim", log_dimension(F.col("estimate")))
    )


def estimate_dimensions_by_spread(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each set the dimension of the calibration set with the closest `distance_std`.

    Writes the log dimensions to `answers`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "estimate_dimensions_by_spread")
    calibration = read_table(spark, data_dir, "calibration_sets")
    calibration = calibration.filter(
        (F.col("true_dim") >= 1) & is_finite("distance_std")
    )
    calibration = calibration.select(
        "calibration_id", F.col("true_dim").alias("dim"), "distance_std"
    )
    stats = neighbour_distance_stats(read_point_sets(spark, data_dir), ks=[1]).drop(
        "k", "distance_mean"
    )
    matched = nearest_value_join(stats, calibration, "distance_std", "calibration_id")
    return _write_estimates(store, matched.withColumn("log_dim", F.log("dim")))


def estimate_clip_dimensions(
    spark: SparkSession, data_dir: str, *, cost: float = SVR_COST, seed: int = 1
) -> DataFrame:
    """Estimate each clip's intrinsic dimension from its frames, downsampled to 10x10."""
    frames = with_thumbnails(
        read_table(spark, data_dir, "image_files").filter(is_frame())
    )
    clips = PointSets.of(frames, "folder", "file_id", "features")
    estimates = _estimate_dimensions(
        clips, read_table(spark, data_dir, "calibration_sets"), cost, seed
    )
    clip_estimates = estimates.toDF("folder", "n_frames", "estimate")
    return clip_estimates.withColumn("dim", to_integer_dimension(F.col("estimate")))
