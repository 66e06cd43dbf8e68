"""Evaluation of classifier runs from the validation scores logged after each epoch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import argmax_class, is_finite_vector
from modelyard.functions.metrics import accuracy, cross_entropy
from modelyard.operators.evaluation import confusion_matrix, get_latest_rows
from modelyard.operators.ranking import mark_best
from modelyard.plans.images.pixels import CLASSES, is_valid_class
from modelyard.session import materialize
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

RUN_EPOCH_KEYS = ["run_name", "epoch"]
EXAMPLE_KEYS = [*RUN_EPOCH_KEYS, "image_id"]


def label_scores(score_log: DataFrame, pixel_rows: DataFrame) -> DataFrame:
    """Join the latest scores per run, epoch and image to their labels.

    `predicted` is null where the score vector is invalid.
    """
    score_log = score_log.select("score_id", *EXAMPLE_KEYS, "scores").dropna(
        subset="image_id"
    )
    labels = pixel_rows.filter(is_valid_class(F.col("label"))).select(
        "image_id", "label"
    )
    scores = F.col("scores")
    predicted = F.when(is_finite_vector(scores, CLASSES), argmax_class(scores))
    latest_scores = get_latest_rows(score_log, EXAMPLE_KEYS, "score_id")
    return latest_scores.join(labels, "image_id").withColumn("predicted", predicted)


def read_image_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("validation_scores", "pixel_rows")
    )
    return label_scores(*tables).dropna(subset="predicted")


def image_validation_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy and log loss per run and epoch; `is_best` flags each run's best checkpoint.

    Upserts the metrics into `history`, which retains runs that are no longer in the log.
    """
    store = Store.for_job(spark, data_dir, output_dir, "image_validation_curves")
    metrics = (
        read_image_scores(spark, data_dir)
        .groupBy(*RUN_EPOCH_KEYS)
        .agg(
            F.count("*").alias("n_images"),
            accuracy(F.col("label"), F.col("predicted")).alias("accuracy"),
            cross_entropy(F.col("label"), F.col("scores")).alias("log_loss"),
        )
    )
    history = metrics = materialize(metrics)
    if store.has("history"):
        history = metrics.union(
            store.read_table("history").join(metrics, RUN_EPOCH_KEYS, "left_anti")
        )
    store.write_table("history", history)
    return mark_best(metrics, ["run_name"], F.col("log_loss"), "epoch")


def image_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's last-epoch confusion matrix, with each cell's share of its true class."""
    cells = confusion_matrix(
        read_image_scores(spark, data_dir), RUN_EPOCH_KEYS, CLASSES
    )
    keys = ["run_name", "true_class", "predicted_class"]
    return get_latest_rows(cells.select(*keys, "epoch", "n", "share"), keys, "epoch")
