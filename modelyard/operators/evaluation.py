"""Evaluation metrics: cross-validation errors, confusion matrices and multi-label scores."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import array_sum, collect_dense_array, positions
from modelyard.functions.metrics import (
    binary_cross_entropy,
    f_score,
    precision_or_recall,
    label_counts,
    mean_absolute_error,
    mean_squared_error,
)
from modelyard.functions.numeric import clip, stable_stddev

Metric = Callable[[Column, Column], Column]
NAMED_METRICS = {"mae": mean_absolute_error, "mse": mean_squared_error}


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` for each key, using map-side aggregation."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def summarize_folds(
    df: DataFrame,
    by: Sequence[str],
    metric: Metric = mean_absolute_error,
    metric_name: str = "mae",
) -> DataFrame:
    """Summarize the error of `predicted` against `label` across `fold` values for each group.

    Returns `n_folds`, `n_rows`, the unweighted mean and population standard deviation of the
    per-fold `metric` as `<metric_name>_mean` and `<metric_name>_std`, the `best_fold` (earliest
    on ties), and the `rmse` over all rows.
    """
    actual = F.col("label")
    predicted = F.col("predicted")
    fold_metrics_df = df.groupBy(*by, "fold").agg(
        F.count("*").alias("n_rows"),
        metric(actual, predicted).alias("error"),
        mean_squared_error(actual, predicted).alias("mse"),
    )
    return fold_metrics_df.groupBy(*by).agg(
        F.count("error").alias("n_folds"),
        F.sum("n_rows").alias("n_rows"),
        F.avg("error").alias(f"{metric_name}_mean"),
        stable_stddev("error").alias(f"{metric_name}_std"),
        F.min_by("fold", F.struct(F.isnull("error"), "error", "fold")).alias(
            "best_fold"
        ),
        F.sqrt(F.sum(F.col("mse") * F.col("n_rows")) / F.sum("n_rows")).alias("rmse"),
    )


def regression_errors(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute the row count `n`, `mae`, `mse` and `rmse` for each group."""
    metric_args = F.col(actual), F.col(predicted)
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        mean_absolute_error(*metric_args).alias("mae"),
        mean_squared_error(*metric_args).alias("mse"),
        F.sqrt(mean_squared_error(*metric_args)).alias("rmse"),
    )


def confusion_matrix(df: DataFrame, by: Sequence[str], n_classes: int) -> DataFrame:
    """Return each group's confusion matrix as counts `n` and row-normalized `share` values."""
    cell_index = (F.col("label") * n_classes + F.col("predicted")).alias("cell")
    counts_df = df.groupBy(*by, cell_index).count()
    matrices_df = counts_df.groupBy(*by).agg(
        collect_dense_array("cell", "count", n_classes**2).alias("grid")
    )
    matrix_rows = F.transform(
        positions(n_classes), lambda i: F.slice("grid", i * n_classes + 1, n_classes)
    )
    return (
        matrices_df.select(*by, F.posexplode(matrix_rows).alias("true_class", "row"))
        .select("*", F.posexplode("row").alias("predicted_class", "n"))
        .withColumn("share", F.try_divide("n", array_sum(F.col("row"))))
        .drop("row")
    )


def micro_scores(df: DataFrame, by: Sequence[str], beta: float = 1.0) -> DataFrame:
    """Compute micro-averaged precision, recall, F-score and log loss from `truth` and `scores`."""
    truth, scores = F.col("truth"), F.col("scores")
    precision = precision_or_recall(F.col("n_correct"), F.col("n_predicted"))
    recall = precision_or_recall(F.col("n_correct"), F.col("n_true"))
    counts = label_counts(truth, scores, 0.5)
    totals_df = df.groupBy(*by).agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        binary_cross_entropy(truth, scores).alias("log_loss"),
    )
    return totals_df.select(
        *by,
        *counts,
        precision.alias("micro_precision"),
        recall.alias("micro_recall"),
        f_score(precision, recall, beta).alias("micro_f1"),
        "log_loss",
    )


def document_f1(df: DataFrame, by: Sequence[str], threshold: float) -> DataFrame:
    """Compute `n_documents` and the mean per-row F1 from `truth` and `scores` for each group."""
    counts_df = df.withColumns(label_counts(F.col("truth"), F.col("scores"), threshold))
    n_correct = F.col("n_correct")
    f1 = f_score(
        precision_or_recall(n_correct, F.col("n_predicted")),
        precision_or_recall(n_correct, F.col("n_true")),
    )
    return counts_df.groupBy(*by).agg(
        F.count("*").alias("n_documents"), F.avg(f1).alias("mean_f1")
    )


def f1_by_threshold(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `f1s`, the micro F1 at thresholds 0.01, 0.02, ..., 0.99, for each group.

    Each score is counted once, in the histogram bin of the highest threshold it exceeds.
    """
    exploded_df = df.select(*by, F.inline(F.arrays_zip("truth", "scores")))
    score = clip(F.col("scores"), 0, 1)
    nearest_percent = F.rint(score * 100).cast("int")
    bin_index = F.greatest(
        nearest_percent - (score <= nearest_percent / 100).cast("int"), F.lit(0)
    )
    bin_counts_df = exploded_df.groupBy(*by, bin_index.alias("level")).agg(
        F.count("*").alias("all"), F.sum("truth").alias("hits")
    )
    histograms_df = bin_counts_df.groupBy(*by).agg(
        *(collect_dense_array("level", c, 100).alias(c) for c in ("all", "hits"))
    )

    def compute_f1(percent: Column) -> Column:
        n_predicted, n_correct = (
            array_sum(F.slice(c, percent + 1, 100)) for c in ("all", "hits")
        )
        return F.coalesce(
            F.try_divide(2 * n_correct, n_predicted + array_sum(F.col("hits"))),
            F.lit(0.0),
        )

    return histograms_df.select(
        *by, F.transform(F.sequence(F.lit(1), F.lit(99)), compute_f1).alias("f1s")
    )
