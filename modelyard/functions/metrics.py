"""Loss and evaluation metric expressions. Use the aggregate expressions inside `agg`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.arrays import array_sum
from modelyard.functions.numeric import EPSILON, clip


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(actual.cast("double") - predicted))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return F.avg(F.pow(actual.cast("double") - predicted, 2))


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the fraction of correctly classified rows."""
    return F.avg((actual == predicted).cast("double"))


def cross_entropy(label: Column, probabilities: Column) -> Column:
    """Return an aggregate expression for the mean negative log probability of the true class."""
    return F.avg(-F.log(clip(F.get(probabilities, label), EPSILON, 1 - EPSILON)))


def binary_cross_entropy(labels: Column, scores: Column) -> Column:
    """Return an aggregate expression for the mean element-wise log loss against 0/1 `labels`."""

    def log_loss(label: Column, score: Column) -> Column:
        clipped = clip(score, EPSILON, 1 - EPSILON)
        return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))

    return F.sum(array_sum(F.zip_with(labels, scores, log_loss))) / F.sum(
        F.size(labels)
    )


def label_counts(labels: Column, scores: Column, threshold: float) -> dict[str, Column]:
    """Count each row's true labels, predicted labels (score > `threshold`) and true positives."""
    correct = F.zip_with(
        labels, scores, lambda label, s: label * (s > threshold).cast("int")
    )
    return {
        "n_true": F.size(F.array_remove(labels, 0)),
        "n_predicted": F.size(F.filter(scores, lambda score: score > threshold)),
        "n_correct": F.size(F.array_remove(correct, 0)),
    }


def precision_or_recall(n_correct: Column, n_total: Column) -> Column:
    """Return precision if `n_total` counts predicted labels, or recall if it counts true labels."""
    return n_correct / (n_total + EPSILON)


def f_score(precision: Column, recall: Column, beta: float = 1.0) -> Column:
    """Return the F-beta score, which treats recall as `beta` times as important as precision."""
    if beta < 0:
        raise ValueError(f"beta must not be negative, got {beta}")
    return (1 + beta**2) * precision * recall / (beta**2 * precision + recall + EPSILON)
