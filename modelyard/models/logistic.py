"""Multi-class and multi-label logistic regression with a validation history.

Each epoch is one pass that sums the exact gradient over all rows, so the model does not depend on
partitions or cores. The update preconditions it with a fixed upper bound on the Hessian (Böhning
1992), which needs no learning rate, and adds Nesterov momentum. MLlib's estimator does not support
multi-label output, validation history or per-epoch augmentation.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.matrices import (
    slice_batches,
    rowwise_product,
    to_lists,
    to_matrix,
)
from modelyard.functions.numeric import EPSILON
from modelyard.limits import BROADCAST_BYTES
from modelyard.operators.columns import create_small_table
from modelyard.operators.partial_sums import Examples
from modelyard.operators.tasks import reuse_freed_memory
from modelyard.sources.journal import Journal

HISTORY_SCHEMA = (
    "epoch int, n_train bigint, n_valid bigint, "
    "train_loss double, train_score double, valid_loss double, valid_score double"
)

# The current epoch's `weights`, and the next epoch's with (`ahead`) and without (`settled`) momentum.
_OPTIMISER_STATE = ("weights", "ahead", "settled")
JOURNAL_SCHEMA = (
    f"{HISTORY_SCHEMA}, attempt int, terms int, exclusive boolean, "
    "weights array<double>, ahead array<double>, settled array<double>"
)
SLICE_ROWS = 512

# Encodes rows as (inputs, targets), augmented for the given epoch or unaugmented if it is None.
# Inputs have shape rows x features, or rows x outputs x features if all outputs share weights.
Encoder = Callable[[pa.RecordBatch, int | None], tuple[np.ndarray, np.ndarray]]

# Scores each row, given (probabilities, targets).
Score = Callable[[np.ndarray, np.ndarray], np.ndarray]


def encode_vectors(
    rows: pa.RecordBatch, epoch: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Encode rows that hold precomputed `features` and `target` vectors."""
    return to_matrix(rows["features"]), to_matrix(rows["target"])


def _design(inputs: np.ndarray) -> np.ndarray:
    rows = inputs.reshape(-1, inputs.shape[-1])
    design = np.empty((len(rows), rows.shape[1] + 1))
    design[:, 0], design[:, 1:] = 1.0, rows
    return design


@dataclass(frozen=True)
class LogisticModel:
    """Model `weights` after an `epoch`, intercepts first. Multi-class if `exclusive`."""

    weights: np.ndarray
    exclusive: bool
    epoch: int = 0

    def predict(self, inputs: np.ndarray, matmul=rowwise_product) -> np.ndarray:
        """Return probabilities, which by default do not depend on a row's position in the batch."""
        return self.chances(
            matmul(_design(inputs), self.weights).reshape(len(inputs), -1)
        )

    def chances(self, logits: np.ndarray) -> np.ndarray:
        if not self.exclusive:
            return (1 + np.tanh(logits / 2)) / 2
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def outputs(
        self, features: Column | str, transform: Callable = np.asarray
    ) -> Column:
        """Return probabilities for a vector column, using `transform` to build the model inputs."""

        @F.arrow_udf("array<double>")
        def apply(vectors: pa.Array) -> pa.Array:
            batches = (
                vectors[i : i + SLICE_ROWS] for i in range(0, len(vectors), SLICE_ROWS)
            )
            return to_lists(
                np.vstack(
                    [self.predict(transform(to_matrix(batch))) for batch in batches]
                )
            )

        return apply(features)

    def to_table(self, spark: SparkSession) -> DataFrame:
        row = len(self.weights), self.weights.ravel(), self.exclusive, self.epoch
        schema = "terms int, weights array<double>, exclusive boolean, epoch int"
        return create_small_table(spark, [row], schema)

    @classmethod
    def from_row(cls, row: Row) -> "LogisticModel":
        weights = np.array(row.weights).reshape(
            row.terms, len(row.weights) // row.terms
        )
        return cls(weights, row.exclusive, row.epoch)


@dataclass(frozen=True)
class Trainer:
    """Trains on `Examples`, using the `held_out` rows only for validation.

    `shape` is (number of features, number of weight columns). `penalty` is the precision of the
    prior on the weights of standardised features. With `keep_best`, the epoch with the highest
    validation `score` is selected instead of the last. If `augments` is set, each epoch trains on
    both the original rows and a newly augmented copy of them.
    """

    shape: tuple[int, int]
    exclusive: bool
    epochs: int
    score: Score
    penalty: float = 1.0
    keep_best: bool = False
    encode: Encoder = encode_vectors
    augments: bool = False

    def fit(
        self, examples: Examples, journal: Journal | None = None
    ) -> tuple[LogisticModel, DataFrame]:
        """Train and return the selected model and one `HISTORY_SCHEMA` row per epoch.

        With a `journal`, each completed epoch is checkpointed and training resumes from the latest
        checkpoint. Interruptions do not change the result.
        """
        spark = examples.rows.sparkSession
        init_weights = np.zeros((self.shape[0] + 1, self.shape[1]))
        if init_weights.nbytes > BROADCAST_BYTES.get(spark):
            raise ValueError(
                f"{init_weights.size} weights exceed {BROADCAST_BYTES.setting}"
            )
        columns = StructType.fromDDL(HISTORY_SCHEMA).names
        history = []
        last = best = {"epoch": 0, "attempt": 0} | dict.fromkeys(
            _OPTIMISER_STATE, init_weights
        )
        if journal and (saved := journal.read()):
            history = saved.select(*columns).orderBy("epoch").collect()
            to_load = history[-1].epoch, max(history, key=self._merit).epoch
            last, best = (
                saved.filter(F.col("epoch") == epoch).first().asDict()
                for epoch in to_load
            )
        for entry in self._train(examples, last):
            if journal:
                journal.append(entry["epoch"], entry, JOURNAL_SCHEMA)
            history.append([entry[name] for name in columns])
            best = max(best, entry, key=self._merit) if best["epoch"] else entry
        weights = np.reshape(best["weights"], init_weights.shape)
        model = LogisticModel(weights, self.exclusive, best["epoch"])
        return model, create_small_table(spark, history, HISTORY_SCHEMA)

    def _merit(self, entry: Mapping) -> float:
        use_valid_score = self.keep_best and entry["n_valid"]
        return round(entry["valid_score"], 9) if use_valid_score else entry["epoch"]

    def _train(self, examples: Examples, checkpoint: Mapping) -> Iterator[dict]:
        """Yield a `JOURNAL_SCHEMA` row for each epoch after `checkpoint`."""
        if not examples.count or checkpoint["epoch"] >= self.epochs:
            return
        if (
            checkpoint["epoch"]
            and checkpoint["n_train"] + checkpoint["n_valid"] != examples.count
        ):
            raise ValueError("the examples have changed since training was stopped")
        n_terms = self.shape[0] + 1
        step_fn = self._stepper(
            examples.total(self._sum_products, np.zeros(1)), n_terms
        )
        lookahead, iterate = (
            np.reshape(checkpoint[s], (n_terms, self.shape[1]))
            for s in ("ahead", "settled")
        )
        # One pass both evaluates the completed epoch's weights and sums the next epoch's gradient.
        for epoch in range(
            checkpoint["epoch"] + 1 if checkpoint["epoch"] else 0, self.epochs + 1
        ):
            totals = examples.total(partial(self._visit, epoch), weights := lookahead)
            previous = iterate
            iterate = weights - step_fn(totals[6:].reshape(weights.shape), weights)
            lookahead = iterate + min(epoch / (epoch + 3), 0.9) * (iterate - previous)
            entry = dict(
                zip(_OPTIMISER_STATE, map(np.ravel, (weights, lookahead, iterate)))
            )
            entry.update(epoch=epoch, attempt=checkpoint["attempt"] + 1)
            for split, (count, loss, score) in zip(
                ("train", "valid"), totals[:6].reshape(2, 3)
            ):
                entry[f"n_{split}"] = int(count)
                entry[f"{split}_loss"] = loss / count if count else None
                entry[f"{split}_score"] = score / count if count else None
            if epoch:
                yield entry | {"terms": n_terms, "exclusive": self.exclusive}

    def _stepper(self, gram: np.ndarray, n_terms: int) -> Callable:
        gram = gram.reshape(n_terms, n_terms)
        variances = np.diag(gram) / gram[0, 0] - (gram[0] / gram[0, 0]) ** 2
        precisions = self.penalty * np.where(variances > EPSILON**2, variances, 1.0)
        precisions[0] = 0
        # Add damping, since later augmentations can span directions absent from the first epoch.
        damping = np.diag(n_terms * variances * self.augments)
        hessian_bound = (gram + damping) / (2 if self.exclusive else 4) + np.diag(
            precisions
        )
        inverse = np.linalg.pinv(hessian_bound, hermitian=True)
        return lambda gradient, weights: inverse @ (
            gradient + precisions[:, None] * weights
        )

    def _training_slices(self, batches: Iterable[pa.RecordBatch], epoch: int):
        for rows in slice_batches(batches, SLICE_ROWS):
            if len(train_rows := rows.filter(~np.asarray(rows["held_out"]))):
                yield self.encode(train_rows, None)
                if self.augments:
                    yield self.encode(train_rows, epoch)

    def _sum_products(
        self, batches: Iterable[pa.RecordBatch], _: np.ndarray
    ) -> np.ndarray:
        designs = (_design(inputs) for inputs, _ in self._training_slices(batches, 1))
        return sum(
            (design.T @ design for design in designs), np.zeros([self.shape[0] + 1] * 2)
        )

    def _visit(
        self,
        completed_epoch: int,
        batches: Iterable[pa.RecordBatch],
        weights: np.ndarray,
    ):
        """Return a partition's (count, loss, score) sums per split, followed by its gradient."""
        model = LogisticModel(weights, self.exclusive)
        sums = np.zeros((2, 3))
        gradient = np.zeros_like(weights)
        reuse_freed_memory()

        def evaluate(rows: pa.RecordBatch, epoch: int | None) -> tuple[np.ndarray, ...]:
            inputs, targets = self.encode(rows, epoch)
            design = _design(inputs)
            train_mask = ~np.asarray(rows["held_out"])[:, None]
            probs = model.chances((design @ weights).reshape(len(rows), -1))
            errors = ((probs - targets) * train_mask).reshape(len(design), -1)
            return probs, targets, design.T @ errors

        for rows in slice_batches(batches, SLICE_ROWS):
            held_out, (probs, targets, batch_grad) = np.asarray(
                rows["held_out"]
            ), evaluate(rows, None)
            likelihoods = np.where(
                targets > 0, probs, 1 if self.exclusive else 1 - probs
            )
            losses = -np.log(np.maximum(likelihoods, EPSILON))
            losses = losses.sum(axis=1) if self.exclusive else losses.mean(axis=1)
            metrics = np.column_stack(
                [np.ones(len(rows)), losses, self.score(probs, targets)]
            )
            sums += np.array([~held_out, held_out]) @ metrics
            gradient += batch_grad
            if self.augments and len(train_rows := rows.filter(~held_out)):
                gradient += evaluate(train_rows, completed_epoch + 1)[2]
        return np.append(sums, gradient)
