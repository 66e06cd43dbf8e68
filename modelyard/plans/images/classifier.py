"""Training, inference and evaluation jobs for the facial expression classifier.

Each training run creates a `run-<number>` directory and logs every completed epoch to `progress`.
A finished run also contains its `history`, the final `model`, and the `best_model` by validation
loss. The other jobs load the specified run, or the latest, and train only if it has no model.
"""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.arrays import argmax_class, array_sum
from modelyard.models.image_classifier import (
    ImageClassifier,
    fit_image_classifier,
    pack_images,
)
from modelyard.models.logistic import JOURNAL_SCHEMA, LogisticModel
from modelyard.operators.columns import evaluate_once, create_small_table
from modelyard.operators.images import mask_by_saliency
from modelyard.operators.ranking import mark_best, add_sequential_ids
from modelyard.operators.splits import random_holdout
from modelyard.plans.images.pixels import CLASSES, SIDE, parse_images, read_images
from modelyard.session import materialize
from modelyard.sources.files import write_sorted_csv
from modelyard.sources.journal import Journal
from modelyard.sources.store import Store
from modelyard.sources.tables import to_validation_scores, read_table

KEY = "image_id"
EPOCHS = 80
VALIDATION_SHARE = Fraction(1, 7)
MOST_VALIDATION_IMAGES = 4000
RUN_PREFIX = "run-"
DEFAULT_FOLDER = "image_classifier"
ACCURACY_COLUMNS = {"train_score": "train_accuracy", "valid_score": "valid_accuracy"}


def _journal(run: Store) -> Journal:
    return Journal(run.spark, f"{run.root}/progress")


def read_progress(run: Store) -> DataFrame:
    """Read a run's completed epochs with an `is_best` flag, even if the run was interrupted."""
    epochs = _journal(run).read() or create_small_table(run.spark, [], JOURNAL_SCHEMA)
    flagged = mark_best(epochs, ["n_train"], F.col("valid_loss"), "epoch")
    return flagged.withColumnsRenamed(ACCURACY_COLUMNS)


def _train(images: DataFrame, run: Store, epochs: int, seed: int) -> DataFrame:
    """Train a model, write the run's artifacts and `held_out` image ids, and return its history.

    An existing run resumes with its original seed.
    """
    spark = images.sparkSession
    journal = _journal(run)
    seed = (
        run.fit_or_load(
            "seed", lambda: create_small_table(spark, [(seed,)], "seed long")
        )
        .first()
        .seed
    )
    packed = pack_images(images.dropna(subset="label"), KEY, SIDE)
    held_out = random_holdout(
        packed.rows, KEY, VALIDATION_SHARE, seed, MOST_VALIDATION_IMAGES
    )
    labelled = packed.rows.withColumn("held_out", held_out)
    examples = replace(packed, rows=labelled)
    model, history = fit_image_classifier(
        examples, KEY, SIDE, CLASSES, epochs, seed, journal
    )
    final_model = model.to_table(spark)
    history, *_ = run.write_tables(
        history=history.withColumnsRenamed(ACCURACY_COLUMNS),
        best_model=read_progress(run).filter("is_best").select(*final_model.columns),
        held_out=labelled.filter("held_out").select(KEY, "held_out"),
    )
    # Write the model last, because its presence marks the run as finished.
    run.write_table("model", final_model)
    return history


def _load_run(
    images: DataFrame, store: Store, run_number: int | None, epochs: int, seed: int
) -> tuple[Store, ImageClassifier]:
    if run_number is None:
        finished_runs = (
            n
            for n in reversed(store.numbers(RUN_PREFIX))
            if store.has(f"{RUN_PREFIX}{n}/model")
        )
        run_number = next(finished_runs, 1)
    run = store.child(f"{RUN_PREFIX}{run_number}")
    if not run.has("model"):
        _train(images, run, epochs, seed)
    return run, ImageClassifier(
        LogisticModel.from_row(run.read_table("model").first()), SIDE
    )


def train_image_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Start a training run with on-the-fly augmentation and return loss and accuracy per epoch.

    Both metrics are computed on unaugmented images at the end of each epoch.
    """
    store = Store.for_job(spark, data_dir, output_dir, DEFAULT_FOLDER)
    run_number = max(store.numbers(RUN_PREFIX), default=0) + 1
    return _train(
        read_images(spark, data_dir),
        store.child(f"{RUN_PREFIX}{run_number}"),
        epochs,
        seed,
    )


def resume_image_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: int | None = None,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Resume a run (the latest by default) up to `epochs` and return its full history.

    Completed epochs are skipped, and the final weights match those of an uninterrupted run. Each
    row records the `attempt` that trained it, and `is_best` flags the lowest validation loss.
    """
    store = Store.for_job(spark, data_dir, output_dir, DEFAULT_FOLDER)
    run_store = store.child(
        f"{RUN_PREFIX}{run or max(store.numbers(RUN_PREFIX), default=1)}"
    )
    if not run_store.has("seed"):
        raise FileNotFoundError(f"no training was begun in {run_store.root}")
    _train(
        read_images(spark, data_dir),
        run_store,
        epochs,
        run_store.read_table("seed").first().seed,
    )
    metric_cols = "n_train", "n_valid", "train_loss", "valid_loss", "valid_accuracy"
    return read_progress(run_store).select("epoch", "attempt", *metric_cols, "is_best")


def classify_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: int | None = None,
    epochs: int = EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Classify every image with a run's model and write test predictions to its `answers` CSV."""
    images = read_images(spark, data_dir)
    store = Store.for_job(spark, data_dir, output_dir, DEFAULT_FOLDER)
    run_store, classifier = _load_run(images, store, run, epochs, seed)
    status = F.when(F.isnull("pixels"), "invalid").when(F.isnull("label"), "unlabelled")
    probabilities = classifier.probabilities("pixels").alias("probs")
    scored = images.select(
        KEY, status.otherwise("labelled").alias("status"), probabilities
    )
    test_ids = (
        read_table(spark, data_dir, "pixel_rows")
        .filter(F.col("split") == "test")
        .select(KEY)
    )
    scored = scored.join(
        add_sequential_ids(test_ids, [KEY], "answer_id", start=0), KEY, "left"
    )
    scored = scored.join(run_store.read_table("held_out"), KEY, "left").fillna(
        {"held_out": False}
    )
    predicted = argmax_class(F.col("probs")).alias("predicted")
    predictions = run_store.write_table(
        "predictions",
        scored.select(KEY, "status", "answer_id", "held_out", "probs", predicted),
    )
    header = {"id": "answer_id", "label": "predicted"}
    write_sorted_csv(
        run_store,
        "answers",
        predictions.dropna(subset="answer_id"),
        header,
        ["answer_id"],
    )
    return predictions


def evaluate_image_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: int | None = None,
    epochs: int = EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Return a run's validation confusion matrix, with image ids and row-normalized counts.

    Class probabilities are written to `validation_scores` in the run directory, using the schema
    expected by the jobs that read logged runs.
    """
    store = Store.for_job(spark, data_dir, output_dir, DEFAULT_FOLDER)
    run_store, classifier = _load_run(
        read_images(spark, data_dir), store, run, epochs, seed
    )
    # Broadcast the held-out ids (at most `MOST_VALIDATION_IMAGES`) and parse only those images.
    held_out = F.broadcast(run_store.read_table("held_out"))
    validation_rows = read_table(spark, data_dir, "pixel_rows").join(
        held_out, KEY, "left_semi"
    )
    images = parse_images(validation_rows).dropna(subset="label")
    scores = classifier.probabilities("pixels").alias("scores")
    scored = materialize(images.select(KEY, F.col("label").alias("true_class"), scores))
    run_name = run_store.root.rpartition("/")[2]
    epoch = classifier.model.epoch
    run_store.write_table(
        "validation_scores", to_validation_scores(scored, KEY, run_name, epoch)
    )

    cell_keys = ["true_class", "predicted_class"]
    cell_id = F.col("id").cast("int")
    grid = spark.range(CLASSES**2).select(
        (cell_id / CLASSES).cast("int"), cell_id % CLASSES
    )
    predictions = scored.withColumn("predicted_class", argmax_class(F.col("scores")))
    cells = (
        grid.toDF(*cell_keys).join(predictions, cell_keys, "left").groupBy(*cell_keys)
    )
    image_ids = F.sort_array(F.collect_list(KEY)).alias("image_ids")
    cells = cells.agg(F.count(KEY).alias("n_images"), image_ids)
    share = F.try_divide(
        "n_images", F.sum("n_images").over(Window.partitionBy("true_class"))
    )
    return cells.select(*cell_keys, "n_images", share.alias("share"), "image_ids")


def image_saliency_masks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: int | None = None,
    patch: int = 6,
    threshold: float = 0.5,
    epochs: int = EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Compute a saliency map `heat` in [0, 1] for each valid test image's `predicted` class.

    `masked` shows the regions the classifier relies on: pixels with saliency at or below
    `threshold` are replaced with the image's `mean_grey`.
    """
    images = read_images(spark, data_dir)
    pixels = F.col("pixels")
    store = Store.for_job(spark, data_dir, output_dir, DEFAULT_FOLDER)
    _, classifier = _load_run(images, store, run, epochs, seed)
    test_images = images.filter((F.col("split") == "test") & pixels.isNotNull())
    with_saliency = evaluate_once(
        test_images, "mean_grey", array_sum(pixels) / F.size(pixels)
    ).withColumns(
        {
            "probs": classifier.probabilities(pixels),
            "heat": classifier.saliency(pixels, patch),
        }
    )
    predicted = argmax_class(F.col("probs")).alias("predicted")
    masked = mask_by_saliency(pixels, F.col("heat"), F.col("mean_grey"), threshold)
    return with_saliency.select(
        KEY, predicted, "mean_grey", "heat", masked.alias("masked")
    )
