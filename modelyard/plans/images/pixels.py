"""Preprocessing and filtering jobs for the 48x48 facial expression images."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import one_hot
from modelyard.operators.columns import evaluate_once
from modelyard.operators.images import (
    WARP_PARAMS,
    augment,
    filter_responses,
    parse_pixels,
    rms_normalize,
)
from modelyard.operators.ranking import top_k
from modelyard.session import (
    limit_arrow_batch_size,
    materialize,
    repartition_small_scan,
)
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

SIDE = 48
CLASSES = 7

# One 3x3 kernel per row, detecting vertical edges, horizontal edges, spots and main-diagonal lines.
FILTER_BANK = (
    (-1, 0, 1, -2, 0, 2, -1, 0, 1),
    (-1, -2, -1, 0, 0, 0, 1, 2, 1),
    (0, -1, 0, -1, 4, -1, 0, -1, 0),
    (2, -1, -1, -1, 2, -1, -1, -1, 2),
)


def is_valid_class(label: Column) -> Column:
    return label.between(0, CLASSES - 1)


def parse_images(df: DataFrame) -> DataFrame:
    """Parse `pixels` (null if invalid), keeping only valid labels on valid training images."""
    limit_arrow_batch_size(df.sparkSession)
    parsed = evaluate_once(df, "pixels", parse_pixels(F.col("pixels"), SIDE * SIDE))
    is_valid = (
        F.isnotnull("pixels")
        & (F.col("split") == "train")
        & is_valid_class(F.col("label"))
    )
    return parsed.withColumn("label", F.when(is_valid, F.col("label")))


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_images(
        repartition_small_scan(read_table(spark, data_dir, "pixel_rows"))
    )


def read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_images(spark, data_dir).filter(F.isnotnull("pixels"))


def ingest_pixel_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse pixel strings into arrays and set each row's `status` to ok, bad_pixels or bad_label.

    Writes valid rows to `images`, partitioned by split, and invalid rows with their raw values
    to `quarantine`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "ingest_pixel_rows")
    status = (
        F.when(F.isnull("pixels"), "bad_pixels")
        .when((F.col("split") == "train") & F.isnull("label"), "bad_label")
        .otherwise("ok")
    )
    pixel_rows = repartition_small_scan(read_table(spark, data_dir, "pixel_rows"))
    raw_cols = {f"raw_{column}": F.col(column) for column in ("label", "pixels")}
    quarantine_cols = (
        F.when(status != "ok", F.col(name)).alias(name) for name in raw_cols
    )
    parsed = parse_images(pixel_rows.withColumns(raw_cols))
    validated = materialize(
        parsed.select(
            "image_id",
            "split",
            status.alias("status"),
            "label",
            "pixels",
            *quarantine_cols,
        )
    )
    valid, quarantined = store.write_tables(
        partition_by=["split"],
        images=validated.filter("status = 'ok'").drop(*raw_cols),
        quarantine=validated.filter("status <> 'ok'"),
    )
    return valid.union(quarantined.drop(*raw_cols))


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMS-normalize each valid image and one-hot encode its label, if any, as `target`."""
    images = rms_normalize(read_valid_images(spark, data_dir))
    label = F.col("label")
    target = F.when(label.isNotNull(), one_hot(label, CLASSES))
    return images.select("image_id", "rms", "features", target.alias("target"))


def augment_images(
    spark: SparkSession, data_dir: str, *, copies: int = 2, seed: int = 1
) -> DataFrame:
    """Randomly rotate, shift and flip copies of each labelled image, recording the parameters."""
    labelled = read_images(spark, data_dir).filter(
        (F.col("split") == "train") & F.isnotnull("label")
    )
    augmented = augment(labelled.drop("split"), "image_id", SIDE, copies, seed)
    return augmented.select("image_id", "copy_no", "label", *WARP_PARAMS, "pixels")


def image_filter_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Sequence[Sequence[int]] = FILTER_BANK,
) -> DataFrame:
    """Compute the mean and 2x2 max-pooled ReLU activations per valid image and 3x3 filter."""
    return filter_responses(
        read_valid_images(spark, data_dir), "image_id", SIDE, filters
    )


def top_filter_activations(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Sequence[Sequence[int]] = FILTER_BANK,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` images by mean activation for each filter."""
    responses = filter_responses(
        read_valid_images(spark, data_dir), "image_id", SIDE, filters, None
    )
    top_images = top_k(
        responses, ["filter_no"], [F.desc("mean_activation"), "image_id"], k
    )
    return top_images.select("filter_no", "place", "image_id", "mean_activation")
