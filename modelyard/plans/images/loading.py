"""Ingestion of pixel CSV files and image folders into the tables that the image jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.ranking import add_sequential_ids
from modelyard.sources.files import (
    CSV_DIALECT,
    union_in_file_order,
    find_existing_files,
)
from modelyard.sources.images import read_image_folders
from modelyard.sources.store import Store


def load_pixel_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_file: str = "train.csv",
    test_file: str = "test.csv",
) -> DataFrame:
    """Load the available pixel CSV files into `pixel_rows`, assigning ids in file order.

    Each file has a header and two columns: the label (ignored for the test file) and the pixels.
    """
    store = Store.for_job(spark, data_dir, output_dir, "load_pixel_files")
    reader = spark.read.options(**CSV_DIALECT).schema("label string, pixels string")
    paths = find_existing_files(spark, data_dir, train=train_file, test=test_file)
    rows = union_in_file_order(
        {split: reader.csv(path) for split, path in paths.items()}, "image_id"
    )
    label = F.when(F.col("split") == "train", F.col("label").try_cast("int")).alias(
        "label"
    )
    return store.write_table(
        "pixel_rows", rows.select("image_id", "split", label, "pixels")
    )


def load_image_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalogue: str | None = None,
) -> DataFrame:
    """Decode the files under `data_dir` to greyscale and write them to `image_files`.

    By default, names are derived from paths and ids are assigned in path order. For files stored
    under opaque keys, pass `catalogue`, a Parquet table mapping each relative `path` to its
    `file_id`, `folder` and `file_name`. Every file produces a row, regardless of its name. Empty
    and non-image files have no pixels and are also listed in `quarantine`.
    """
    store = Store.for_job(spark, data_dir, output_dir, "load_image_folders")
    files = read_image_folders(spark, data_dir)
    metadata_cols = ["file_id", "folder", "file_name"]
    if catalogue:
        metadata = spark.read.parquet(catalogue)
    else:
        metadata = add_sequential_ids(
            files.select("path"), ["path"], "file_id", start=0
        ).withColumns(
            {
                "folder": F.regexp_replace("path", "/?[^/]*$", ""),
                "file_name": F.substring_index("path", "/", -1),
            }
        )
    image_files = store.write_table("image_files", files.join(metadata, "path", "left"))
    store.write_table(
        "quarantine",
        image_files.filter(F.isnull("format")).select(*metadata_cols, "path"),
    )
    return image_files.select(*metadata_cols, "format", "height", "width", "pixels")
