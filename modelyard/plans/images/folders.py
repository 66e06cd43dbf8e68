"""Image folder jobs: selecting face images and video frames, and running PCA on faces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import root_mean_square
from modelyard.functions.images import MAX_PIXEL_VALUE, is_valid_image, resize
from modelyard.functions.numeric import snap_to_zero
from modelyard.models.pca import Basis, fit_basis
from modelyard.operators.statistics import mean_by_position
from modelyard.session import (
    limit_arrow_batch_size,
    materialize,
    repartition_small_scan,
)
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

# Match the first ten shots of the first ten subjects (e.g. C07.bmp) and frames (e.g. hand.12.png).
FACE_NAME_PATTERN = "^[A-J]0[0-9]"
FRAME_STEM = "hand"

FACE_SIDE = 64
THUMBNAIL_SIDE = 10
COMPONENTS = 60


def is_face() -> Column:
    return F.col("file_name").rlike(FACE_NAME_PATTERN)


def is_frame() -> Column:
    return F.substring_index("file_name", ".", 1) == FRAME_STEM


def is_intact_image() -> Column:
    return is_valid_image(F.col("pixels"), F.col("height"), F.col("width"))


def has_face_size() -> Column:
    return (F.col("height") == FACE_SIDE) & (F.col("width") == FACE_SIDE)


def with_thumbnails(files: DataFrame, side: int = THUMBNAIL_SIDE) -> DataFrame:
    """Filter `files` to valid images and add their resized pixels as `features`."""
    features = resize(F.col("pixels"), F.col("height"), F.col("width"), side)
    return (
        repartition_small_scan(files)
        .filter(is_intact_image())
        .withColumn("features", features)
    )


def read_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    files = repartition_small_scan(read_table(spark, data_dir, "image_files"))
    return files.filter(is_face() & has_face_size() & is_intact_image()).select(
        "file_id", "pixels"
    )


def _face_basis(faces: DataFrame, components: int) -> Basis:
    return fit_basis(faces, "pixels", FACE_SIDE * FACE_SIDE, components)


def select_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select face images and video frames by file name, flagging valid ones as `intact`."""
    return (
        read_table(spark, data_dir, "image_files")
        .filter(is_face() | is_frame())
        .select(
            "file_id",
            "folder",
            F.when(is_face(), "face").otherwise("frame").alias("kind"),
            F.when(is_face(), F.substring("file_name", 1, 1)).alias("subject"),
            F.when(is_face(), F.substring("file_name", 3, 1).cast("int")).alias("shot"),
            (is_intact_image() & (is_frame() | has_face_size())).alias("intact"),
        )
    )


def downsample_images(
    spark: SparkSession, data_dir: str, *, side: int = THUMBNAIL_SIDE
) -> DataFrame:
    """Resize every valid image to a small feature vector, regardless of file name or size."""
    files = read_table(spark, data_dir, "image_files")
    return with_thumbnails(files, side).select("file_id", "features")


def mean_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the selected faces, returning one row per pixel."""
    position = F.col("position")
    return mean_by_position(read_faces(spark, data_dir), "pixels").select(
        (position / FACE_SIDE).cast("int").alias("pixel_row"),
        (position % FACE_SIDE).alias("pixel_column"),
        F.col("n").alias("n_faces"),
        F.col("mean").alias("mean_value"),
    )


def eigenfaces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    components: int = 9,
) -> DataFrame:
    """Return the faces' top principal components and write them with the mean face to `basis`."""
    store = Store.for_job(spark, data_dir, output_dir, "eigenfaces")
    basis = _face_basis(materialize(read_faces(spark, data_dir)), components)
    loadings = store.write_table("basis", basis.to_table(spark)).filter("component > 0")
    return loadings.withColumn(
        "loading", F.transform("loading", lambda v: snap_to_zero(v, 1e-9))
    )


def face_coordinates(
    spark: SparkSession, data_dir: str, *, components: int = COMPONENTS
) -> DataFrame:
    """Project each face onto the top principal components, one row per face and component."""
    faces = materialize(read_faces(spark, data_dir))
    projected = faces.select(
        "file_id", _face_basis(faces, components).project("pixels").alias("all")
    )
    return projected.select(
        "file_id", F.posexplode("all").alias("position", "value")
    ).select(
        "file_id",
        (F.col("position") + 1).alias("component"),
        snap_to_zero(F.col("value"), 1e-6).alias("coordinate"),
    )


def face_reconstruction_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    components: int = COMPONENTS,
) -> DataFrame:
    """Compute each face's PCA reconstruction RMSE, normalized by the maximum pixel value.

    Also writes the `basis` and `rebuilt_faces` tables.
    """
    store = Store.for_job(spark, data_dir, output_dir, "face_reconstruction_error")
    faces = materialize(read_faces(spark, data_dir))
    basis = _face_basis(faces, components)
    store.write_table("basis", basis.to_table(spark))
    reconstructed = faces.withColumn(
        "rebuilt", basis.reconstruct(basis.project("pixels"))
    )
    rmse = (
        root_mean_square(F.zip_with("pixels", "rebuilt", lambda a, b: a - b))
        / MAX_PIXEL_VALUE
    )
    reconstructed = store.write_table(
        "rebuilt_faces", reconstructed.select("file_id", "rebuilt", rmse.alias("rmse"))
    )
    overall_rmse = reconstructed.agg(F.sqrt(F.avg(F.pow("rmse", 2)))).first()[0]
    errors = {"rmse": F.col("rmse"), "overall_rmse": F.lit(overall_rmse).cast("double")}
    return reconstructed.select(
        "file_id", *(snap_to_zero(e, 1e-6).alias(name) for name, e in errors.items())
    )
