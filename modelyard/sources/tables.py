"""Schemas and readers for the input tables.

Each table is either a Parquet file or directory at `<data_dir>/<name>.parquet`, or a table of the
same name written by an ingestion job with `data_dir` as its output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.sources.store import Store, exists

# The weekly weather measures, in column order.
MEASURES = (
    "ndvi_ne",
    "ndvi_nw",
    "ndvi_se",
    "ndvi_sw",
    "satellite_rain_mm",
    "satellite_cloud_percent",
    "reanalysis_mean_air_temp_k",
    "reanalysis_min_air_temp_k",
    "reanalysis_peak_air_temp_k",
    "reanalysis_dew_point_temp_k",
    "reanalysis_relative_humidity_percent",
    "reanalysis_specific_humidity_g_per_kg",
    "reanalysis_rain_mm",
    "reanalysis_pressure_hpa",
    "reanalysis_wind_m_per_s",
    "station_avg_temp_c",
    "station_min_temp_c",
    "station_max_temp_c",
    "station_sunshine_hours",
    "station_rain_mm",
)

SCHEMAS = {
    "weekly_weather": "city string, year int, weekofyear int, week_start_date date, "
    + ", ".join(f"{measure} double" for measure in MEASURES),
    "weekly_cases": "city string, year int, weekofyear int, total_cases bigint, split string",
    "pixel_rows": "image_id bigint, split string, label int, pixels string",
    "image_files": "file_id bigint, folder string, file_name string, height int, width int, "
    "pixels array<int>",
    "set_points": "point_id bigint, set_id bigint, vec array<float>",
    "calibration_sets": "calibration_id bigint, true_dim int, spectrum array<double>, "
    "distance_std double",
    "text_lines": "line_id bigint, split string, line string",
    "pretrained_words": "line_no bigint, word string, coefs string, pos string",
    "validation_scores": "score_id bigint, run_name string, epoch int, image_id bigint, "
    "line_id bigint, tag_names array<string>, scores array<double>",
    "ratings": "rating_id bigint, split string, user_id bigint, movie_id bigint, rating double",
    "viewers": "user_id bigint, gender string, age int, occupation int",
    "movies": "movie_id bigint, title string, genres string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = Store(spark, str(data_dir)).current(name) or f"{data_dir}/{name}.parquet"
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(schema).parquet(path).to(schema)


def to_validation_scores(
    scores_df: DataFrame, id_col: str, run_name: str, epoch: int
) -> DataFrame:
    """Convert one epoch's `scores` and any `tag_names` per `id_col` to `validation_scores` rows."""
    metadata = {
        "score_id": F.col(id_col),
        "run_name": F.lit(run_name),
        "epoch": F.lit(epoch),
    }
    return scores_df.withColumns(metadata).to(
        StructType.fromDDL(SCHEMAS["validation_scores"])
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream.

    Every file is treated as new rows, so a stream needs a new output directory after an ingestion
    job replaces its source table.
    """
    version_dir = Store(spark, str(data_dir)).current(name)
    if not version_dir and not exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} holds no {name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern can match a single file, whereas a literal path must be a directory.
    return reader.parquet(version_dir or f"{data_dir}/{{{name}.parquet}}")
