"""Ingest the weekly weather and case files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.columns import cast_to_finite_double
from modelyard.plans.weekly.panel import WEEK_KEYS, reported_count
from modelyard.sources.files import read_csv_table
from modelyard.sources.store import Store
from modelyard.sources.tables import MEASURES, SCHEMAS


def ingest_weekly_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weather_file: str = "weather.csv",
    cases_file: str = "cases.csv",
    multiline: bool = False,
) -> DataFrame:
    """Load the weather and case CSV files, and report missing values and duplicates per city.

    Writes `weekly_weather` and `weekly_cases`, deduplicated by city and week, and copies training
    rows with a missing or negative count to `quarantine`. Set `multiline` if fields contain line
    breaks.
    """
    store = Store.for_job(spark, data_dir, output_dir, "ingest_weekly_files")
    weather, cases = (
        read_csv_table(spark, f"{data_dir}/{filename}", SCHEMAS[table], multiline)
        for table, filename in (
            ("weekly_weather", weather_file),
            ("weekly_cases", cases_file),
        )
    )
    weather = weather.groupBy(*WEEK_KEYS).agg(
        *(F.first(column).alias(column) for column in ("week_start_date", *MEASURES)),
        F.count("*").alias("n_copies"),
    )
    cases = cases.dropDuplicates(WEEK_KEYS)
    is_invalid = (F.col("split") == "train") & reported_count().isNull()
    reason = F.when(F.isnull("total_cases"), "missing_count").otherwise(
        "negative_count"
    )
    weather, cases, _ = store.write_tables(
        weekly_weather=cast_to_finite_double(weather, MEASURES),
        weekly_cases=cases,
        quarantine=cases.filter(is_invalid).withColumn("reason", reason),
    )

    null_count = len(MEASURES) - F.size(F.array_compact(F.array(*MEASURES)))
    weeks = weather.select(
        *WEEK_KEYS, "week_start_date", "n_copies", null_count.alias("gaps")
    )
    return (
        weeks.join(cases, WEEK_KEYS, "full")
        .groupBy("city")
        .agg(
            F.zeroifnull(F.sum("n_copies")).alias("n_weather_rows"),
            F.count("n_copies").alias("n_weeks"),
            F.min("week_start_date").alias("first_week"),
            F.max("week_start_date").alias("last_week"),
            F.zeroifnull(F.sum("gaps")).alias("n_missing"),
            F.count(reported_count()).alias("n_labels"),
            F.count_if(is_invalid).alias("n_bad_labels"),
            F.count_if(F.col("split") == "test").alias("n_template"),
            F.count_if(F.isnull("n_copies")).alias("n_without_weather"),
        )
    )
