"""The weekly panel of weather and case counts, and the jobs that prepare and profile it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.arrays import assemble_features, has_no_nulls
from modelyard.models.per_series import FUTURE_FOLD
from modelyard.operators.columns import cast_to_finite_double
from modelyard.operators.joins import fill_template
from modelyard.operators.statistics import (
    describe_by,
    fit_scaler,
    approx_quartiles,
    standardize,
)
from modelyard.operators.timeline import (
    Timeline,
    contiguous_fold,
    drop_warmup,
    forward_fill,
    is_in_tail,
    add_lag_features,
    lag_name,
    number_rows,
    per_series_setting,
    sample_exact,
)
from modelyard.session import materialize
from modelyard.sources.files import write_sorted_csv
from modelyard.sources.store import Store
from modelyard.sources.tables import MEASURES, read_table

WEEK_KEYS = ["city", "year", "weekofyear"]

# Sort by date first, because the first week of a year can be numbered 52 or 53.
WEEK_ORDER = ["week_start_date", "year", "weekofyear"]

# The humidity and temperature measures most strongly correlated with case counts.
CORE_MEASURES = (
    "reanalysis_specific_humidity_g_per_kg",
    "reanalysis_dew_point_temp_k",
    "station_avg_temp_c",
    "station_min_temp_c",
    "reanalysis_min_air_temp_k",
)

SCALED_COLUMNS = ("weekofyear", *MEASURES)
HOLDOUT_SHARE = Fraction(1, 10)


@dataclass(frozen=True)
class FeatureSpec:
    """Model features: each measure at lags 0 to `lags`. `by_city` overrides measures per city."""

    measures: Sequence[str]
    lags: int = 0
    by_city: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def needed(self) -> list[str]:
        return sorted(set(self.measures).union(*self.by_city.values()))

    @property
    def names(self) -> list[str]:
        """Feature names in vector order, for cities without an override."""
        return [
            lag_name(measure, k)
            for measure in self.measures
            for k in range(self.lags + 1)
        ]

    def vector(self) -> Column:
        def build_vector(measures: Sequence[str]) -> Column:
            return assemble_features(
                [
                    lag_name(measure, k)
                    for measure in measures
                    for k in range(self.lags + 1)
                ]
            )

        overrides = {
            city: build_vector(measures) for city, measures in self.by_city.items()
        }
        return per_series_setting("city", build_vector(self.measures), overrides)


def reported_count() -> Column:
    """Return `total_cases` for valid training rows, and null for template or invalid rows."""
    return F.when(
        (F.col("split") == "train") & (F.col("total_cases") >= 0), F.col("total_cases")
    )


def deduplicate_weeks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop duplicate weeks, which are exact copies; `first` keeps this a hash aggregation."""
    return df.groupBy(*WEEK_KEYS).agg(
        *(F.first(column).alias(column) for column in columns)
    )


@dataclass(frozen=True)
class Panel:
    """The weather and case tables from one input directory."""

    weather_rows: DataFrame
    case_rows: DataFrame
    timeline: Timeline

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, city: str | None = None
    ) -> "Panel":
        """Read all cities, or only `city`, with the filter pushed down to the scans."""
        city_filter = F.lit(True) if city is None else F.col("city") == city
        weather = read_table(spark, data_dir, "weekly_weather").filter(city_filter)
        cases = read_table(spark, data_dir, "weekly_cases").filter(city_filter)
        return cls(weather, cases, Timeline.of(weather, ["city"], WEEK_ORDER))

    def weather(self, measures: Sequence[str]) -> DataFrame:
        """Return one row per city and week, with non-finite measures set to null."""
        df = self.weather_rows.select(*WEEK_KEYS, "week_start_date", *measures)
        if not self.timeline.long:
            # Shuffle once so that deduplication and every window reuse the same partitioning.
            df = df.repartition("city")
        return cast_to_finite_double(
            deduplicate_weeks(df, ["week_start_date", *measures]), measures
        )

    def filled(self, measures: Sequence[str], lags: int = 0) -> DataFrame:
        """Forward-fill the weather measures and add lag features from 1 to `lags` rows back."""
        filled = forward_fill(self.weather(measures), measures, self.timeline)
        return add_lag_features(filled, measures, range(1, lags + 1), self.timeline)

    def cases(self) -> DataFrame:
        """Return one row per city and week, with its `split` and reported `total_cases`."""
        counts = self.case_rows.select(
            *WEEK_KEYS, "split", reported_count().alias("total_cases")
        )
        return counts.distinct()

    def template(self) -> DataFrame:
        """Return the keys of the weeks to forecast."""
        return (
            self.case_rows.filter(F.col("split") == "test")
            .select(*WEEK_KEYS)
            .distinct()
        )

    def attach_labels(self, weeks: DataFrame) -> DataFrame:
        # Case files compress so well that Spark would broadcast millions of rows without the hint.
        return weeks.join(self.cases().hint("merge"), WEEK_KEYS, "left")

    def labelled_weeks(self) -> DataFrame:
        return self.attach_labels(self.weather([])).filter(F.isnotnull("total_cases"))

    def usable_weeks(self, feature_spec: FeatureSpec) -> DataFrame:
        """Return weeks with complete features. Features never depend on later weeks or labels."""
        weeks = self.filled(feature_spec.needed, feature_spec.lags)
        weeks = weeks.select(
            *self.timeline.keys, feature_spec.vector().alias("features")
        )
        return weeks.filter(has_no_nulls(F.col("features")))

    def model_rows(self, feature_spec: FeatureSpec, fold: Column) -> DataFrame:
        """Build the input for the per-series estimators from weeks with complete features.

        Labelled weeks are numbered within each city and assigned a fold by `fold`. Template weeks
        are assigned `FUTURE_FOLD`, and their lag features look back into the training weeks.
        """
        weeks = self.attach_labels(self.usable_weeks(feature_spec))
        is_future = F.col("split") == "test"
        eligible_weeks = weeks.filter(is_future | F.isnotnull("total_cases"))
        numbered = number_rows(eligible_weeks, self.timeline.within("split"))
        with_folds = numbered.withColumn(
            "fold", F.when(is_future, FUTURE_FOLD).otherwise(fold)
        )
        return materialize(
            with_folds.withColumnRenamed("total_cases", "label").drop("split")
        )

    def write_forecast(
        self, store: Store, forecast: DataFrame, column: str, fallback: int
    ) -> None:
        """Write the template weeks to the `answers` CSV, using `fallback` for missing forecasts."""
        submission = fill_template(
            self.template(), forecast, WEEK_KEYS, column, F.lit(fallback)
        )
        header = {name: name for name in WEEK_KEYS} | {"total_cases": column}
        write_sorted_csv(store, "answers", submission, header, WEEK_KEYS)


def prepare_weekly_panel(
    spark: SparkSession, data_dir: str, *, city: str | None = None
) -> DataFrame:
    """Build the modelling panel: core measures forward-filled per city, joined to case counts."""
    panel = Panel.read(spark, data_dir, city)
    return panel.attach_labels(panel.filled(CORE_MEASURES))


def lag_weekly_panel(
    spark: SparkSession, data_dir: str, *, city: str | None = None, lags: int = 3
) -> DataFrame:
    """Build the modelling panel with lag features, dropping each city's warm-up weeks."""
    panel = Panel.read(spark, data_dir, city)
    return panel.attach_labels(
        drop_warmup(panel.filled(CORE_MEASURES, lags), lags, panel.timeline)
    )


def training_summary(panel: Panel, measures: Sequence[str]) -> DataFrame:
    train_weeks = panel.attach_labels(panel.filled(measures)).filter(
        F.col("split") == "train"
    )
    return describe_by(train_weeks, [*measures, "total_cases"], panel.timeline)


def describe_weekly_panel(
    spark: SparkSession, data_dir: str, *, city: str | None = None
) -> DataFrame:
    """Summarise all forward-filled measures and case counts over each city's training weeks."""
    return training_summary(Panel.read(spark, data_dir, city), MEASURES)


def approximate_weekly_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Profile each raw measure per year over all cities, with quartiles from a mergeable sketch."""
    weeks = deduplicate_weeks(read_table(spark, data_dir, "weekly_weather"), MEASURES)
    values = cast_to_finite_double(
        weeks.unpivot("year", list(MEASURES), "measure", "value"), ["value"]
    )
    return approx_quartiles(
        values.dropna(subset="value"), ["year", "measure"], rank_error
    )


def standardize_weekly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
) -> DataFrame:
    """Convert week numbers and measures to z-scores using each city's training statistics.

    Missing values become 0. Writes the means and standard deviations to `scaler`, so that later
    weeks can be scaled consistently.
    """
    panel = Panel.read(spark, data_dir, city)
    store = Store.for_job(spark, data_dir, output_dir, "standardize_weekly_features")
    weeks = panel.weather(MEASURES)
    train_weeks = panel.attach_labels(weeks).filter(F.col("split") == "train")
    scaler = store.write_table(
        "scaler", fit_scaler(train_weeks, SCALED_COLUMNS, ["city"])
    )
    return standardize(weeks, scaler, SCALED_COLUMNS, panel.timeline).select(
        *WEEK_KEYS, "features"
    )


def assign_weekly_folds(
    spark: SparkSession, data_dir: str, *, city: str | None = None
) -> DataFrame:
    """Assign each city's labelled weeks to unshuffled 12-fold, 6-fold and last-10% splits."""
    panel = Panel.read(spark, data_dir, city)
    return number_rows(panel.labelled_weeks(), panel.timeline).select(
        *WEEK_KEYS,
        F.col("row_no").cast("int").alias("week_no"),
        contiguous_fold(12).alias("fold_of_12"),
        contiguous_fold(6).alias("fold_of_6"),
        is_in_tail(HOLDOUT_SHARE).alias("in_tail"),
    )


def sample_training_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = None,
    weeks: int = 400,
    sj_weeks: int = 800,
    seed: int = 1,
) -> DataFrame:
    """Sample an exact number of labelled weeks per city for training and hold out the rest."""
    panel = Panel.read(spark, data_dir, city)
    sample_size = per_series_setting("city", weeks, {"sj": sj_weeks})
    sample = sample_exact(panel.labelled_weeks(), sample_size, panel.timeline, seed)
    return sample.select(*WEEK_KEYS, "n_drawn", "drawn")
