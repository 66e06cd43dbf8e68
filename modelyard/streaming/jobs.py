"""The streaming jobs. Each works through the files that have arrived and returns its table.

Run a job again with the same `output_dir` to take in newer files, or give it an `interval` to
keep it running. No row is too late, and batch boundaries never change the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import clip, stable_stddev
from modelyard.models.biases import HIGHEST_RATING, LOWEST_RATING, BiasModel
from modelyard.operators.columns import cast_to_finite_double
from modelyard.operators.joins import lookup_join
from modelyard.operators.timeline import Timeline, forward_fill
from modelyard.operators.vocabulary import encode_sequences, word_index
from modelyard.plans.images.runs import EXAMPLE_KEYS, RUN_EPOCH_KEYS, label_scores
from modelyard.plans.ratings.matrix import select_training_ratings, select_test_pairs
from modelyard.plans.text.encoding import SEQUENCE_LENGTH
from modelyard.plans.text.summaries import is_train, read_documents, to_documents
from modelyard.plans.weekly.panel import CORE_MEASURES, WEEK_KEYS, WEEK_ORDER
from modelyard.session import materialize
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table, stream_table
from modelyard.streaming.tables import AppendTable, UpsertTable, run_stream

# The parts into which kept state is divided; it must stay the same for one output folder.
STATE_BUCKETS = 32


def stream_weekly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = STATE_BUCKETS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the gap-filled `panel` of core measures current; `n_filled` counts the carried values.

    The raw `observations` are kept too, so that a late week can correct the weeks after it. A
    batch refills only the cities it touches, and rewrites them only from its earliest week on.
    """
    store = Store.for_job(spark, data_dir, output_dir, "stream_weekly_panel")
    stream = stream_table(spark, data_dir, "weekly_weather", files_per_batch)
    stream = cast_to_finite_double(
        stream.select(*WEEK_KEYS, "week_start_date", *CORE_MEASURES), CORE_MEASURES
    )
    schema = stream.schema.toDDL()
    by_city = {"bucket_by": ["city"], "buckets": buckets}
    observations = UpsertTable(
        store.child("observations"), schema, WEEK_KEYS, **by_city
    )
    panel = UpsertTable(
        store.child("panel"), f"{schema}, n_filled int", WEEK_KEYS, **by_city
    )
    n_present = F.size(F.array_compact(F.array(*CORE_MEASURES)))

    def refill(batch: DataFrame, batch_id: int) -> None:
        arrived = observations.upsert(batch_id, batch)
        touched = materialize(
            arrived.groupBy("city").agg(F.min("week_start_date").alias("since"))
        )
        weeks = observations.read(matching=touched.select("city"))
        weeks = materialize(weeks.withColumn("n_filled", n_present))
        filled = forward_fill(
            weeks, CORE_MEASURES, Timeline.of(weeks, ["city"], WEEK_ORDER)
        )
        changed = lookup_join(filled, touched, ["city"], WEEK_ORDER).filter(
            "week_start_date >= since"
        )
        panel.upsert(
            batch_id,
            changed.withColumn("n_filled", n_present - F.col("n_filled")).drop("since"),
        )

    run_stream(stream, store, refill, interval)
    return panel.read()


def stream_movie_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep each movie's rating count, mean, deviation and latest id current in `statistics`."""
    store = Store.for_job(spark, data_dir, output_dir, "stream_movie_statistics")
    ratings = select_training_ratings(
        stream_table(spark, data_dir, "ratings", files_per_batch)
    )
    changes = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("rating_mean"),
        stable_stddev("rating").alias("rating_std"),
        F.max("rating_id").alias("last_rating_id"),
    )
    statistics = UpsertTable(
        store.child("statistics"), changes.schema.toDDL(), ["movie_id"]
    )
    run_stream(
        changes,
        store,
        lambda batch, batch_id: statistics.upsert(batch_id, batch),
        interval,
    )
    return statistics.read()


def stream_score_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a prediction for each arriving test pair to `predictions`.

    The bias `model` is fitted on the first run and then stays as saved.
    """
    store = Store.for_job(spark, data_dir, output_dir, "stream_score_pairs")

    def fit() -> DataFrame:
        known = select_training_ratings(read_table(spark, data_dir, "ratings"))
        return BiasModel.fit(known, "rating_id").to_table()

    model = BiasModel.from_table(store.fit_or_load("model", fit))
    pairs = select_test_pairs(stream_table(spark, data_dir, "ratings", files_per_batch))
    schema = f"{pairs.schema.toDDL()}, predicted double, cold_start boolean"
    predictions = AppendTable(store.child("predictions"), schema)

    def score(batch: DataFrame, batch_id: int) -> None:
        predicted = clip(F.col("score"), LOWEST_RATING, HIGHEST_RATING)
        scored = model.score(batch, "rating_id").withColumn("predicted", predicted)
        predictions.append(batch_id, scored.drop("score"))

    run_stream(pairs, store, score, interval)
    return predictions.read()


def stream_class_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = STATE_BUCKETS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the validation accuracy per run, epoch and label current in `history`.

    `examples` holds each example's highest-numbered log row, so a re-logged example replaces the
    earlier one in whichever order they arrive. A batch recounts only the groups it touches.
    """
    store = Store.for_job(spark, data_dir, output_dir, "stream_class_accuracy")
    group = [*RUN_EPOCH_KEYS, "label"]
    group_schema = "run_name string, epoch int, label int"
    example_schema = f"{group_schema}, image_id bigint, score_id bigint, predicted int"
    by_epoch = {"bucket_by": RUN_EPOCH_KEYS, "buckets": buckets}
    examples = UpsertTable(
        store.child("examples"), example_schema, EXAMPLE_KEYS, "score_id", **by_epoch
    )
    history_schema = (
        f"{group_schema}, n_images bigint, n_correct bigint, accuracy double"
    )
    history = UpsertTable(store.child("history"), history_schema, group)
    pixel_rows = read_table(spark, data_dir, "pixel_rows")

    def recount(batch: DataFrame, batch_id: int) -> None:
        arrived = examples.upsert(
            batch_id, label_scores(batch, pixel_rows).drop("scores")
        )
        counts = (
            examples.read(matching=arrived.select(*group).distinct())
            .groupBy(*group)
            .agg(
                F.count("predicted").alias("n_images"),
                F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
            )
        )
        history.upsert(
            batch_id,
            counts.withColumn("accuracy", F.try_divide("n_correct", "n_images")),
        )

    run_stream(
        stream_table(spark, data_dir, "validation_scores", files_per_batch),
        store,
        recount,
        interval,
    )
    return history.read().filter("n_images > 0")


def stream_encode_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    length: int = SEQUENCE_LENGTH,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each arriving test summary to `sequences`, as padded word numbers.

    The `word_index` is built from the train summaries on the first run and then stays frozen.
    """
    store = Store.for_job(spark, data_dir, output_dir, "stream_encode_documents")

    def fit() -> DataFrame:
        return word_index(read_documents(spark, data_dir).filter(is_train()), "line_id")

    index = store.fit_or_load("word_index", fit)
    schema = "line_id bigint, n_unknown int, word_nos array<bigint>"
    sequences = AppendTable(store.child("sequences"), schema)

    def encode(batch: DataFrame, batch_id: int) -> None:
        sequences.append(batch_id, encode_sequences(batch, index, "line_id", length))

    lines = stream_table(spark, data_dir, "text_lines", files_per_batch)
    run_stream(
        to_documents(lines).filter(~is_train()).select("line_id", "tokens"),
        store,
        encode,
        interval,
    )
    return sequences.read()
