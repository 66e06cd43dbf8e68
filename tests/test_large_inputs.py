"""Small-scale tests of the safeguards that bound memory use and shuffles on large inputs."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from modelyard.models.logistic import Trainer, encode_vectors
from modelyard.models.word_vectors import SkipGram, block_count
from modelyard.operators.joins import fill_template
from modelyard.plans.images.folders import read_faces
from modelyard.plans.images.pixels import read_images
from modelyard.plans.ratings.baselines import fit_rating_biases
from modelyard.plans.weekly.panel import WEEK_KEYS, Panel
from modelyard.session import BATCH_BYTES, BATCH_BYTES_SETTING, get_parallelism
from tests.support import limits, write_tables


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def write_skewed_rating_tables(folder):
    """Write tables where user 0 has about half the ratings; some users and movies lack profiles."""
    ratings = [(n, "train", n % 2 * (n % 13), n % 11, 1.0 + n % 5) for n in range(240)]
    viewers = [(user, "MF"[user % 2], 20 + user, user) for user in range(10)]
    movies = [(movie, "", ("A", "A|B", "C|B|A", None)[movie % 4]) for movie in range(9)]
    return write_tables(folder, ratings=ratings, viewers=viewers, movies=movies)


def test_weekly_tables_are_not_broadcast(spark, odd_dir, capsys):
    panel = Panel.read(spark, odd_dir)
    filled = fill_template(
        panel.template(), panel.cases(), WEEK_KEYS, "total_cases", F.lit(0)
    )
    for joined in (panel.labelled_weeks(), filled):
        assert "Broadcast" not in get_query_plan(joined, capsys)


def test_small_vocabulary_is_replicated_to_few_blocks(spark):
    with limits(spark, group_rows=1000):
        small_vocab_blocks, large_vocab_blocks = (
            block_count(spark.range(n), F.lit(500), SkipGram()) for n in (1000, 4000)
        )
    assert (
        small_vocab_blocks == max(get_parallelism(spark), 8)
        and large_vocab_blocks >= 2000
    )


def get_max_batch_size(images):
    def measure_batches(batches):
        for batch in batches:
            yield batch.slice(0, 1).select([]).append_column("size", [batch.nbytes])

    return images.mapInArrow(measure_batches, "size long").agg(F.max("size")).first()[0]


def test_pixel_rows_use_bounded_arrow_batches(spark, tmp_path):
    spark.conf.unset(BATCH_BYTES_SETTING)
    rows = [(image_id, "train", 0, "7 " * 48 * 48) for image_id in range(1200)]
    images = read_images(spark, write_tables(tmp_path, pixel_rows=rows))
    assert get_max_batch_size(images.repartition(1)) < 2 * BATCH_BYTES


def test_biases_are_joined_to_ratings_without_broadcast(spark, tmp_path, capsys):
    fitted = fit_rating_biases(
        spark, write_skewed_rating_tables(tmp_path), tolerance=0.1
    )
    assert "Broadcast" not in get_query_plan(fitted, capsys)


def test_epoch_encodes_original_and_augmented_rows_once_each(spark):
    columns = (
        "array(double(id)) as features",
        "array(id % 2) as target",
        "id < 2 as held_out",
    )
    batches = spark.range(0, 6, 1, 1).selectExpr(*columns).toArrow().to_batches()
    calls = []

    def encode(rows, epoch):
        calls.append((len(rows), epoch))
        return encode_vectors(rows, epoch)

    trainer = Trainer(
        (1, 1), False, 1, lambda scores, _: scores[:, 0], encode=encode, augments=True
    )
    gradient = trainer._visit(0, batches, np.zeros((2, 1)))[6:]
    assert calls == [(6, None), (4, 1)] and gradient.tolist() == [0, -2]


def test_faces_use_bounded_arrow_batches(spark, tmp_path):
    spark.conf.unset(BATCH_BYTES_SETTING)
    rows = [
        (file_id, str(file_id), "A00.bmp", 64, 64, [7] * 64 * 64)
        for file_id in range(700)
    ]
    faces = read_faces(spark, write_tables(tmp_path, image_files=rows))
    assert get_max_batch_size(faces.repartition(1)) < 2 * BATCH_BYTES
