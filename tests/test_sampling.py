"""Test weighted sampling and its use in negative sampling for word vectors."""

from pyspark.sql import functions as F

from modelyard.models.word_vectors import SkipGram, sample_negatives
from modelyard.operators.sampling import sample_by_weight
from tests.support import to_pandas, limits


def test_evenly_spaced_draws_sample_items_in_proportion_to_weight(spark):
    items = spark.range(50).selectExpr(
        "xxhash64(id) as id", "if(id = 7, 2000, id + 1) as n"
    )
    weights = to_pandas(items, "id")
    draws, uniform = (
        spark.range(total := int(weights.n.sum())),
        (F.col("id") + 0.5) / total,
    )
    with limits(spark, group_rows=4):
        sampled = to_pandas(
            sample_by_weight(draws, uniform, items, F.col("n"), "item"), "id"
        )
    assert sampled.item.tolist() == weights.id.repeat(weights.n).tolist()


def test_negative_sampling_covers_all_words_by_smoothed_frequency(spark):
    words = spark.range(3000).selectExpr(
        "xxhash64(id) as id", "if(id < 100, 160, 10) as n"
    )
    negatives = to_pandas(sample_negatives(words, SkipGram())).noise
    assert len(negatives) == 3000 and set(negatives.str.len()) == {5 * 32}
    sample_counts = (
        to_pandas(words).set_index("id").assign(uses=negatives.explode().value_counts())
    )
    assert sample_counts.uses.min(skipna=False) > 60
    rare_mean, common_mean = sample_counts.groupby("n").uses.mean()
    assert abs(common_mean / rare_mean - 8) < 0.1
