"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from modelyard.functions import arrays, images, metrics, numeric, text
from modelyard.operators.images import mask_by_saliency
from tests.support import INF, NAN


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


def test_counts_truncate_toward_zero_or_round_half_to_even(evaluate):
    values = [2.5, 3.5, -2.7, 4.9999999999999, None, 1e30, NAN]
    truncated = evaluate(lambda v: numeric.to_count(v, "truncate"), values, "double")
    rounded = evaluate(lambda v: numeric.to_count(v, "half_even"), values, "double")
    assert truncated == [2, 3, -2, 5, None, None, None]
    assert rounded == [2, 4, -3, 5, None, None, None]


def test_average_predictions_rounds_half_to_even_and_propagates_nulls(evaluate):
    rows = [[1, 2, 3, 4], [2, 3, 4, 5], [1, None, 3, 4]]
    averages = evaluate(
        lambda v: numeric.average_predictions([v[n] for n in range(4)]),
        rows,
        "array<bigint>",
    )
    assert averages == [2, 4, None]


def test_clip_preserves_null(evaluate):
    clipped = evaluate(lambda v: numeric.clip(v, 1, 5), [0.2, 3.3, 5.7, None], "double")
    assert clipped == [1, 3.3, 5, None]


def test_non_finite_values_become_null(evaluate):
    values = [1.5, NAN, INF, -INF, None]
    assert evaluate(numeric.finite_or_null, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_log_dimension_rounds_input_and_clamps_to_at_least_one(evaluate):
    logs = evaluate(numeric.log_dimension, [2.5, -3.0, None], "double")
    assert logs == [math.log(2), 0.0, None]


def test_tokenize_preserves_apostrophes_and_non_ascii_characters(evaluate):
    tokens = evaluate(
        text.tokenize, ["Don't stop, re-run!", "A B’s\t_", "", None], "string"
    )
    assert tokens == [["don't", "stop", "re", "run"], ["a b’s"], [], []]


def test_matches_fields_handles_very_long_text(evaluate):
    lines = ["1 " * 50_000, "1 " * 49_999 + "x"]
    matches = evaluate(
        lambda v: text.matches_fields(v, "[0-9]+", 50_000), lines, "string"
    )
    assert matches == [True, False]


def test_pad_sequence_pads_and_truncates_on_the_left(evaluate):
    padded = evaluate(
        lambda v: arrays.pad_sequence(v, 3), [[], [7], [1, 2, 3, 4]], "array<bigint>"
    )
    assert padded == [[0, 0, 0], [0, 0, 7], [2, 3, 4]]


def test_decode_tags_excludes_scores_equal_to_threshold(evaluate):
    scores = [[0.53, 0.54], [0.0, 0.0], [1.0, 1.0]]
    tags = evaluate(
        lambda v: text.decode_tags(v, F.lit(["A", "B"]), 0.53), scores, "array<double>"
    )
    assert tags == ["B", "", "A B"]


def test_argmax_class_returns_first_index_on_ties(evaluate):
    assert evaluate(arrays.argmax_class, [[0.1, 0.4, 0.4], None], "array<double>") == [
        1,
        None,
    ]


def test_one_hot_is_all_zeros_for_unknown_codes(evaluate):
    encoded = evaluate(lambda v: arrays.one_hot(v, 2), [1, 2, -1, None], "int")
    assert encoded == [[0, 1], [0, 0], [0, 0], [0, 0]]


def test_positions_is_empty_for_zero_count(evaluate):
    assert evaluate(arrays.positions, [0, 2], "int") == [[], [0, 1]]


def test_resize_to_same_size_is_noop(evaluate):
    pixels = list(range(100))
    resized = evaluate(
        lambda v: images.resize(v, F.lit(10), F.lit(10), 10), [pixels], "array<int>"
    )
    assert resized == [pixels]


def test_pixels_at_or_below_saliency_threshold_are_masked(evaluate):
    def apply_mask(pixels):
        return mask_by_saliency(pixels, F.lit([0.5, 0.6, 0.0, 1.0]), F.lit(15), 0.5)

    assert evaluate(apply_mask, [[0, 10, 20, 30]], "array<int>") == [[15, 10, 15, 30]]


def test_f_score_weights_recall_by_beta_and_rejects_negative_beta(evaluate):
    scores = evaluate(lambda v: metrics.f_score(v, F.lit(1.0), beta=2), [0.5], "double")
    assert scores == [pytest.approx(5 / 6)]
    with pytest.raises(ValueError, match="beta"):
        metrics.f_score(F.lit(1.0), F.lit(1.0), beta=-1)
