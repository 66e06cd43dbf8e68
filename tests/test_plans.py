"""Tests for physical plan structure and job output on empty inputs."""

import re

import pytest

from modelyard.catalog import JOBS
from modelyard.operators.joins import lookup_join
from modelyard.plans.weekly.panel import CORE_MEASURES, Panel
from tests.support import limits


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_dedup_gap_fill_and_lags_share_one_shuffle_and_prune_columns(
    spark, tiny_dir, plan_of
):
    plan = plan_of(Panel.read(spark, tiny_dir).filled(CORE_MEASURES, lags=3))
    assert steps(plan, "Exchange") == 1
    assert "ndvi" not in plan


def test_rating_filter_is_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(JOBS["standardize_ratings"](spark, tiny_dir))
    assert "EqualTo(split,train), GreaterThanOrEqual(rating,1.0)" in plan
    assert steps(plan, "Exchange") == 0


def test_pixels_are_parsed_once_and_top_k_uses_window_group_limit(
    spark, tiny_dir, plan_of
):
    plan = plan_of(JOBS["top_filter_activations"](spark, tiny_dir))
    assert steps(plan, "ArrowEvalPython") == 1
    assert steps(plan, "WindowGroupLimit") == 2


def test_lookup_join_broadcasts_by_byte_size_not_row_count(spark, plan_of):
    df = spark.range(5)
    with limits(spark, broadcast_bytes=5000):
        for length, expected_broadcasts in ((10, 1), (1000, 0)):
            lookup_df = df.selectExpr("id", f"array(repeat('x', {length})) as names")
            plan = plan_of(lookup_join(df, lookup_df, ["id"], ["id"]))
            assert steps(plan, "BroadcastHashJoin") == expected_broadcasts


def test_city_filter_is_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(JOBS["prepare_weekly_panel"](spark, tiny_dir, city="iq"))
    assert plan.count("EqualTo(city,iq)") == 2


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("fit_rating_biases", 0),
        ("split_ratings", 0),
        ("corpus_statistics", 3),
        ("tag_count_histogram", 8),
        ("evaluate_image_classifier", 49),
        ("approximate_point_neighbours", 0),
        ("word_map", 0),
        ("forecast_saved_models", 0),
        ("classify_images", 0),
        ("face_reconstruction_error", 0),
        ("estimate_set_dimensions", 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, name, rows):
    assert len(JOBS[name](spark, empty_dir).collect()) == rows
