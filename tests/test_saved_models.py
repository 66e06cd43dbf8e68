"""Test saving forecast models node by node and applying them without retraining."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from modelyard.plans.weekly import saved_models
from modelyard.plans.weekly.panel import FeatureSpec
from modelyard.sources.tables import MEASURES
from tests.support import to_pandas, write_tables
from tests.weekly_support import iter_city_datasets


def test_tree_nodes_store_week_count_and_scaled_mean_residual(spark, tiny_dir, store):
    trees = to_pandas(
        saved_models.train_forecast_trees(spark, tiny_dir, store.root), "city", "tree"
    )
    for city in iter_city_datasets(tiny_dir, FeatureSpec(MEASURES)):
        city_trees = trees[trees.city == city.name]
        mean = city.counts.mean()
        assert city_trees.tree.tolist() == list(range(1, 801)) and np.allclose(
            city_trees.base, mean, 1e-14
        )
        residuals = city.counts - mean
        for tree in city_trees.iloc[:, 3:].itertuples(index=False):
            node_masks = {1: np.ones(len(residuals), bool)}
            prev_residuals = residuals.copy()
            assert list(tree.nodes) == sorted(tree.nodes) and tree.nodes[-1] < 64
            for node, measure, threshold, n_weeks, value in zip(*tree, strict=True):
                mask = node_masks.pop(node)
                assert n_weeks == mask.sum() > 0
                assert abs(value - 0.01 * prev_residuals[mask].mean()) < 1e-8
                if measure is None:
                    assert np.isnan(threshold)
                    residuals[mask] -= value
                    continue
                assert n_weeks >= 3
                is_left = city.design[:, 1 + MEASURES.index(measure)] <= threshold
                node_masks |= {2 * node: mask & is_left, 2 * node + 1: mask & ~is_left}
            assert not node_masks
        assert np.abs(residuals).mean() < 0.5 * np.abs(city.counts - mean).mean()


def test_tuning_on_empty_tables_returns_no_rows(spark, empty_dir, store):
    assert saved_models.tune_forecast_trees(spark, empty_dir, store.root).isEmpty()
