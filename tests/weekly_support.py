"""Reference implementation of the weekly panel in pandas, independent of the library."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from modelyard.plans.weekly.panel import WEEK_KEYS, FeatureSpec


@dataclass
class CityDataset:
    name: str
    design: np.ndarray
    counts: np.ndarray
    future: pd.DataFrame
    future_design: np.ndarray


def read_weeks(data_dir: str, table: str) -> pd.DataFrame:
    rows = pd.read_parquet(f"{data_dir}/{table}.parquet").drop_duplicates(WEEK_KEYS)
    return rows.replace([np.inf, -np.inf], np.nan)


def iter_city_datasets(data_dir: str, features: FeatureSpec) -> Iterator[CityDataset]:
    """Yield each city's training and test weeks as design matrices with an intercept."""
    weeks = read_weeks(data_dir, "weekly_weather").merge(
        read_weeks(data_dir, "weekly_cases"), "left"
    )
    for city, rows in weeks.sort_values("week_start_date").groupby("city"):
        filled = rows[list(features.by_city.get(city, features.measures))].ffill()
        lagged = [filled.shift(lag) for lag in range(features.lags + 1)]
        design = np.column_stack([np.ones(len(rows)), *lagged])
        is_valid = np.isfinite(design).all(axis=1)
        is_train = is_valid & (rows.split == "train") & (rows.total_cases >= 0)
        is_test = is_valid & (rows.split == "test")
        counts = rows.total_cases[is_train].to_numpy()
        yield CityDataset(
            city, design[is_train], counts, rows[is_test], design[is_test]
        )


def assign_folds(n_rows: int, n_folds: int) -> np.ndarray:
    return np.repeat(
        range(n_folds), [len(fold) for fold in np.array_split(range(n_rows), n_folds)]
    )
