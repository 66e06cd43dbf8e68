"""Non-linear regression per series: ridge regression on fixed random ReLU features.

Fitting needs only the sufficient statistics X^T X and X^T y, so a series of any length is
aggregated slice by slice in one pass, and the same statistics are reused for every penalty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import to_lists, to_matrix
from modelyard.functions.metrics import mean_absolute_error
from modelyard.functions.numeric import clip
from modelyard.models.per_series import map_series, map_slices, slice_series
from modelyard.operators.columns import schema_string
from modelyard.operators.ranking import top_k
from modelyard.operators.timeline import Timeline
from modelyard.session import materialize


@dataclass(frozen=True)
class RandomFeatureRidge:
    """Ridge regression on standardised inputs plus `units` random ReLU projections of them."""

    units: int = 128
    penalties: tuple[float, ...] = (1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0)
    seed: int = 1

    def _design(self, features: pa.ChunkedArray) -> np.ndarray:
        inputs = np.insert(to_matrix(features), 0, 1.0, axis=1)
        projection = np.random.default_rng(self.seed).normal(
            size=(inputs.shape[1], self.units)
        )
        return np.hstack(
            [inputs, np.maximum(inputs @ projection, 0) / np.sqrt(inputs.shape[1])]
        )

    def _sum_slice(self, rows: pa.Table) -> pa.Table:
        design = self._design(rows["features"])
        sums = design.T @ np.column_stack([design, np.asarray(rows["label"], float)])
        return pa.table({"sums": to_lists(sums[None]), "width": [len(sums)]})

    def _solve(self, partial_sums: pa.Table) -> pa.Table:
        width = partial_sums["width"][0].as_py()
        sums = to_matrix(partial_sums["sums"]).sum(axis=0).reshape(width, -1)
        l2_mask = np.diag(np.arange(width) > 0)
        coefs = [
            np.linalg.solve(sums[:, :-1] + p * l2_mask, sums[:, -1])
            for p in self.penalties
        ]
        return pa.table(
            {"penalty": self.penalties, "coefficients": to_lists(np.array(coefs))}
        )

    def fit(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Return each series' `penalty` and `coefficients` with the lowest `held_out` `mae`."""
        train_df = slice_series(df.filter(~F.col("held_out")), timeline)
        sums = map_series(
            train_df,
            timeline,
            self._sum_slice,
            "sums array<double>, width int",
            ["slice"],
        )
        models = map_series(
            sums, timeline, self._solve, "penalty double, coefficients array<double>"
        )
        models = materialize(models)
        model_keys = [*timeline.series, "penalty"]
        scored = self.predict(df.filter("held_out"), models, timeline)
        mae = mean_absolute_error(F.col("label"), F.col("prediction")).alias("mae")
        models = models.join(scored.groupBy(*model_keys).agg(mae), model_keys, "left")
        best_models = top_k(
            models, timeline.series, [F.round("mae", 9), F.desc("penalty")], 1
        )
        return best_models.drop("place").withColumn("seed", F.lit(self.seed))

    def predict(
        self, df: DataFrame, models: DataFrame, timeline: Timeline
    ) -> DataFrame:
        """Return each row's keys and `label` with a non-negative `prediction` per stored model."""

        def predict_slice(rows: pa.Table, series_models: pa.Table) -> pa.Table:
            outputs = (
                self._design(rows["features"])
                @ to_matrix(series_models["coefficients"]).T
            )
            row_idx, model_idx = np.divmod(np.arange(outputs.size), len(series_models))
            scored = rows.drop_columns("features").take(row_idx)
            scored = scored.append_column(
                "penalty", series_models["penalty"].take(model_idx)
            )
            return scored.append_column("prediction", [outputs.ravel()])

        sliced = slice_series(df.select(*timeline.keys, "label", "features"), timeline)
        schema = schema_string(df, [*timeline.order, "label"])
        schema += ", penalty double, prediction double"
        scored = map_slices(sliced, models, timeline, predict_slice, schema)
        return scored.withColumn("prediction", clip(F.col("prediction"), low=0))
