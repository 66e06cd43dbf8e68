"""Voronoi partitioning around random pivots, used to prune nearest-neighbour searches.

Each point is assigned to the nearest pivot in its group, and oversized cells are split recursively,
so no task handles more than one tile of points and a few hundred pivots. A query ball can overlap a
cell only if it crosses the hyperplane bisecting that cell's pivot and the query's nearest pivot
and, by the triangle inequality, comes within the cell's radius of its pivot (Lu et al. 2012).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import positions
from modelyard.functions.matrices import (
    DISTANCE_TOLERANCE,
    squared_distances,
    to_matrix,
)
from modelyard.functions.numeric import hash_bucket, random_key
from modelyard.limits import TILE_ROWS
from modelyard.operators.columns import schema_string
from modelyard.operators.joins import lookup_join
from modelyard.operators.ranking import top_k
from modelyard.operators.tasks import map_cogroups
from modelyard.session import materialize

# A cell is identified by the path of pivot ids from the root.
CELL_KEYS = ["group", "cell"]

# Maximum number of pivots used to split one cell.
FAN_OUT = 512


def _nearest_pivot(points: pa.Table, pivots: pa.Table) -> tuple[np.ndarray, ...]:
    sq_dists, tolerance = squared_distances(
        to_matrix(points["vec"]), to_matrix(pivots["vec"])
    )
    upper_bounds = np.sqrt(sq_dists.min(axis=1) + tolerance.ravel())
    return np.arange(len(points)), sq_dists.argmin(axis=1), upper_bounds


def _pivots_within_radius(points: pa.Table, pivots: pa.Table) -> tuple[np.ndarray, ...]:
    centres = to_matrix(pivots["vec"])
    search_radii = np.asarray(points["reach"])[:, None]
    sq_dists, tolerance = squared_distances(to_matrix(points["vec"]), centres)
    pivot_dists = np.sqrt(
        np.add(*squared_distances(centres, centres)) + np.finfo(float).tiny
    )
    sq_dist_gaps = sq_dists - sq_dists.min(axis=1, keepdims=True) - tolerance
    crosses_bisector = sq_dist_gaps <= search_radii * (
        2 * pivot_dists[sq_dists.argmin(axis=1)] + DISTANCE_TOLERANCE * search_radii
    )
    within_radius = sq_dists - tolerance <= np.square(
        search_radii + np.asarray(pivots["radius"])
    )
    point_idx, pivot_idx = np.nonzero(crosses_bisector & within_radius)
    return point_idx, pivot_idx, search_radii[point_idx, 0]


def _assign_to_child_cells(
    points: DataFrame, pivots: DataFrame, select_pivots: Callable
) -> DataFrame:
    """Assign points in split cells to the child cells chosen by `select_pivots`; update `reach`."""

    def assign_chunk(chunk: pa.Table, cell_pivots: pa.Table) -> pa.Table:
        point_idx, pivot_idx, radii = select_pivots(
            chunk, cell_pivots := cell_pivots.sort_by("id")
        )
        assigned = (
            chunk.drop_columns("reach").take(point_idx).append_column("reach", [radii])
        )
        return assigned.append_column("pivot", cell_pivots["id"].take(pivot_idx))

    n_chunks = (
        F.ceil(F.count("*") / TILE_ROWS.get(points.sparkSession))
        .cast("int")
        .alias("chunks")
    )
    split_cells_df = materialize(
        points.groupBy(*CELL_KEYS).agg(n_chunks).join(pivots, CELL_KEYS, "left_semi")
    )
    flagged_df = lookup_join(points, split_cells_df, CELL_KEYS, ["id"])
    chunked_df = flagged_df.filter("chunks > 0").withColumn(
        "chunk", hash_bucket(F.col("chunks"), "id")
    )
    replicated_df = pivots.join(split_cells_df, CELL_KEYS).withColumn(
        "chunk", F.explode(positions(F.col("chunks")))
    )
    schema = f"{schema_string(points, points.columns)}, pivot bigint"
    assigned_df = map_cogroups(
        chunked_df, replicated_df, [*CELL_KEYS, "chunk"], assign_chunk, schema
    )
    assigned_df = assigned_df.withColumn(
        "cell", F.array_append("cell", F.col("pivot"))
    ).drop("pivot")
    return materialize(
        assigned_df.unionByName(flagged_df.filter("chunks is null").drop("chunks"))
    )


@dataclass(frozen=True)
class PivotCells:
    """Points with their assigned `cell`, and each level's pivots with their cell `radius`."""

    points: DataFrame
    levels: list[DataFrame]

    @classmethod
    def of(cls, points: DataFrame) -> "PivotCells":
        """Partition points (`group`, `id`, `vec`, `n_points`) into cells of about half a tile.

        The depth is bounded, so a cell with many duplicate points stays oversized.
        """
        target_size = TILE_ROWS.get(points.sparkSession) / 2
        max_cells = points.agg(F.max("n_points")).first()[0] / target_size
        root_cell = {"cell": F.array().cast("array<bigint>"), "reach": F.lit(0.0)}
        assigned_df = points.select("group", "id", "vec").withColumns(root_cell)
        levels = []
        for level in range(math.ceil(math.log(max_cells, FAN_OUT)) + 1):
            split_counts_df = assigned_df.groupBy(*CELL_KEYS).agg(
                F.ceil(F.count("*") / target_size).alias("parts")
            )
            if (
                oversized_df := materialize(split_counts_df.filter("parts > 4"))
            ).isEmpty():
                break
            members_df = lookup_join(
                assigned_df, oversized_df, CELL_KEYS, ["id"], "inner"
            )
            sampled_df = top_k(
                members_df, CELL_KEYS, [random_key(level, "id")], FAN_OUT
            )
            pivots = materialize(
                sampled_df.filter("place <= parts").select(*CELL_KEYS, "id", "vec")
            )
            assigned_df = _assign_to_child_cells(assigned_df, pivots, _nearest_pivot)
            by_pivot = assigned_df.groupBy(F.get("cell", level).alias("id"))
            levels.append(
                materialize(
                    pivots.join(by_pivot.agg(F.max("reach").alias("radius")), "id")
                )
            )
        return cls(assigned_df.drop("reach"), levels)

    def visits(self, queries: DataFrame) -> DataFrame:
        """Replicate each query point to every other `cell` within its search radius `reach`."""
        probes_df = queries.withColumns(
            {"home": F.col("cell"), "cell": F.slice("cell", 1, 0)}
        )
        for pivots in self.levels:
            probes_df = _assign_to_child_cells(probes_df, pivots, _pivots_within_radius)
        return probes_df.filter("cell != home").drop("home")
