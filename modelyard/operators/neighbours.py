"""k-nearest-neighbour (k-NN) search and local singular value spectra within groups of points.

Distances are computed inside tasks as matrix products over bounded tiles, and each task emits only
the top k per point. Exact search scans a point's own pivot cell first, then only the cells closer
than its current k-th neighbour. Approximate search compares points only within the leaves of
random projection trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import positions
from modelyard.functions.matrices import (
    positions_in_runs,
    select_top_k_candidates,
    squared_distances,
    to_lists,
    to_matrix,
)
from modelyard.functions.numeric import hash_bucket, random_key, random_uniform
from modelyard.limits import TILE_ROWS
from modelyard.operators.columns import schema_string, union_all
from modelyard.operators.joins import lookup_join
from modelyard.operators.pivots import CELL_KEYS, PivotCells
from modelyard.operators.ranking import add_sequential_ids, top_k
from modelyard.operators.tasks import map_cogroups, map_groups
from modelyard.session import materialize
from modelyard.sources.store import write_scratch_table

QUERY_BATCH_SIZE = 256
# Number of query tiles that each task compares against one candidate tile.
QUERY_TILES = 4
# Sample size per group, used to choose tree splits and to estimate recall against exact k-NN.
CALIBRATION_POINTS = 128
# Number of projections that a tree splits on in turn, each at up to 255 quantiles.
PROJECTION_COUNT = 24


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and exact distances of the k-NN, excluding self.

    Both tables need `id` and `vec`. Results are sorted by query index, distance and candidate id.
    """
    query_ids = np.asarray(queries["id"])
    query_vectors = to_matrix(queries["vec"])
    ids, vectors = np.asarray(candidates["id"]), to_matrix(candidates["vec"])
    # Among duplicate vectors, only the k + 1 lowest ids can be selected as neighbours.
    _, duplicate_groups = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, duplicate_groups))
    eligible_idx = order[positions_in_runs(duplicate_groups[order]) <= k]
    results = []
    ids, vectors = ids[eligible_idx], vectors[eligible_idx]
    for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        approx_sq_dists, tolerance = squared_distances(query_vectors[batch], vectors)
        rows, columns = select_top_k_candidates(
            approx_sq_dists, k + 1, np.full(len(approx_sq_dists), np.inf), tolerance
        )
        not_self = query_ids[batch][rows] != ids[columns]
        rows, columns = rows[not_self], columns[not_self]
        chunks = np.array_split(np.arange(len(rows)), len(rows) // 4096 + 1)
        exact_dists = np.concatenate(
            [
                np.linalg.norm(
                    query_vectors[batch][rows[c]] - vectors[columns[c]], axis=1
                )
                for c in chunks
            ]
        )
        top_idx = np.lexsort((ids[columns], exact_dists, rows))[
            positions_in_runs(rows) < k
        ]
        results.append(
            (
                start + rows[top_idx],
                eligible_idx[columns[top_idx]],
                exact_dists[top_idx],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return one row per query and neighbour, keeping all query columns except `vec`."""
    query_idx, candidate_idx, distances = _find_k_nearest(queries, candidates, k)
    return (
        queries.drop_columns("vec")
        .take(query_idx)
        .append_column("neighbour_id", candidates["id"].take(candidate_idx))
        .append_column("distance", [distances])
        .append_column("place", [positions_in_runs(query_idx).astype(np.int32) + 1])
    )


def _neighbour_schema(queries: DataFrame) -> str:
    query_schema = schema_string(
        queries, [column for column in queries.columns if column != "vec"]
    )
    return f"{query_schema}, neighbour_id bigint, distance double, place int"


def _search(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Find each query's k nearest neighbours in every candidate tile with matching `keys`."""
    n_tiles = F.count("*") / TILE_ROWS.get(queries.sparkSession)
    query_tiles_df = queries.groupBy(*keys).agg(
        F.ceil(n_tiles / QUERY_TILES).cast("int").alias("row")
    )
    candidate_tiles_df = candidates.groupBy(*keys).agg(
        F.ceil(n_tiles).cast("int").alias("column")
    )
    grid_df = materialize(query_tiles_df.join(candidate_tiles_df, list(keys)))

    def assign_tiles(
        points: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        tiled_df = lookup_join(points, grid_df, keys, ["id"], "inner")
        tiled_df = tiled_df.withColumn(
            hash_axis, hash_bucket(F.col(hash_axis), "id", F.lit(hash_axis))
        )
        return tiled_df.withColumn(
            replicate_axis, F.explode(positions(F.col(replicate_axis)))
        )

    left_df = assign_tiles(queries, "row", "column")
    right_df = assign_tiles(candidates.select(*keys, "id", "vec"), "column", "row")
    tile_keys = [*keys, "row", "column"]
    neighbours_df = map_cogroups(
        left_df,
        right_df,
        tile_keys,
        partial(_search_tile, k=k),
        _neighbour_schema(left_df),
    )
    return neighbours_df.drop("row", "column", "place")


def _top_k_neighbours(neighbours_df: DataFrame, k: int) -> DataFrame:
    return top_k(neighbours_df, ["id"], ["distance", "neighbour_id"], k)


def _search_tile_pair(points: pa.Table, k: int) -> pa.Table | None:
    """Search within a single tile, or in both directions between two different tiles."""
    is_low = np.asarray(points["tile"]) == np.asarray(points["low"])
    if points["low"][0] == points["high"][0]:
        return _search_tile(points, points, k)
    low = points.filter(is_low)
    high = points.filter(~is_low)
    if not (len(low) and len(high)):
        return None
    return pa.concat_tables([_search_tile(low, high, k), _search_tile(high, low, k)])


def _search_all_tiles(points: DataFrame, k: int) -> DataFrame:
    """Find each point's k-NN in every tile of its group, processing each tile pair once."""
    n_tiles = F.ceil(F.col("n_points") / TILE_ROWS.get(points.sparkSession)).cast("int")
    tiled_df = points.withColumn("tile", hash_bucket(n_tiles, "id"))
    tiled_df = tiled_df.withColumn("other", F.explode(positions(n_tiles))).withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    schema = _neighbour_schema(tiled_df.select("group", "id"))
    return map_groups(
        tiled_df,
        ["group", "low", "high"],
        lambda table: _search_tile_pair(table, k),
        schema,
    )


def _search_near_cells(points: DataFrame, k: int) -> DataFrame:
    """Return a superset of each point's k-NN, pruning cells that cannot contain any."""
    cells = PivotCells.of(points)
    columns = ["group", "id", "neighbour_id", "distance"]
    # Among duplicate vectors, only the k + 1 lowest ids can be selected as neighbours.
    candidates = materialize(top_k(cells.points, ["group", "vec"], ["id"], k + 1))
    same_cell_df = materialize(
        _top_k_neighbours(
            _search(cells.points, candidates, CELL_KEYS, k).select(*columns), k
        )
    )
    radii_df = same_cell_df.filter(F.col("place") == k).select(
        "id", F.col("distance").alias("reach")
    )
    queries = cells.points.join(radii_df, "id", "left").fillna({"reach": float("inf")})

    # In high dimensions the search radius overlaps most cells, so brute force shuffles fewer rows.
    sizes_df = points.select("id", "n_points")
    sample_key = random_uniform(-1, "id") * F.col("n_points")
    sample_probes_df = cells.visits(
        materialize(
            queries.join(sizes_df.filter(sample_key < CALIBRATION_POINTS), "id")
        )
    )
    n_tiles = F.col("n_points") / TILE_ROWS.get(points.sparkSession)
    fallback_groups_df = sample_probes_df.groupBy("group", "n_points").count()
    fallback_groups_df = fallback_groups_df.filter(
        F.col("count") / CALIBRATION_POINTS > n_tiles
    ).select("group", "count")
    fallback_groups_df = materialize(fallback_groups_df)

    def exclude_fallback_groups(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, fallback_groups_df, ["group"], ["id"])
            .filter("count is null")
            .drop("count")
        )

    cross_cell_df = _search(
        cells.visits(materialize(exclude_fallback_groups(queries))),
        candidates,
        CELL_KEYS,
        k,
    )
    brute_force_df = _search_all_tiles(
        lookup_join(points, fallback_groups_df, ["group"], ["id"], "inner"), k
    )
    result_dfs = (
        exclude_fallback_groups(same_cell_df),
        cross_cell_df.filter("distance <= reach"),
        brute_force_df,
    )
    return union_all(df.select(*columns) for df in result_dfs)


def _tree_paths(points: pa.Table, sample: pa.Table, seed: int) -> pa.Table:
    """Encode each point's `path` in every new tree of its group as bytes that sort in leaf order.

    Each tree projects onto random linear combinations of the sampled points. A path records which
    side of the sample median the point is on for every projection, then its quartile, and so on.
    """
    sample_vectors = to_matrix(sample.sort_by("id")["vec"])
    vectors = to_matrix(points["vec"])
    paths = []
    tree_ids = np.arange(points["grown"][0].as_py(), points["trees"][0].as_py())
    for tree_id in tree_ids:
        weights = np.random.default_rng([seed, tree_id]).normal(
            size=(len(sample_vectors), PROJECTION_COUNT)
        )
        directions = (sample_vectors - sample_vectors.mean(axis=0)).T @ weights
        splits = np.quantile(
            sample_vectors @ directions, np.arange(1, 256) / 256, axis=0
        )
        bins = np.array(
            [*map(np.searchsorted, splits.T, (vectors @ directions).T)], np.uint8
        )
        bits = np.unpackbits(bins.T[:, None], axis=1).reshape(len(vectors), -1)
        paths += [path.tobytes() for path in np.packbits(bits, axis=1)]
    replicated = points.select(["group", "id", "n_points"]).take(
        np.arange(len(paths)) % len(points)
    )
    return replicated.append_column(
        "tree", [tree_ids.repeat(len(points))]
    ).append_column("path", [paths])


def _search_leaves(
    points: DataFrame, sample: DataFrame, k: int, leaf_size: int, seed: int
):
    """Find each point's k-NN within its leaf, for every tree in the range [`grown`, `trees`)."""
    n_chunks = F.ceil(F.col("n_points") / TILE_ROWS.get(points.sparkSession))
    chunked_df = points.withColumn("chunk", hash_bucket(n_chunks, "id"))
    replicated_df = sample.withColumn(
        "chunk", F.explode(positions(n_chunks.cast("int")))
    )
    schema = (
        f"{schema_string(points, ['group', 'id', 'n_points'])}, tree int, path binary"
    )
    paths_df = map_cogroups(
        chunked_df,
        replicated_df,
        ["group", "chunk"],
        partial(_tree_paths, seed=seed),
        schema,
    )
    order_by = ["path", random_key(seed, "tree", "id")]
    ranked_df = add_sequential_ids(
        materialize(paths_df), order_by, "rank", start=0, by=["group", "tree"]
    )
    leaf_id = F.floor(
        F.col("rank") / F.col("n_points") * F.ceil(F.col("n_points") / leaf_size)
    )
    vectors_df = points.select("group", "id", "vec")
    leaves_df = ranked_df.select("id", "tree", leaf_id.alias("leaf")).join(
        vectors_df, "id"
    )
    leaf_keys = ["group", "tree", "leaf"]
    return map_groups(
        leaves_df,
        leaf_keys,
        lambda table: _search_tile(table, table, k),
        _neighbour_schema(vectors_df),
    )


def _mean_spectrum(points: pa.Table, k: int) -> pa.Table:
    """Average the normalised singular values over the neighbourhoods of a group's anchors."""
    anchors = points.filter(points["is_anchor"]).sort_by("id")
    vectors = to_matrix(points["vec"])
    spectra = []
    for neighbour_idx in _find_k_nearest(anchors, points, k)[1].reshape(
        len(anchors), -1
    ):
        # Subtracting one neighbour gives exact zeros for identical vectors; the mean may not.
        offsets = vectors[neighbour_idx] - vectors[neighbour_idx[:1]]
        if offsets.any():
            values = np.linalg.svd(offsets - offsets.mean(axis=0), compute_uv=False)
            spectra.append(
                np.pad(values / values[0], (0, vectors.shape[1] - len(values)))
            )
    spectrum = pa.array(
        [np.mean(spectra, axis=0) if spectra else None], pa.list_(pa.float64())
    )
    return (
        points.select(["group", "n_points"])
        .slice(0, 1)
        .append_column("anchor_ids", to_lists(np.asarray(anchors["id"])[None]))
        .append_column("spectrum", spectrum)
    )


@dataclass(frozen=True)
class PointSets:
    """Points with a `group`, a unique `id`, a finite `vec` and the group size `n_points`.

    `small` holds the groups that fit in one tile. `large` holds the rest, or is None if all fit.
    """

    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, group: str, key: str, vector_col: str) -> "PointSets":
        points = materialize(
            df.select(group, key, vector_col).toDF("group", "id", "vec")
        )
        sizes_df = materialize(
            points.groupBy("group").agg(F.count("*").alias("n_points"))
        )
        with_sizes_df = lookup_join(points, sizes_df, ["group"], ["id"], "inner")
        is_large = F.col("n_points") > TILE_ROWS.get(df.sparkSession)
        large_df = (
            None
            if sizes_df.filter(is_large).isEmpty()
            else with_sizes_df.filter(is_large)
        )
        return cls(with_sizes_df.filter(~is_large), large_df)

    @property
    def points(self) -> DataFrame:
        return self.small if self.large is None else self.small.union(self.large)

    def neighbours(self, k: int) -> DataFrame:
        """Return `neighbour_id`, `distance` and rank (`place`) of each point's k-NN in its group.

        Ties are broken by lowest id. The result is exact regardless of cell or tile partitioning.
        """
        neighbours_df = _search_all_tiles(self.small, k)
        if self.large is None:
            return neighbours_df
        return neighbours_df.unionByName(
            _top_k_neighbours(_search_near_cells(self.large, k), k)
        )

    def approximate_neighbours(
        self, k: int, recall: float, leaf_size: int, seed: int
    ) -> DataFrame:
        """Approximate `neighbours` by comparing points that share a random projection tree leaf.

        Leaves hold between `leaf_size / 2` and `leaf_size` points. Each group's `trees` count is
        increased until its sampled points reach the target `recall` against an exact search.
        """
        if not 0 < recall < 1 or leaf_size < 2 * (k + 1):
            raise ValueError(
                "recall must lie between 0 and 1, and a leaf hold 2 * (k + 1) points"
            )
        points = self.points.filter("n_points > 1")
        pair_keys = ["id", "neighbour_id"]
        sample = materialize(
            top_k(points, ["group"], [random_key(seed, "id")], CALIBRATION_POINTS)
        )
        exact_df = _top_k_neighbours(
            _search(sample.drop("place"), points, ["group"], k), k
        )
        radii_df = materialize(
            exact_df.groupBy("id").agg(F.max("distance").alias("reach"))
        )
        initial_trees = (
            F.when(F.col("n_points") > leaf_size, 4).otherwise(1).alias("trees")
        )
        pending_groups_df = sample.select(
            "group", F.lit(0).alias("grown"), initial_trees
        ).distinct()
        converged_dfs, carryover_dfs = [], []
        while not converged_dfs or not pending_groups_df.isEmpty():
            pending_points_df = lookup_join(
                points, pending_groups_df, ["group"], ["id"], "inner"
            )
            new_neighbours_df = _search_leaves(
                pending_points_df, sample, k, leaf_size, seed
            )
            top_k_df = _top_k_neighbours(
                union_all([new_neighbours_df, *carryover_dfs]).dropDuplicates(
                    pair_keys
                ),
                k,
            )
            top_k_df = materialize(
                lookup_join(
                    top_k_df, pending_groups_df.drop("grown"), ["group"], ["id"]
                )
            )
            miss_rate = F.avg(
                (F.col("distance") > F.col("reach")).cast("double")
            ).alias("missed")
            miss_rates_df = (
                top_k_df.join(radii_df, "id").groupBy("group", "trees").agg(miss_rate)
            )
            # Misses are independent across trees, so extrapolate the tree count for target recall.
            growth_factor = F.least(
                F.try_divide(F.log(F.lit(1 - recall)), F.log("missed")), F.lit(4)
            )
            n_trees = F.ceil(1.1 * growth_factor * F.col("trees")).cast("int")
            pending_groups_df = miss_rates_df.filter(
                F.col("missed") > 1 - recall
            ).select("group", "trees", n_trees)
            pending_groups_df = write_scratch_table(
                pending_groups_df.toDF("group", "grown", "trees")
            )
            flagged_df = lookup_join(
                top_k_df, pending_groups_df.drop("trees"), ["group"], ["id"]
            )
            converged_dfs.append(flagged_df.filter("grown is null").drop("grown"))
            carryover_dfs = [
                flagged_df.filter("grown is not null").drop("grown", "trees")
            ]
        return union_all(converged_dfs)

    def local_spectra(self, anchors: int, k: int, seed: int) -> DataFrame:
        """Return `n_points`, random `anchor_ids` and the mean `spectrum` of their k-NN per group.

        Large groups are first filtered to the anchors and their neighbours, the only rows needed.
        """

        def compute_spectrum(table: pa.Table) -> pa.Table:
            is_anchor = np.arange(len(table)) < anchors
            return _mean_spectrum(
                table.sort_by("draw").append_column("is_anchor", [is_anchor]), k
            )

        points = self.small
        sample_key = random_key(seed, "id")
        if self.large is not None:
            anchors_df = materialize(
                top_k(self.large, ["group"], [sample_key], anchors).select(
                    "group", "id", "vec"
                )
            )
            neighbours_df = _top_k_neighbours(
                _search(anchors_df, self.large, ["group"], k), k
            )
            required_ids_df = neighbours_df.select(
                F.explode(F.array("id", "neighbour_id")).alias("id")
            )
            points = points.unionByName(
                self.large.join(required_ids_df, "id", "left_semi")
            )
        schema = schema_string(points, ["group", "n_points"])
        schema += ", anchor_ids array<bigint>, spectrum array<double>"
        keyed_df = points.withColumn("draw", sample_key)
        return map_groups(
            keyed_df, ["group"], compute_spectrum, schema, tasks_per_core=4
        )
