"""A distributed inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the centroid pairs form a grid of
cells. A query's cost to a cell is the sum of its costs to the two centroids, so a heap yields the
cells in order without scoring the whole grid.

The grid partitions vectors by direction. Inner products also grow with the norm, so for that metric
each centroid pair has one cell per norm band, and each band has its own probe depth.

Nearby centroids have nearby indices. Cells are arranged in a locality-preserving order and split
into equal-sized shards, each a tile of the grid or part of an oversized cell. A query is routed
once to each shard that contains a cell it probes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import positions
from modelyard.functions.matrices import flatten_lists, slice_batches, to_matrix
from modelyard.functions.numeric import (
    hash_bucket,
    is_finite,
    random_key,
    random_uniform,
)
from modelyard.llm.frames import column, map_batches, settle
from modelyard.llm.kernels import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    runs,
)
from modelyard.operators.joins import lookup_join
from modelyard.operators.tasks import map_cogroups, repartition_by_keys

CLUSTERING_STEPS = 12

# Bands split off roughly these top fractions of vectors by norm, with edges rounded to a log2 grid.
LONGEST_SHARES = 0.5 ** np.arange(1, 9)
BANDS_PER_OCTAVE = 4

# Maximum number of queries and entries in one matrix product.
BLOCK_ROWS = 1024

_ROUTES_SCHEMA = "routes array<struct<shard long, cells array<int>>>"

SimilarityMetric = Literal["cosine", "inner_product"]


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select `id, vector` from rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    rows = df.select(column(id_column).cast("long"), column(vector_column)).toDF(
        "id", "vector"
    )
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    rows = rows.filter(F.col("id").isNotNull() & is_valid)
    return (
        repartition_by_keys(rows, ["id"])
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def get_distinct_dimensions(vectors: DataFrame) -> list[int]:
    """Return the sorted distinct vector dimensions. Each dimension needs its own index.

    The number of rows collected is bounded by the largest dimension.
    """
    return sorted(
        row[0] for row in vectors.select(F.size("vector")).distinct().collect()
    )


def sample_vectors(vectors: DataFrame, num_vectors: int, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most `max_rows` of the `num_vectors` rows."""
    sampled = vectors.filter(
        random_uniform(0, "id") * num_vectors < 1.2 * max_rows + 16
    )
    return sampled.orderBy(random_key(1, "id")).limit(max_rows).toArrow()


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which preserves precision, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(normalize_rows(vectors), 2, axis=1)


def _log_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return np.log2(max_abs) + np.log2(
        np.linalg.norm(vectors / max_abs[:, None], axis=1)
    )


def _band_edges(sample: np.ndarray) -> np.ndarray:
    """Return the band boundaries as log2 norms; empty if all norms are about equal."""
    log_norms = _log_norms(sample)
    steps = np.unique(
        np.rint(np.quantile(log_norms, 1 - LONGEST_SHARES) * BANDS_PER_OCTAVE)
    )
    edges = (steps - 0.5) / BANDS_PER_OCTAVE
    return edges[edges > log_norms.min()]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, math.ceil(len(points) / BLOCK_ROWS))
    return np.concatenate(
        [_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _init_centroids_by_bisection(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Recursively bisect along the principal axis into `count` equal parts and return their means.

    The two halves are joined at their nearest ends so that consecutive centroids stay close.
    """
    if count == 1:
        return [points.mean(axis=0)]
    centred = points - points.mean(axis=0)
    projection = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(CLUSTERING_STEPS):
        projection = (
            centred @ (projection @ centred) / max(np.abs(projection).max(), 1e-300)
        )
    half = count // 2
    lower, upper = np.split(
        points[projection.argsort(kind="stable")], [len(points) * half // count]
    )
    lower = _init_centroids_by_bisection(lower, half)
    upper = _init_centroids_by_bisection(upper, count - half)
    orientations = product((lower, lower[::-1]), (upper, upper[::-1]))
    lower, upper = min(
        orientations, key=lambda pair: np.linalg.norm(pair[0][-1] - pair[1][0])
    )
    return lower + upper


def _fit_codebook(
    points: np.ndarray, num_centroids: int, spherical: bool
) -> np.ndarray:
    """Fit k-means centroids, initialised by bisection so that an index range covers one region.

    A tight cluster's centroid has a much larger norm than that of scattered points, so costs to it
    vary enough for similar vectors to rank its cells very differently. `spherical` normalises the
    centroids to avoid this.
    """
    centroids = np.array(
        _init_centroids_by_bisection(points, min(num_centroids, len(points)))
    )
    for _ in range(CLUSTERING_STEPS):
        labels = _nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        starts, sizes = runs(labels[order])
        centroids[labels[order[starts]]] = (
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
        if spherical:
            centroids /= np.maximum(
                np.linalg.norm(centroids, axis=1, keepdims=True), 1e-300
            )
    return centroids


def multi_sequence(
    row_costs: np.ndarray, col_costs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one cell per query at each step, in ascending order of row cost plus column cost.

    Each query has a binary heap holding the next cell of every grid row. A batch's heaps share one
    array for vectorised updates: the root is replaced by its row's next cell and sifted down.
    """
    (num_queries, size), query = row_costs.shape, np.arange(len(row_costs))
    rows = np.argsort(row_costs)
    columns = np.argsort(col_costs)
    row_costs = np.sort(row_costs)
    col_costs = np.pad(np.sort(col_costs), ((0, 0), (0, 1)), constant_values=np.inf)
    costs = np.full((num_queries, 2 * size + 2), np.inf)
    items = np.zeros((num_queries, 2 * size + 2), int)
    costs[:, 1 : size + 1], items[:, 1 : size + 1] = row_costs + col_costs[
        :, :1
    ], np.arange(size)
    heap_offsets = query * costs.shape[1]
    costs = costs.ravel()
    items = items.ravel()
    for _ in range(size**2):
        col, row = np.divmod(items[heap_offsets + 1], size)
        yield rows[query, row] * size + columns[query, col]
        cost = row_costs[query, row] + col_costs[query, col + 1]
        item = items[heap_offsets + 1] + size
        offset, slot = heap_offsets, heap_offsets + 1
        while len(slot):
            child = 2 * slot - offset
            child += costs[child + 1] < costs[child]
            costs[slot], items[slot] = cost, item
            to_sift = np.flatnonzero(costs[child] < cost)
            slot, child = slot[to_sift], child[to_sift]
            costs[slot], items[slot] = costs[child], items[child]
            offset = offset[to_sift]
            slot = child
            cost = cost[to_sift]
            item = item[to_sift]


def probed_cells(
    queries: pa.Table, entries: pa.Table
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield query indices and an entry slice per probed cell. `entries` must be sorted by cell."""
    probed = flatten_lists(queries["cells"])
    cells = np.asarray(entries["cell"])
    order = np.argsort(probed, kind="stable")
    query_idx = list_parent_indices(
        np.asarray(queries["cells"].combine_chunks().value_lengths())
    )[order]
    starts, _ = runs(probed[order])
    lows, highs = (
        cells.searchsorted(probed[order[starts]], side) for side in ("left", "right")
    )
    return zip(
        np.split(query_idx, starts[1:]), map(slice, lows.tolist(), highs.tolist())
    )


def choose_probe_depths(
    hit_depths: list[list[int]], band_rows: np.ndarray, recall: float
) -> np.ndarray:
    """Choose each band's probe depth from the depths at which its sample neighbours were found.

    Each step greedily deepens the band that gains the most neighbours per additional row scanned.
    """
    depths = np.zeros(len(hit_depths), np.int64)
    hit_depths = [*map(np.sort, hit_depths)]
    remaining = math.ceil(recall * sum(map(len, hit_depths)))
    while remaining > 0:
        candidates = []
        for band, band_hits in enumerate(hit_depths):
            if len(deeper_hits := band_hits[band_hits > depths[band]]):
                gains = np.minimum(
                    deeper_hits.searchsorted(deeper_hits, "right"), remaining
                )
                gain_per_row = (
                    gains / (deeper_hits - depths[band]) / max(band_rows[band], 1)
                )
                best = gain_per_row.argmax()
                candidates.append(
                    (gain_per_row[best], band, deeper_hits[best], gains[best])
                )
        _, band, depth, gain = max(candidates)
        depths[band], remaining = depth, remaining - gain
    return depths


def _should_probe_shard(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return whether vectors in shard `source` should probe shard `target`.

    Each pair is probed in one direction only, so a shard probes itself and about half the others.
    """
    return (source == target) | ((source < target) == (source + target) % 2)


@dataclass(frozen=True)
class IndexSettings:
    """Sizing options for an index, which stores every row in cells of about `cell_rows` vectors.

    Codebooks are fitted on a sample of at most `sample_values` vector components. A task processes
    about `shard_rows` entries and as many queries. Every task receives three numbers per cell, for
    at most `most_cells` cells; beyond that, cells grow larger and are still scanned in full.
    """

    cell_rows: int = 32
    sample_values: int = 1 << 21
    shard_rows: int = 16384
    most_cells: int = 1 << 22


@dataclass(frozen=True)
class MultiIndex:
    """Index metadata: two `codebooks`, band `edges`, and cell `sizes` (bands x centroid pairs)."""

    measure: SimilarityMetric
    shard_rows: int
    codebooks: tuple[np.ndarray, ...]
    edges: np.ndarray
    sizes: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        measure: SimilarityMetric,
        settings: IndexSettings,
    ) -> "MultiIndex":
        """Train an empty index on `sample`, sized for `num_vectors` vectors."""
        edges = np.zeros(0) if measure == "cosine" else _band_edges(sample)
        num_pairs = min(num_vectors / settings.cell_rows, settings.most_cells) / (
            len(edges) + 1
        )
        size = math.ceil(math.sqrt(num_pairs))
        spherical = measure == "cosine"
        codebooks = tuple(
            _fit_codebook(half, size, spherical) for half in _split_subvectors(sample)
        )
        return cls(measure, settings.shard_rows, codebooks, edges)

    def holding(self, cells: np.ndarray, counts: np.ndarray) -> "MultiIndex":
        sizes = np.zeros((len(self.edges) + 1, len(self.codebooks[0]) ** 2), np.int64)
        sizes.flat[cells] = counts
        return replace(self, sizes=sizes)

    @classmethod
    def build(
        cls, vectors: DataFrame, measure: SimilarityMetric, settings: IndexSettings
    ) -> tuple["MultiIndex", DataFrame]:
        """Index `id, vector` rows, returning the index and the rows with their `cell`.

        The input must be non-empty, and all vectors must have the same dimension.
        """
        num_vectors, dimension = vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        sample = sample_vectors(
            vectors, num_vectors, max(settings.sample_values // dimension, 1)
        )
        index = cls.fit(to_matrix(sample["vector"]), num_vectors, measure, settings)

        @F.arrow_udf("int")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(index.cells(to_matrix(batch)), pa.int32())

        entries = settle(vectors.withColumn("cell", assign_cell("vector")))
        counts = entries.groupBy("cell").count().toArrow()
        return index.holding(*map(np.asarray, counts.columns)), entries

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        row, col = map(_nearest_centroids, _split_subvectors(vectors), self.codebooks)
        size = len(self.codebooks[0])
        return (self.edges.searchsorted(_log_norms(vectors)) * size + row) * size + col

    @cached_property
    def _before(self) -> np.ndarray:
        """Each cell's start offset, ordered by band, then in serpentine order along grid strips.

        Strips are about as wide as a shard is long, and align with the bisection boundaries.
        """
        size = len(self.codebooks[0])
        sizes = self.sizes.ravel()
        band, row, col = np.indices((len(self.sizes), size, size), np.int32).reshape(
            3, -1
        )
        shards_per_band = np.maximum(self.sizes.sum(axis=1) / self.shard_rows, 1)
        strip = (
            row << np.rint(np.log2(shards_per_band) / 2).astype(np.int32)[band]
        ) // size
        order = np.lexsort((np.where(strip % 2, -col, col), strip, band))
        offsets = np.empty_like(sizes)
        offsets[order] = sizes_to_offsets(sizes[order])[:-1]
        return offsets

    @property
    def homes(self) -> np.ndarray:
        """The shard in which each cell begins."""
        return self._before // self.shard_rows

    def _costs(self, queries: np.ndarray) -> list[np.ndarray]:
        """Compute the query-to-centroid cost matrix for each codebook."""
        pairs = zip(_split_subvectors(queries), self.codebooks)
        if self.measure == "cosine":
            return [_distances(half, codebook) for half, codebook in pairs]
        return [-half @ codebook.T for half, codebook in pairs]

    def all_probes(self) -> np.ndarray:
        """Return the probe depths for an exhaustive search."""
        return np.full(len(self.sizes), np.count_nonzero(self.sizes.any(axis=0)))

    def probes_for(
        self, queries: np.ndarray, target_cells: list[np.ndarray], recall: float
    ) -> np.ndarray:
        """Return the per-band probe depths needed to reach `recall` on `target_cells`.

        Depth is counted in non-empty centroid pairs.
        """
        if recall >= 1:
            return self.all_probes()
        hit_depths = [[] for _ in self.sizes]
        is_nonempty = self.sizes.any(axis=0)
        for row_costs, col_costs, cells in zip(*self._costs(queries), target_cells):
            costs = np.add.outer(row_costs, col_costs).ravel()
            nonempty_costs = costs[is_nonempty]
            for band, pair in zip(*np.divmod(cells, len(costs))):
                hit_depths[band].append(
                    max(np.count_nonzero(nonempty_costs <= costs[pair]), 1)
                )
        return choose_probe_depths(hit_depths, self.sizes.sum(axis=1), recall)

    def traverse(
        self, queries: np.ndarray, probes: np.ndarray, min_entries: int
    ) -> np.ndarray:
        """Return a 2 x n array of query indices and the non-empty cells they probe."""
        (depth, num_entries), probed = np.zeros((2, len(queries)), np.int64), [
            np.zeros((2, 0), int)
        ]
        for pair in multi_sequence(*self._costs(queries)):
            if not (
                is_active := (depth < probes[:, None]) | (num_entries < min_entries)
            ).any():
                break
            sizes = self.sizes.take(pair, axis=1)
            depth += sizes.any(axis=0)
            sizes *= is_active
            num_entries += sizes.sum(axis=0)
            band, query = sizes.nonzero()
            probed.append([query, band * self.sizes.shape[1] + pair[query]])
        return np.hstack(probed)

    def routes(
        self,
        probed: np.ndarray,
        num_queries: int,
        query_cells: np.ndarray | None = None,
    ) -> pa.Array:
        """Return, for each query, every `shard` to search and the `cells` to probe in it.

        For a self-join, pass the queries' own cells as `query_cells`. Each pair only needs to be
        compared once, so cells that begin in different shards are probed in one direction only.
        """
        (query, cell), shard_rows, offsets = probed, self.shard_rows, self._before
        if query_cells is not None:
            query, cell = probed[
                :,
                _should_probe_shard(
                    offsets[query_cells[query]] // shard_rows,
                    offsets[cell] // shard_rows,
                ),
            ]
        first = offsets[cell] // shard_rows
        last = (offsets[cell] + self.sizes.take(cell) - 1) // shard_rows
        spans = last - first + 1
        num_shards = last.max(initial=0) + 1
        route_keys = query.repeat(spans) * num_shards + concat_ranges(first, spans)
        order = np.argsort(route_keys)
        starts, counts = runs(route_keys[order])
        query, shard = np.divmod(route_keys[order[starts]], num_shards)
        cells = pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts), cell.repeat(spans)[order]
        )
        routes = pa.StructArray.from_arrays([shard, cells], ["shard", "cells"])
        return pa.LargeListArray.from_arrays(
            query.searchsorted(np.arange(num_queries + 1)), routes
        )

    def search(
        self,
        queries: DataFrame | None,
        entries: DataFrame,
        probes: np.ndarray,
        min_entries: int,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `search_fn` to each shard's queries (with their probed `cells`) and entries.

        In each band, a query probes the cells of that band's `probes` nearest non-empty centroid
        pairs, continuing until it has covered `min_entries` entries. If `queries` is None, the
        entries are self-joined (see `routes`). To handle skew, hot shards are replicated and their
        queries split across replicas. Each query is materialised once with its routes and only
        exploded into the shuffle.
        """
        shard_rows = self.shard_rows
        offsets = self._before
        is_self_join = queries is None
        queries = entries if is_self_join else queries
        batch_size = max(1, min(BLOCK_ROWS, BLOCK_ROWS**2 // max(int(probes.sum()), 1)))

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slice_batches(batches, batch_size):
                probed = self.traverse(to_matrix(batch["vector"]), probes, min_entries)
                query_cells = np.asarray(batch["cell"]) if is_self_join else None
                yield *batch.columns, self.routes(probed, len(batch), query_cells)

        @F.arrow_udf("long")
        def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
            cell = np.asarray(cells)
            return pa.array(
                (offsets[cell] + np.asarray(salts) % self.sizes.take(cell))
                // shard_rows
            )

        routed = settle(
            map_batches(
                queries, route_queries, f"{queries.schema.toDDL()}, {_ROUTES_SCHEMA}"
            )
        )
        shard_queries = routed.select(*queries.columns, F.inline("routes"))
        num_replicas = (
            F.ceil(F.count("*") / shard_rows).cast("int").alias("shard_copies")
        )
        replica_counts = settle(shard_queries.groupBy("shard").agg(num_replicas))
        shard_queries = lookup_join(
            shard_queries, replica_counts, ["shard"], ["id"], "inner"
        )
        entries = entries.withColumn("shard", assign_shard("cell", random_key(2, "id")))
        entries = lookup_join(entries, replica_counts, ["shard"], ["id"])
        return map_cogroups(
            shard_queries.withColumn("copy", hash_bucket(F.col("shard_copies"), "id")),
            entries.withColumn("copy", F.explode(positions(F.col("shard_copies")))),
            ["shard", "copy"],
            lambda query_group, entry_group: search_fn(
                query_group, entry_group.sort_by("cell")
            ),
            schema,
        )
