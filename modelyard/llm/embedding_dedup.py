"""Near-duplicate embedding detection using an inverted multi-index with exact verification."""

import math
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import to_matrix
from modelyard.llm.components import connected_components, find_component_roots
from modelyard.llm.frames import column, settle
from modelyard.llm.kernels import sizes_to_offsets
from modelyard.llm.multi_index import (
    BLOCK_ROWS,
    IndexSettings,
    MultiIndex,
    get_distinct_dimensions,
    probed_cells,
    rescale_rows,
    sample_vectors,
    normalize_rows,
    select_valid_vectors,
)
from modelyard.operators.joins import lookup_join
from modelyard.operators.tasks import repartition_by_keys

# Sample size used to calibrate the number of cells to probe.
CALIBRATION_ROWS = 2000

# Cells with at least this many rows are checked for a clique of mutually linked vectors.
DENSE_CELL_ROWS = 64

_LINK_STATS_SCHEMA = "id long, links long, root long"


def _calibrate_probes(
    index: MultiIndex, entries: DataFrame, threshold: float, recall: float
) -> np.ndarray:
    """Return the probes needed to reach `recall` on worst-case pairs, exactly at the threshold.

    A sample rarely contains such pairs, so they are synthesized by rotating each sampled vector
    towards another until its cosine similarity to the original equals the threshold.
    """
    sample = sample_vectors(entries, int(index.sizes.sum()), CALIBRATION_ROWS)
    vectors = normalize_rows(to_matrix(sample["vector"]))
    base_idx, other_idx = np.random.default_rng(0).integers(
        len(vectors), size=(2, CALIBRATION_ROWS)
    )
    vectors, others = vectors[base_idx], vectors[other_idx]
    orthogonal = others - vectors * (others * vectors).sum(axis=1, keepdims=True)
    is_nonparallel = np.linalg.norm(orthogonal, axis=1) > 1e-9
    if not is_nonparallel.any():
        return index.all_probes()
    vectors = vectors[is_nonparallel]
    orthogonal = normalize_rows(orthogonal[is_nonparallel])
    rotated = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    return index.probes_for(vectors, index.cells(rotated)[:, None], recall)


class _LinkAccumulator:
    """Accumulates link counts and a spanning forest without retaining every linked pair.

    Each pair is counted once across the search, when the query ranks lower than the entry. Vectors
    with the same home in the index are ranked by id. A query from a different home (`is_guest`)
    ranks below all entries, because the pair is never probed in the reverse direction.
    """

    def __init__(self, rows: pa.Table, threshold: float):
        self.ids = np.asarray(rows["id"])
        self.copies = np.asarray(rows["copies"])
        self.vectors = rescale_rows(to_matrix(rows["vector"]))
        self.threshold = threshold
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.id_ranks = np.unique(self.ids, return_inverse=True)[1]
        self.ranks = self.id_ranks.copy()
        self.links = np.zeros(len(rows), np.int64)
        self.pairs = []
        self.pending = 0

    def roots(self) -> np.ndarray:
        edges = np.hstack([np.zeros((2, 0), np.int64), *self.pairs])
        return find_component_roots(len(self.ids), *edges)

    def meet(
        self, queries: np.ndarray, is_guest: np.ndarray, entries: np.ndarray
    ) -> None:
        """Link the queries to matching entries in a single cell.

        Vectors within half the threshold angle of a common centre form a clique, so links in the
        core of a dense cell are counted without pairwise comparison.
        """
        self.ranks[queries] = np.where(is_guest, -1, self.id_ranks[queries])
        if len(entries) >= DENSE_CELL_ROWS:
            centre = np.median(
                self.vectors[entries] / self.norms[entries, None], axis=0
            )
            cutoff = (math.sqrt((1 + self.threshold) / 2) + 1e-9) * np.linalg.norm(
                centre
            )
            query_in_core, entry_in_core = (
                self.vectors[idx] @ centre > cutoff * self.norms[idx]
                for idx in (queries, entries)
            )
            self._link_all(queries[query_in_core], entries[entry_in_core])
            self._compare(queries[query_in_core], entries[~entry_in_core])
            queries = queries[~query_in_core]
        self._compare(queries, entries)

    def _link_all(self, queries: np.ndarray, entries: np.ndarray) -> None:
        linked = []
        for side, others, ranks in (
            (entries, queries, self.ranks),
            (queries, entries, -self.ranks),
        ):
            others = others[np.argsort(ranks[others])]
            counts = sizes_to_offsets(self.copies[others])[
                np.searchsorted(ranks[others], ranks[side])
            ]
            self.links[side] += counts
            linked.append(side[counts > 0])
        linked = np.concatenate(linked)
        self.pairs.append([linked[1:], linked[:-1]])

    def _compare(self, queries: np.ndarray, entries: np.ndarray) -> None:
        offsets = (range(0, len(side), BLOCK_ROWS) for side in (queries, entries))
        for i, j in product(*offsets):
            left = queries[i : i + BLOCK_ROWS]
            right = entries[j : j + BLOCK_ROWS]
            dot_products = self.vectors[left] @ self.vectors[right].T
            cosines = dot_products / np.outer(self.norms[left], self.norms[right])
            left_idx, right_idx = np.divmod(
                np.flatnonzero(cosines >= self.threshold), len(right)
            )
            is_canonical = self.ranks[left[left_idx]] < self.ranks[right[right_idx]]
            left = left[left_idx[is_canonical]]
            right = right[right_idx[is_canonical]]
            np.add.at(self.links, left, self.copies[right])
            np.add.at(self.links, right, self.copies[left])
            self.pairs.append([left, right])
            self.pending += len(left)
            if self.pending > BLOCK_ROWS**2:
                self.pairs, self.pending = [[np.arange(len(self.ids)), self.roots()]], 0


def _link_shard(
    threshold: float, homes: np.ndarray, queries: pa.Table, entries: pa.Table
) -> pa.Table:
    """Return each linked vector's partial `links` count and component `root` for one shard."""
    tables = [side.select(["id", "copies", "vector"]) for side in (entries, queries)]
    acc = _LinkAccumulator(
        pa.concat_tables(tables, promote_options="default"), threshold
    )
    query_homes, entry_homes = (
        homes[np.asarray(side["cell"])] for side in (queries, entries)
    )
    for rows, cell in probed_cells(queries, entries):
        is_guest = query_homes[rows] != entry_homes[cell.start]
        acc.meet(rows + len(entries), is_guest, np.arange(cell.start, cell.stop))
    link_stats = pa.table(
        {"id": acc.ids, "links": acc.links, "root": acc.ids[acc.roots()]}
    )
    return link_stats.filter(acc.links > 0)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold`.

    Each vector probes enough cells to reach the target `recall` for pairs exactly at the
    threshold. Recall is higher for closer pairs, and exact duplicates are always found. With a
    `recall` of 1, every cell is probed and the result is exact.

    Returns one row per input row: its id, `n_links` (the number of directly linked vectors),
    `component_id` (the smallest id in its connected component) and `kept` (whether the row has
    that id). Other columns are not read. Vectors that are null, zero or contain null or non-finite
    values are never linked, and neither are vectors of different dimensions. Rows that share an id
    are treated as one vector. A row with a null id has no links and is kept. Empty input produces
    an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    vectors = settle(select_valid_vectors(embeddings, id_column, vector_column))
    distinct = vectors.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct = settle(repartition_by_keys(distinct, ["id"]))

    def find_links(dimension: int) -> DataFrame:
        dimension_vectors = distinct.filter(F.size("vector") == dimension)
        index, entries = MultiIndex.build(dimension_vectors, "cosine", settings)
        probes = _calibrate_probes(index, entries, threshold, recall)
        verify = partial(_link_shard, threshold, index.homes)
        return index.search(None, entries, probes, 0, verify, _LINK_STATS_SCHEMA)

    empty = embeddings.sparkSession.createDataFrame([], _LINK_STATS_SCHEMA).limit(0)
    link_stats = settle(
        reduce(
            DataFrame.union, map(find_links, get_distinct_dimensions(distinct)), empty
        )
    )
    components = connected_components(link_stats.select("id", "root")).toDF(
        "id", "component"
    )
    link_counts = (
        link_stats.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id")
    )
    linked = distinct.join(link_counts, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    linked = lookup_join(
        vectors, settle(linked.filter("n_links > 0")), ["vector"], ["id"], "inner"
    )

    input_ids = embeddings.select(column(id_column).cast("long").alias("id"))
    component_id = F.coalesce("component", "id")
    return input_ids.join(linked, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
