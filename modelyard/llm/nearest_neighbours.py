"""Approximate maximum inner product search (MIPS) using an inverted multi-index."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import slice_batches, to_matrix
from modelyard.llm.frames import map_batches, settle
from modelyard.llm.multi_index import (
    IndexSettings,
    MultiIndex,
    get_distinct_dimensions,
    probed_cells,
    sample_vectors,
    select_valid_vectors,
)
from modelyard.operators.ranking import top_k

# Number of queries whose scores against a whole shard are held in memory at once.
QUERY_ROWS = 256

_MATCH_SCHEMA = "query_id long, id long, cell int, score double"


def _rerank(
    k: int,
    queries: pa.Table,
    entries: pa.Table,
    entry_vectors: np.ndarray,
    scores: np.ndarray,
):
    """Return the top `k` entries per query. Unprobed entries must be -inf in `scores`.

    Floating-point error in a matrix product depends on row position. The top `k`, and any entry
    within tolerance of the k-th score, are rescored individually so that equal vectors tie exactly.
    """
    entry_ids = np.asarray(entries["id"])
    query_vectors = to_matrix(queries["vector"])
    tolerances = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(entry_vectors).max()
    top_indices, top_scores = [], []
    for query_id, query, row, tolerance in zip(
        np.asarray(queries["id"]), query_vectors, scores, tolerances
    ):
        shortlist = np.flatnonzero((row > -np.inf) & (entry_ids != query_id))
        if len(shortlist) > k:
            shortlist = shortlist[
                row[shortlist] >= np.partition(row[shortlist], -k)[-k] - tolerance
            ]
        exact_scores = (entry_vectors[shortlist] * query).sum(axis=1)
        best = np.lexsort((entry_ids[shortlist], -exact_scores))[:k]
        top_indices.append(shortlist[best])
        top_scores.append(exact_scores[best])
    matches = entries.select(["id", "cell"]).take(np.concatenate(top_indices))
    query_ids = np.repeat(
        np.asarray(queries["id"]), [len(indices) for indices in top_indices]
    )
    matches = matches.add_column(0, "query_id", [query_ids])
    return matches.append_column("score", [np.concatenate(top_scores)])


def _search_shard(k: int, queries: pa.Table, entries: pa.Table) -> pa.Table:
    entry_vectors = to_matrix(entries["vector"])
    matches = []
    for start in range(0, len(queries), QUERY_ROWS):
        batch = queries.slice(start, QUERY_ROWS)
        query_vectors = to_matrix(batch["vector"])
        scores = np.full((len(batch), len(entry_vectors)), -np.inf)
        for query_idx, cell_slice in probed_cells(batch, entries):
            scores[query_idx, cell_slice] = (
                query_vectors[query_idx] @ entry_vectors[cell_slice].T
            )
        matches.append(_rerank(k, batch, entries, entry_vectors, scores))
    return pa.concat_tables(matches)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["query_id"], [F.desc("score"), "id"], k)


def _brute_force(queries: pa.Table, entries: DataFrame, k: int) -> pa.Table:
    """Find the exact neighbours of a bounded set of queries in one pass over all entries."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        query_vectors = to_matrix(queries["vector"])
        for batch in slice_batches(batches, 8192):
            entry_vectors = to_matrix(batch["vector"])
            matches = _rerank(
                k,
                queries,
                pa.table(batch),
                entry_vectors,
                query_vectors @ entry_vectors.T,
            )
            yield [column.combine_chunks() for column in matches.columns]

    return _top_k_per_query(
        map_batches(entries, scan_partition, _MATCH_SCHEMA), k
    ).toArrow()


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    calibration_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's top `k` candidates by inner product, or all candidates if there are fewer.

    Up to `calibration_queries` queries are first answered by brute force to calibrate the probe
    depths for the target `recall`, with deeper probing among high-norm vectors. All queries then
    use those depths, and entries in the probed cells are reranked on their original vectors in
    double precision. A `recall` of 1 probes every cell and gives exact results.

    Returns `query_id`, a 1-based `rank`, the candidate's id and its `score`; ties go to the smaller
    id. Candidates with the query's own id are excluded, and other columns are not read. Null ids
    and vectors that are null, zero or contain null or non-finite components are filtered out. Rows
    are deduplicated by id. Only vectors of the same dimension are compared. If either input is
    empty, so is the result.
    """
    queries = settle(select_valid_vectors(queries, id_column, vector_column))
    candidates = settle(select_valid_vectors(candidates, id_column, vector_column))

    def search_dimension(dimension: int) -> DataFrame:
        has_dimension = F.size("vector") == dimension
        index, entries = MultiIndex.build(
            candidates.filter(has_dimension), "inner_product", settings
        )
        query_subset = queries.filter(has_dimension)
        sample = sample_vectors(query_subset, query_subset.count(), calibration_queries)
        ground_truth = _brute_force(sample, entries, k)
        query_ids = np.asarray(ground_truth["query_id"])
        cells = np.asarray(ground_truth["cell"])
        target_cells = [
            cells[query_ids == query_id] for query_id in np.asarray(sample["id"])
        ]
        probes = index.probes_for(to_matrix(sample["vector"]), target_cells, recall)
        return index.search(
            query_subset,
            entries,
            probes,
            k + 1,
            partial(_search_shard, k),
            _MATCH_SCHEMA,
        )

    dimensions = sorted(
        set(get_distinct_dimensions(queries)) & set(get_distinct_dimensions(candidates))
    )
    empty_df = queries.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
    matches = _top_k_per_query(
        reduce(DataFrame.union, map(search_dimension, dimensions), empty_df), k
    )
    return matches.select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias(id_column), "score"
    )
