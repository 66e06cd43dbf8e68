"""Tests for the multi-index, embedding deduplication and k-NN search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard.llm import jobs
from modelyard.llm.embedding_dedup import link_embeddings
from modelyard.llm.multi_index import (
    IndexSettings,
    MultiIndex,
    choose_probe_depths,
    multi_sequence,
)
from modelyard.llm.nearest_neighbours import nearest_neighbours
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    reference_connected_components,
    create_df,
)
from tests.support import INF, NAN, to_pandas, limits

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
SMALL_SHARDS = IndexSettings(cell_rows=4, shard_rows=200)


def make_skewed_vectors(rng: np.random.Generator) -> np.ndarray:
    """Generate random vectors, pairs with cosine similarity near 0.9, and one dense cluster.

    The cluster holds a third of all rows.
    """
    base_vectors = rng.normal(size=(500, 32))
    noisy_copies = base_vectors[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.2, 0.6, (300, 1)
    )
    dense_cluster = (
        base_vectors[-1]
        + rng.normal(size=(400, 32)) * (np.arange(400) % 2)[:, None] * 0.02
    )
    return rng.permutation(
        np.vstack([base_vectors, noisy_copies, dense_cluster])
    ).astype(np.float32)


def check_and_measure_recall(
    result, ids: np.ndarray, vectors: np.ndarray, k: int
) -> float:
    """Check neighbour ranks and scores for ids divisible by 20, and return the mean recall@k."""
    recalls = []
    assert set(result.query_id) == set(ids[ids % 20 == 0])
    for query_id, neighbours in result.groupby("query_id"):
        scores = dict(zip(ids, (vectors * vectors[ids == query_id]).sum(axis=1)))
        ranking = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        assert neighbours["rank"].tolist() == list(range(1, k + 1))
        assert neighbours.vec_id.tolist() == sorted(
            set(neighbours.vec_id), key=ranking.index
        )
        np.testing.assert_allclose(
            neighbours.score, [scores[n] for n in neighbours.vec_id], rtol=1e-13
        )
        recalls.append(len(set(neighbours.vec_id) & set(ranking[:k])) / k)
    return np.mean(recalls)


def build_multi_index(
    vectors: np.ndarray, metric: str, settings: IndexSettings
) -> MultiIndex:
    index = MultiIndex.fit(vectors, len(vectors), metric, settings)
    return index.holding(*np.unique(index.cells(vectors), return_counts=True))


def test_multi_sequence_visits_every_cell_in_cost_order():
    first_costs, second_costs = np.random.default_rng(0).normal(size=(2, 50, 9))
    expected = [
        np.add.outer(*costs).argsort(None) for costs in zip(first_costs, second_costs)
    ]
    np.testing.assert_array_equal(
        np.transpose([*multi_sequence(first_costs, second_costs)]), expected
    )


def test_probe_depth_is_allocated_to_cheapest_bands():
    required_depths = [[1, 2, 3, 40], [5, 10, 20, 30, 50, 90], []]
    assert choose_probe_depths(
        required_depths, np.array([1000, 10, 5]), 0.6
    ).tolist() == [0, 90, 0]
    assert choose_probe_depths(
        required_depths, np.array([1000, 10, 5]), 0.9
    ).tolist() == [3, 90, 0]
    assert choose_probe_depths([range(1, 101)], np.array([7]), 0.97).tolist() == [97]


def test_low_norm_vectors_are_rarely_probed():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(20_000, 64)) * rng.lognormal(0, 0.5, (20_000, 1))
    index = build_multi_index(vectors, "inner_product", IndexSettings())
    queries = rng.normal(size=(400, 64))
    neighbour_cells = index.cells(vectors)[
        np.argpartition(queries @ vectors.T, -20)[:, -20:]
    ]
    probes = index.probes_for(queries[200:], neighbour_cells[200:], 0.97)
    query_indices, probed_cells = index.traverse(queries[:200], probes, 21)
    assert (
        np.mean(
            [
                np.isin(neighbour_cells[n], probed_cells[query_indices == n])
                for n in range(200)
            ]
        )
        >= 0.95
    )
    assert index.sizes.take(probed_cells).sum() / 200 < 0.15 * len(vectors)


def test_nearby_cells_are_colocated_in_shards():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20_000, 6))
    index = build_multi_index(
        vectors, "cosine", IndexSettings(cell_rows=5, shard_rows=320)
    )
    probed = index.traverse(vectors[:200], np.array([64]), 0)
    # With row-major sharding and unordered centroids, 64 cells would span about 17 of 63 shards.
    assert len(index.routes(probed, 200).flatten()) / 200 < 10


def test_self_join_routes_each_vector_to_about_half_of_the_shards():
    vectors = np.random.default_rng(6).normal(size=(4000, 16))
    index = build_multi_index(
        vectors, "cosine", IndexSettings(cell_rows=4, shard_rows=200)
    )
    assigned_cells = index.cells(vectors[:300])
    routes = index.routes(
        index.traverse(vectors[:300], index.all_probes(), 0), 300, assigned_cells
    )
    is_probed = np.array(
        [
            np.isin(assigned_cells, route.values.field("cells").flatten())
            for route in routes
        ]
    )
    same_shard = np.equal.outer(
        index.homes[assigned_cells], index.homes[assigned_cells]
    )
    np.testing.assert_array_equal(is_probed.astype(int) + is_probed.T, 1 + same_shard)
    assert is_probed.mean(axis=1).max() < 0.7


def test_search_is_exhaustive_when_cell_count_is_capped(spark):
    vectors = make_skewed_vectors(np.random.default_rng(7)).astype(float)
    settings = IndexSettings(shard_rows=100, most_cells=4)
    assert build_multi_index(vectors, "cosine", settings).sizes.size == 4
    embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result = to_pandas(
        link_embeddings(embeddings, recall=1, settings=settings), "vec_id"
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        result.n_links.tolist()
        == ((unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    )


@pytest.mark.parametrize("settings", [IndexSettings(), SMALL_SHARDS])
def test_links_have_no_false_positives_and_high_recall(spark, settings):
    vectors = make_skewed_vectors(np.random.default_rng(1))
    with limits(spark):
        embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
        result = to_pandas(link_embeddings(embeddings, settings=settings), "vec_id")
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert (result.n_links == adjacency.sum(axis=1)).mean() >= 0.99
    assert (result.component_id == list(components.values())).mean() >= 0.99
    assert [components[n] for n in result.component_id] == list(components.values())
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_full_recall_is_exact_and_cosine_threshold_is_inclusive(spark):
    # The first two vectors, with norms 1 and 10, have a cosine similarity of exactly 0.9.
    vectors = (
        np.random.default_rng(3).normal(size=(300, 8)).astype(np.float32).astype(float)
    )
    vectors[:2] = np.pad([[1, 0, 0, 0], [9, 3, 3, 1]], ((0, 0), (0, 4)))
    embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.9
    links = to_pandas(
        link_embeddings(embeddings, recall=1, settings=SMALL_SHARDS), "vec_id"
    )
    assert (
        adjacency[0, 1]
        and links.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    )
    queries = embeddings.where("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(
        queries, embeddings, 20, 1, 1, settings=SMALL_SHARDS
    )
    assert (
        check_and_measure_recall(
            to_pandas(neighbours_df, "query_id", "rank"), np.arange(300), vectors, 20
        )
        == 1
    )


def test_invalid_vectors_are_not_linked(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3e30, 1e30]), (3, [8e-30, 6e-30])]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0, 0.0, 0.0]),
        (6, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(INVALID_VECTORS * 2, 10)
    embeddings = create_df(
        spark, [(*row, 7) for row in rows], f"{EMBEDDING_SCHEMA}, n_links int"
    )
    expected = [(1, 1, 1, True), (1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 0, 6, True),
        (None, 0, None, True),
    ]
    expected += [(n, 0, n, True) for n in range(10, 22)]
    result = [tuple(row) for row in link_embeddings(embeddings).collect()]
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_search_meets_recall_target_with_varying_norms_and_skewed_cell(spark):
    rng = np.random.default_rng(2)
    vectors = make_skewed_vectors(rng) * rng.choice([0.25, 1, 2], (1200, 1)).astype(
        np.float32
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    with limits(spark):
        queries = embeddings.where("vec_id % 20 = 0")
        result = nearest_neighbours(
            queries, embeddings, calibration_queries=30, settings=SMALL_SHARDS
        )
        result = to_pandas(result, "query_id", "rank")
    assert (
        check_and_measure_recall(result, np.arange(1200), vectors.astype(float), 20)
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = [
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 2.0]),
        (1, [-5.0, 0.0]),
    ]
    rows += [(4, [9.0]), (None, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 10)]
    embeddings = create_df(
        spark, [(*row, "x") for row in rows], f"{EMBEDDING_SCHEMA}, score string"
    )
    queries = embeddings.where("vec_id = 0 or vec_id >= 4")
    result = nearest_neighbours(
        queries, embeddings, settings=IndexSettings(cell_rows=1)
    )
    assert sorted(result.collect()) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -5.0)]


def test_search_job_meets_recall_target(spark, small_dir):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    result = jobs.search_embeddings(spark, small_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    ids = np.array(embeddings["vec_id"])
    vectors = np.array(embeddings["embedding"])
    assert (
        check_and_measure_recall(
            to_pandas(result, "query_id", "rank"), ids, vectors, 20
        )
        >= 0.9
    )
