"""Tests for BagMinHash and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard.functions.draws import mix_hash64
from modelyard.llm import jobs
from modelyard.llm.bag_minhash import Bags
from modelyard.llm.near_dedup import NearDuplicateDetector
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_words,
    reference_connected_components,
    create_df,
    split_words,
)
from tests.support import limits


def count_shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def multiset_jaccard(a: Counter, b: Counter) -> float:
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap / (a.total() + b.total() - overlap)


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    bags = {doc_id: count_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if multiset_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return reference_connected_components(bags, edges)


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_corpus(rng: random.Random) -> list[tuple]:
    """Generate near-threshold variants, a chain of edits, exact duplicates and edge cases."""
    base_words = random_words(rng, 200)
    chain_words = random_words(rng, 200)
    texts = [replace_random_words(rng, base_words, rng.randrange(7)) for _ in range(70)]
    for _ in range(25):
        texts.append(chain_words := replace_random_words(rng, chain_words, 3))
    texts += [random_words(rng, rng.randrange(1, 80)) for _ in range(30)]
    texts = [" ".join(words) for words in texts] + ["a hot exact copy of six"] * 60
    texts += [
        "la " * 104,
        "la " * 84,
        "la " * 40,
        "two words",
        "two\nwords ",
        "words two",
    ]
    texts += [None, "", " "]
    return list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))


@pytest.mark.parametrize("heaviest", [1, 6, 10**6])
def test_signatures_estimate_weighted_jaccard_without_bias(heaviest):
    rng = np.random.default_rng(heaviest)
    n_pairs = 200
    n_elements = 12
    weights = rng.integers(0, heaviest + 1, (n_pairs, 2, n_elements))
    weights[:, :, 0] = 1
    pair, side, element = np.nonzero(weights)
    element_hashes = mix_hash64((pair * n_elements + element).astype(np.uint64))
    bags = Bags(
        2 * n_pairs, 2 * pair + side, element_hashes, weights[pair, side, element]
    )
    signatures = bags.signatures(128)
    exact_jaccard = weights.min(axis=1).sum(axis=1) / weights.max(axis=1).sum(axis=1)
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    variance = np.mean(exact_jaccard * (1 - exact_jaccard) / 128)
    assert abs(errors.mean()) < 4 * np.sqrt(variance / n_pairs)
    assert errors.var() == pytest.approx(variance, rel=0.35)


def test_signatures_are_independent_of_batching():
    texts = [
        b"",
        b"one",
        b"la " * 300,
        " ".join(random_words(random.Random(0), 900)).encode(),
    ]
    batched = Bags.of_shingles(texts, 5).signatures(64)
    unbatched = np.vstack(
        [Bags.of_shingles([text], 5).signatures(64) for text in texts]
    )
    np.testing.assert_array_equal(batched, unbatched)


def test_exact_similarities_count_repeated_shingles():
    texts = [
        text or "" for _, text in make_near_duplicate_corpus(random.Random(0))[60:]
    ]
    bags = [count_shingles(text) for text in texts]
    actual = Bags.of_shingles([text.encode() for text in texts], 5).similarities()
    np.testing.assert_array_equal(
        actual, [[multiset_jaccard(a, b) for a in bags] for b in bags]
    )


@pytest.mark.parametrize("tile_rows", [512, 12])
def test_clusters_match_brute_force_at_any_tile_size(spark, tile_rows):
    rows = make_near_duplicate_corpus(random.Random(1))
    with limits(spark, broadcast_bytes=tile_rows**3):
        result = NearDuplicateDetector(tile_rows=tile_rows).classes(
            create_df(spark, rows, DOCUMENT_SCHEMA)
        )
        result = result.collect()
    assert {row.doc_id: row.class_id for row in result} == brute_force_clusters(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in result)


def test_avoids_all_pairs_comparison_for_templated_pages(spark):
    n_compared = spark.sparkContext.accumulator(0)
    rng = random.Random(4)
    template = random_words(rng, 168)

    class CountingDetector(NearDuplicateDetector):
        def _texts_alike(self, texts):
            n_compared.add(len(texts))
            return super()._texts_alike(texts)

    # Any two pages have a similarity of about 0.72, and every twentieth has a true near-duplicate.
    pages = [template + random_words(rng, 32) for _ in range(600)]
    pages += [[*page, "again"] for page in pages[::20]]
    docs = create_df(spark, enumerate(map(" ".join, pages)), DOCUMENT_SCHEMA)
    clusters = CountingDetector(tile_rows=20).classes(docs).orderBy("doc_id").collect()
    assert [row.class_id for row in clusters] == [*range(600), *range(0, 600, 20)]
    assert n_compared.value < 2.5 * len(pages)


def test_dedup_handles_null_and_duplicate_ids_long_texts_and_column_collisions(spark):
    rng = random.Random(2)
    long_doc_words = random_words(rng, 150_000)
    rows = [
        (5, "the same row twice", "a"),
        (5, "the same row twice", "a"),
        (None, "the same row twice", "b"),
        (None, "a text without an id", "c"),
        (5, "another text under the same id", "d"),
        (7, " ".join(long_doc_words), "e"),
        (8, " ".join(replace_random_words(rng, long_doc_words, 500)), "f"),
        (9, " ".join(long_doc_words[:100_000] + random_words(rng, 50_000)), "g"),
    ]
    deduplicated_df = NearDuplicateDetector().drop(
        create_df(spark, rows, f"{DOCUMENT_SCHEMA}, digest string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "digest"]
    assert sorted(row.digest for row in deduplicated_df.collect()) == [
        "a",
        "c",
        "d",
        "e",
        "g",
    ]


def test_job_matches_brute_force(spark, tiny_dir):
    documents = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    result = jobs.group_near_documents(spark, tiny_dir).select("doc_id", "class_id")
    assert dict(result.collect()) == brute_force_clusters(
        list(zip(documents["doc_id"], documents["text"]))
    )
