"""Test taggers on held-out summaries, word vectors, and text job output files."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from modelyard.models.word_vectors import SkipGram, word_vectors
from modelyard.plans.text import corpus, sql, summaries
from tests.support import assert_same_rows, to_pandas, limits, run_sql, write_tables

MANY_TAGS = [" ".join(f"t{group}x{n}" for n in range(100)) for group in range(50)]


def read_documents(data_dir):
    query = f"WITH {sql.DOCUMENTS} SELECT * FROM documents ORDER BY line_id"
    return run_sql(query, data_dir).to_pandas()


def f1_score(actual, predicted):
    return 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())


def write_topic_corpus(output_dir):
    """Write a synthetic corpus with each line sampled from one of three topics.

    A word's first letter identifies its topic.
    """
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(1, 13)
    lines = [
        " ".join(
            f"{'ABC'[line % 3]}{n}"
            for n in rng.choice(12, 12, p=weights / weights.sum())
        )
        for line in range(300)
    ]
    lines += ["alone"] * 10 + ["rare", "", None]
    return write_tables(
        output_dir, text_lines=[(n, "corpus", line) for n, line in enumerate(lines)]
    )


def test_rejected_lines_are_quarantined_unchanged(spark, odd_dir, store):
    result = to_pandas(summaries.ingest_tagged_text(spark, odd_dir, store.root))
    lines = pd.read_parquet(f"{odd_dir}/text_lines.parquet").set_index("line_id").line
    quarantined = to_pandas(store.read_table("quarantine")).set_index("line_id").line
    assert quarantined.to_dict() == lines[result.line_id[~result.accepted]].to_dict()
    assert Path(store.current("documents"), "split=test").is_dir()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approximate_distinct_words_per_tag_are_within_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    document_tags = (
        read_documents(data_dir).explode("tags").drop_duplicates(["line_id", "tags"])
    )
    tokens_by_tag = dict(list(document_tags.groupby("tags").tokens))
    result = summaries.approximate_tag_vocabulary(spark, data_dir).collect()
    assert len(result) == len(tokens_by_tag)
    for row in result:
        words = np.concatenate(tokens_by_tag[row.tag].tolist())
        assert (row.n_documents, row.n_tokens) == (
            len(tokens_by_tag[row.tag]),
            len(words),
        )
        assert row.approx_words == pytest.approx(len(set(words)), rel=0.03)


@pytest.mark.parametrize(
    "settings", [SkipGram(), SkipGram(slice_pairs=20)], ids=["whole", "sliced"]
)
def test_same_topic_words_have_similar_vectors(spark, tmp_path, settings):
    vectors_df = corpus.train_word_vectors(
        spark, write_topic_corpus(tmp_path), settings=settings
    )
    result = to_pandas(vectors_df, "word")
    vectors = np.stack(result.vec)
    topics = result.word.str[0].to_numpy()
    assert (
        vectors.shape == (37, 100)
        and vectors.any(axis=1).all()
        and result.n.iloc[-1] == 10
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    assert cosines[topics[:, None] == topics].mean() > cosines.mean() + 0.3


def test_vectors_are_independent_of_size_limits(spark, tmp_path):
    lines = corpus.read_corpus(spark, write_topic_corpus(tmp_path))
    expected = word_vectors(lines, SkipGram()).toArrow()
    with limits(spark, group_rows=100, broadcast_bytes=0):
        assert_same_rows(word_vectors(lines, SkipGram()), expected, tolerance=1e-3)


def test_rare_words_in_large_vocabulary_are_trained(spark):
    group = (F.col("id") % 21_500).cast("string")
    lines = spark.range(215_000).select(
        F.array(*(F.concat(group, F.lit(suffix)) for suffix in "abcd"))
    )
    result = (
        word_vectors(lines.toDF("words"), SkipGram())
        .toArrow()
        .to_pandas()
        .set_index("word")
    )
    assert len(result) == 86_000 and set(result.n) == {10}
    a, b = (
        np.stack(result.vec[[f"{n}{suffix}" for n in range(21_500)]]) for suffix in "ab"
    )
    a, b = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) for vectors in (a, b)
    )
    assert np.vecdot(a, b).mean() > a.mean(axis=0) @ b.mean(axis=0) + 0.3


def test_cooccurring_words_have_similar_vectors(spark, large_dir):
    result = to_pandas(corpus.train_word_vectors(spark, large_dir), "word")
    tokens = to_pandas(corpus.read_corpus(spark, large_dir)).words.explode()
    tokens = tokens.map(pd.Series(result.index, result.word)).dropna().astype(int)
    doc_term_matrix = np.zeros((tokens.index.max() + 1, len(result)), np.float32)
    doc_term_matrix[tokens.index, tokens] = 1
    pair_counts = doc_term_matrix.T @ doc_term_matrix
    affinity = (
        pair_counts
        / pair_counts.diagonal()
        * (pair_counts >= 5)
        * ~np.eye(len(result), dtype=bool)
    )
    vectors = np.stack(result.vec) / np.linalg.norm(
        np.stack(result.vec), axis=1, keepdims=True
    )
    cosines = np.vecdot(vectors, vectors[affinity.argmax(axis=1)])[affinity.any(axis=1)]
    assert cosines.mean() > np.square(vectors.mean(axis=0)).sum() + 0.1


def test_saved_vectors_are_reused_unless_retraining_is_forced(spark, tmp_path, store):
    data_dir = write_topic_corpus(tmp_path)

    def get_width(requested_width, retrain=False):
        settings = SkipGram(width=requested_width, passes=1)
        vectors = corpus.train_word_vectors(
            spark, data_dir, store.root, settings=settings, retrain=retrain
        )
        return len(vectors.first().vec)

    assert [get_width(4), get_width(6), get_width(6, retrain=True)] == [4, 4, 6]


def test_word_map_keeps_nearest_neighbours_close(spark, small_dir):
    result = to_pandas(corpus.word_map(spark, small_dir))
    top_words = run_sql(sql.COMMONEST_WORDS, small_dir).to_pandas()
    assert set(result.word) == set(top_words.word[top_words.selected])
    embedding_distances, map_distances = (
        np.linalg.norm(points[:, None] - points, axis=2)
        for points in (np.stack(result.vec), result[["x", "y"]].to_numpy())
    )
    nearest = embedding_distances.argsort(axis=1)[:, [1]]
    assert (
        np.take_along_axis(map_distances, nearest, axis=1).mean() < map_distances.mean()
    )
