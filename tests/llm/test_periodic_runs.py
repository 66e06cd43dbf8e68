"""Tests for suffix arrays and periodic run detection against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm import jobs, suffix_arrays
from modelyard.llm.periodic_runs import find_runs, most_repeated_run
from modelyard.llm.suffix_arrays import SuffixArray, find_previous_smaller
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collapsed,
    periodic_runs,
    random_words,
    create_df,
    split_words,
)

units = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 6)
)
repetitive_sequences = st.lists(units, max_size=6).map(
    lambda parts: [s for u, n in parts for s in u * n]
)


def build_suffix_array(symbols):
    return SuffixArray.of(np.array([-1, *symbols, -2]))


def find_symbol_runs(symbols):
    runs = build_suffix_array(symbols).maximal_runs().T.tolist()
    return sorted((start - 1, length, period) for start, length, period in runs)


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current


@given(repetitive_sequences)
def test_suffix_array_is_sorted_with_correct_ranks_and_lcp(symbols):
    index = build_suffix_array(symbols)
    suffixes = [index.text[start:].tolist() for start in index.suffixes]
    assert suffixes == sorted(suffixes) and index.suffixes[index.ranks].tolist() == [
        *range(len(suffixes))
    ]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *expected_lcp, 0]


@given(st.lists(st.integers(1, 9), max_size=70))
def test_find_previous_smaller_matches_brute_force(values):
    values, positions = np.array([0, *values]), np.arange(1, len(values) + 1)
    expected = [np.flatnonzero(values[:i] < values[i])[-1] for i in positions]
    assert find_previous_smaller(values, positions, values[1:]).tolist() == expected


@given(repetitive_sequences)
def test_finds_each_run_once_with_minimal_period(symbols):
    assert find_symbol_runs(symbols) == sorted(periodic_runs(symbols, 2, 2))


def test_finds_nested_runs_with_small_step_size(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "STEP_CELLS", 50)
    symbols = fibonacci_word(2000)
    assert find_symbol_runs(symbols) == sorted(periodic_runs(symbols, 2, 2))


def test_collapses_overlapping_runs_and_preserves_whitespace(spark):
    texts = [
        "Title\n\nno no no no no no\tend",
        "a a a a a",
        "x " + "a a a a a a b " * 4 + "y",
    ]
    rows = find_runs(create_df(spark, enumerate(texts), DOCUMENT_SCHEMA)).collect()
    assert [row.collapsed for row in rows] == [
        "Title\n\nno\tend",
        "a a a a a",
        "x a b y",
    ]
    nested_runs = [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert [list(map(tuple, row.runs)) for row in rows] == [
        [(1, 6, 1)],
        [],
        nested_runs,
    ]


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (2, 2)])
def test_find_runs_matches_brute_force_on_random_texts(spark, min_length, min_repeats):
    rng = random.Random(3)

    def make_text():
        parts = (
            random_words(rng, rng.randint(1, 4), 3) * rng.randint(0, 6)
            for _ in range(5)
        )
        return "".join(
            word + rng.choice([" ", "\n", " \t"]) for part in parts for word in part
        )

    docs = create_df(
        spark,
        ((n, make_text() * rng.randint(0, 5)) for n in range(400)),
        DOCUMENT_SCHEMA,
    )
    for row in find_runs(docs, min_length, min_repeats).collect():
        words = split_words(row.text)
        expected = periodic_runs(words, min_length, min_repeats)
        assert list(map(tuple, row.runs)) == expected and row.n_words == len(words)
        assert split_words(row.collapsed) == collapsed(words, expected)


def test_find_runs_handles_edge_cases(spark):
    passage = " ".join(f"w{n}" for n in range(30_000))
    texts = [
        None,
        "",
        " \n",
        "a a a",
        "a a a",
        "a\xa0a " * 3,
        "z " * 400_000,
        f"{passage} " * 4,
    ]
    docs = create_df(
        spark, [(None, text) for text in texts], DOCUMENT_SCHEMA
    ).withColumn("runs", F.lit(1))
    rows = find_runs(docs).collect()
    long_runs = [[(0, 400_000, 1)], [(0, 120_000, 30_000)]]
    assert [list(map(tuple, row.runs)) for row in rows] == [[]] * 6 + long_runs
    assert [row.collapsed for row in rows] == ["", *texts[1:6], "z ", f"{passage} "]
    assert find_runs(docs.filter("text is null")).first().n_words == 0
    assert find_runs(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = ["a b " * 6 + "c " * 6, "a b " * 6 + "a " + "c " * 7, "none"]
    runs_df = find_runs(create_df(spark, enumerate(texts), DOCUMENT_SCHEMA))
    top_runs = [
        row[0] for row in runs_df.select(most_repeated_run(F.col("runs"))).collect()
    ]
    assert top_runs == [(0, 12, 2), (13, 7, 1), None]


def test_job_finds_runs_for_every_document(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for row in (
        jobs.collapse_periodic_runs(spark, tiny_dir)
        .join(docs, "doc_id", "full")
        .collect()
    ):
        assert list(map(tuple, row.runs)) == periodic_runs(split_words(row.text))
