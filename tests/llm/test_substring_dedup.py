"""Tests for substring deduplication against brute-force and SQL references."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import jobs
from modelyard.llm.substring_dedup import remove_duplicate_substrings
from modelyard.llm.suffix_trees import (
    PREFIX_SHARE,
    SuffixForest,
    Prefixes,
    branch_depths,
    repeat_lengths,
)
from modelyard.llm.words import Words
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_words,
    run_sql,
    create_df,
    split_words,
)
from tests.support import assert_same_rows, limits


def brute_force_deduplicate(
    rows: list[tuple], window_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


def assert_matches_brute_force(
    spark, rows: list[tuple], window_size: int, **options
) -> None:
    result = remove_duplicate_substrings(
        create_df(spark, rows, DOCUMENT_SCHEMA), window_size, **options
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == brute_force_deduplicate(rows, window_size)
    original_texts = dict(rows)
    for row in result:
        assert row.n_words == len(split_words(original_texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(span.words for span in row.removed_spans)
        assert row.n_removed or row.text == original_texts[row.doc_id]


def make_overlapping_corpus(rng: random.Random) -> list[tuple]:
    """Generate exact and edited duplicates, shared passages, periodic runs and edge cases.

    One frequent passage appears in every third text.
    """
    shared_words = random_words(rng, 600)
    frequent_passage = random_words(rng, 26)
    texts = []
    for doc_index in range(150):
        start = rng.randrange(500)
        words = (
            random_words(rng, rng.randrange(40), 30)
            + shared_words[start : start + rng.randrange(90)]
        )
        words += frequent_passage * (doc_index % 3 == 0) + random_words(
            rng, rng.randrange(3)
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    edited_words = [word if i % 45 else "edit" for i, word in enumerate(shared_words)]
    texts += [
        *texts[:10],
        " ".join(shared_words),
        " ".join(edited_words),
        "la " * 700,
        "tic tac " * 15,
    ]
    texts += [
        None,
        "",
        " \n",
        " ".join(frequent_passage[:19]),
        " ".join(frequent_passage[:20]),
        "é" * 5000,
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


def test_overlapping_corpus_matches_brute_force(spark):
    assert_matches_brute_force(spark, make_overlapping_corpus(random.Random(1)), 20)


def test_matches_brute_force_with_small_groups_split_prefixes_and_multiple_passes(
    spark,
):
    with limits(spark):
        assert_matches_brute_force(
            spark, make_overlapping_corpus(random.Random(2)), 20, group_words=3000
        )


@pytest.mark.parametrize("size", [1, 9])
def test_small_vocabulary_matches_brute_force_across_window_sizes(spark, size):
    rng = random.Random(size)
    rows = [(n, " ".join(random_words(rng, rng.randrange(60), 2))) for n in range(30)]
    assert_matches_brute_force(spark, rows, size)


def test_shuffle_bytes_per_suffix_stay_bounded_as_group_count_grows():
    text = pa.array([" ".join(random_words(random.Random(0), 20_019)).encode() + b" "])

    def measure_bytes_per_suffix(n_groups: int) -> float:
        origin_columns = [pa.array([0])] * 3
        forest = SuffixForest(20, 1, 1)
        shuffle_columns = forest._deal(
            Prefixes((20,)), "suffixes", range(n_groups), text, *origin_columns
        )
        return sum(pa.array(column).nbytes for column in shuffle_columns) / 20_000

    few_groups_bytes, many_groups_bytes, max_groups_bytes = map(
        measure_bytes_per_suffix, (50, 5000, 5_000_000)
    )
    assert few_groups_bytes < many_groups_bytes == max_groups_bytes < 20 * 6 + 50


def test_finds_duplicates_at_end_of_long_text(spark):
    words = random_words(random.Random(3), 250_000)
    rows = [(1, " ".join(words + words[:25])), (2, " ".join(words[-30:]))]
    assert_matches_brute_force(spark, rows, 20)


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    text = "a b c"
    rows = [
        (1, text, "x", 0),
        (1, text, "y", 0),
        (None, f"first\t{text}\n last ", None, 0),
    ]
    rows += [(2, f" head\n{text}", "z", 0)]
    docs = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, spans string, n_words int")
    result = remove_duplicate_substrings(docs, 3)
    assert result.columns == [
        "doc_id",
        "text",
        "spans",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert {row.spans: (row.text, row.removed_spans) for row in result.collect()} == {
        "x": (text, []),
        "y": (text, []),
        "z": (" head", [(1, 3)]),
        None: ("first\tlast ", [(1, 3)]),
    }


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "ab", "b"]), min_size=1, max_size=7), min_size=1
    )
)
def test_repeat_lengths_returns_longest_previous_match(leaves):
    sort_order = sorted(range(len(leaves)), key=lambda n: " ".join(leaves[n]) + " ")
    texts = pa.array([(" ".join(leaves[n]) + " ").encode() for n in sort_order])
    depths = branch_depths(texts, np.array([len(leaves[n]) for n in sort_order]))
    for leaf_index, length in zip(
        sort_order, repeat_lengths(depths, np.array(sort_order), 2)
    ):
        leaf, earlier_leaves = leaves[leaf_index], leaves[:leaf_index]
        match_lengths = [
            n
            for n in range(2, len(leaf) + 1)
            if any(e[:n] == leaf[:n] for e in earlier_leaves)
        ]
        assert length == max(match_lengths, default=0)


def test_prefixes_are_extended_until_subtrees_fit_size_limit(spark):
    rng = random.Random(4)
    texts = [
        " ".join(random_words(rng, 200, 3) + ["same"] * 100 + [""]).encode()
        for _ in range(60)
    ]
    prefixes = Prefixes.count(
        create_df(spark, zip(texts), "text binary"), 20, group_words=32_000
    )
    words = Words.of(texts)
    window_starts = words.windows(20)[1]
    subtrees, is_split = prefixes.subtrees(
        words, window_starts, window_starts.astype(np.uint64)
    )
    assert (
        np.unique(subtrees, return_counts=True)[1].max()
        <= 1.3 * PREFIX_SHARE * 32_000 / 20
    )
    assert is_split.sum() == 60 * 81


def test_subtree_size_is_bounded_when_frequent_prefixes_exceed_broadcast_limit(spark):
    passages = [f"start{n} " * 4 for n in range(10)]
    texts = [passage.encode() for passage in passages * 1000]
    with limits(spark, broadcast_bytes=64):
        prefixes = Prefixes.count(
            create_df(spark, zip(texts), "text binary"), 4, group_words=3200
        )
        assert_matches_brute_force(
            spark, list(enumerate(passages * 20)), 2, group_words=160
        )
    assert [len(level_prefixes) for level_prefixes in prefixes.frequent] == [2, 2, 2]
    words = Words.of(texts)
    window_starts = words.windows(4)[1]
    subtrees, _ = prefixes.subtrees(
        words, window_starts, window_starts.astype(np.uint64)
    )
    assert (
        np.unique(subtrees, return_counts=True)[1].max()
        <= 1.5 * PREFIX_SHARE * 3200 / 4
    )


def test_job_matches_reference_sql(spark, tiny_dir):
    documents = pq.read_table(f"{tiny_dir}/documents.parquet")
    expected = run_sql(jobs.DEDUPLICATED_WORDS_SQL, documents=documents)
    assert_same_rows(jobs.remove_repeated_passages(spark, tiny_dir), expected)
