"""Tests for word tokenization, connected components and DataFrame utilities."""

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm.components import connected_components
from modelyard.llm.frames import settle, with_outputs
from modelyard.llm.words import Words, normalize_whitespace, word_count
from tests.llm.support import reference_connected_components, create_df, split_words
from tests.support import limits

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    " a  b\tc\x0bd\x0ce\n",
    "no\xa0break\x1c\x85 zero\0",
    "日本 語",
]


@given(st.lists(st.text("ab é\t\n\0\xa0", max_size=40), max_size=6))
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        words.data[a:b].decode() for a, b in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_column_functions_match_regex_tokenization(spark):
    texts = create_df(spark, zip(EDGE_CASE_TEXTS), "text string")
    text = F.col("text")
    result = texts.select(text, word_count(text), normalize_whitespace(text))
    for original, count, normalized in result.collect():
        assert (count, normalized) == (
            len(split_words(original)),
            " ".join(split_words(original)),
        )


def test_components_are_the_same_with_and_without_contraction(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (7, 7),
        (900, 901),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_df(spark, edges * 2, "a long, b long")
    assert dict(connected_components(edges_df).collect()) == expected
    with limits(spark, group_rows=90):
        contracted = connected_components(edges_df)
    assert dict(contracted.collect()) == expected
    # If the size estimate grew with every iteration, Spark could not plan deep contractions.
    assert (
        int(contracted._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        < 1 << 20
    )


def test_materialized_dataframe_and_source_remain_readable(spark):
    counts = spark.range(1000).groupBy(F.col("id") % 10).count()
    assert sorted(settle(counts).collect()) == sorted(counts.collect())


def test_filter_on_udf_output_does_not_evaluate_udf_twice(spark):
    texts = create_df(spark, [("ab", 1)], "text string, `a.b` int").repartition(1)
    result = with_outputs(
        texts, lambda text: [[2] * len(text)], "n int", [F.col("text")]
    )
    filtered = result.filter("n > 1")
    assert (
        filtered._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered.first().asDict() == {"text": "ab", "a.b": 1, "n": 2}
