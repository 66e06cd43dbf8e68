"""Tests for source mixing: per-source targets, sampling rates and rounding to copy counts."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.mixing import Mixture, named_weights
from tests.llm.support import create_df, split_words
from tests.support import assert_same_rows, to_pandas, limits

SCHEMA = "doc_id long, source string, text string"


def redistribute_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source], remaining = (
                2 * sizes[source],
                remaining - 2 * sizes[source],
            )
            del weights[source]


def test_job_meets_targets_with_integer_copy_counts(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    result = to_pandas(
        jobs.plan_training_mix(spark, small_dir).join(documents, "doc_id")
    )
    assert result["size"].tolist() == [len(split_words(text)) for text in result.text]
    assert set(result.taken / result["size"]) <= {0, 1, 2}
    sizes = result.groupby("source")["size"].sum().to_dict()
    for source, target in redistribute_targets(sizes).items():
        source_rows = result[result.source == source]
        assert set(source_rows.source_size) == {sizes[source]}
        assert source_rows.target.tolist() == pytest.approx([target] * len(source_rows))
        assert source_rows.taken.sum() == pytest.approx(target, rel=0.01)


def test_rates_are_exponentially_tilted_and_rounding_is_exact_under_skew(spark):
    rng = random.Random(0)
    rows = [("hot", 7)] * 600 + [
        (rng.choice("abc"), rng.randint(1, 400)) for _ in range(1200)
    ]
    docs = create_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, n int",
    )
    mixture = Mixture(
        named_weights({"hot": 0.05, "a": 2.5, "b": 0.4, "c": 0.05}), max_copies=3
    )
    plan = mixture.plan(docs, F.col("n"))
    for _, source_rows in to_pandas(plan).groupby("source"):
        target = source_rows.target.iloc[0]
        uncapped_rows = source_rows[source_rows.rate < 3]
        assert (source_rows.rate * source_rows.n).sum() == pytest.approx(
            target, rel=1e-5
        )
        assert np.ptp(np.log(uncapped_rows.rate) / uncapped_rows.n) < 1e-12
        assert ((source_rows.copies - source_rows.rate).abs() < 1).all()
        assert abs((source_rows.copies * source_rows.n).sum() - target) <= 7
    with limits(spark, group_rows=200, broadcast_bytes=0):
        assert_same_rows(mixture.plan(docs.repartition(3), F.col("n")), plan)


def test_handles_null_empty_and_unicode_sources(spark):
    sources = [None, "", "B", "a", "é", "\U0001f600", "\uff21", "wordless"]
    rows = [(n, sources[n % 7], "word " * (1 + n % 5)) for n in range(140)]
    rows += [(200, "wordless", None), (201, "a", ""), (None, "a", "word " * 100_000)]
    result = jobs.TRAINING_MIX.plan(create_df(spark, rows, SCHEMA)).collect()
    sizes = {
        s: sum(len(split_words(text)) for _, source, text in rows if source == s)
        for s in sources
    }
    assert len(result) == len(rows)
    assert {row.source: row.source_size for row in result} == sizes
    assert {row.source: row.target for row in result} == pytest.approx(
        redistribute_targets(sizes)
    )
    assert [row.copies for row in result if row.size == 0] == [0, 0]


def test_mix_replicates_rows_and_preserves_colliding_columns(spark):
    rows = [
        (1, "twice", "a b", "x"),
        (1, "twice", "a b", "x"),
        (2, "never", "c d e f", "y"),
    ]
    docs = create_df(spark, rows, f"{SCHEMA}, copies string")
    mixture = replace(jobs.TRAINING_MIX, weights=named_weights({"twice": 1}))
    assert [tuple(row) for row in mixture.mix(docs).collect()] == rows[:2] * 2


def test_meets_targets_with_duplicate_or_null_ids(spark):
    rows = [(7, "repeated", "a b c")] * 300 + [
        (None, "unnamed", f"w{n} x") for n in range(300)
    ]
    rows += [(n, "plain", "a b c d e") for n in range(300)]
    docs = create_df(spark, rows, SCHEMA)
    mixture = Mixture(
        named_weights({"repeated": 3, "unnamed": 2, "plain": 5}), volume=1.5
    )
    plan = mixture.plan(docs)
    assert plan.count() == len(rows)
    sampled_sizes_df = plan.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    assert dict(sampled_sizes_df.collect()) == {
        "repeated": 1350,
        "unnamed": 900,
        "plain": 2250,
    }
    with limits(spark, group_rows=100, broadcast_bytes=0):
        assert_same_rows(mixture.plan(docs.repartition(3)), plan)
