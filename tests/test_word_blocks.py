"""Test word vectors when the vocabulary is too large for blocks to hold all their pairs."""

from pyspark.sql import functions as F

from modelyard.models import word_vectors as model
from modelyard.models.word_vectors import SkipGram, block_count, streamed_block_count
from modelyard.session import get_parallelism
from tests.support import assert_same_rows, limits


def test_vector_replication_does_not_grow_with_pairs_or_vocabulary(spark):
    with limits(spark, group_rows=1000):
        for n_words, n_neighbours in ((1500, 500), (4000, 4000)):
            block_args = spark.range(n_words), F.lit(n_neighbours), SkipGram()
            assert streamed_block_count(
                *block_args, block_count(*block_args)
            ) == get_parallelism(spark)
        assert streamed_block_count(*block_args, get_parallelism(spark)) is None
        assert (
            streamed_block_count(spark.range(9000), F.lit(9000), SkipGram(), 4000)
            is None
        )


def test_streamed_pairs_produce_same_vectors(spark, monkeypatch):
    words_expr = (
        "transform(sequence(1, 8), n -> string(pmod(xxhash64(id, n), 10 * n))) as words"
    )
    lines = spark.range(400).selectExpr(words_expr)
    settings = SkipGram(passes=2)
    expected = model.word_vectors(lines, settings).toArrow()
    monkeypatch.setattr(model, "block_count", lambda *_: 2 * get_parallelism(spark))
    monkeypatch.delattr(model, "map_blocks")
    spark.conf.set(conf_key := "spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert_same_rows(model.word_vectors(lines, settings), expected, tolerance=1e-6)
    finally:
        spark.conf.unset(conf_key)
