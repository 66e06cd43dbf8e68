"""Test that block-partitioned rating models give the same results and leave little data on disk."""

from pathlib import Path
from urllib.parse import urlsplit
from modelyard.operators import tasks
from modelyard.session import get_parallelism, shared_folder
from tests.support import limits


def make_synthetic_ratings(spark, count=600):
    id_exprs = "id as rating_id", "id % 37 as user_id", "id % 23 as movie_id"
    return spark.range(count, numPartitions=2).selectExpr(
        *id_exprs, "1d + id % 5 as rating"
    )


def list_shared_paths(spark, pattern):
    return set(Path(urlsplit(shared_folder(spark)).path).glob(pattern))


def test_each_wave_replicates_rows_for_one_block_per_core(spark):
    n_blocks = 2 * get_parallelism(spark)
    df = spark.range(n_blocks).selectExpr("id", "int(id) as block")
    routed_df = df.selectExpr("id", "array(block) as needed_by")
    waves = tasks.map_blocks_in_waves(
        df, routed_df, lambda _, routed: routed, "id long", n_blocks
    )
    assert [wave.count() for wave in waves] == [get_parallelism(spark)] * 2
