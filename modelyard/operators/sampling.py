"""Weighted sampling from a table of any size, using partitioned cumulative weights."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.limits import GROUP_ROWS
from modelyard.operators.columns import create_small_table


def sample_by_weight(
    draws: DataFrame, uniform: Column, items: DataFrame, weight: Column, output_col: str
) -> DataFrame:
    """Sample an item for each draw using its `uniform` value, adding the `id` as `output_col`.

    Ids must be unique 64-bit hashes and weights must be positive integers. Ordered by id, each item
    covers an interval of the cumulative weight. Draws are matched to intervals by an equi-join on
    fixed-width buckets, so heavy items cause no key skew. The result is independent of partitioning.
    """
    spark = items.sparkSession
    num_items = items.count()
    # Range-partition by the leading bits of the ids, with roughly one partition per required task.
    prefix_bits = max(1, math.ceil(num_items / GROUP_ROWS.get(spark))).bit_length()
    weighted = items.select("id", weight, F.shiftright("id", 64 - prefix_bits)).toDF(
        "id", "weight", "part"
    )
    offsets, total_weight = [], 0
    for partition, partition_weight in sorted(
        weighted.groupBy("part").sum("weight").collect()
    ):
        offsets.append((partition, total_weight))
        total_weight += partition_weight
    with_offsets = weighted.join(
        F.broadcast(create_small_table(spark, offsets, "part long, start long")), "part"
    )
    end = F.col("start") + F.sum("weight").over(
        Window.partitionBy("part").orderBy("id")
    )
    intervals = with_offsets.select("id", end - F.col("weight"), end - 1).toDF(
        output_col, "first", "last"
    )

    bucket_width = total_weight // max(num_items, 1) + 1
    buckets = F.expr(
        f"explode(sequence(first div {bucket_width}, last div {bucket_width}))"
    )
    points = draws.withColumn(
        "spot", F.least(F.floor(uniform * total_weight), F.lit(total_weight - 1))
    )
    points = points.withColumn("piece", F.expr(f"spot div {bucket_width}"))
    joined = points.join(
        intervals.withColumn("piece", buckets).hint("shuffle_hash"), "piece"
    )
    return joined.filter("spot between first and last").select(
        *draws.columns, output_col
    )
